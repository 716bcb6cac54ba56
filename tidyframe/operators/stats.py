"""Group statistics, comparisons with a mean, and distributed exact quantiles."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidyframe.operators.ordering import running_positions


def exact_mean(value: str | Column) -> Column:
    """Exact mean of the non-null values as a decimal (null when there are none).

    The sum is exact and the division keeps far more digits than any later
    rounding needs, so rounding the result gives the correctly rounded mean.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.try_divide(F.sum(v), F.count(v))


def rounded_mean(value: str | Column, scale: int = 2, precision: int = 14) -> Column:
    """Exact mean rounded half away from zero to ``scale`` places, as
    ``DECIMAL(precision, scale)``."""
    return F.round(exact_mean(value), scale).cast(T.DecimalType(precision, scale))


def group_stats(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """``max_<v>``, ``min_<v>`` and the rounded mean ``avg_<v>`` per group (or overall)."""
    aggs = [
        F.max(value).alias(f"max_{value}"),
        F.min(value).alias(f"min_{value}"),
        rounded_mean(value).alias(f"avg_{value}"),
    ]
    return df.groupBy(*by).agg(*aggs)



def above_mean(df: DataFrame, value: str) -> DataFrame:
    """Rows whose ``value`` is strictly above the exact, unrounded mean.

    The test is ``value * count > sum`` in exact decimal arithmetic, against a
    one-row scalar subquery, so no rounding of the mean can flip a row.
    """
    totals = df.agg(F.sum(value).alias("s"), F.count(value).alias("n"))
    s = totals.select("s").scalar()
    n = totals.select("n").scalar()
    return df.where(F.col(value).isNotNull() & (F.col(value) * n > s))


def _interpolate(lo: Column, hi: Column, frac: Column) -> Column:
    """Linear interpolation that returns the end points exactly at 0 and 1."""
    diff = hi - lo
    return F.when(frac == 0, lo).when(frac == 0.5, (lo + hi) / 2).when(
        frac < 0.5, lo + diff * frac
    ).otherwise(hi - diff * (1 - frac))


def exact_quantiles(
    df: DataFrame,
    value: str,
    qs: Sequence[float],
    by: Sequence[str] = (),
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Exact quantiles of ``value`` per ``by`` group, interpolating linearly
    between the closest ranks (position ``q * (count - 1)``), as doubles.

    Values are first counted per distinct value (a partial aggregation), then
    positioned with range partitioning, so no task holds a whole group.
    Returns ``by`` columns, ``n`` (non-null count) and one column per quantile.
    """
    names = list(names or [f"q{int(round(q * 100))}" for q in qs])
    counted = (
        df.where(F.col(value).isNotNull())
        .groupBy(*by, F.col(value).cast("double").alias("_tf_v"))
        .agg(F.count("*").alias("_tf_w"))
    )
    placed = running_positions(counted, ["_tf_v"], by=by, weight="_tf_w", out="_tf_pos")
    sizes = counted.groupBy(*by).agg(F.sum("_tf_w").alias("n"))
    if by:
        sizes = sizes.select(*[F.col(c).alias(f"_tf_g{i}") for i, c in enumerate(by)], "n")
        same = [F.col(c).eqNullSafe(F.col(f"_tf_g{i}")) for i, c in enumerate(by)]
        with_n = placed.join(sizes, same, "inner")
    else:
        with_n = placed.withColumn("n", sizes.select("n").scalar())

    first, last = F.col("_tf_pos"), F.col("_tf_pos") + F.col("_tf_w") - 1
    aggs, finals = [], []
    for q, name in zip(qs, names):
        h = F.lit(q) * (F.col("n") - 1)
        lo, hi = F.floor(h), F.ceil(h)
        aggs.append(F.max(F.when((first <= lo) & (lo <= last), F.col("_tf_v"))).alias(f"_tf_lo_{name}"))
        aggs.append(F.max(F.when((first <= hi) & (hi <= last), F.col("_tf_v"))).alias(f"_tf_hi_{name}"))
        finals.append((name, q))
    picked = with_n.groupBy(*by, "n").agg(*aggs)
    cols = [F.col(c) for c in by] + [F.col("n")]
    for name, q in finals:
        h = F.lit(q) * (F.col("n") - 1)
        frac = h - F.floor(h)
        cols.append(_interpolate(F.col(f"_tf_lo_{name}"), F.col(f"_tf_hi_{name}"), frac).alias(name))
    return picked.select(*cols)


def approx_quantiles(
    df: DataFrame,
    value: str,
    qs: Sequence[float],
    by: Sequence[str] = (),
    relative_error: float = 0.001,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Approximate quantiles per group in one pass with mergeable sketches.

    Each returned value is an actual value of the group whose rank is within
    ``relative_error * count`` of the exact rank.
    """
    names = list(names or [f"q{int(round(q * 100))}" for q in qs])
    accuracy = max(1, int(math.ceil(1.0 / relative_error)))
    sketch = F.percentile_approx(value, list(qs), accuracy)
    out = df.where(F.col(value).isNotNull()).groupBy(*by).agg(F.count("*").alias("n"), sketch.alias("_tf_qs"))
    return out.select(*by, "n", *[F.col("_tf_qs")[i].alias(nm) for i, nm in enumerate(names)])
