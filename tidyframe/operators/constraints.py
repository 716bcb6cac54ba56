"""Declared table rules, checked as jobs that return the violating rows.

Plain Parquet tables enforce no keys, checks or cascades, so each rule is a
query: null tests and range tests are filters, uniqueness is a count per key
joined back, references are anti-joins against the parent's keys, new ids are
numbered upward from the largest existing one, and a cascade returns the
tables that remain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidyframe.operators.joins import skew_safe_join
from tidyframe.operators.ordering import number_rows


def not_null_violations(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """One row ``(key, column)`` per row and required column that is null."""
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).isNull().alias("_tf_null")) for c in cols])
    return df.select(key, F.inline(cells)).where("_tf_null").drop("_tf_null")


def value_counts(df: DataFrame, col: str, out: str = "copies") -> DataFrame:
    """How many rows carry each non-null value of ``col`` (a partial aggregation)."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias(out))


def repeated_values(df: DataFrame, col: str, out: str = "copies") -> DataFrame:
    """Rows whose non-null ``col`` equals that of at least one other row, with
    the number of rows sharing it.  Comparison is exact.

    The counts are aggregated per value and joined back; a value shared by a
    large share of rows is split across tasks by adaptive skew handling.
    """
    counts = value_counts(df, col, out).where(F.col(out) > 1)
    return df.join(counts, col, "inner")


def repeated_keys(df: DataFrame, keys: Sequence[str], out: str = "copies") -> DataFrame:
    """Keys that occur on more than one row, with their row counts."""
    return df.groupBy(*keys).agg(F.count("*").alias(out)).where(F.col(out) > 1)


def with_reference_flag(
    child: DataFrame,
    fk: str,
    parent: DataFrame,
    pk: str,
    out: str,
    row_id: str | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Add boolean ``out``: true when a non-null ``fk`` matches no parent key.

    Null foreign keys pass; parent rows with a null key are never parents.
    The lookup goes through :func:`skew_safe_join`, so a parent key that
    many child rows point at does not overload one task; ``counted`` is passed on.
    """
    keys = parent.select(F.col(pk).alias(fk)).where(F.col(fk).isNotNull()).distinct()
    keys = keys.withColumn("_tf_hit", F.lit(True))
    joined = skew_safe_join(child, keys, fk, how="left", row_id=row_id, counted=counted)
    return joined.withColumn(out, F.col(fk).isNotNull() & F.col("_tf_hit").isNull()).drop("_tf_hit")


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str, row_id: str | None = None) -> DataFrame:
    """Child rows whose non-null ``fk`` matches no parent key.

    With ``row_id``, a column that varies between rows, only the columns that
    the caller selects are read.
    """
    given = child.where(F.col(fk).isNotNull())
    return with_reference_flag(given, fk, parent, pk, "_tf_orphan", row_id=row_id).where("_tf_orphan").select(*child.columns)


def number_range(kind: T.DataType) -> tuple[str, str]:
    """The lowest and highest number that a column type holds, as text."""
    bits = {T.ByteType: 8, T.ShortType: 16, T.IntegerType: 32, T.LongType: 64}.get(type(kind))
    if bits:
        return str(-(2 ** (bits - 1))), str(2 ** (bits - 1) - 1)
    digits = "9" * (kind.precision - kind.scale) or "0"
    high = f"{digits}.{'9' * kind.scale}" if kind.scale else digits
    return f"-{high}", high


_NUMBER = "(try_cast(`{0}` AS double) IS NOT NULL AND NOT isnan(try_cast(`{0}` AS double)))"


def overflows(col: str, kind: T.DataType) -> Column:
    """True when text holds a number outside the range of ``kind``, judged
    after rounding to its scale, as a cast does.  Null and text that is no
    number pass."""
    low, high = number_range(kind)
    wide = f"decimal(38, {getattr(kind, 'scale', 0)})"
    exact = f"try_cast(`{col}` AS {wide})"
    # A number too long even for the widest decimal has no exact reading.
    return F.expr(f"{_NUMBER.format(col)} AND coalesce({exact} NOT BETWEEN {low} AND {high}, true)")


def unreadable_number(col: str) -> Column:
    """True when non-null text is no number."""
    return F.expr(f"`{col}` IS NOT NULL AND NOT {_NUMBER.format(col)}")


def overflowing_cells(df: DataFrame, table: str, key: str, kinds: dict[str, T.DataType]) -> DataFrame:
    """``(table, column, row_id, value)`` for every delivered number text that
    the declared type of its column cannot hold; repeated rows count once."""
    cells = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"), overflows(c, kind).alias("_tf_over"))
        for c, kind in kinds.items()
    ])
    found = df.select(F.col(key).cast("bigint").alias("row_id"), F.inline(cells)).where("_tf_over")
    return found.select(F.lit(table).alias("table"), "column", "row_id", "value").distinct()


def outside_range(col: str, low=None, high=None) -> Column:
    """True when a non-null value lies outside ``[low, high]``; null passes."""
    c = F.col(col)
    bad = F.lit(False)
    if low is not None:
        bad = bad | (c < low)
    if high is not None:
        bad = bad | (c > high)
    return c.isNotNull() & bad


def outside_set(col: str, allowed: Sequence[str]) -> Column:
    """True when a non-null value is not exactly one of ``allowed``."""
    return F.col(col).isNotNull() & ~F.col(col).isin(list(allowed))


def too_long(col: str, width: int) -> Column:
    """True when a non-null text is longer than ``width`` characters."""
    return F.col(col).isNotNull() & (F.length(col) > width)


def broken_rules(flags: dict[str, Column]) -> Column:
    """The names of the rules a row breaks, as an array (empty when none)."""
    return F.filter(F.array(*[F.when(c, F.lit(name)) for name, c in flags.items()]), lambda x: x.isNotNull())


def rule_counts(df: DataFrame, flags: Sequence[str]) -> DataFrame:
    """``(rule, rows)``: how many rows have each boolean flag set, zeros included."""
    agg = df.agg(*[F.count_if(F.col(f)).alias(f) for f in flags])
    cells = F.array(*[F.struct(F.lit(f).alias("rule"), F.col(f).cast("bigint").alias("rows")) for f in flags])
    return agg.select(F.inline(cells))


def assign_ids(df: DataFrame, key: str, order: Sequence[str | Column], after: int | None = None) -> DataFrame:
    """Give rows with a null ``key`` new ids above ``after``, by default the
    largest existing one.

    Rows with a key keep it.  Rows without one are numbered M+1, M+2, ... in
    ``order`` (M the largest key, 0 when there is none) across the whole
    table, without gathering them in one task.
    """
    largest = df.agg(F.coalesce(F.max(key), F.lit(0)).cast("bigint")).scalar() if after is None else F.lit(after)
    keyed = df.where(F.col(key).isNotNull())
    fresh = number_rows(df.where(F.col(key).isNull()), order, start=largest + 1, out="_tf_new")
    fresh = fresh.withColumn(key, F.col("_tf_new")).drop("_tf_new")
    return keyed.unionByName(fresh.select(*df.columns))


def cascade_delete(
    parent: DataFrame,
    deleted: Column,
    pk: str,
    children: dict[str, tuple[DataFrame, str]],
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete parent rows matching ``deleted`` and every child row pointing at
    them.  Children with a null or unmatched key stay.

    Returns the remaining parent rows and, per child name, the remaining
    child rows.
    """
    gone = parent.where(deleted).select(F.col(pk).alias("_tf_gone")).where(F.col("_tf_gone").isNotNull()).distinct()
    kept_parent = parent.where(~F.coalesce(deleted, F.lit(False)))
    kept_children = {}
    for name, (child, fk) in children.items():
        kept_children[name] = child.join(gone, F.col(fk) == F.col("_tf_gone"), "left_anti")
    return kept_parent, kept_children


def overlong_cells(df: DataFrame, table: str, key: str | None, widths: dict[str, int]) -> DataFrame:
    """``(table, column, row_id, length)`` for every cell longer than its width."""
    row_id = F.col(key).cast("bigint") if key else F.lit(None).cast("bigint")
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("column"), F.length(c).cast("int").alias("length"), F.lit(w).alias("_tf_w"))
            for c, w in widths.items()
        ]
    )
    return (
        df.select(row_id.alias("row_id"), F.inline(cells))
        .where(F.col("length") > F.col("_tf_w"))
        .select(F.lit(table).alias("table"), "column", "row_id", "length")
    )
