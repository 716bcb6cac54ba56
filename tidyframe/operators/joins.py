"""Joins that stay balanced when a few keys carry a large share of the rows.

A hot key sends all of its fact rows to one task of a shuffle join.  The rows
of every key are counted first, null included.  A key with more rows than one
task should get is cut into as many parts as it needs: its fact rows are dealt
over the parts by a hash of a row id, and its dimension rows are repeated once
per part.  Every fact row still meets exactly the dimension rows it would meet
in a plain join.  The plan is the same at every size, and Spark broadcasts a
dimension where its measured bytes allow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Fact rows of one key that one task joins.
ROWS_PER_PART = 1_000_000
_PART, _PARTS = "_tf_part", "_tf_parts"


def hot_keys(fact: DataFrame, key: str, rows_per_part: int | None = None) -> DataFrame:
    """``(key, _tf_parts)``: keys with more than ``rows_per_part`` rows and the
    parts they are cut into.  There is at most one per ``rows_per_part`` rows."""
    limit = ROWS_PER_PART if rows_per_part is None else rows_per_part
    counts = fact.groupBy(key).agg(F.count("*").alias("_tf_rows")).where(F.col("_tf_rows") > limit)
    return counts.select(key, F.ceil(F.col("_tf_rows") / limit).cast("int").alias(_PARTS))


def skew_safe_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "left",
    row_id: str | None = None,
    rows_per_part: int | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """``fact.join(dim, key, how)`` so that no key overloads a task.

    ``row_id`` names a fact column that varies between rows of a key; without
    it a hash of the whole row deals them out, which is the same on every
    retry.  ``counted`` is the stored table that ``fact`` was made from: keys are
    counted there, which spares making ``fact`` twice.  Only inner and left
    joins are supported.
    """
    if how not in ("inner", "left"):
        raise ValueError("skew_safe_join supports inner and left joins")
    hot = hot_keys(fact if counted is None else counted, key, rows_per_part)
    hot = hot.select(F.col(key).alias("_tf_hot"), _PARTS)

    def with_parts(df: DataFrame) -> DataFrame:
        # One row per rows_per_part fact rows at most, so this side is always small.
        joined = df.join(F.broadcast(hot), F.col(key).eqNullSafe(F.col("_tf_hot")), "left")
        return joined.withColumn(_PARTS, F.coalesce(_PARTS, F.lit(1))).drop("_tf_hot")

    spread_by = F.xxhash64(F.col(row_id)) if row_id else F.xxhash64(*[F.col(c) for c in fact.columns])
    facts = with_parts(fact).withColumn(_PART, F.pmod(spread_by, F.col(_PARTS)).cast("int")).drop(_PARTS)
    dims = with_parts(dim).withColumn(_PART, F.explode(F.sequence(F.lit(0), F.col(_PARTS) - 1))).drop(_PARTS)
    return facts.join(dims, [key, _PART], how).drop(_PART)
