"""Global order without a single-partition window.

An unpartitioned window sends every row to one task.  Instead the rows are
range-partitioned on the sort key, each partition is numbered on its own, and a
small table of per-partition totals (one row per partition and group) turns
local positions into global ones.  The partition assignment comes from a
sample, so it is frozen with a reliable checkpoint before it is read twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidyframe.session import ensure_checkpoint_dir, shuffle_partitions

_PID = "_tf_pid"

def _as_cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def running_positions(
    df: DataFrame,
    order: Sequence[str | Column],
    by: Sequence[str] = (),
    weight: str | None = None,
    out: str = "_before",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the total weight (or row count) of rows before each row in
    ``order`` within its ``by`` group.

    Rows with equal order keys are numbered in no particular order, so callers
    pass distinct keys or rows that are interchangeable.  Work is spread over
    ``num_partitions`` range partitions; no task sees more than its range.
    Null groups are groups like others.
    """
    spark: SparkSession = df.sparkSession
    order_cols = _as_cols(order)
    by_cols = [F.col(c) for c in by]
    w_col = F.col(weight) if weight else F.lit(1).cast("bigint")
    ensure_checkpoint_dir(spark)
    n = num_partitions or shuffle_partitions(spark)

    ranged = df.repartitionByRange(n, *by_cols, *order_cols).withColumn(_PID, F.spark_partition_id())
    # Freeze the sampled partition assignment: both reads below must see the same ranges.
    ranged = ranged.checkpoint(eager=True)

    totals = ranged.groupBy(_PID, *by).agg(F.sum(w_col).alias("_tf_part"))
    earlier = W.partitionBy(*by_cols).orderBy(_PID).rowsBetween(W.unboundedPreceding, -1)
    offsets = totals.select(_PID, *by, F.coalesce(F.sum("_tf_part").over(earlier), F.lit(0)).alias("_tf_off"))

    local = W.partitionBy(F.col(_PID), *by_cols).orderBy(*order_cols).rowsBetween(W.unboundedPreceding, -1)
    numbered = ranged.withColumn("_tf_local", F.coalesce(F.sum(w_col).over(local), F.lit(0)))
    # offsets has one row per (partition, group) pair in the ranges: at most
    # partitions + groups rows, far fewer than the input.
    keys = [_PID, *by]
    offsets = offsets.select(*[F.col(k).alias(f"_tf_o{i}") for i, k in enumerate(keys)], "_tf_off")
    joined = numbered.join(offsets, [F.col(k).eqNullSafe(F.col(f"_tf_o{i}")) for i, k in enumerate(keys)], "inner")
    return joined.withColumn(out, (F.col("_tf_off") + F.col("_tf_local")).cast("bigint")).drop(
        _PID, "_tf_local", "_tf_off", *[f"_tf_o{i}" for i in range(len(keys))]
    )


def global_dense_rank(df: DataFrame, value: str, descending: bool = True, out: str = "rnk") -> DataFrame:
    """Dense rank of ``value`` over the whole table, computed without a global window.

    Distinct values are ranked with :func:`running_positions` and joined back.
    Null values rank last, one past the number of distinct non-null values.
    """
    distinct = df.select(value).where(F.col(value).isNotNull()).distinct()
    key = F.col(value).desc() if descending else F.col(value).asc()
    ranked = running_positions(distinct, [key], out="_tf_before").select(
        value, (F.col("_tf_before") + 1).cast("int").alias(out)
    )
    null_rank = (distinct.agg(F.count("*")).scalar() + 1).cast("int")
    return df.join(ranked, value, "left").withColumn(out, F.coalesce(F.col(out), null_rank))


def group_dense_rank(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    descending: bool = True,
    out: str = "rnk",
    max_rank: int | None = None,
) -> DataFrame:
    """Dense rank of ``value`` within each ``by`` group; nulls share the last rank.

    Only the distinct (group, value) pairs are ranked, and the ranks are
    joined back.  A full ranking positions the pairs with range partitioning,
    so even a group with very many distinct values is spread over tasks.
    With ``max_rank`` (a top-N), a window with a per-group limit is used
    instead: Spark keeps at most ``max_rank`` values per group on each
    partition before the shuffle.
    """
    pairs = df.select(*by, value).distinct()
    if max_rank is not None:
        order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
        ranked = pairs.withColumn(out, F.dense_rank().over(W.partitionBy(*by).orderBy(order)).cast("int"))
        ranked = ranked.where(F.col(out) <= max_rank)
    else:
        present = pairs.where(F.col(value).isNotNull())
        key = F.col(value).desc() if descending else F.col(value).asc()
        placed = running_positions(present, [key], by=by, out="_tf_before")
        ranked = placed.select(*by, value, (F.col("_tf_before") + 1).cast("int").alias(out))
        # Nulls rank one past the group's number of distinct values.
        counts = present.groupBy(*by).agg((F.count("*") + 1).cast("int").alias(out))
        counts = counts.select(*[F.col(c).alias(f"_tf_g{i}") for i, c in enumerate(by)], out)
        on = [F.col(c).eqNullSafe(F.col(f"_tf_g{i}")) for i, c in enumerate(by)]
        nulls = pairs.where(F.col(value).isNull()).join(counts, on, "left").select(
            *by, value, F.coalesce(F.col(out), F.lit(1)).alias(out)
        )
        ranked = ranked.unionByName(nulls)
    keys = [*by, value]
    renamed = ranked.select(*[F.col(c).alias(f"_tf_k{i}") for i, c in enumerate(keys)], out)
    cond = [F.col(c).eqNullSafe(F.col(f"_tf_k{i}")) for i, c in enumerate(keys)]
    how = "inner" if max_rank is not None else "left"
    joined = df.join(renamed, cond, how)
    return joined.drop(*[f"_tf_k{i}" for i in range(len(keys))])


def top_distinct(df: DataFrame, value: str, n: int, out: str = "rnk") -> DataFrame:
    """Rows holding the ``n`` highest distinct non-null values of ``value``, all
    ties included, with their dense rank.

    The n values are found with a distributed top-k (each partition keeps its
    own n), so only n values are ever ranked together.
    """
    if n < 1:
        raise ValueError("n must be a positive integer")
    top = df.select(value).where(F.col(value).isNotNull()).distinct().orderBy(F.col(value).desc()).limit(n)
    ranked = top.withColumn(out, F.dense_rank().over(W.orderBy(F.col(value).desc())).cast("int"))
    # At most n rows: safe to broadcast.
    return df.join(F.broadcast(ranked), value, "inner")


def number_rows(
    df: DataFrame,
    order: Sequence[str | Column],
    start: Column | int = 1,
    out: str = "_row_number",
) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order`` across the whole table.

    Rows with equal keys take consecutive numbers in any order.
    """
    start_col = start if isinstance(start, Column) else F.lit(start)
    pos = running_positions(df, order, out="_tf_before")
    return pos.withColumn(out, (F.col("_tf_before") + start_col).cast("bigint")).drop("_tf_before")
