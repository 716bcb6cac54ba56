"""Copying a table or view of an operational database into the lake.

The copy is split across parallel readers by ranges of a numeric key: one
small query finds the key's bounds, then ``numPartitions`` readers each
fetch one stride of the range.  Filters and column selections placed on the
returned DataFrame are pushed into the database's queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict | None = None) -> tuple:
    """Smallest and largest value of ``key`` in ``table`` (one row fetched)."""
    probe = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, probe, properties=properties or {}).first()
    return row["LO"] if "LO" in row else row["lo"], row["HI"] if "HI" in row else row["hi"]


def read_table_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    num_partitions: int,
    properties: dict | None = None,
    fetch_size: int = 10000,
) -> DataFrame:
    """Read ``table`` (or a parenthesised query with an alias) in
    ``num_partitions`` key ranges.  Rows with a null key go to the first
    range, as Spark's range reader does."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    lo, hi = key_bounds(spark, url, table, key, props)
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1, numPartitions=num_partitions, properties=props
    )


def import_table(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    out_dir: str,
    num_partitions: int = 64,
    properties: dict | None = None,
) -> DataFrame:
    """Copy ``table`` into Parquet at ``out_dir`` (replaced on a rerun) and
    return the copy."""
    df = read_table_ranges(spark, url, table, key, num_partitions, properties)
    df.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)
