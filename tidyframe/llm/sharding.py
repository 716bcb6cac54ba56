"""Shuffling a corpus into training shards with two passes over the data.

The first pass scatters rows over buckets that each fit in memory, by a
seeded hash, so any row may land anywhere.  The second puts each bucket into
random order (a Fisher-Yates shuffle) and writes it.  Read bucket after
bucket, the files hold the whole corpus in random order; shards are equal
slices of that order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyframe.llm.storage import free_names, read_corpus
from tidyframe.session import run_dir

SHARDS = 40
BUCKET_BYTES = 32 << 20
#: What a row counts besides its text.
ROW_BYTES = 16


def _shuffle(seed: int, place: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[pa.RecordBatch] = []
        bucket = None
        for batch in batches:
            keys = np.asarray(batch.column(0))
            edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)] if len(keys) else [0]
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                if parts and keys[a] != bucket:
                    yield from _permuted(parts, seed, bucket, place)
                    parts = []
                bucket = int(keys[a])
                parts.append(batch.slice(a, b - a))
        if parts:
            yield from _permuted(parts, seed, bucket, place)

    return run


def _permuted(parts: list[pa.RecordBatch], seed: int, bucket: int, name: str) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(parts)
    order = np.random.default_rng([seed, bucket]).permutation(len(table))
    place = pa.array(np.arange(len(table)), pa.int64())
    step = 2000
    for i in range(0, len(table), step):
        rows = table.take(pa.array(order[i : i + step])).append_column(name, place[i : i + step])
        yield from rows.combine_chunks().to_batches()


def write_shuffled(
    docs: DataFrame,
    path: str,
    shards: int = SHARDS,
    text_col: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
    seed: int = 17,
) -> DataFrame:
    """Write ``docs`` to ``path`` in random order and return them with their shard.

    Adds ``shard`` (0 to ``shards`` - 1, row counts at most one apart) and
    ``slot`` (position in the shard, gapless from 0); columns of these names
    in ``docs`` are replaced.  Every row is kept: rows with nulls or empty
    texts, and repeated rows, which are scattered like any others.  An empty
    table gives an empty result.  ``path`` must not exist yet.

    ``docs`` should come from files, so that a task that runs again sees the
    same rows in the same order.  Buckets hold about ``bucket_bytes`` of text
    however the corpus grows.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    bucket, place, at = free_names(docs, "_bucket", "_place", "_at")
    total = docs.agg(F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)) + F.lit(ROW_BYTES))).first()[0] or 0
    buckets = max(1, -(-int(total) // bucket_bytes))
    # The row's position in the input keeps repeated rows apart.
    scatter = F.pmod(F.xxhash64(F.lit(seed), F.monotonically_increasing_id()), F.lit(buckets)).cast("int")
    scattered = docs.select(scatter.alias(bucket), "*").repartitionById(buckets, bucket)
    order = [F.col(bucket), *(F.col(f"`{c}`") for c, kind in docs.dtypes if kind in ("bigint", "int"))]
    schema = spark.createDataFrame([], scattered.schema).withColumn(place, F.lit(0).cast("bigint")).schema
    shuffled = scattered.sortWithinPartitions(*order).mapInArrow(_shuffle(seed, place), schema)
    shuffled.write.parquet(path)

    written = spark.read.schema(schema).parquet(path)
    counts = written.groupBy(bucket).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select(bucket, F.coalesce(before, F.lit(0)).alias(at))
    rows = counts.agg(F.sum("n")).first()[0] or 0
    # One small row per bucket_bytes of text, so the texts need no second shuffle.
    placed = (
        written.join(F.broadcast(starts), bucket)
        .withColumn(at, F.col(at) + F.col(place))
        .withColumn("shard", F.expr(f"int({at} * {shards} div {max(rows, 1)})"))
        .withColumn("slot", F.expr(f"{at} - (shard * {rows}L + {shards - 1}) div {shards}"))
    )
    return placed.select(*[f"`{c}`" for c in docs.columns], "shard", "slot")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into shards of equal row counts; returns where
    each document went, with its size and a checksum of its text."""
    docs = read_corpus(spark, data_dir, "documents")
    placed = write_shuffled(docs, run_dir(spark, "shards"))
    return placed.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(ROW_BYTES)).cast("bigint").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
