"""Continuous jobs over the order change feed.

The feed is read as a file stream with a declared schema.  Every job keeps
its progress in a checkpoint folder, so a restart after a stop resumes at
the first unprocessed file and neither loses nor repeats a change.

* :func:`stream_clean_feed` appends each distinct record once, parsed.
* :func:`stream_upsert_orders` merges each micro-batch into an order table.
  The table stores, per order, the latest change of every field and the
  latest delete (deleted orders remain as tombstones), partitioned by a hash
  bucket of the order id.  A micro-batch writes new versions of the buckets
  it touches beside the old ones, then publishes them all by adding one small
  file.  A crash before that leaves the old table in force; because merging
  keeps maxima, replaying a batch after it leaves the table unchanged.
* :func:`stream_daily_activity` keeps a per-day count of created and deleted
  orders, amended whenever late records arrive.
"""

from __future__ import annotations

import glob as _glob
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyframe.operators.feed import (
    STATE_SCHEMA,
    base_records,
    change_records,
    clean_feed,
    current_rows,
    merge_changes,
)
from tidyframe.session import remove_folder, run_dir
from tidyframe.sources.tables import ORDER_FEED, SHOP_ORDERS, read_table, table_path

# Orders in one hash bucket of the streamed table when it is first written,
# some 100 MB: a micro-batch rewrites only the buckets holding orders it changes.
ORDERS_PER_BUCKET = 1_000_000
PUBLISHED = "bucket int, version string, buckets int"


def stream_source_path(path: str) -> str:
    """A path a file stream can watch: a folder as it is, or one file as a
    glob that matches exactly that file."""
    if os.path.isdir(path) or _glob.has_magic(path):
        return path
    head, tail = os.path.split(path)
    return os.path.join(head, f"[{tail[0]}]{tail[1:]}")


def read_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed as a stream with its declared schema."""
    reader = spark.readStream.schema(ORDER_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(source))


def _run(query) -> None:
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def stream_clean_feed(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Append each distinct feed record once, parsed, to a Parquet table.

    Re-deliveries are dropped by ``feed_id`` with streaming state; the file
    sink's commit log makes the append exactly-once across restarts.  Late
    records are never dropped.  Returns the started query (already finished
    when ``available_now``).
    """
    stream = read_feed_stream(spark, source).dropDuplicates(["feed_id"])
    writer = (
        clean_feed(stream)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start(out_dir)
    if available_now:
        _run(query)
    return query


def _bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("order_id"), F.lit(buckets)).cast("int")


def _published(spark: SparkSession, table_dir: str) -> tuple[dict[int, str], int] | None:
    """The version in force of each bucket that has orders, and the number of
    buckets; None when no table has been published at ``table_dir``.

    Asked through Spark, so it works for any file system the cluster uses.
    One row per bucket reaches the driver.
    """
    try:
        rows = (
            spark.read.schema(PUBLISHED)
            .parquet(f"{table_dir}/published")
            .groupBy("bucket")
            .agg(F.max("version").alias("version"), F.max("buckets").alias("buckets"))
            .collect()
        )
    except AnalysisException:
        return None
    if not rows:
        return None
    return {r["bucket"]: r["version"] for r in rows if r["bucket"] is not None}, max(r["buckets"] for r in rows)


def _read_state(spark: SparkSession, table_dir: str, versions: dict[int, str]) -> DataFrame:
    """Merged states of the given buckets."""
    folders = [f"{table_dir}/{version}/bucket={bucket}" for bucket, version in versions.items()]
    return spark.read.schema(STATE_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], STATE_SCHEMA)


def _dealt(rows: DataFrame, buckets: int, tasks: int) -> DataFrame:
    """``rows`` with their bucket, each bucket in one task.  Grouping by bucket
    and order then moves no row again."""
    return rows.withColumn("bucket", _bucket(buckets)).repartition(tasks, "bucket")


def _write_version(state: DataFrame, table_dir: str, version: str) -> None:
    """Write ``state``, as :func:`_dealt` left it, as a new version that no reader
    sees yet, one file per bucket."""
    state.write.partitionBy("bucket").parquet(f"{table_dir}/{version}")


def _publish(spark: SparkSession, table_dir: str, version: str, touched: list[int | None], buckets: int) -> None:
    """Put ``version`` in force for the ``touched`` buckets, all at once: the
    rows are one file, which appears whole or not at all."""
    rows = spark.createDataFrame([(b, version, buckets) for b in touched], PUBLISHED)
    rows.coalesce(1).write.mode("append").parquet(f"{table_dir}/published")


def _version(number: int) -> str:
    """A folder name that sorts by ``number`` and that no earlier attempt used."""
    return f"v{number:012d}-{uuid.uuid4().hex}"


def seed_order_table(base: DataFrame, table_dir: str) -> None:
    """Write the starting order table in merged-state form (once)."""
    spark = base.sparkSession
    buckets, version = base.count() // ORDERS_PER_BUCKET + 1, _version(0)
    # Starting rows need no merging: one row per order (copies are identical).
    once = _dealt(base, buckets, buckets).dropDuplicates(["bucket", "order_id"])
    _write_version(base_records(once, "bucket"), table_dir, version)
    filled = spark.read.schema(f"{STATE_SCHEMA}, bucket int").parquet(f"{table_dir}/{version}").select("bucket").distinct()
    # The row without a bucket records the number of buckets even for an empty table.
    _publish(spark, table_dir, version, [None, *(r[0] for r in filled.collect())], buckets)


def merge_batch_into(table_dir: str):
    """A micro-batch handler that merges changes into the state table at
    ``table_dir``, rewriting only the touched buckets.

    Bucket versions that the handler wrote itself are deleted one batch after
    they were replaced, so a reader that has just opened them can finish.
    """
    own: set[str] = set()
    replaced: list[str] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        versions, buckets = _published(spark, table_dir)
        # At most one small integer per bucket reaches the driver.
        touched = [r[0] for r in batch.select(_bucket(buckets)).distinct().collect()]
        if not touched:
            return
        old = {b: versions[b] for b in touched if b in versions}
        # Merged among themselves first, so a busy order weighs on no task.
        changes = merge_changes(change_records(batch))
        states = _dealt(_read_state(spark, table_dir, old).unionByName(changes), buckets, len(touched))
        merged = merge_changes(states, "bucket", "order_id")
        version = _version(1 + max((int(v[1:13]) for v in versions.values()), default=0))
        _write_version(merged, table_dir, version)
        _publish(spark, table_dir, version, touched, buckets)
        for folder in replaced:
            remove_folder(spark, folder)
        replaced[:] = [f"{table_dir}/{v}/bucket={b}" for b, v in old.items() if v in own]
        own.add(version)

    return handle


def stream_upsert_orders(
    spark: SparkSession,
    base: DataFrame,
    source: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Merge the change feed into the order table as records arrive.

    ``base`` is the starting order table; it seeds the state table the first
    time.  Identical copies of an order row are harmless.  Returns the started query.
    """
    if _published(spark, table_dir) is None:
        seed_order_table(base, table_dir)
    stream = read_feed_stream(spark, source, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(merge_batch_into(table_dir)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        _run(query)
    return query


def read_order_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current orders of a streamed order table, tombstones left out."""
    published = _published(spark, table_dir)
    if published is None:
        raise ValueError(f"no order table at {table_dir}")
    return current_rows(_read_state(spark, table_dir, published[0]))


def stream_daily_activity(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Keep ``(day, inserted, deleted)``: distinct orders with an insert or a
    delete change on each day of ``changed_at``.

    A (day, op, order) triple is counted once however often it arrives;
    late records update their day, and the whole (small, one row per day)
    result table is rewritten after each micro-batch.
    """
    stream = read_feed_stream(spark, source).where(F.col("op").isin("insert", "delete"))
    events = stream.select(F.to_date("changed_at").alias("day"), "op", "order_id").dropDuplicates(["day", "op", "order_id"])
    counts = events.groupBy("day").agg(
        F.sum(F.when(F.col("op") == "insert", 1).otherwise(0)).cast("bigint").alias("inserted"),
        F.sum(F.when(F.col("op") == "delete", 1).otherwise(0)).cast("bigint").alias("deleted"),
    )

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_dir)

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(replace)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        _run(query)
    return query


# ---------------------------------------------------------------- named jobs over a data folder


def order_feed_stream_clean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the streaming feed cleaner over the folder's feed until it has
    caught up, and return the cleaned feed table."""
    root = out_dir or run_dir(spark, "order_feed_stream_clean")
    stream_clean_feed(spark, table_path(data_dir, "order_feed"), os.path.join(root, "feed"), os.path.join(root, "_checkpoint"))
    return spark.read.parquet(os.path.join(root, "feed"))


def order_feed_stream_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the streaming order upsert over the folder's feed until it has
    caught up, and return the resulting order table."""
    root = out_dir or run_dir(spark, "order_feed_stream_upsert")
    base = read_table(spark, data_dir, "shop_orders")
    table_dir = os.path.join(root, "orders")
    stream_upsert_orders(spark, base, table_path(data_dir, "order_feed"), table_dir, os.path.join(root, "_checkpoint"))
    return read_order_table(spark, table_dir).select(*[f.name for f in SHOP_ORDERS.fields])


def daily_feed_activity_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the streaming daily activity count over the folder's feed until it
    has caught up, and return the daily table."""
    root = out_dir or run_dir(spark, "daily_feed_activity_stream")
    stream_daily_activity(spark, table_path(data_dir, "order_feed"), os.path.join(root, "daily"), os.path.join(root, "_checkpoint"))
    return spark.read.parquet(os.path.join(root, "daily"))
