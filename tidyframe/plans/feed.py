"""Batch jobs over the order change feed: parsing it, applying it to the
order table, carrying order state forward, and finding late arrivals."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyframe.operators.feed import FIELDS, apply_feed, clean_feed, forward_fill_ordered, state_history, table_changes
from tidyframe.session import job_dir, spread
from tidyframe.sources.sinks import publish_tables
from tidyframe.sources.tables import SHOP_ORDERS, read_table


def feed_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed with re-delivered records (same ``feed_id``) dropped."""
    return spread(read_table(spark, data_dir, "order_feed")).dropDuplicates(["feed_id"])


def order_feed_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct feed record with its text fields parsed (the
    batch form of the streaming cleaner)."""
    return clean_feed(feed_once(spark, data_dir))


def order_feed_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the change feed into the order table and write it.

    Changes apply in source order (``changed_at``, then ``feed_id``), not
    arrival order; re-deliveries change nothing; a rerun writes the same
    table.  The merge is one aggregation per order id with map-side
    combining, so a busy order costs no more than a quiet one per task.
    Publishes ``orders`` under ``out_dir`` in one step and returns it.
    """
    # Re-sent copies of an order are identical, so they merge to the same
    # state; no separate de-duplication pass is needed.
    orders = read_table(spark, data_dir, "shop_orders")
    merged = apply_feed(orders, spread(read_table(spark, data_dir, "order_feed")))
    paths = publish_tables(spark, {"orders": merged}, out_dir or job_dir(spark, "order_feed_upsert"))
    return spark.read.schema(SHOP_ORDERS).parquet(paths["orders"])


def order_state_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change record with the order's full state after it: fields the
    record leaves empty carry the latest earlier value of the same order."""
    cleaned = order_feed_clean(spark, data_dir)
    filled = forward_fill_ordered(cleaned, FIELDS, "order_id", ["changed_at", "feed_id"])
    return filled.select("feed_id", "order_id", "op", "changed_at", *FIELDS)


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state each order has had, with the time it was valid.

    Filtering on ``valid_from`` and ``valid_to`` gives the order table as of
    any moment; the rows with a null ``valid_to`` are the current table.
    """
    return state_history(read_table(spark, data_dir, "shop_orders"), spread(read_table(spark, data_dir, "order_feed")))


def order_export_changes(old: DataFrame, new: DataFrame, out_dir: str | None = None) -> DataFrame:
    """What changed between two full exports of the orders, as inserts, updates
    and deletes.  Repeated rows of an order count once.  Publishes ``changes``
    under ``out_dir`` and returns it."""
    spark = new.sparkSession
    columns = ["order_id", *FIELDS]
    changes = table_changes(*(df.select(columns).dropDuplicates(["order_id"]) for df in (old, new)), key="order_id")
    paths = publish_tables(spark, {"changes": changes}, out_dir or job_dir(spark, "order_export_changes"))
    return spark.read.parquet(paths["changes"])


def late_feed_records(
    spark: SparkSession, data_dir: str, lateness: _dt.timedelta = _dt.timedelta(hours=1)
) -> DataFrame:
    """Distinct change records that arrived more than ``lateness`` after they
    happened, with the delay in whole seconds."""
    feed = feed_once(spark, data_dir)
    # Subtracting times without a zone leaves the session's clock changes out.
    delay = F.col("received_at") - F.col("changed_at")
    return feed.where(delay > F.lit(lateness)).select(
        "feed_id",
        "order_id",
        "changed_at",
        "received_at",
        F.floor(delay.cast("interval second").cast("decimal(18,6)")).cast("bigint").alias("lag_seconds"),
    )


LATE_FEED_RECORDS_SQL = """
SELECT DISTINCT feed_id, order_id, changed_at, received_at,
       CAST(date_sub('second', changed_at, received_at) AS BIGINT) AS lag_seconds
FROM order_feed WHERE received_at > changed_at + INTERVAL 1 HOUR
"""
