"""Jobs over people in the shop's tables: merging their records, erasing them
on request, and following them after they sign up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyframe.functions.dates import with_parsed_dates
from tidyframe.functions.ids import coerce_id
from tidyframe.operators.joins import skew_safe_join
from tidyframe.plans.insights import repeated_customers
from tidyframe.session import job_dir, saved, spent
from tidyframe.sources.sinks import publish_tables
from tidyframe.sources.tables import CUSTOMERS, read_table


def merge_customers(customers: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One record per person, and the orders pointing at it.

    People are the groups of :func:`repeated_customers`; each keeps the record
    with the smallest id.  The first table adds ``records``, the number of
    records it stands for, and ``orders``, the number of order ids that now
    point at it.  Of repeated order rows one stays.  Null ids and ids of no
    customer are left as they are.
    """
    groups = repeated_customers(customers)
    moved = groups.where("customer_id <> canonical_id").select("customer_id", F.col("canonical_id").alias("_tf_kept"))
    once = orders.dropDuplicates(["order_id"])
    pointed = skew_safe_join(once, moved, "customer_id", row_id="order_id")
    pointed = pointed.withColumn("customer_id", F.coalesce("_tf_kept", "customer_id")).select(*orders.columns)
    bought = pointed.groupBy("customer_id").agg(F.count("*").alias("orders"))
    sizes = groups.where("customer_id = canonical_id").select("customer_id", F.col("group_size").alias("records"))
    kept = (
        customers.join(moved, "customer_id", "left_anti")
        .join(sizes, "customer_id", "left")
        .join(bought, "customer_id", "left")
        .select(*customers.columns, F.coalesce("records", F.lit(1)).alias("records"), F.coalesce("orders", F.lit(0)).alias("orders"))
    )
    return kept, pointed


def customer_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge customers registered more than once and point their orders at the
    record that is kept, so later reports count a person once.

    Publishes ``customers`` and ``orders`` together and returns the former.
    Running :func:`merge_customers` on the two merges nothing more.
    """
    kept, orders = merge_customers(read_table(spark, data_dir, "customers"), read_table(spark, data_dir, "shop_orders"))
    paths = publish_tables(spark, {"customers": kept, "orders": orders}, out_dir or job_dir(spark, "customer_merge"))
    return spark.read.parquet(paths["customers"])


def customer_signup_cohorts(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    """``(signup_month, customers, ordered_<days>d)``: customers who signed up in
    each month, and how many of them ordered from that day to ``days`` later.

    A buyer's orders count as the distinct days they fall on, gathered before
    the join, so a wholesale buyer weighs no more than its days.
    """
    signed = with_parsed_dates(read_table(spark, data_dir, "customers"), {"day": "signup_date"}, as_timestamp=False)
    signed = signed.where("day IS NOT NULL").select("customer_id", "day")
    bought = read_table(spark, data_dir, "shop_orders").where("customer_id IS NOT NULL AND order_date IS NOT NULL")
    bought = bought.select(F.col("customer_id").alias("buyer"), "order_date").distinct()
    in_time = (F.col("customer_id") == F.col("buyer")) & F.col("order_date").between(F.col("day"), F.date_add("day", days))
    month = F.trunc("day", "month").alias("signup_month")
    active = signed.join(bought, in_time, "left_semi").groupBy(month).agg(F.count("*").alias("active"))
    return signed.groupBy(month).agg(F.count("*").alias("customers")).join(active, "signup_month", "left").select(
        "signup_month", "customers", F.coalesce("active", F.lit(0)).alias(f"ordered_{days}d")
    )


def customer_erasure(
    customers: DataFrame, requests: DataFrame, orders: DataFrame, feed: DataFrame, out_dir: str | None = None
) -> DataFrame:
    """Erase the people behind the ``customer_id`` of ``requests``.

    A person's records are those of :func:`repeated_customers`.  An order goes
    with every row and change record it has as soon as one of them names an
    erased record, so the feed cannot bring it back.  Rows that stay are
    unchanged.

    Publishes what remains as ``customers``, ``shop_orders`` and ``order_feed``,
    and returns ``(customer_id, orders, feed_records)`` per erased record: the
    orders that named it, and their change records.
    """
    spark = customers.sparkSession
    groups = repeated_customers(customers)
    asked = requests.select("customer_id").distinct()
    people = groups.join(asked, "customer_id", "left_semi").select("canonical_id").distinct()
    others = groups.join(people, "canonical_id", "left_semi").select("customer_id")
    erased = customers.join(asked.union(others), "customer_id", "left_semi").select("customer_id").distinct()
    erased = saved(erased)

    named = orders.select("order_id", "customer_id").union(feed.select("order_id", coerce_id("customer_id")))
    # Each order and name once, so nobody's many rows weigh on the join.
    named = skew_safe_join(named.where("customer_id IS NOT NULL").distinct(), erased, "customer_id", "inner", "order_id")
    named = saved(named)
    gone = saved(named.select("order_id").distinct())
    records = feed.join(gone, "order_id", "left_semi").groupBy("order_id").agg(F.count_distinct("feed_id").alias("records"))
    counts = named.join(records, "order_id", "left").groupBy("customer_id").agg(
        F.count("*").alias("orders"), F.coalesce(F.sum("records"), F.lit(0)).alias("feed_records")
    )
    report = erased.join(counts, "customer_id", "left").select(
        "customer_id", F.coalesce("orders", F.lit(0)).alias("orders"), F.coalesce("feed_records", F.lit(0)).alias("feed_records")
    )
    tables = {
        "customers": customers.join(erased, "customer_id", "left_anti").select(CUSTOMERS.fieldNames()),
        "shop_orders": orders.join(gone, "order_id", "left_anti").select(orders.columns),
        "order_feed": feed.join(gone, "order_id", "left_anti").select(feed.columns),
        "report": report,
    }
    paths = publish_tables(spark, tables, out_dir or job_dir(spark, "customer_erasure"))
    spent(erased, named, gone)
    return spark.read.parquet(paths["report"])
