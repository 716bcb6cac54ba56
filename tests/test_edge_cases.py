"""Null groups, empty tables, entirely null columns, clock changes, and column types."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from tidyframe.operators.ordering import group_dense_rank
from tidyframe.operators.stats import exact_quantiles
from tidyframe.plans import feed, retail


def test_a_null_group_is_ranked_and_measured(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), ("a", 5)], "g string, v int")
    ranks = {(r.g, r.v): r.rnk for r in group_dense_rank(df, "v", ["g"]).collect()}
    assert ranks == {(None, 2): 1, (None, 1): 2, ("a", 5): 1}
    medians = {r.g: r.q50 for r in exact_quantiles(df, "v", [0.5], by=["g"]).collect()}
    assert medians == {None: 1.5, "a": 5.0}


@pytest.mark.parametrize("job", [retail.clean_table, retail.incomplete_records, retail.fill_dates, retail.preview], ids=lambda j: j.__name__)
def test_order_date_is_a_time_without_zone(spark, small_dir, job):
    out = job(spark, small_dir)
    assert dict(out.dtypes)["order_date"] == "timestamp_ntz"
    assert out.where("order_date <> date_trunc('day', order_date)").count() == 0


def test_cleaning_without_orders_keeps_the_columns(spark, small_dir, scratch):
    for name in ("customers", "products"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), scratch)
    spark.read.parquet(os.path.join(small_dir, "shop_orders.parquet")).where("false").write.parquet(f"{scratch}/shop_orders.parquet")
    out = retail.clean_table(spark, scratch)
    assert out.count() == 0
    assert "order_date" in out.columns and "price" in out.columns
    assert retail.order_cleaning_report(spark, scratch, out_dir=f"{scratch}/out").count() == 0


def test_delays_ignore_the_clock_change(spark, small_dir, scratch):
    row = spark.read.parquet(os.path.join(small_dir, "order_feed.parquet")).limit(1)
    at = [dt.datetime(2024, 3, 31, 1, 30), dt.datetime(2024, 3, 31, 2, 45)]
    for name, value in zip(("changed_at", "received_at"), at, strict=True):
        row = row.withColumn(name, spark.sql(f"SELECT timestamp_ntz'{value}' AS t").select("t").scalar())
    row.write.parquet(f"{scratch}/order_feed.parquet")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        assert [r.lag_seconds for r in feed.late_feed_records(spark, scratch).collect()] == [4500]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
