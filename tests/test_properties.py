"""Properties: generated inputs against plain-Python readings, and results
that must not depend on partitioning or on the order rows arrive in."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidyframe.functions import coerce_id, parse_amount
from tidyframe.operators.feed import apply_feed
from tidyframe.operators.ordering import global_dense_rank, number_rows, running_positions
from tests.test_parsing import _py_amount, _py_id

_PIECES = ["1", "2", "5", "0", "12", "3.5", ".", ",", " ", "\t", "k", "K", "m", "₹", "rs", "rs.", "Rs. ", "-", "units",
           "pcs", "kg", "five", "hundred", "thousand", "twenty", "one", "INR", "n/a", "x"]
_texts = st.lists(st.lists(st.sampled_from(_PIECES), min_size=0, max_size=6).map("".join), min_size=1, max_size=60)
_SLOW = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@_SLOW
@given(texts=_texts)
def test_amount_reader_agrees_with_plain_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, x string")
    got = df.orderBy("i").select("x", parse_amount("x").alias("v")).collect()
    for r in got:
        want = _py_amount(r["x"])
        assert (r["v"] is None and want is None) or abs(r["v"] - want) <= 1e-9 * max(1.0, abs(want)), (r["x"], r["v"], want)


@_SLOW
@given(texts=st.lists(st.from_regex(r"[ \t]{0,2}[+-]?[0-9]{1,20}(\.0{0,3}|\.5)?[ \t]{0,2}|[a-zA-Z-]{0,4}[0-9]{0,3}", fullmatch=True), min_size=1, max_size=60))
def test_id_reader_agrees_with_plain_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, x string")
    for r in df.orderBy("i").select("x", coerce_id("x").alias("v")).collect():
        assert r["v"] == _py_id(r["x"]), r["x"]


def test_ranks_do_not_depend_on_partitioning(spark):
    rows = [(i, float((i * 37) % 101) if i % 13 else None) for i in range(3000)]
    df = spark.createDataFrame(rows, "i long, v double")
    base = sorted(map(tuple, global_dense_rank(df, "v").select("i", "rnk").collect()))
    for parts in (1, 3, 11):
        again = sorted(map(tuple, global_dense_rank(df.repartition(parts), "v").select("i", "rnk").collect()))
        assert again == base
    narrow = running_positions(df.where(F.col("v").isNotNull()).select("v").distinct(), ["v"], num_partitions=2)
    wide = running_positions(df.where(F.col("v").isNotNull()).select("v").distinct(), ["v"], num_partitions=9)
    assert sorted(map(tuple, narrow.collect())) == sorted(map(tuple, wide.collect()))
    numbered = number_rows(df.select("i"), ["i"], start=0).collect()
    assert all(r["_row_number"] == r["i"] for r in numbered)


def test_feed_result_ignores_arrival_order_and_repeats(spark, odd_dir):
    orders = spark.read.parquet(f"{odd_dir}/shop_orders.parquet")
    feed = spark.read.parquet(f"{odd_dir}/order_feed.parquet")
    base = sorted(map(tuple, apply_feed(orders, feed).collect()))
    shuffled = feed.unionByName(feed.sample(fraction=0.3, seed=5)).orderBy(F.rand(seed=9)).repartition(5)
    assert sorted(map(tuple, apply_feed(orders.repartition(3), shuffled).collect())) == base


def test_results_do_not_depend_on_the_session_time_zone(spark, odd_dir):
    from tests.oracle import assert_same_rows
    from tidyframe.plans import feed, retail, workforce

    cases = [
        (retail.parse_dates, retail.PARSE_DATES_SQL),
        (workforce.describe_timestamps, workforce.DESCRIBE_TIMESTAMPS_SQL),
        (workforce.tenure_tiers, workforce.TENURE_TIERS_SQL),
        (feed.late_feed_records, feed.LATE_FEED_RECORDS_SQL),
    ]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            for job, sql in cases:
                assert_same_rows(job(spark, odd_dir), sql, odd_dir)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
