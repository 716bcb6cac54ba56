"""Jobs over customers, replayed in plain Python over the odd rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from tidyframe.functions.dates import with_parsed_dates
from tidyframe.plans import customers as cu
from tidyframe.sources import read_table


def test_cohorts_count_buyers_from_day_0_to_day_90(spark, odd_dir, scratch):
    """Made-up customers around both ends of the time after signing up."""
    day = dt.date(2024, 1, 31)
    spark.createDataFrame(
        [(1, "a", "x", "2024-01-31"), (2, "b", "x", "31/01/2024"), (3, "c", "x", "Jan 31 2024"), (4, "d", "x", "junk"), (5, "e", "x", "2024-02-01")],
        "customer_id long, name string, city string, signup_date string",
    ).write.parquet(f"{scratch}/customers.parquet")
    days = [(1, 0), (1, 5), (1, 5), (2, 90), (3, 91), (3, -1), (4, 1), (None, 1), (5, None)]
    spark.createDataFrame(
        [(i, buyer, 1, 1, None if after is None else day + dt.timedelta(days=after)) for i, (buyer, after) in enumerate(days)],
        "order_id long, customer_id long, product_id long, quantity int, order_date date",
    ).write.parquet(f"{scratch}/shop_orders.parquet")
    got = sorted(map(tuple, cu.customer_signup_cohorts(spark, scratch).collect()))
    assert got == [(dt.date(2024, 1, 1), 3, 2), (dt.date(2024, 2, 1), 1, 0)]


def test_cohorts_match_counting_by_hand(spark, odd_dir):
    signed = with_parsed_dates(read_table(spark, odd_dir, "customers"), {"day": "signup_date"}, as_timestamp=False)
    bought = defaultdict(set)
    for r in read_table(spark, odd_dir, "shop_orders").where("order_date IS NOT NULL").collect():
        bought[r["customer_id"]].add(r["order_date"])
    want = defaultdict(lambda: [0, 0])
    for r in signed.where("day IS NOT NULL").collect():
        month = want[r["day"].replace(day=1)]
        month[0] += 1
        month[1] += any(0 <= (d - r["day"]).days <= 90 for d in bought[r["customer_id"]])
    got = {r["signup_month"]: [r["customers"], r["ordered_90d"]] for r in cu.customer_signup_cohorts(spark, odd_dir).collect()}
    assert got == want
