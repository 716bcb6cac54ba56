"""How often large tables are moved or joined, read from Spark's plans."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tidyframe.operators.feed import merge_changes, state_history
from tidyframe.plans import quality, retail
from tidyframe.sources.tables import read_table
from tidyframe.streaming import feed_stream


@pytest.fixture
def plan(capsys):
    def text(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return text


def joins(plan: str) -> int:
    return len(re.findall(r"(?:SortMerge|BroadcastHash|ShuffledHash)Join", plan))


def test_order_joins_run_once(spark, small_dir, plan):
    # A join, and one on each side for its hot keys.
    assert joins(plan(retail.order_details(spark, small_dir))) == 6
    assert joins(plan(quality.order_rule_flags(spark, small_dir))) == 6


@pytest.mark.parametrize("job", [retail.fill_dates, retail.fill_median, retail.fill_mode], ids=lambda j: j.__name__)
def test_filled_rows_come_from_the_orders_joined_for_the_statistics(spark, small_dir, plan, job):
    assert joins(plan(job(spark, small_dir))) == 0


@pytest.mark.parametrize("job", [retail.fill_median, retail.fill_mode], ids=lambda j: j.__name__)
def test_orders_are_not_dealt_anew_before_they_are_joined(spark, small_dir, plan, monkeypatch, job):
    joined, store = [], retail.saved
    monkeypatch.setattr(retail, "saved", lambda df: joined.append(df) or store(df))
    job(spark, small_dir)
    # Customers and products are, as parsing them is slow.
    assert plan(joined[0]).count("RoundRobinPartitioning") == 2


def test_orders_carry_days_and_no_flags_through_their_joins(spark, small_dir, monkeypatch):
    moved, join = set(), retail.skew_safe_join

    def watched(fact, dim, *args, **options):
        moved.update(kind for df in (fact, dim) for _, kind in df.dtypes)
        return join(fact, dim, *args, **options)

    monkeypatch.setattr(retail, "skew_safe_join", watched)
    retail.fill_mode(spark, small_dir)
    assert "date" in moved and not moved & {"timestamp_ntz", "boolean"}


def test_signatures_that_were_compared_leave_without_a_join(spark, plan, monkeypatch):
    pytest.importorskip("tidyframe.llm")
    from tidyframe.llm import ngram_join

    rng, plans, store = random.Random(5), [], ngram_join.saved
    base = [f"w{i}" for i in range(150)]
    texts = []
    for i in range(60):
        changed = set(rng.sample(range(150), 4))
        texts.append((i, " ".join(f"x{i}y{j}" if j in changed else w for j, w in enumerate(base))))
    monkeypatch.setattr(ngram_join, "saved", lambda df: plans.append(plan(df)) or store(df))
    ngram_join.link_near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"))
    assert sum("row_number() windowspecdefinition(sig" in p for p in plans) > 1
    assert not any(re.search(r"Join \[sig#\w+, set#\w+\].*LeftAnti", p) for p in plans)


def test_only_keys_that_cross_ranges_are_joined_by_broadcast(spark, small_dir, plan):
    tables = (read_table(spark, small_dir, name) for name in ("shop_orders", "order_feed"))
    assert "SortMergeJoin" not in plan(state_history(*tables))


def test_dealt_states_merge_without_moving_again(spark, small_dir, plan):
    states = feed_stream.base_records(read_table(spark, small_dir, "shop_orders"))
    merged = merge_changes(feed_stream._dealt(states, 4, 4), "bucket", "order_id")
    assert plan(merged).count("Exchange hashpartitioning") == 1
