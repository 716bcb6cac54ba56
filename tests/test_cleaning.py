"""The cleaning job: SQL comparisons on the order tables, laws that must hold
on real data, and hand-built cases for splitting and filling."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tidyframe.plans import retail
from tests.oracle import assert_same_rows

SQL_CASES = [
    ("order_details", retail.order_details, retail.ORDER_DETAILS_SQL),
    ("order_listing", retail.order_listing, retail.ORDER_LISTING_SQL),
    ("normalize_text", retail.normalize_text, retail.NORMALIZE_TEXT_SQL),
    ("normalize_null_tokens", retail.normalize_null_tokens, retail.NORMALIZE_NULL_TOKENS_SQL),
    ("coerce_ids", retail.coerce_ids, retail.COERCE_IDS_SQL),
    ("parse_dates", retail.parse_dates, retail.PARSE_DATES_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_sql(spark, small_dir, name, job, sql):
    assert_same_rows(job(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_split_and_summary_laws(spark, odd_dir):
    result = retail.cleaned_orders(spark, odd_dir)
    summary = {r["metric"]: r["value"] for r in result.summary.collect()}
    details = retail.order_details(spark, odd_dir)
    empty = details.na.drop(how="all").count()
    assert summary["total_rows"] == details.count()
    assert summary["total_columns"] == 13
    assert summary["clean_rows"] == result.clean.count()
    assert summary["incomplete_rows"] == result.incomplete.count()
    assert summary["clean_rows"] + summary["incomplete_rows"] == empty
    assert result.incomplete.where(
        F.col("order_id").isNotNull() & F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
    ).count() == 0
    assert dict(result.clean.dtypes)["price"] == "double"
    assert dict(result.incomplete.dtypes)["price"] == "string"


@pytest.mark.parametrize("name,job,sql", SQL_CASES[:2], ids=[c[0] for c in SQL_CASES[:2]])
def test_order_joins_match_sql_when_hot_keys_are_split(spark, mid_dir, name, job, sql, monkeypatch):
    from tidyframe.operators import joins

    monkeypatch.setattr(joins, "ROWS_PER_PART", 50)
    assert_same_rows(job(spark, mid_dir), sql, mid_dir)


def test_cleaning_is_the_same_when_hot_keys_are_split(spark, odd_dir, monkeypatch):
    from tidyframe.operators import joins

    plain = retail.cleaned_orders(spark, odd_dir).clean
    monkeypatch.setattr(joins, "ROWS_PER_PART", 50)
    salted = retail.cleaned_orders(spark, odd_dir).clean
    assert plain.exceptAll(salted).count() == 0 and salted.exceptAll(plain).count() == 0
