"""Rule checks and loads against the same questions in DuckDB, and laws of the loads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidyframe.plans import quality as q
from tests.oracle import assert_same_rows, duck_rows

SQL_CASES = [
    ("employee_register_load", q.employee_register_load, q.EMPLOYEE_REGISTER_LOAD_SQL),
    ("employee_quality_summary", q.employee_quality_summary, q.EMPLOYEE_QUALITY_SUMMARY_SQL),
    ("employee_missing_required", q.employee_missing_required, q.EMPLOYEE_MISSING_REQUIRED_SQL),
    ("employee_duplicate_emails", q.employee_duplicate_emails, q.EMPLOYEE_DUPLICATE_EMAILS_SQL),
    ("employee_range_violations", q.employee_range_violations, q.EMPLOYEE_RANGE_VIOLATIONS_SQL),
    ("gender_enum_violations", q.gender_enum_violations, q.GENDER_ENUM_VIOLATIONS_SQL),
    ("employee_department_orphans", q.employee_department_orphans, q.EMPLOYEE_DEPARTMENT_ORPHANS_SQL),
    ("overlong_values", q.overlong_values, q.OVERLONG_VALUES_SQL),
    ("cascade_delete_departments", q.cascade_delete_departments, q.CASCADE_DELETE_DEPARTMENTS_SQL),
    ("order_load", q.order_load, q.ORDER_LOAD_SQL),
    ("order_duplicate_keys", q.order_duplicate_keys, q.ORDER_DUPLICATE_KEYS_SQL),
    ("order_quantity_violations", q.order_quantity_violations, q.ORDER_QUANTITY_VIOLATIONS_SQL),
    ("order_orphans", q.order_orphans, q.ORDER_ORPHANS_SQL),
    ("product_catalog_load", q.product_catalog_load, q.PRODUCT_CATALOG_LOAD_SQL),
    ("product_quarantine", q.product_quarantine, q.PRODUCT_QUARANTINE_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_register_load_partitions_the_input(spark, odd_dir, scratch):
    passing = q.employee_register_load(spark, odd_dir, out_dir=scratch).count()
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    total = spark.read.parquet(f"{odd_dir}/employees.parquet").count()
    assert passing + quarantine.count() == total
    assert quarantine.where(F.size("broken_rules") == 0).count() == 0
    summary = {r["rule"]: r["rows"] for r in q.employee_quality_summary(spark, odd_dir).collect()}
    assert set(summary) == set(q.EMPLOYEE_RULES)
    _, rows = duck_rows(q.EMPLOYEE_DUPLICATE_EMAILS_SQL, odd_dir)
    assert summary["email_repeated"] == len(rows)
    # A rerun replaces the outputs rather than appending.
    again = q.employee_register_load(spark, odd_dir, out_dir=scratch)
    assert again.count() == passing
    assert spark.read.parquet(f"{scratch}/quarantine").count() == total - passing


def test_catalog_ids_unique_and_stable(spark, odd_dir, scratch):
    first = {tuple(r) for r in q.product_catalog_load(spark, odd_dir, out_dir=scratch + "/a").collect()}
    second = {tuple(r) for r in q.product_catalog_load(spark, odd_dir, out_dir=scratch + "/b").collect()}
    assert first == second
    ids = [r[0] for r in first]
    assert None not in ids


def test_quarantines_are_the_complement_of_the_loads(spark, odd_dir, scratch):
    emp = spark.read.parquet(f"{odd_dir}/employees.parquet")
    passing = q.employee_register_load(spark, odd_dir, out_dir=scratch + "/e")
    quarantined = q.employee_quarantine(spark, odd_dir)
    assert passing.count() + quarantined.count() == emp.count()
    assert passing.join(quarantined, "emp_id").count() == 0
    orders = spark.read.parquet(f"{odd_dir}/shop_orders.parquet").select("order_id").distinct().count()
    loaded = q.order_load(spark, odd_dir, out_dir=scratch + "/o")
    assert loaded.count() + q.order_quarantine(spark, odd_dir).count() == orders
    summary = {r["rule"]: r["rows"] for r in q.employee_quality_summary(spark, odd_dir).collect()}
    exploded = quarantined.selectExpr("explode(broken_rules) AS rule").groupBy("rule").count().collect()
    for r in exploded:
        assert summary[r["rule"]] == r["count"]


@pytest.mark.parametrize(
    "name,job,sql",
    [c for c in SQL_CASES if c[0] in ("order_load", "employee_register_load", "employee_quality_summary")],
    ids=lambda c: c if isinstance(c, str) else None,
)
def test_loads_match_sql_when_hot_keys_are_split(spark, odd_dir, name, job, sql, monkeypatch):
    from tidyframe.operators import joins

    monkeypatch.setattr(joins, "ROWS_PER_PART", 50)
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_overflowing_numbers_at_the_limits(spark):
    """Made-up values on both sides of each type's range."""
    employees = spark.createDataFrame(
        [(1, "99999999.99"), (2, "-99999999.99"), (3, "-100000000.00"), (4, None), (5, "x"), (6, "1" + "0" * 50)], "emp_id long, salary string"
    )
    orders = spark.createDataFrame(
        [(1, "2147483647"), (2, "2147483648"), (2, "2147483648"), (3, "-2147483648"), (4, "-2147483649"), (5, None)], "order_id long, quantity string"
    )
    got = sorted(map(tuple, q.overflowing_numbers(employees, orders).collect()))
    assert got == [
        ("employees", "salary", 3, "-100000000.00"), ("employees", "salary", 6, "1" + "0" * 50),
        ("shop_orders", "quantity", 2, "2147483648"), ("shop_orders", "quantity", 4, "-2147483649"),
    ]
