"""Workforce analytics against the same questions in DuckDB, plus hand-built edge cases."""

from __future__ import annotations


import pytest

from tidyframe.plans import workforce as wf
from tests.oracle import assert_same_rows

CASES = [
    ("employee_departments", wf.employee_departments, wf.EMPLOYEE_DEPARTMENTS_SQL),
    ("employee_profile", wf.employee_profile, wf.EMPLOYEE_PROFILE_SQL),
    ("headcount", wf.headcount, wf.HEADCOUNT_SQL),
    ("department_headcount", wf.department_headcount, wf.DEPARTMENT_HEADCOUNT_SQL),
    ("salary_stats", wf.salary_stats, wf.SALARY_STATS_SQL),
    ("department_salary_stats", wf.department_salary_stats, wf.DEPARTMENT_SALARY_STATS_SQL),
    ("department_payroll", wf.department_payroll, wf.DEPARTMENT_PAYROLL_SQL),
    ("tier_average_salary", wf.tier_average_salary, wf.TIER_AVERAGE_SALARY_SQL),
    ("tenure_tier_counts", wf.tenure_tier_counts, wf.TENURE_TIER_COUNTS_SQL),
    ("salary_rank", wf.salary_rank, wf.SALARY_RANK_SQL),
    ("department_salary_rank", wf.department_salary_rank, wf.DEPARTMENT_SALARY_RANK_SQL),
    ("department_top_earner", wf.department_top_earner, wf.DEPARTMENT_TOP_EARNER_SQL),
    ("department_top_n", wf.department_top_n, wf.DEPARTMENT_TOP_N_SQL),
    ("company_top_n", wf.company_top_n, wf.COMPANY_TOP_N_SQL),
    ("above_company_average", wf.above_company_average, wf.ABOVE_COMPANY_AVERAGE_SQL),
    ("above_department_average", wf.above_department_average, wf.ABOVE_DEPARTMENT_AVERAGE_SQL),
    ("above_department_average_window", wf.above_department_average_window, wf.ABOVE_DEPARTMENT_AVERAGE_WINDOW_SQL),
    ("salary_gap_to_average", wf.salary_gap_to_average, wf.SALARY_GAP_TO_AVERAGE_SQL),
    ("tenure_tiers", wf.tenure_tiers, wf.TENURE_TIERS_SQL),
    ("tenure_view", wf.tenure_view, wf.TENURE_VIEW_SQL),
    ("tier_members", wf.tier_members, wf.TIER_MEMBERS_SQL),
    ("describe_numeric", wf.describe_numeric, wf.DESCRIBE_NUMERIC_SQL),
    ("describe_timestamps", wf.describe_timestamps, wf.DESCRIBE_TIMESTAMPS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, small_dir, name, job, sql):
    assert_same_rows(job(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_pay_review_is_an_ordinary_least_squares_fit(spark, odd_dir):
    import numpy as np
    import pandas as pd

    rows = wf.employee_profile(spark, odd_dir).select("emp_id", "dep_name", "age", "experience", "salary").toPandas()
    rows = rows.dropna()
    rows["salary"] = rows.salary.astype(float)
    rows = rows[(rows.age >= 18) & (rows.age <= 70) & (rows.salary >= 0)]
    table = np.column_stack([pd.get_dummies(rows.dep_name).to_numpy(float), rows.age.to_numpy(float), rows.experience.to_numpy(float)])
    fitted = table @ np.linalg.lstsq(table, rows.salary.to_numpy(), rcond=None)[0]
    got = {r["emp_id"]: r["expected"] for r in wf.pay_review(spark, odd_dir).collect()}
    assert got.keys() == set(rows.emp_id)
    assert np.allclose([got[k] for k in rows.emp_id], fitted, rtol=1e-9)
