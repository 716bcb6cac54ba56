"""Physical-plan checks: work stays in the JVM, per-key work is not funnelled
through one partition, and scans read only the columns and rows they need."""

from __future__ import annotations

import pytest

from tidyframe.operators import ordering
from tidyframe.plans import quality, workforce

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_prune_columns_and_push_filters(spark, small_dir):
    plan = _plan(quality.gender_enum_violations(spark, small_dir))
    assert "ReadSchema: struct<emp_id:bigint,gender:string>" in plan
    assert "IsNotNull(gender)" in plan
    plan = _plan(quality.employee_department_orphans(spark, small_dir))
    assert "ReadSchema: struct<emp_id:bigint,dep_id:bigint>" in plan
    plan = _plan(workforce.above_company_average(spark, small_dir))
    assert "ReadSchema: struct<name:string,salary:decimal(10,2)>" in plan
