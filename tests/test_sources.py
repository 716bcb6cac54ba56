"""Loading rows into declared tables and writing reports: exact round trips."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from tidyframe.sources.tables import EMPLOYEES, append_rows, conform


def test_append_subset_with_defaults_round_trip(spark, scratch):
    path = os.path.join(scratch, "employees")
    # Made-up employees for the test.
    rows = spark.createDataFrame(
        [(1, "Ann Lee", "ann@example.test", "Female", "30", 5, "1200.50"), (2, "Bo Ray", "bo@example.test", None, "x", 6, None)],
        "emp_id long, name string, email string, gender string, age string, dep_id long, salary string",
    )
    stamp = F.lit("2024-05-01 09:00:00").cast("timestamp_ntz")
    append_rows(rows, EMPLOYEES, path, defaults={"join_date": stamp})
    explicit = spark.createDataFrame([(3, None)], "emp_id long, join_date timestamp_ntz")
    append_rows(explicit, EMPLOYEES, path, defaults={"join_date": stamp})
    back = {r["emp_id"]: r for r in spark.read.parquet(path).collect()}
    assert back[1]["age"] == 30 and str(back[1]["salary"]) == "1200.50"
    assert back[2]["age"] is None
    assert back[1]["join_date"] == dt.datetime(2024, 5, 1, 9, 0)
    # An explicit null is kept; the default applies only to an omitted column.
    assert back[3]["join_date"] is None
    assert spark.read.parquet(path).schema == EMPLOYEES or [f.dataType for f in spark.read.parquet(path).schema] == [
        f.dataType for f in EMPLOYEES
    ]
    with pytest.raises(ValueError):
        conform(spark.createDataFrame([(1,)], "nope long"), EMPLOYEES)
