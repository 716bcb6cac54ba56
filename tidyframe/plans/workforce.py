"""Workforce analytics over ``employees`` and ``departments``.

Statistics, dense ranks, top-N, comparison with averages and tenure tiers.
Averages are exact means rounded half away from zero; group means are
aggregated once per group and joined back rather than computed in windows, so
a department holding a large share of the staff is still spread over many
tasks.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidyframe.functions.tenure import tenure_tier, years_between
from tidyframe.operators.ordering import global_dense_rank, group_dense_rank, top_distinct
from tidyframe.operators.stats import (
    above_mean,
    exact_mean,
    exact_quantiles,
    group_stats,
    rounded_mean,
)
from tidyframe.plans.common import REPORT_DATE, resolve_as_of
from tidyframe.session import job_dir, remove_folder, run_dir
from tidyframe.sources.sinks import publish_tables
from tidyframe.sources.tables import EMPLOYEES, read_table, table_path

EMPLOYEE_COLUMNS = [f.name for f in EMPLOYEES.fields]
TENURE_VIEW = "employee_tenure"


def _employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employees")


def _departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "departments")


def _with_tenure(df: DataFrame, as_of, years_col: str) -> DataFrame:
    years = years_between(F.col("join_date"), resolve_as_of(as_of))
    return df.withColumn(years_col, years).withColumn("rnk_tier", tenure_tier(F.col(years_col)))


# ---------------------------------------------------------------- joins


def employee_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees joined to their department; unmatched employees and empty
    departments drop out.  Spark broadcasts the department side when its
    measured size allows, otherwise it shuffles both on ``dep_id``."""
    emp = _employees(spark, data_dir)
    dep = _departments(spark, data_dir)
    return emp.join(dep, "dep_id", "inner").select(*EMPLOYEE_COLUMNS, "dep_name", "dep_location")


EMPLOYEE_DEPARTMENTS_SQL = """
SELECT e.emp_id, e.name, e.email, e.gender, e.age, e.dep_id, e.salary, e.join_date,
       d.dep_name, d.dep_location
FROM employees e JOIN departments d ON e.dep_id = d.dep_id
"""


def employee_profile(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """The analysis frame: employees with their department and tenure.

    Tenure belongs to each row's own ``emp_id``, so it is computed on the row
    rather than joined from the tenure view.  The tenure view is registered
    for later SQL as a side effect.
    """
    tenure_view(spark, data_dir, as_of=as_of)
    return _with_tenure(employee_departments(spark, data_dir), as_of, "experience")


EMPLOYEE_PROFILE_SQL = """
SELECT e.emp_id, e.name, e.email, e.gender, e.age, e.dep_id, e.salary, e.join_date,
       d.dep_name, d.dep_location,
       CAST(date_sub('year', e.join_date, TIMESTAMP '2024-01-01') AS INTEGER) AS experience,
       CASE WHEN date_sub('year', e.join_date, TIMESTAMP '2024-01-01') < 3 THEN 'Bronze'
            WHEN date_sub('year', e.join_date, TIMESTAMP '2024-01-01') BETWEEN 3 AND 5 THEN 'Silver'
            ELSE 'Gold' END AS rnk_tier
FROM employees e JOIN departments d ON e.dep_id = d.dep_id
"""

# ---------------------------------------------------------------- counts and statistics


def headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of employee records."""
    return _employees(spark, data_dir).agg(F.count("*").alias("emp_count"))


HEADCOUNT_SQL = "SELECT count(*) AS emp_count FROM employees"


def _department_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per matched department id: row count, salary count, sum, max and min.

    Employees are aggregated per ``dep_id`` first (combined on every mapper),
    so only one row per department meets the department table in the join;
    the inner join drops unmatched ids afterwards, as joining first would.
    """
    emp = _employees(spark, data_dir).where(F.col("dep_id").isNotNull())
    parts = emp.groupBy("dep_id").agg(
        F.count("*").alias("rows"),
        F.count("salary").alias("n"),
        F.sum("salary").alias("s"),
        F.max("salary").alias("hi"),
        F.min("salary").alias("lo"),
    )
    return parts.join(_departments(spark, data_dir).select("dep_id", "dep_name"), "dep_id", "inner")


def department_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees per department id that has any; departments sharing a name stay apart."""
    parts = _department_partials(spark, data_dir)
    return parts.select("dep_id", "dep_name", F.col("rows").alias("emp_count"))


DEPARTMENT_HEADCOUNT_SQL = """
SELECT e.dep_id, any_value(d.dep_name) AS dep_name, count(*) AS emp_count
FROM employees e JOIN departments d ON e.dep_id = d.dep_id GROUP BY e.dep_id
"""

# Exact mean rounded half away from zero to cents, from an exact sum in cents.
_ROUND_MEAN_SQL = (
    "CAST((CASE WHEN {s} >= 0 THEN (2 * {s} + {n}) // (2 * {n}) "
    "ELSE -((2 * (-{s}) + {n}) // (2 * {n})) END) / 100.0 AS DECIMAL(14,2))"
)


def _duck_round_mean(col: str) -> str:
    s = f"CAST(sum({col}) * 100 AS HUGEINT)"
    n = f"count({col})"
    return f"CASE WHEN count({col}) = 0 THEN NULL ELSE " + _ROUND_MEAN_SQL.format(s=s, n=n) + " END"


def salary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company-wide highest, lowest and average salary."""
    return group_stats(_employees(spark, data_dir), "salary")


SALARY_STATS_SQL = f"""
SELECT max(salary) AS max_salary, min(salary) AS min_salary, {_duck_round_mean('salary')} AS avg_salary
FROM employees
"""


def _rounded_ratio(s: str, n: str) -> F.Column:
    """Exact ``s / n`` rounded half away from zero to cents, as DECIMAL(14,2)."""
    return F.round(F.try_divide(F.col(s), F.col(n)), 2).cast(T.DecimalType(14, 2))


def department_salary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest, lowest and average salary per department name, from
    per-department partial aggregates."""
    parts = _department_partials(spark, data_dir)
    by_name = parts.groupBy("dep_name").agg(
        F.max("hi").alias("max_salary"),
        F.min("lo").alias("min_salary"),
        F.sum("s").alias("_s"),
        F.sum("n").alias("_n"),
    )
    return by_name.select("dep_name", "max_salary", "min_salary", _rounded_ratio("_s", "_n").alias("avg_salary"))


DEPARTMENT_SALARY_STATS_SQL = f"""
SELECT d.dep_name, max(e.salary) AS max_salary, min(e.salary) AS min_salary,
       {_duck_round_mean('e.salary')} AS avg_salary
FROM employees e JOIN departments d ON e.dep_id = d.dep_id GROUP BY d.dep_name
"""


def department_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total salary per department name, largest first (an all-null group sums to null)."""
    parts = _department_partials(spark, data_dir)
    total = F.sum("s").cast(T.DecimalType(20, 2)).alias("total_salary")
    return parts.groupBy("dep_name").agg(total).orderBy(F.col("total_salary").desc_nulls_last())


DEPARTMENT_PAYROLL_SQL = """
SELECT d.dep_name, CAST(sum(e.salary) AS DECIMAL(20,2)) AS total_salary
FROM employees e JOIN departments d ON e.dep_id = d.dep_id GROUP BY d.dep_name
ORDER BY total_salary DESC NULLS LAST
"""


def tier_average_salary(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Rounded average salary per tenure tier, over every employee."""
    tiers = _with_tenure(_employees(spark, data_dir), as_of, "experience")
    return tiers.groupBy("rnk_tier").agg(rounded_mean("salary").alias("avg_salary"))


_TIER_SQL = """CASE WHEN date_sub('year', join_date, TIMESTAMP '2024-01-01') < 3 THEN 'Bronze'
            WHEN date_sub('year', join_date, TIMESTAMP '2024-01-01') BETWEEN 3 AND 5 THEN 'Silver'
            ELSE 'Gold' END"""

TIER_AVERAGE_SALARY_SQL = f"""
SELECT rnk_tier, {_duck_round_mean('salary')} AS avg_salary
FROM (SELECT salary, {_TIER_SQL} AS rnk_tier FROM employees) GROUP BY rnk_tier
"""


def tenure_tier_counts(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Employees per tenure tier; the counts add up to all employees."""
    tiers = _with_tenure(_employees(spark, data_dir), as_of, "experience")
    return tiers.groupBy("rnk_tier").agg(F.count("*").alias("employees"))


TENURE_TIER_COUNTS_SQL = f"""
SELECT rnk_tier, count(*) AS employees
FROM (SELECT {_TIER_SQL} AS rnk_tier FROM employees) GROUP BY rnk_tier
"""

_DESCRIBED = ["emp_id", "age", "dep_id", "salary", "experience"]


def describe_numeric(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of every numeric
    column of the employee profile, one row per column, rounded to 2 places.

    The columns are unpivoted so one distributed aggregation covers them all;
    quartiles are exact, found by range-partitioned positions rather than by
    gathering a column's values in one task.
    """
    profile = employee_profile(spark, data_dir, as_of=as_of)
    long = profile.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column"), F.col(c).cast("decimal(24,2)").alias("value"))
                    for c in _DESCRIBED
                ]
            )
        ).alias("cell")
    ).select("cell.column", "cell.value")
    basic = long.groupBy("column").agg(
        F.count("value").alias("count"),
        F.round(exact_mean("value"), 2).cast("double").alias("mean"),
        F.round(F.stddev_samp(F.col("value").cast("double")), 2).alias("std"),
        F.min("value").cast("double").alias("min"),
        F.max("value").cast("double").alias("max"),
    )
    quart = exact_quantiles(long, "value", [0.25, 0.5, 0.75], by=["column"], names=["p25", "p50", "p75"])
    quart = quart.select("column", *[F.round(c, 2).alias(c) for c in ["p25", "p50", "p75"]])
    out = basic.join(quart, "column", "left")
    return out.select("column", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


DESCRIBE_NUMERIC_SQL = f"""
WITH p AS ({EMPLOYEE_PROFILE_SQL}),
cells AS (
  SELECT 'emp_id' AS "column", CAST(emp_id AS DECIMAL(24,2)) AS v FROM p
  UNION ALL SELECT 'age', CAST(age AS DECIMAL(24,2)) FROM p
  UNION ALL SELECT 'dep_id', CAST(dep_id AS DECIMAL(24,2)) FROM p
  UNION ALL SELECT 'salary', CAST(salary AS DECIMAL(24,2)) FROM p
  UNION ALL SELECT 'experience', CAST(experience AS DECIMAL(24,2)) FROM p)
SELECT "column", count(v) AS count,
       CAST(round(sum(v) / count(v), 2) AS DOUBLE) AS mean,
       round(stddev_samp(CAST(v AS DOUBLE)), 2) AS std,
       CAST(min(v) AS DOUBLE) AS min,
       round(quantile_cont(CAST(v AS DOUBLE), 0.25), 2) AS p25,
       round(quantile_cont(CAST(v AS DOUBLE), 0.5), 2) AS p50,
       round(quantile_cont(CAST(v AS DOUBLE), 0.75), 2) AS p75,
       CAST(max(v) AS DOUBLE) AS max
FROM cells GROUP BY "column"
"""


def describe_timestamps(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Count, mean, min, quartiles and max of the profile's join dates.

    Instants are measured in microseconds from 1970-01-01; the mean is exact
    (decimal sum) and quartiles interpolate between closest ranks.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    profile = employee_profile(spark, data_dir, as_of=as_of)
    micros = profile.select(F.timestamp_diff("MICROSECOND", epoch, F.col("join_date")).alias("us"))

    def back(c):
        return F.timestamp_add("MICROSECOND", F.round(c).cast("bigint"), epoch)

    basic = micros.agg(
        F.count("us").alias("count"),
        exact_mean(F.col("us").cast("decimal(20,0)")).alias("_mean"),
        F.min("us").alias("_min"),
        F.max("us").alias("_max"),
    )
    quart = exact_quantiles(micros, "us", [0.25, 0.5, 0.75], names=["p25", "p50", "p75"])
    # One scalar subquery carries all three quartiles, so their plan runs once.
    q = quart.select(F.struct("p25", "p50", "p75")).scalar()
    return basic.select(
        "count",
        back(F.col("_mean")).alias("mean"),
        back(F.col("_min")).alias("min"),
        back(q["p25"]).alias("p25"),
        back(q["p50"]).alias("p50"),
        back(q["p75"]).alias("p75"),
        back(F.col("_max")).alias("max"),
    )


DESCRIBE_TIMESTAMPS_SQL = f"""
WITH p AS ({EMPLOYEE_PROFILE_SQL}), us AS (SELECT epoch_us(join_date) AS u FROM p WHERE join_date IS NOT NULL)
SELECT count(u) AS count,
       make_timestamp(CAST(round(avg(u)) AS BIGINT)) AS mean,
       make_timestamp(min(u)) AS min,
       make_timestamp(CAST(round(quantile_cont(u, 0.25)) AS BIGINT)) AS p25,
       make_timestamp(CAST(round(quantile_cont(u, 0.5)) AS BIGINT)) AS p50,
       make_timestamp(CAST(round(quantile_cont(u, 0.75)) AS BIGINT)) AS p75,
       make_timestamp(max(u)) AS max
FROM us
"""

# ---------------------------------------------------------------- ranks and top-N


def salary_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company-wide dense salary rank, highest first; null salaries rank last."""
    emp = _employees(spark, data_dir).select("name", "salary")
    return global_dense_rank(emp, "salary").select("name", "salary", "rnk")


SALARY_RANK_SQL = """
SELECT name, salary, CAST(dense_rank() OVER (ORDER BY salary DESC NULLS LAST) AS INTEGER) AS rnk
FROM employees
"""


def department_salary_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense salary rank within each department name, highest first."""
    joined = employee_departments(spark, data_dir).select("name", "dep_name", "salary")
    return group_dense_rank(joined, "salary", by=["dep_name"]).select("name", "dep_name", "salary", "rnk")


DEPARTMENT_SALARY_RANK_SQL = """
SELECT e.name, d.dep_name, e.salary,
       CAST(dense_rank() OVER (PARTITION BY d.dep_name ORDER BY e.salary DESC NULLS LAST) AS INTEGER) AS rnk
FROM employees e JOIN departments d ON e.dep_id = d.dep_id
"""


def department_top_earner(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best-paid employees of each department name, ties included."""
    joined = employee_departments(spark, data_dir).select("name", "dep_name", "salary")
    return group_dense_rank(joined, "salary", by=["dep_name"], max_rank=1).select("name", "dep_name", "salary", "rnk")


DEPARTMENT_TOP_EARNER_SQL = f"""
SELECT * FROM ({DEPARTMENT_SALARY_RANK_SQL}) WHERE rnk = 1
"""


def department_top_n(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Employees holding one of the ``n`` highest distinct salaries of their
    department id (null salaries left out), with their dense rank."""
    if n < 1:
        raise ValueError("n must be a positive integer")
    joined = employee_departments(spark, data_dir).where(F.col("salary").isNotNull())
    ranked = group_dense_rank(joined.select("name", "salary", "dep_id", "dep_name"), "salary", by=["dep_id"], max_rank=n)
    return ranked.select("name", "salary", "dep_name", "rnk")


DEPARTMENT_TOP_N_SQL = """
SELECT name, salary, dep_name, rnk FROM (
  SELECT e.name, e.salary, d.dep_name,
         CAST(dense_rank() OVER (PARTITION BY e.dep_id ORDER BY e.salary DESC) AS INTEGER) AS rnk
  FROM employees e JOIN departments d ON e.dep_id = d.dep_id WHERE e.salary IS NOT NULL
) WHERE rnk <= 3
"""


def company_top_n(spark: SparkSession, data_dir: str, n: int = 10, as_of=REPORT_DATE) -> DataFrame:
    """Profiled employees holding one of the ``n`` highest distinct salaries,
    ordered by rank."""
    profile = employee_profile(spark, data_dir, as_of=as_of).select("emp_id", "name", "salary")
    ranked = top_distinct(profile, "salary", n)
    return ranked.select("emp_id", "name", "salary", "rnk").orderBy("rnk", F.col("salary").desc())


COMPANY_TOP_N_SQL = """
SELECT emp_id, name, salary, rnk FROM (
  SELECT e.emp_id, e.name, e.salary,
         CAST(dense_rank() OVER (ORDER BY e.salary DESC) AS INTEGER) AS rnk
  FROM employees e JOIN departments d ON e.dep_id = d.dep_id WHERE e.salary IS NOT NULL
) WHERE rnk <= 10 ORDER BY rnk, salary DESC
"""

# ---------------------------------------------------------------- comparisons with a mean


def above_company_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees paid strictly more than the exact company mean."""
    return above_mean(_employees(spark, data_dir), "salary").select("name", "salary")


ABOVE_COMPANY_AVERAGE_SQL = """
SELECT name, salary FROM employees
WHERE salary * (SELECT count(salary) FROM employees) > (SELECT sum(salary) FROM employees)
"""


def above_department_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees paid strictly more than their department id's rounded mean,
    highest mean first."""
    emp = _employees(spark, data_dir)
    dep = _departments(spark, data_dir)
    means = emp.groupBy("dep_id").agg(rounded_mean("salary").alias("avg_salary"))
    rows = emp.join(dep, "dep_id", "inner").join(means, "dep_id", "inner")
    return (
        rows.where(F.col("salary") > F.col("avg_salary"))
        .select("name", "salary", "avg_salary", "dep_name")
        .orderBy(F.col("avg_salary").desc())
    )


ABOVE_DEPARTMENT_AVERAGE_SQL = f"""
WITH dep_avg AS (SELECT dep_id, {_duck_round_mean('salary')} AS avg_salary FROM employees GROUP BY dep_id)
SELECT e.name, e.salary, a.avg_salary, d.dep_name
FROM employees e JOIN dep_avg a ON e.dep_id = a.dep_id JOIN departments d ON e.dep_id = d.dep_id
WHERE e.salary > a.avg_salary ORDER BY a.avg_salary DESC
"""


def _name_means(spark: SparkSession, data_dir: str, out: str, rounded: bool = True) -> DataFrame:
    """Mean salary per department name from per-department partials."""
    parts = _department_partials(spark, data_dir)
    by_name = parts.groupBy("dep_name").agg(F.sum("s").alias("_s"), F.sum("n").alias("_n"))
    mean = _rounded_ratio("_s", "_n") if rounded else F.try_divide(F.col("_s"), F.col("_n"))
    return by_name.select("dep_name", mean.alias(out))


def above_department_average_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees paid strictly more than their department name's rounded mean."""
    joined = employee_departments(spark, data_dir).select("name", "dep_name", "salary")
    with_avg = joined.join(_name_means(spark, data_dir, "dep_avg"), "dep_name", "inner")
    return with_avg.where(F.col("salary") > F.col("dep_avg")).select("name", "dep_name", "salary", "dep_avg")


_DEP_NAME_AVG_SQL = f"""
dep_avg AS (
  SELECT d.dep_name, {_duck_round_mean('e.salary')} AS dep_a
  FROM employees e JOIN departments d ON e.dep_id = d.dep_id GROUP BY d.dep_name),
rows AS (
  SELECT e.name, e.salary, d.dep_name FROM employees e JOIN departments d ON e.dep_id = d.dep_id)
"""

ABOVE_DEPARTMENT_AVERAGE_WINDOW_SQL = f"""
WITH {_DEP_NAME_AVG_SQL}
SELECT r.name, r.dep_name, r.salary, a.dep_a AS dep_avg
FROM rows r JOIN dep_avg a ON r.dep_name = a.dep_name WHERE r.salary > a.dep_a
"""


def salary_gap_to_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee with its department name's rounded mean minus its salary."""
    joined = employee_departments(spark, data_dir).select("name", "salary", "dep_name")
    with_avg = joined.join(_name_means(spark, data_dir, "dep_a"), "dep_name", "inner")
    gap = (F.col("dep_a") - F.col("salary")).cast(T.DecimalType(15, 2))
    return with_avg.select("name", "salary", "dep_a", gap.alias("salary_different"), "dep_name")


SALARY_GAP_TO_AVERAGE_SQL = f"""
WITH {_DEP_NAME_AVG_SQL}
SELECT r.name, r.salary, a.dep_a, CAST(a.dep_a - r.salary AS DECIMAL(15,2)) AS salary_different, r.dep_name
FROM rows r JOIN dep_avg a ON r.dep_name = a.dep_name
"""


def salary_diff_from_average(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Every profiled employee with its department name's mean and salary minus
    that mean, both rounded to 2 places after the exact subtraction."""
    profile = employee_profile(spark, data_dir, as_of=as_of).select("name", "dep_name", "salary")
    with_avg = profile.join(_name_means(spark, data_dir, "_m", rounded=False), "dep_name", "inner")
    return with_avg.select(
        "name",
        "dep_name",
        F.col("salary").cast("double").alias("salary"),
        F.round("_m", 2).cast("double").alias("dep_avg"),
        F.round(F.col("salary") - F.col("_m"), 2).cast("double").alias("diff"),
    )


# ---------------------------------------------------------------- tenure


def tenure_tiers(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Whole years of service (``expe``) and loyalty tier of every employee."""
    emp = _employees(spark, data_dir)
    return _with_tenure(emp, as_of, "expe").select("name", "expe", "rnk_tier")


TENURE_TIERS_SQL = f"""
SELECT name, CAST(date_sub('year', join_date, TIMESTAMP '2024-01-01') AS INTEGER) AS expe, {_TIER_SQL} AS rnk_tier
FROM employees
"""


def tenure_view(spark: SparkSession, data_dir: str, as_of=REPORT_DATE, view_name: str = TENURE_VIEW) -> DataFrame:
    """Years of service and tier per employee, registered as temporary view
    ``view_name`` (replacing an earlier one) and read back from it."""
    emp = _employees(spark, data_dir)
    _with_tenure(emp, as_of, "experience").select("emp_id", "name", "experience", "rnk_tier").createOrReplaceTempView(
        view_name
    )
    return spark.table(view_name)


TENURE_VIEW_SQL = f"""
SELECT emp_id, name, CAST(date_sub('year', join_date, TIMESTAMP '2024-01-01') AS INTEGER) AS experience,
       {_TIER_SQL} AS rnk_tier
FROM employees
"""


def tier_members(spark: SparkSession, data_dir: str, tier: str = "Gold", as_of=REPORT_DATE) -> DataFrame:
    """Rows of the tenure view in one tier (exact, case-sensitive match)."""
    return tenure_view(spark, data_dir, as_of=as_of).where(F.col("rnk_tier") == tier)


TIER_MEMBERS_SQL = f"SELECT * FROM ({TENURE_VIEW_SQL}) WHERE rnk_tier = 'Gold'"


# ---------------------------------------------------------------- whole jobs


def workforce_report(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of=REPORT_DATE) -> DataFrame:
    """Run every analysis of the workforce over one load of the register.

    The register is read once into a copy that all eight reports share, so they
    agree with each other even while new rows arrive.  Publishes each report
    as a table of its name, all in one step, and returns ``(report, rows)``.
    """
    load = run_dir(spark, "workforce_report_load")
    for name, table in (("employees", _employees), ("departments", _departments)):
        table(spark, data_dir).write.parquet(table_path(load, name))
    reports = {
        "describe_numeric": describe_numeric(spark, load, as_of=as_of),
        "department_salary_stats": department_salary_stats(spark, load),
        "department_headcount": department_headcount(spark, load),
        "company_top_n": company_top_n(spark, load, as_of=as_of),
        "department_top_n": department_top_n(spark, load),
        "above_company_average": above_company_average(spark, load),
        "salary_diff_from_average": salary_diff_from_average(spark, load, as_of=as_of),
        "department_payroll": department_payroll(spark, load),
    }
    paths = publish_tables(spark, reports, out_dir or job_dir(spark, "workforce_report"))
    remove_folder(spark, load)
    counts = [spark.read.parquet(path).agg(F.lit(name).alias("report"), F.count("*").alias("rows")) for name, path in paths.items()]
    return reduce(DataFrame.union, counts)


def pay_review(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """``(emp_id, dep_name, salary, expected)``: the salary that an ordinary
    least-squares fit expects from department name, age and years of service.

    The fit has a constant per department name and one slope each for age and
    experience.  Subtracting department means leaves two equations, whose five
    sums are all that reaches the driver.  Rows without an age, salary or
    experience, or with one outside the register's ranges, are left out.
    """
    profile = employee_profile(spark, data_dir, as_of=as_of)
    rows = profile.where("age BETWEEN 18 AND 70 AND salary >= 0 AND experience IS NOT NULL")
    rows = rows.select("emp_id", "dep_name", "salary", F.col("age").cast("long"), F.col("experience").cast("long"))
    pairs = [("age", "age"), ("age", "experience"), ("experience", "experience"), ("age", "salary"), ("experience", "salary")]
    sums = rows.groupBy("dep_name").agg(
        F.count("*").alias("n"),
        *[F.sum(c).alias(c) for c in ("age", "experience", "salary")],
        *[F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}") for a, b in pairs],
    )
    within = [F.sum(F.col(f"{a}_{b}").cast("double") - F.col(a).cast("double") * F.col(b).cast("double") / F.col("n")) for a, b in pairs]
    aa, ae, ee, as_, es = (x or 0.0 for x in sums.agg(*within).first())
    # The shorter solution where age and experience don't vary apart; what it expects is the same.
    per_year, per_served = (np.linalg.pinv([[aa, ae], [ae, ee]], rcond=1e-9, hermitian=True) @ [as_, es]).tolist()
    means = sums.select("dep_name", *[(F.col(c) / F.col("n")).cast("double").alias(f"mean_{c}") for c in ("age", "experience")],
                        (F.col("salary").cast("double") / F.col("n")).alias("mean_salary"))
    expected = (
        F.col("mean_salary") + per_year * (F.col("age") - F.col("mean_age")) + per_served * (F.col("experience") - F.col("mean_experience"))
    )
    return rows.join(means, "dep_name").select("emp_id", "dep_name", "salary", expected.alias("expected"))
