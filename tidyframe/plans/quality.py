"""Loading the raw tables into typed tables that honour their declared
rules, and reports of the rows that break them.

The rules: employees need a name, an email and a department; names and
emails fit in 100 characters; an email belongs to one employee; gender is
``Male``, ``Female`` or ``Others``; age lies between 18 and 70; salary is not
negative; the department exists.  Orders have one row per order id, a
non-negative quantity, and references to existing customers and products.
Products get an id when they arrive without one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidyframe.operators.constraints import (
    assign_ids,
    broken_rules,
    cascade_delete,
    not_null_violations,
    orphans,
    outside_range,
    outside_set,
    overflowing_cells,
    overflows,
    overlong_cells,
    repeated_keys,
    repeated_values,
    rule_counts,
    too_long,
    unreadable_number,
    value_counts,
    with_reference_flag,
)
from tidyframe.operators.joins import skew_safe_join
from tidyframe.session import job_dir, remove_folder, run_dir, saved, spent
from tidyframe.sources.sinks import publish_tables, write_tables
from tidyframe.sources.tables import EMPLOYEES, PRODUCTS, SCHEMAS, SHOP_ORDERS, conform, read_table

GENDERS = ["Male", "Female", "Others"]
AGE_RANGE = (18, 70)
REQUIRED = ["name", "email", "dep_id"]
# Declared text widths, in characters.
WIDTHS = {
    "departments": {"dep_name": 100, "dep_location": 100},
    "employees": {"name": 100, "email": 100},
    "customers": {"name": 100, "city": 100, "signup_date": 100},
    "products": {"product_name": 100, "category": 100, "price": 50, "stock": 50, "added_date": 100},
}
#: Products without an id are numbered in this order, nulls first.
PRODUCT_ORDER = ["product_name", "category", "price", "stock", "added_date"]
EMPLOYEE_RULES = [
    "name_null", "email_null", "dep_id_null", "name_too_long", "email_too_long", "email_repeated",
    "gender_off_list", "age_out_of_range", "salary_negative", "department_missing",
]
ORDER_RULES = ["quantity_negative", "customer_missing", "product_missing"]


def _emp(spark, data_dir):
    return read_table(spark, data_dir, "employees")


def _dep(spark, data_dir):
    return read_table(spark, data_dir, "departments")


def flag_employees(emp: DataFrame, dep: DataFrame) -> DataFrame:
    """``emp`` with one boolean column per register rule (true = broken)."""
    counts = value_counts(emp, "email", "_tf_copies")
    flagged = emp.join(counts, "email", "left")
    flagged = with_reference_flag(flagged, "dep_id", dep, "dep_id", "department_missing", row_id="emp_id")
    flags = {
        "name_null": F.col("name").isNull(),
        "email_null": F.col("email").isNull(),
        "dep_id_null": F.col("dep_id").isNull(),
        "name_too_long": too_long("name", 100),
        "email_too_long": too_long("email", 100),
        "email_repeated": F.coalesce(F.col("_tf_copies") > 1, F.lit(False)),
        "gender_off_list": outside_set("gender", GENDERS),
        "age_out_of_range": outside_range("age", *AGE_RANGE),
        "salary_negative": outside_range("salary", low=0),
    }
    return flagged.withColumns(flags).select(*emp.columns, *EMPLOYEE_RULES)


def employee_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with one boolean column per register rule."""
    return flag_employees(_emp(spark, data_dir), _dep(spark, data_dir))


def employee_register_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load employees into the register: passing rows to ``employees``, the
    rest to ``quarantine`` with the rules each breaks.  Both outputs are
    replaced on a rerun.  Returns the passing rows as written."""
    out_dir = out_dir or run_dir(spark, "employee_register")
    cols = [f.name for f in EMPLOYEES.fields]
    flagged = employee_rule_flags(spark, data_dir).withColumn(
        "broken_rules", broken_rules({r: F.col(r) for r in EMPLOYEE_RULES})
    )
    ok = F.size("broken_rules") == 0
    paths = write_tables(
        {
            "employees": flagged.where(ok).select(*cols),
            "quarantine": flagged.where(~ok).select(*cols, "broken_rules"),
        },
        out_dir,
    )
    return spark.read.schema(EMPLOYEES).parquet(paths["employees"])


_EMPLOYEE_FLAGS_SQL = """
WITH copies AS (SELECT email, count(*) AS n FROM employees WHERE email IS NOT NULL GROUP BY email),
deps AS (SELECT DISTINCT dep_id FROM departments WHERE dep_id IS NOT NULL),
f AS (
  SELECT e.*,
    e.name IS NULL AS name_null,
    e.email IS NULL AS email_null,
    e.dep_id IS NULL AS dep_id_null,
    coalesce(length(e.name) > 100, false) AS name_too_long,
    coalesce(length(e.email) > 100, false) AS email_too_long,
    coalesce(c.n > 1, false) AS email_repeated,
    coalesce(e.gender NOT IN ('Male', 'Female', 'Others'), false) AS gender_off_list,
    coalesce(e.age < 18 OR e.age > 70, false) AS age_out_of_range,
    coalesce(e.salary < 0, false) AS salary_negative,
    (e.dep_id IS NOT NULL AND d.dep_id IS NULL) AS department_missing
  FROM employees e LEFT JOIN copies c ON e.email = c.email LEFT JOIN deps d ON e.dep_id = d.dep_id)
"""

EMPLOYEE_REGISTER_LOAD_SQL = _EMPLOYEE_FLAGS_SQL + """
SELECT emp_id, name, email, gender, age, dep_id, salary, join_date FROM f
WHERE NOT (name_null OR email_null OR dep_id_null OR name_too_long OR email_too_long OR email_repeated
           OR gender_off_list OR age_out_of_range OR salary_negative OR department_missing)
"""

EMPLOYEE_QUALITY_SUMMARY_SQL = _EMPLOYEE_FLAGS_SQL + "\nUNION ALL\n".join(
    f"SELECT '{r}' AS rule, CAST(count_if({r}) AS BIGINT) AS rows FROM f" for r in EMPLOYEE_RULES
)


def employee_delivery_load(
    delivery: DataFrame, departments: DataFrame, loaded_at: Column | None = None, out_dir: str | None = None
) -> DataFrame:
    """Load a delivery of employees that may leave out declared columns.

    An omitted ``join_date`` is ``loaded_at`` (default: now), other omitted
    columns are null; delivered nulls stay null.  Numbers may come as text.  A
    row whose number does not fit its declared type, or is none, fails instead
    of losing it, and so does one that breaks a rule of the register.

    Publishes ``employees`` and ``quarantine``, which holds failing rows as
    they were delivered with all their ``broken_rules``.  Returns the former.
    """
    spark = delivery.sparkSession
    numbers = {f.name: f.dataType for f in EMPLOYEES.fields if isinstance(f.dataType, T.NumericType) and f.name in delivery.columns}
    misfits = {f"{c}_overflow": overflows(c, kind) for c, kind in numbers.items()}
    misfits |= {f"{c}_unreadable": unreadable_number(c) for c in numbers}
    # Both riders pass through the loader unchanged: what was delivered, and what did not fit.
    delivered = delivery.withColumn("delivered", F.struct(*delivery.columns)).withColumn("misfits", broken_rules(misfits))
    riders = [delivered.schema["delivered"], delivered.schema["misfits"]]
    typed = conform(delivered, T.StructType([*EMPLOYEES.fields, *riders]), {"join_date": F.localtimestamp() if loaded_at is None else loaded_at})
    broken = F.concat("misfits", broken_rules({r: F.col(r) for r in EMPLOYEE_RULES}))
    flagged = flag_employees(typed, departments).withColumn("broken_rules", broken)
    ok = F.size("broken_rules") == 0
    tables = {
        "employees": flagged.where(ok).select(*EMPLOYEES.fieldNames()),
        "quarantine": flagged.where(~ok).select("delivered.*", "broken_rules"),
    }
    paths = publish_tables(spark, tables, out_dir or job_dir(spark, "employee_delivery_load"))
    return spark.read.schema(EMPLOYEES).parquet(paths["employees"])


def overflowing_numbers(employees: DataFrame, orders: DataFrame) -> DataFrame:
    """``(table, column, row_id, value)`` for delivered salaries and quantities
    too large for their declared type, negative ones included."""
    salary, quantity = {"salary": EMPLOYEES["salary"].dataType}, {"quantity": SHOP_ORDERS["quantity"].dataType}
    found = overflowing_cells(employees, "employees", "emp_id", salary)
    return found.unionByName(overflowing_cells(orders, "shop_orders", "order_id", quantity))


def employee_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees that break at least one register rule, with the rules broken."""
    cols = [f.name for f in EMPLOYEES.fields]
    flagged = employee_rule_flags(spark, data_dir).withColumn(
        "broken_rules", broken_rules({r: F.col(r) for r in EMPLOYEE_RULES})
    )
    return flagged.where(F.size("broken_rules") > 0).select(*cols, "broken_rules")


def employee_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many employee rows break each register rule, zero counts included."""
    return rule_counts(employee_rule_flags(spark, data_dir), EMPLOYEE_RULES)


def employee_missing_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(emp_id, column)`` for each required value that is null."""
    return not_null_violations(_emp(spark, data_dir), "emp_id", REQUIRED)


EMPLOYEE_MISSING_REQUIRED_SQL = """
SELECT emp_id, 'name' AS "column" FROM employees WHERE name IS NULL
UNION ALL SELECT emp_id, 'email' FROM employees WHERE email IS NULL
UNION ALL SELECT emp_id, 'dep_id' FROM employees WHERE dep_id IS NULL
"""


def employee_duplicate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees whose email is also another record's, with the number of copies."""
    return repeated_values(_emp(spark, data_dir), "email").select("emp_id", "email", "copies")


EMPLOYEE_DUPLICATE_EMAILS_SQL = """
SELECT e.emp_id, e.email, c.copies FROM employees e
JOIN (SELECT email, count(*) AS copies FROM employees WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1) c
ON e.email = c.email
"""


def employee_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(emp_id, rule, value)`` for ages outside 18-70 and negative salaries."""
    emp = _emp(spark, data_dir)
    age = emp.where(outside_range("age", *AGE_RANGE)).select(
        "emp_id", F.lit("age").alias("rule"), F.col("age").cast("string").alias("value")
    )
    salary = emp.where(outside_range("salary", low=0)).select(
        "emp_id", F.lit("salary").alias("rule"), F.col("salary").cast("string").alias("value")
    )
    return age.unionByName(salary)


EMPLOYEE_RANGE_VIOLATIONS_SQL = """
SELECT emp_id, 'age' AS rule, CAST(age AS VARCHAR) AS value FROM employees WHERE age < 18 OR age > 70
UNION ALL
SELECT emp_id, 'salary', CAST(salary AS VARCHAR) FROM employees WHERE salary < 0
"""


def gender_enum_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees whose gender is not exactly one of the allowed values."""
    return _emp(spark, data_dir).where(outside_set("gender", GENDERS)).select("emp_id", "gender")


GENDER_ENUM_VIOLATIONS_SQL = """
SELECT emp_id, gender FROM employees WHERE gender IS NOT NULL AND gender NOT IN ('Male', 'Female', 'Others')
"""


def employee_department_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees pointing at a department that does not exist."""
    return orphans(_emp(spark, data_dir), "dep_id", _dep(spark, data_dir), "dep_id", "emp_id").select("emp_id", "dep_id")


EMPLOYEE_DEPARTMENT_ORPHANS_SQL = """
SELECT emp_id, dep_id FROM employees e
WHERE dep_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM departments d WHERE d.dep_id = e.dep_id)
"""


def overlong_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text cells longer than their declared width, across the three tables."""
    parts = [
        overlong_cells(read_table(spark, data_dir, "employees"), "employees", "emp_id", WIDTHS["employees"]),
        overlong_cells(read_table(spark, data_dir, "customers"), "customers", "customer_id", WIDTHS["customers"]),
        overlong_cells(read_table(spark, data_dir, "products"), "products", "product_id", WIDTHS["products"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _overlong_sql() -> str:
    keys = {"employees": "emp_id", "customers": "customer_id", "products": "product_id"}
    parts = []
    for table in keys:
        for col, w in WIDTHS[table].items():
            parts.append(
                f"SELECT '{table}' AS \"table\", '{col}' AS \"column\", {keys[table]} AS row_id, "
                f"CAST(length({col}) AS INTEGER) AS length FROM {table} WHERE length({col}) > {w}"
            )
    return "\nUNION ALL\n".join(parts)


OVERLONG_VALUES_SQL = _overlong_sql()


def cascade_delete_departments(
    spark: SparkSession, data_dir: str, location: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Delete the departments at ``location`` (default: department 1's) and
    their employees.  Writes the remaining ``departments`` and ``employees``
    and returns the remaining employees."""
    dep = _dep(spark, data_dir)
    emp = _emp(spark, data_dir)
    if location is None:
        where = F.col("dep_location") == dep.where(F.col("dep_id") == 1).agg(F.first("dep_location")).scalar()
    else:
        where = F.col("dep_location") == F.lit(location)
    kept_dep, kept = cascade_delete(dep, where, "dep_id", {"employees": (emp, "dep_id")})
    out_dir = out_dir or run_dir(spark, "cascade_delete_departments")
    paths = write_tables({"departments": kept_dep, "employees": kept["employees"]}, out_dir)
    return spark.read.schema(EMPLOYEES).parquet(paths["employees"])


CASCADE_DELETE_DEPARTMENTS_SQL = """
SELECT * FROM employees e WHERE e.dep_id IS NULL OR e.dep_id NOT IN (
  SELECT dep_id FROM departments
  WHERE dep_location = (SELECT dep_location FROM departments WHERE dep_id = 1))
"""

# ---------------------------------------------------------------- orders and products


def _orders_once(spark, data_dir) -> DataFrame:
    """Shop orders with re-sent copies collapsed to one row per order id."""
    return read_table(spark, data_dir, "shop_orders").dropDuplicates(["order_id"])


def flag_orders(orders: DataFrame, customers: DataFrame, products: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """``orders`` with a boolean column per order rule.  ``stored`` is the table
    they were read from, if they took more than reading."""
    for key, parent, out in (("customer_id", customers, "customer_missing"), ("product_id", products, "product_missing")):
        stored = orders if stored is None else stored
        orders = with_reference_flag(orders, key, parent, key, out, row_id="order_id", counted=stored)
    return orders.withColumn("quantity_negative", F.coalesce(F.col("quantity") < 0, F.lit(False)))


def order_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, one per id, with a boolean column per order rule."""
    customers, products = read_table(spark, data_dir, "customers"), read_table(spark, data_dir, "products")
    return flag_orders(_orders_once(spark, data_dir), customers, products, read_table(spark, data_dir, "shop_orders"))


def order_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load orders into the order table: one row per order id, passing rows to
    ``orders`` and the rest to ``quarantine`` with the rules broken.  Both
    outputs are replaced on a rerun.  Returns the passing rows as written."""
    out_dir = out_dir or run_dir(spark, "order_load")
    cols = [f.name for f in SHOP_ORDERS.fields]
    flagged = order_rule_flags(spark, data_dir).select(*cols, broken_rules({r: F.col(r) for r in ORDER_RULES}).alias("broken_rules"))
    flagged = saved(flagged)
    ok = F.size("broken_rules") == 0
    paths = write_tables({"orders": flagged.where(ok).select(*cols), "quarantine": flagged.where(~ok)}, out_dir)
    spent(flagged)
    return spark.read.schema(SHOP_ORDERS).parquet(paths["orders"])


ORDER_LOAD_SQL = """
SELECT DISTINCT o.* FROM shop_orders o
WHERE coalesce(o.quantity >= 0, true)
  AND (o.customer_id IS NULL OR o.customer_id IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL))
  AND (o.product_id IS NULL OR o.product_id IN (SELECT product_id FROM products WHERE product_id IS NOT NULL))
"""


def order_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders (one per id) that break at least one order rule, with the rules broken."""
    cols = [f.name for f in SHOP_ORDERS.fields]
    flagged = order_rule_flags(spark, data_dir).withColumn(
        "broken_rules", broken_rules({r: F.col(r) for r in ORDER_RULES})
    )
    return flagged.where(F.size("broken_rules") > 0).select(*cols, "broken_rules")


def order_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids on more than one row, with their row counts."""
    return repeated_keys(read_table(spark, data_dir, "shop_orders"), ["order_id"])


ORDER_DUPLICATE_KEYS_SQL = """
SELECT order_id, count(*) AS copies FROM shop_orders GROUP BY order_id HAVING count(*) > 1
"""


def order_quantity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, one per id, whose quantity is negative."""
    orders = read_table(spark, data_dir, "shop_orders").where(F.col("quantity") < 0)
    return orders.select("order_id", "quantity").dropDuplicates(["order_id"])


ORDER_QUANTITY_VIOLATIONS_SQL = "SELECT DISTINCT order_id, quantity FROM shop_orders WHERE quantity < 0"


def order_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(order_id, column, missing_id)`` for references to a customer or
    product that does not exist, one row per order and column."""
    orders = read_table(spark, data_dir, "shop_orders").select("order_id", "customer_id", "product_id")
    cust = orphans(orders, "customer_id", read_table(spark, data_dir, "customers"), "customer_id", "order_id").select(
        "order_id", F.lit("customer_id").alias("column"), F.col("customer_id").alias("missing_id")
    )
    prod = orphans(orders, "product_id", read_table(spark, data_dir, "products"), "product_id", "order_id").select(
        "order_id", F.lit("product_id").alias("column"), F.col("product_id").alias("missing_id")
    )
    return cust.unionByName(prod).dropDuplicates(["order_id", "column"])


ORDER_ORPHANS_SQL = """
SELECT DISTINCT order_id, 'customer_id' AS "column", customer_id AS missing_id FROM shop_orders o
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
UNION
SELECT DISTINCT order_id, 'product_id', product_id FROM shop_orders o
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = o.product_id)
"""


def product_catalog_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Key the product catalogue: rows without a product id get new ids above
    the largest one, in order of their other columns, so a rerun assigns the
    same ids.  Writes ``products`` and returns it as written."""
    prod = read_table(spark, data_dir, "products")
    keyed = assign_ids(prod, "product_id", PRODUCT_ORDER)
    out_dir = out_dir or run_dir(spark, "product_catalog_load")
    paths = write_tables({"products": keyed}, out_dir)
    return spark.read.schema(PRODUCTS).parquet(paths["products"])


PRODUCT_CATALOG_LOAD_SQL = """
SELECT product_id, product_name, category, price, stock, added_date FROM products WHERE product_id IS NOT NULL
UNION ALL
SELECT (SELECT coalesce(max(product_id), 0) FROM products)
       + row_number() OVER (ORDER BY product_name NULLS FIRST, category NULLS FIRST, price NULLS FIRST,
                                     stock NULLS FIRST, added_date NULLS FIRST),
       product_name, category, price, stock, added_date
FROM products WHERE product_id IS NULL
"""


def with_width_rules(df: DataFrame, widths: dict[str, int]) -> DataFrame:
    """``df`` with ``rules``: a name ``<column>_too_long`` per text over its width."""
    return df.withColumn("rules", broken_rules({f"{c}_too_long": too_long(c, w) for c, w in widths.items()}))


def with_product_rules(products: DataFrame) -> DataFrame:
    """``products`` with the names of the catalogue rules that each row breaks.

    An id on several rows is a fault of every one of them.  Ids are counted
    once each and joined back, so rows without an id, however many, meet in no task.
    """
    repeated = value_counts(products, "product_id", "_tf_copies").where(F.col("_tf_copies") > 1)
    counted = skew_safe_join(products, repeated, "product_id")
    own = broken_rules({"product_id_null": F.col("product_id").isNull(), "product_id_repeated": F.col("_tf_copies").isNotNull()})
    ruled = with_width_rules(counted, WIDTHS["products"])
    return ruled.select(*products.columns, F.array_sort(F.concat("rules", own)).alias("rules"))


def product_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that break a rule of the catalogue, with the rules broken, for
    review before a load."""
    return with_product_rules(read_table(spark, data_dir, "products")).where(F.size("rules") > 0)


PRODUCT_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT p.*, list_sort([x FOR x IN [
      CASE WHEN length(added_date) > 100 THEN 'added_date_too_long' END,
      CASE WHEN length(category) > 100 THEN 'category_too_long' END,
      CASE WHEN length(price) > 50 THEN 'price_too_long' END,
      CASE WHEN product_id IS NULL THEN 'product_id_null' END,
      CASE WHEN product_id IN (SELECT product_id FROM products GROUP BY product_id HAVING count(*) > 1) THEN 'product_id_repeated' END,
      CASE WHEN length(product_name) > 100 THEN 'product_name_too_long' END,
      CASE WHEN length(stock) > 50 THEN 'stock_too_long' END] IF x IS NOT NULL]) AS rules
  FROM products p)
WHERE len(rules) > 0
"""


def all_tables_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load all five tables together, parents first.

    A row passes if it breaks no rule of its table, and a key that points at a
    row that failed counts as unmatched, so every key in the loaded tables
    finds its row.  Products without an id are numbered upward from the
    largest delivered one; no order can mean them.  Re-sent orders count once.

    Publishes each table and ``<table>_quarantine`` with the ``rules`` broken,
    all in one step.  Returns ``(table, delivered, loaded, failed)``.
    """
    def judged(flagged: DataFrame, rules: list[str]) -> DataFrame:
        return flagged.withColumn("rules", broken_rules({r: F.col(r) for r in rules})).drop(*rules)

    # Each table is judged once and kept: its passing rows are the parents of the next.
    steps = run_dir(spark, "all_tables_load_steps")

    def kept(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{steps}/{name}")
        return spark.read.schema(df.schema).parquet(f"{steps}/{name}")

    passing = F.size("rules") == 0
    tables = {"departments": kept("departments", with_width_rules(_dep(spark, data_dir), WIDTHS["departments"]))}
    tables["employees"] = judged(flag_employees(_emp(spark, data_dir), tables["departments"].where(passing)), EMPLOYEE_RULES)
    tables["customers"] = kept("customers", with_width_rules(read_table(spark, data_dir, "customers"), WIDTHS["customers"]))
    products = with_product_rules(read_table(spark, data_dir, "products"))
    tables["products"] = kept("products", products.withColumn("rules", F.array_remove("rules", "product_id_null")))
    flagged = flag_orders(_orders_once(spark, data_dir), *(tables[t].where(passing) for t in ("customers", "products")))
    tables["shop_orders"] = judged(flagged, ORDER_RULES)

    outputs = {}
    for name, df in tables.items():
        df = df if name in ("departments", "customers", "products") else kept(name, df)
        columns = SCHEMAS[name].fieldNames()
        outputs[name] = df.where(passing).select(columns)
        outputs[f"{name}_quarantine"] = df.where(~passing).select(*columns, "rules")
    largest = tables["products"].agg(F.max("product_id")).first()[0] or 0
    outputs["products"] = assign_ids(outputs["products"], "product_id", PRODUCT_ORDER, after=largest)
    paths = publish_tables(spark, outputs, out_dir or job_dir(spark, "all_tables_load"))
    remove_folder(spark, steps)

    counts = None
    for name in tables:
        loaded, failed = (spark.read.parquet(paths[n]).agg(F.count("*").alias("n")) for n in (name, f"{name}_quarantine"))
        row = loaded.select(F.lit(name).alias("table"), F.col("n").alias("loaded"), failed.select("n").scalar().alias("failed"))
        counts = row if counts is None else counts.union(row)
    return counts.select("table", (F.col("loaded") + F.col("failed")).alias("delivered"), "loaded", "failed")
