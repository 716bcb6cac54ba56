"""Declared schemas of the retailer's raw tables and a reader that applies them.

Reading with a declared schema (rather than inferring it) keeps every job's
types stable whatever files arrive, and lets Parquet prune columns and push
filters down to the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DEPARTMENTS = T.StructType(
    [
        T.StructField("dep_id", T.LongType()),
        T.StructField("dep_name", T.StringType()),
        T.StructField("dep_location", T.StringType()),
    ]
)

EMPLOYEES = T.StructType(
    [
        T.StructField("emp_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("dep_id", T.LongType()),
        T.StructField("salary", T.DecimalType(10, 2)),
        T.StructField("join_date", T.TimestampNTZType()),
    ]
)

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("signup_date", T.StringType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("stock", T.StringType()),
        T.StructField("added_date", T.StringType()),
    ]
)

SHOP_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("order_date", T.DateType()),
    ]
)

ORDER_FEED = T.StructType(
    [
        T.StructField("feed_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.StringType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "departments": DEPARTMENTS,
    "employees": EMPLOYEES,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "shop_orders": SHOP_ORDERS,
    "order_feed": ORDER_FEED,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (one Parquet file or folder)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def conform(df: DataFrame, schema: T.StructType, defaults: dict | None = None) -> DataFrame:
    """Shape rows that carry a subset of a table's columns into its declared schema.

    Present columns are cast to their declared type (values that do not fit
    become null rather than failing the load).  A column the rows omit takes
    its default from ``defaults`` (a Column, e.g. ``F.localtimestamp()``) or
    null; a null the rows carry explicitly stays null.
    """
    from pyspark.sql import functions as F

    defaults = defaults or {}
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            cols.append(defaults[field.name].cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    extra = [c for c in df.columns if c not in schema.fieldNames()]
    if extra:
        raise ValueError(f"columns not in the table: {extra}")
    return df.select(*cols)


def append_rows(df: DataFrame, schema: T.StructType, path: str, defaults: dict | None = None) -> None:
    """Append rows (possibly carrying only some columns) to the table at ``path``."""
    conform(df, schema, defaults).write.mode("append").parquet(path)
