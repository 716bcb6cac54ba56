"""The shop's order data: listings, normalising and parsing of the free-text
columns, and the cleaning job that joins orders to customers and products,
cleans them, sets incomplete rows aside, fills gaps and writes a report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyframe.functions.amounts import is_number_words, number_words_value, with_parsed_amounts
from tidyframe.functions.dates import with_parsed_dates
from tidyframe.functions.ids import coerce_id
from tidyframe.functions.text import normalize_text as trim_lower, null_tokens_to_null
from tidyframe.operators.cleaning import (
    AMOUNT_COLUMNS,
    CleanResult,
    amount_column,
    clean_table as _clean,
    column_roles,
    missing_report as _missing_report,
    prepare_columns,
)
from tidyframe.operators.impute import (
    FORWARD_FILL,
    MEDIAN,
    MISSING,
    MODE,
    apply_fills,
    fill_log as _fill_log,
    missing_report_from_plan,
    plan_fills,
    text_profile,
)
from tidyframe.operators.joins import skew_safe_join
from tidyframe.session import run_dir, saved, spent, spread
from tidyframe.sources.sinks import write_tables
from tidyframe.sources.tables import read_table

ORDER_DETAIL_COLUMNS = [
    "order_id", "customer_id", "product_id", "quantity", "order_date",
    "name", "city", "signup_date",
    "product_name", "category", "price", "stock", "added_date",
]
CUSTOMER_TEXT = ["name", "city", "signup_date"]


def _orders(spark, data_dir):
    return read_table(spark, data_dir, "shop_orders")


def _customers(spark, data_dir):
    return read_table(spark, data_dir, "customers")


def _products(spark, data_dir):
    return read_table(spark, data_dir, "products")


# ---------------------------------------------------------------- joins


def order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with all customer and product columns attached, as stored.

    Two left joins on the dimension keys.  Null keys match nothing.  A few
    customers and products carry a large share of orders; Spark's adaptive
    execution splits those hot join partitions, and broadcasts a side whose
    measured size is small enough.
    """
    orders = _orders(spark, data_dir)
    customers = _customers(spark, data_dir)
    products = _products(spark, data_dir).where(F.col("product_id").isNotNull())
    joined = skew_safe_join(orders, customers, "customer_id", row_id="order_id")
    joined = skew_safe_join(joined, products, "product_id", row_id="order_id", counted=orders)
    return joined.select(*ORDER_DETAIL_COLUMNS)


ORDER_DETAILS_SQL = """
SELECT o.order_id, o.customer_id, o.product_id, o.quantity, o.order_date,
       c.name, c.city, c.signup_date, p.product_name, p.category, p.price, p.stock, p.added_date
FROM shop_orders o
LEFT JOIN customers c ON o.customer_id = c.customer_id
LEFT JOIN products p ON o.product_id = p.product_id
"""


def order_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with its customer's name and the product's name and price, uncleaned."""
    orders = _orders(spark, data_dir).select("order_id", "customer_id", "product_id", "quantity", "order_date")
    customers = _customers(spark, data_dir).select("customer_id", "name")
    products = _products(spark, data_dir).select("product_id", "product_name", "price").where(
        F.col("product_id").isNotNull()
    )
    joined = skew_safe_join(orders, customers, "customer_id", row_id="order_id")
    joined = skew_safe_join(joined, products, "product_id", row_id="order_id", counted=orders)
    return joined.select("name", "product_name", "quantity", "order_date", "price")


ORDER_LISTING_SQL = """
SELECT c.name, p.product_name, o.quantity, o.order_date, p.price
FROM shop_orders o
LEFT JOIN customers c ON o.customer_id = c.customer_id
LEFT JOIN products p ON o.product_id = p.product_id
"""

# ---------------------------------------------------------------- normalising and parsing


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with every text column trimmed and lower-cased."""
    cust = _customers(spark, data_dir)
    return cust.withColumns({c: trim_lower(c) for c in CUSTOMER_TEXT})


def normalize_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with text normalised and placeholder tokens turned into nulls."""
    cust = _customers(spark, data_dir)
    return cust.withColumns({c: null_tokens_to_null(c) for c in CUSTOMER_TEXT})


_TRIM_SQL = r"regexp_replace({c}, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')"

NORMALIZE_TEXT_SQL = (
    "SELECT customer_id, "
    + ", ".join(f"lower({_TRIM_SQL.format(c=c)}) AS {c}" for c in CUSTOMER_TEXT)
    + " FROM customers"
)

NORMALIZE_NULL_TOKENS_SQL = (
    "SELECT customer_id, "
    + ", ".join(
        f"CASE WHEN lower({_TRIM_SQL.format(c=c)}) IN ('none', 'nan', 'null', '') THEN NULL "
        f"ELSE lower({_TRIM_SQL.format(c=c)}) END AS {c}"
        for c in CUSTOMER_TEXT
    )
    + " FROM customers"
)


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers' sign-up dates read from mixed spellings, at midnight."""
    cust = _customers(spark, data_dir)
    return with_parsed_dates(cust, {"signup_date": "signup_date"}).select("customer_id", "signup_date")


def _parse_dates_sql() -> str:
    shapes = [
        (r"\d{4}-\d{1,2}-\d{1,2}", "%Y-%m-%d"),
        (r"\d{4}/\d{1,2}/\d{1,2}", "%Y/%m/%d"),
        (r"\d{1,2}-\d{1,2}-\d{4}", "%m-%d-%Y"),
        (r"\d{1,2}/\d{1,2}/\d{4}", "%m/%d/%Y"),
        (r"\d{1,2}-\d{1,2}-\d{4}", "%d-%m-%Y"),
        (r"\d{1,2}/\d{1,2}/\d{4}", "%d/%m/%Y"),
        (r"[A-Za-z]{3} \d{1,2} \d{4}", "%b %d %Y"),
        (r"[A-Za-z]{3,9} \d{1,2} \d{4}", "%B %d %Y"),
        (r"\d{1,2} [A-Za-z]{3} \d{4}", "%d %b %Y"),
        (r"\d{8}", "%Y%m%d"),
    ]
    tries = ",\n  ".join(
        f"CASE WHEN regexp_full_match(s, '{shape}') THEN try_strptime(s, '{fmt}') END" for shape, fmt in shapes
    )
    return (
        "WITH t AS (SELECT customer_id, regexp_replace(signup_date, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g') AS s "
        "FROM customers)\n"
        f"SELECT customer_id, CAST(coalesce(\n  {tries}) AS TIMESTAMP) AS signup_date FROM t"
    )


PARSE_DATES_SQL = _parse_dates_sql()


def coerce_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id text of the order feed as integers, one row per distinct feed record."""
    feed = read_table(spark, data_dir, "order_feed").dropDuplicates(["feed_id"])
    return feed.select(
        "feed_id",
        coerce_id("customer_id").alias("customer_id"),
        coerce_id("product_id").alias("product_id"),
    )


COERCE_IDS_SQL = r"""
SELECT DISTINCT feed_id,
  CASE WHEN regexp_full_match(trim(customer_id, E' \t\n\r'), '[+-]?[0-9]+(\.0*)?')
       THEN TRY_CAST(regexp_extract(trim(customer_id, E' \t\n\r'), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS customer_id,
  CASE WHEN regexp_full_match(trim(product_id, E' \t\n\r'), '[+-]?[0-9]+(\.0*)?')
       THEN TRY_CAST(regexp_extract(trim(product_id, E' \t\n\r'), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS product_id
FROM order_feed
"""


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product prices and stock read from free-form amounts."""
    prod = _products(spark, data_dir)
    return with_parsed_amounts(prod, {"price": "price", "stock": "stock"}).select("product_id", "price", "stock")


def parse_number_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose stock is written only in English number words, with its value."""
    prod = _products(spark, data_dir)
    return prod.where(is_number_words("stock")).select(
        "product_id", "stock", number_words_value("stock").alias("value")
    )


# ---------------------------------------------------------------- the cleaning job


def cleaned_orders(spark: SparkSession, data_dir: str, store: bool = False) -> CleanResult:
    """The joined order rows cleaned and split: clean rows, incomplete rows, summary.

    Customers and products are cleaned per row before the join (text,
    dates and parsed amounts), so each is parsed once however many orders
    point at it, and each table's rows spread over its own tasks.  Orders
    move only for the joins.  The all-null checks test values as they
    arrived, carried through the join as one number per table with a bit for
    each column.  With ``store``, the joined rows are written once for the
    caller's several passes (``result.stored``).
    """
    orders = _orders(spark, data_dir)
    dates = ["order_date", "signup_date", "added_date"]
    arrived = {}

    def prepared(df, key):
        bits = {c: 1 << i for i, c in enumerate(c for c in df.columns if c != key)}
        arrived.update({c: F.col(f"_tf_has_{key}").bitwiseAND(bit) > 0 for c, bit in bits.items()})
        held = sum((F.when(F.col(c).isNotNull(), bit).otherwise(0) for c, bit in bits.items()), F.lit(0))
        roles = column_roles(df)
        ready = prepare_columns(df.withColumn(f"_tf_has_{key}", held), roles.text, roles.dates, AMOUNT_COLUMNS)
        # Read from text, dates have no time of day; as days they take less room in the joins.
        return ready.withColumns({c: F.col(c).cast("date") for c in roles.dates})

    cust = prepared(spread(_customers(spark, data_dir)), "customer_id")
    prod = prepared(spread(_products(spark, data_dir).where(F.col("product_id").isNotNull())), "product_id")
    joined = skew_safe_join(orders, cust, "customer_id", row_id="order_id")
    joined = skew_safe_join(joined, prod, "product_id", row_id="order_id", counted=orders)
    joined = joined.withColumns({c: F.col(c).cast("timestamp_ntz") for c in dates})

    def present(c):
        return F.coalesce(arrived[c], F.lit(False)) if c in arrived else F.col(c).isNotNull()

    helpers = [amount_column(c) for c in ["price", "stock"]]
    arrived_empty = ~F.greatest(*[present(c) for c in ORDER_DETAIL_COLUMNS])
    details = joined.select(
        *ORDER_DETAIL_COLUMNS,
        *helpers,
        *[present(c).alias(f"_tf_has_{c}") for c in ORDER_DETAIL_COLUMNS],
        arrived_empty.alias("_tf_arrived_empty"),
    )
    if store:
        details = saved(details)
    # Columns that arrived null in every row are dropped; without rows all stay.
    seen = details.agg(*[F.max(F.col(f"_tf_has_{c}").cast("int")).alias(c) for c in ORDER_DETAIL_COLUMNS]).first()
    keep = [c for c in ORDER_DETAIL_COLUMNS if seen[c]] or list(ORDER_DETAIL_COLUMNS)
    keep_helpers = [h for h in helpers if h[len("_tf_amount_"):] in keep]
    slim = details.select(*keep, *keep_helpers, "_tf_arrived_empty")
    result = _clean(
        slim, prepared=True, empty_flag="_tf_arrived_empty", total_columns=len(ORDER_DETAIL_COLUMNS)
    )
    result.stored = details if store else None
    return result


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined order rows, cleaned, whose three ids are all present; gaps unfilled."""
    return cleaned_orders(spark, data_dir).clean


def incomplete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined order rows set aside because an id is missing after cleaning."""
    return cleaned_orders(spark, data_dir).incomplete


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of one cleaning run as ``(metric, value)``."""
    return cleaned_orders(spark, data_dir).summary


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the clean rows before filling, worst first."""
    return _missing_report(clean_table(spark, data_dir))


def _text_columns(result: CleanResult) -> list[str]:
    ids = set(result.roles.ids)
    types = dict((f.name, f.dataType.simpleString()) for f in result.clean.schema.fields)
    return [c for c in result.clean.columns if types[c] == "string" and c not in ids]


def text_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct-value count, mode and fill method of each descriptive text column."""
    result = cleaned_orders(spark, data_dir)
    return text_profile(result.clean, _text_columns(result))


def _planned(spark, data_dir, mark_empty=False):
    """Clean rows and their fill plan.  Orders are joined once: the statistics
    passes and the caller's own action all read the joined rows as stored."""
    result = cleaned_orders(spark, data_dir, store=True)
    roles = result.roles
    plan = plan_fills(result.clean, roles.dates, roles.amounts, _text_columns(result), mark_empty=mark_empty)
    return result, plan


def fill_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with missing dates set to each date column's latest value."""
    result, plan = _planned(spark, data_dir)
    return apply_fills(result.clean, plan, [FORWARD_FILL])


def fill_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with missing amounts set to each amount column's median."""
    result, plan = _planned(spark, data_dir)
    return apply_fills(result.clean, plan, [MEDIAN])


def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with gaps in low-variety text columns marked ``missing``."""
    result, plan = _planned(spark, data_dir, mark_empty=True)
    return apply_fills(result.clean, plan, [MISSING])


def fill_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with gaps in high-variety text columns set to their mode."""
    result, plan = _planned(spark, data_dir)
    return apply_fills(result.clean, plan, [MODE])


def fill_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many values each column had filled, and by which method."""
    result, plan = _planned(spark, data_dir)
    log = _fill_log(result.clean, plan)
    spent(result.stored)
    return log


def order_cleaning_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fill: bool = True,
    fmt: str = "parquet",
) -> DataFrame:
    """The whole cleaning job: join, clean, split, report, fill and write.

    Writes ``clean_data`` (filled unless ``fill`` is false), ``incomplete``,
    ``summary``, ``missing_report`` (taken before filling) and ``fill_log`` to
    ``out_dir`` (default: a new run folder under the session's shared
    folder), each replaced on a rerun.  Returns ``clean_data`` as written.

    The joined rows feed four statistics passes and several writes, so they are
    stored for the job and deleted at its end.
    """
    out_dir = out_dir or run_dir(spark, "order_cleaning_report")
    result = cleaned_orders(spark, data_dir, store=True)
    clean = result.clean
    try:
        if fill:
            plan = plan_fills(clean, result.roles.dates, result.roles.amounts, _text_columns(result))
            final, log = apply_fills(clean, plan), _fill_log(clean, plan)
            report = missing_report_from_plan(spark, plan)
        else:
            report = _missing_report(clean)
            final = clean
            log = spark.createDataFrame([], "column string, method string, filled_values bigint")
        paths = write_tables(
            {
                "clean_data": final,
                "incomplete": result.incomplete,
                "summary": result.summary,
                "missing_report": report,
                "fill_log": log,
            },
            out_dir,
            fmt=fmt,
        )
    finally:
        spent(result.stored)
    return spark.read.format(fmt).load(paths["clean_data"])


def preview(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` filled clean rows with the smallest order ids, in order.

    A distributed top-k: each partition keeps its own k rows first.
    """
    result, plan = _planned(spark, data_dir)
    return apply_fills(result.clean, plan).orderBy("order_id").limit(k)
