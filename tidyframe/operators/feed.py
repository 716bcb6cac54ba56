"""Applying a change feed (inserts, partial updates, deletes) to a table.

Each change is ordered by ``(changed_at, feed_id)``.  Per key the table
keeps, for every field, the latest change that carried text for it, and the
latest delete; the current row follows from those.  Keeping the latest of
each is a maximum, which is associative, commutative and idempotent: changes
can arrive late, out of order or twice, batches can be replayed, and partial
results can be combined on each mapper before the shuffle.  Rows of the
starting table take part as the earliest change of their key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidyframe.functions.amounts import with_parsed_amounts
from tidyframe.functions.dates import with_parsed_dates
from tidyframe.functions.ids import coerce_id
from tidyframe.operators.ordering import _PID
from tidyframe.session import ensure_checkpoint_dir, shuffle_partitions

FIELDS = ["customer_id", "product_id", "quantity", "order_date"]
FIELD_TYPES = {"customer_id": "bigint", "product_id": "bigint", "quantity": "int", "order_date": "date"}
# The starting table's rows sort before every real change.
BASE_CHANGED_AT = "0001-01-01 00:00:00"
BASE_FEED_ID = -1


_AMOUNT = "_tf_quantity_amount"
_DATE = "_tf_order_date"


def with_quantity_amount(feed: DataFrame) -> DataFrame:
    """Stage the readings :func:`parsed_fields` needs: the amount reading of
    ``quantity`` and the date reading of ``order_date``, once per row."""
    staged = with_parsed_amounts(feed, {_AMOUNT: "quantity"})
    return with_parsed_dates(staged, {_DATE: "order_date"}, as_timestamp=False)


def parsed_fields() -> dict[str, Column]:
    """Feed text parsed: ids as whole numbers; quantity as a whole number or,
    failing that, an amount that comes out whole; the date as a date.

    Needs the column added by :func:`with_quantity_amount`.
    """
    amount = F.col(_AMOUNT)
    whole_amount = F.when(amount == F.floor(amount), amount.try_cast("bigint"))
    return {
        "customer_id": coerce_id("customer_id"),
        "product_id": coerce_id("product_id"),
        "quantity": F.coalesce(coerce_id("quantity"), whole_amount).try_cast("int"),
        "order_date": F.col(_DATE),
    }


def clean_feed(feed: DataFrame) -> DataFrame:
    """Feed records with their text fields parsed (no de-duplication)."""
    parsed = parsed_fields()
    return with_quantity_amount(feed).select(
        "feed_id", "order_id", "op",
        *[parsed[f].alias(f) for f in FIELDS],
        "changed_at", "received_at",
    )


def change_records(feed: DataFrame) -> DataFrame:
    """Raw feed rows as change records: key, order, delete flag, and per
    field a struct ``(changed_at, feed_id, value)`` that is null when the
    record carries no text for the field."""
    parsed = parsed_fields()
    seq = [F.col("changed_at"), F.col("feed_id")]
    cols = [
        F.col("order_id"),
        F.struct(*seq, (F.col("op") == "delete").alias("deleted")).alias("last_change"),
        F.when(F.col("op") == "delete", F.struct(*seq)).alias("last_delete"),
    ]
    for f in FIELDS:
        cols.append(
            F.when(F.col(f).isNotNull(), F.struct(*seq, parsed[f].alias("value"))).alias(f"{f}_change")
        )
    return with_quantity_amount(feed).select(*cols)


def base_records(table: DataFrame, *more: str) -> DataFrame:
    """Rows of the starting table as the earliest change of their key; every
    field counts as given, even when it is null.  Columns ``more`` stay."""
    seq = [F.lit(BASE_CHANGED_AT).cast("timestamp_ntz").alias("changed_at"), F.lit(BASE_FEED_ID).cast("bigint").alias("feed_id")]
    cols = [
        F.col("order_id"),
        F.struct(*seq, F.lit(False).alias("deleted")).alias("last_change"),
        F.lit(None).cast("struct<changed_at:timestamp_ntz,feed_id:bigint>").alias("last_delete"),
    ]
    for f in FIELDS:
        cols.append(F.struct(*seq, F.col(f).cast(FIELD_TYPES[f]).alias("value")).alias(f"{f}_change"))
    return table.select(*more, *cols)


STATE_COLUMNS = ["last_change", "last_delete", *[f"{f}_change" for f in FIELDS]]
_SEQ = "changed_at: timestamp_ntz, feed_id: bigint"
STATE_SCHEMA = ", ".join([
    "order_id bigint",
    f"last_change struct<{_SEQ}, deleted: boolean>",
    f"last_delete struct<{_SEQ}>",
    *[f"{f}_change struct<{_SEQ}, value: {FIELD_TYPES[f]}>" for f in FIELDS],
])


def merge_changes(records: DataFrame, *keys: str) -> DataFrame:
    """Combine change records (or earlier merged states) per order, or per ``keys``.

    One aggregation of maxima, so a key with very many changes is combined
    on every mapper before the shuffle.
    """
    return records.groupBy(*(keys or ["order_id"])).agg(*[F.max(c).alias(c) for c in STATE_COLUMNS])


def current_rows(state: DataFrame, keep_deleted: bool = False, keys: Sequence[str] = ("order_id",)) -> DataFrame:
    """The table implied by merged states, one per ``keys``: keys whose latest change is a
    delete are gone; each field comes from its latest given value after the
    latest delete."""
    def pick(f: str) -> Column:
        ch, dl = F.col(f"{f}_change"), F.col("last_delete")
        after = dl.isNull() | (F.struct(ch["changed_at"], ch["feed_id"]) > dl)
        return F.when(ch.isNotNull() & after, ch["value"]).cast(FIELD_TYPES[f]).alias(f)

    rows = state.select(*keys, *[pick(f) for f in FIELDS], F.col("last_change")["deleted"].alias("deleted"))
    return rows if keep_deleted else rows.where(~F.col("deleted")).drop("deleted")


def apply_feed(table: DataFrame, feed: DataFrame) -> DataFrame:
    """The table after every change of the feed, in change order.  Repeated
    deliveries of a record change nothing."""
    records = base_records(table).unionByName(change_records(feed))
    return current_rows(merge_changes(records))


def forward_fill_ordered(
    df: DataFrame,
    cols: Sequence[str],
    by: str,
    order: Sequence[str],
    num_partitions: int | None = None,
    following: str | None = None,
) -> DataFrame:
    """Carry each column's latest non-null value forward in ``order`` within
    each ``by`` key; leading nulls stay.

    Rows are range-partitioned on (key, order), so a key with very many rows
    spans several tasks.  Each task fills its own range.  Only a key that goes
    on in the next range needs more: the last value of its earlier ranges, a
    table of at most two rows per range, fills what remains.  Rows must be unique
    on (key, order), and those without a key drop out.
    ``following`` names a new column for the first ``order`` value of the key's
    next row, null in its last one.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or shuffle_partitions(spark)
    keys = [F.col(by), *[F.col(o) for o in order]]
    ranged = df.repartitionByRange(n, *keys).withColumn(_PID, F.spark_partition_id()).checkpoint(eager=True)
    local = W.partitionBy(_PID, by).orderBy(*order).rowsBetween(W.unboundedPreceding, 0)
    filled = ranged.withColumns({c: F.last(c, ignorenulls=True).over(local) for c in cols})
    if following:
        filled = filled.withColumn(following, F.lead(order[0]).over(W.partitionBy(_PID, by).orderBy(*order)))
    ends = ranged.groupBy(_PID).agg(F.array_distinct(F.array(F.min(by), F.max(by))).alias("_tf_ends"))
    crossing = ends.select(F.explode("_tf_ends").alias(by)).groupBy(by).count().where("count > 1").select(by)
    # Per range and key: the value at the last row where each column is given.
    tails = ranged.join(F.broadcast(crossing), by, "left_semi").groupBy(_PID, by).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.struct(*order))).alias(f"_tf_t_{c}") for c in cols],
        F.min(order[0]).alias("_tf_head"),
    )
    earlier = W.partitionBy(by).orderBy(_PID).rowsBetween(W.unboundedPreceding, -1)
    carry = tails.select(
        _PID, by,
        *[F.last(F.col(f"_tf_t_{c}"), ignorenulls=True).over(earlier).alias(f"_tf_c_{c}") for c in cols],
        F.lead("_tf_head").over(W.partitionBy(by).orderBy(_PID)).alias("_tf_next"),
    )
    out = filled.where(F.col(by).isNotNull()).join(F.broadcast(carry), [_PID, by], "left")
    if following:
        out = out.withColumn(following, F.coalesce(following, "_tf_next"))
    return out.withColumns({c: F.coalesce(F.col(c), F.col(f"_tf_c_{c}")) for c in cols}).drop(
        _PID, "_tf_next", *[f"_tf_c_{c}" for c in cols]
    )


def state_history(table: DataFrame, feed: DataFrame) -> DataFrame:
    """Every state each key has had: ``(order_id, valid_from, valid_to, fields)``.

    A key's moments are the distinct ``changed_at`` of its changes; its state
    at one is what :func:`apply_feed` would give with the changes up to then.
    States are maxima, so the state at a moment is the running maximum of what
    each moment brought.  Stored rows hold from the beginning (null
    ``valid_from``) to the key's first moment.  While a key is deleted it has
    no row; ``valid_to`` is null in a key's last state.
    """
    records = base_records(table).unionByName(change_records(feed))
    moments = (
        records.withColumn("valid_from", F.col("last_change")["changed_at"])
        .groupBy("order_id", "valid_from")
        .agg(*[F.max(c).alias(c) for c in STATE_COLUMNS])
    )
    states = forward_fill_ordered(moments, STATE_COLUMNS[1:], "order_id", ["valid_from"], following="valid_to")
    rows = current_rows(states, keys=["order_id", "valid_from", "valid_to"])
    stored = F.col("valid_from") == F.lit(BASE_CHANGED_AT).cast("timestamp_ntz")
    return rows.withColumn("valid_from", F.when(~stored, F.col("valid_from")))


def table_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """What turns ``old`` into ``new``: ``(key, op, columns of new, changed)``.

    Keys are unique in both tables.  ``op`` is ``insert``, ``update`` or
    ``delete``; ``changed`` names the columns an update changes, in ascending
    order.  Null equals null.  Rows that are equal in both give nothing.
    """
    columns = [c for c in new.columns if c != key]
    was, now = (df.select(key, F.struct(*columns).alias(name)) for df, name in ((old, "was"), (new, "now")))
    both = was.join(now, key, "full")
    differs = F.filter(
        F.array(*[F.when(~F.col(f"was.{c}").eqNullSafe(F.col(f"now.{c}")), F.lit(c)) for c in sorted(columns)]),
        lambda c: c.isNotNull(),
    )
    op = F.when(F.col("was").isNull(), "insert").when(F.col("now").isNull(), "delete").otherwise("update")
    changed = F.when(op == "update", differs).otherwise(F.array().cast("array<string>"))
    return both.select(key, op.alias("op"), "now.*", changed.alias("changed")).where("op <> 'update' OR size(changed) > 0")
