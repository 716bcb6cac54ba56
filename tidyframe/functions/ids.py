"""Coercing id text to integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidyframe.functions.sqltext import quote, raw, trim_sql

# An optional sign, digits, and optionally a dot followed only by zeros.
WHOLE_NUMBER = r"^([+-]?\d+)(\.0*)?$"


def coerce_id_sql(expr: str) -> str:
    text = trim_sql(expr)
    return (
        f"CASE WHEN {text} RLIKE {raw(WHOLE_NUMBER)} "
        f"THEN TRY_CAST(regexp_extract({text}, {raw(WHOLE_NUMBER)}, 1) AS BIGINT) END"
    )


def coerce_id(name: str, data_type: T.DataType | None = None) -> Column:
    """Turn id text into a ``BIGINT``; anything that is not a whole number is null.

    ``'7'``, ``' 7 '`` and ``'7.0'`` give 7; ``'7.5'``, ``'ID-7'``, letters, empty
    text and values outside the 64-bit range give null.  Integer-typed input is
    passed through unchanged.
    """
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return F.col(name).cast("bigint")
    return F.expr(coerce_id_sql(quote(name)))
