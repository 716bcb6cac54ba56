"""Text normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidyframe.functions.sqltext import lower_sql, quote, raw, text_list, trim_sql

# Placeholder spellings that mean "no value" once text is trimmed and lower-cased.
NULL_TOKENS = ["none", "nan", "null", ""]


def normalize_text_sql(expr: str) -> str:
    return lower_sql(trim_sql(expr))


def null_tokens_sql(expr: str) -> str:
    norm = normalize_text_sql(expr)
    return f"CASE WHEN {norm} IN ({text_list(NULL_TOKENS)}) THEN NULL ELSE {norm} END"


def normalize_name_sql(expr: str) -> str:
    squeezed = f"regexp_replace({normalize_text_sql(expr)}, {raw(r'(?U)\s+')}, ' ')"
    return f"CASE WHEN {squeezed} = '' THEN NULL ELSE {squeezed} END"


def normalize_text(name: str) -> Column:
    """Trim white space at both ends, then lower-case.  Inner spaces and nulls stay.

    Idempotent, and insensitive to the case of its input.
    """
    return F.expr(normalize_text_sql(quote(name)))


def null_tokens_to_null(name: str) -> Column:
    """Normalise text, then turn placeholder tokens (``none``, ``nan``, ``null``,
    empty or blank text) into a real null."""
    return F.expr(null_tokens_sql(quote(name)))


def normalize_name(name: str) -> Column:
    """Normalise text and collapse inner runs of white space to one space;
    empty results become null."""
    return F.expr(normalize_name_sql(quote(name)))
