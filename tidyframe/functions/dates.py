"""Reading dates typed in mixed formats.

A general date guesser runs per value in Python.  Here each accepted spelling
is one (shape, pattern) pair and the first pair that yields a real calendar
date wins, all as one native expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidyframe.functions.sqltext import quote, raw, trim_sql

_MON = r"[A-Za-z]{3}"
_MONTH = r"[A-Za-z]{3,9}"

# Accepted spellings, in the order they are tried: (shape of the text, Spark pattern).
# Years have four digits, months and days one or two.  Ambiguous day-month text
# is therefore read month first.
DATE_FORMATS: list[tuple[str, str]] = [
    (r"^\d{4}-\d{1,2}-\d{1,2}$", "yyyy-M-d"),
    (r"^\d{4}/\d{1,2}/\d{1,2}$", "yyyy/M/d"),
    (r"^\d{1,2}-\d{1,2}-\d{4}$", "M-d-yyyy"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy"),
    (r"^\d{1,2}-\d{1,2}-\d{4}$", "d-M-yyyy"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "d/M/yyyy"),
    (rf"^{_MON} \d{{1,2}} \d{{4}}$", "MMM d yyyy"),
    (rf"^{_MONTH} \d{{1,2}} \d{{4}}$", "MMMM d yyyy"),
    (rf"^\d{{1,2}} {_MON} \d{{4}}$", "d MMM yyyy"),
    (r"^\d{8}$", "yyyyMMdd"),
]


def parse_date_sql(expr: str) -> str:
    text = trim_sql(expr)
    tries = [f"CASE WHEN {text} RLIKE {raw(shape)} THEN try_to_date({text}, '{pattern}') END" for shape, pattern in DATE_FORMATS]
    return "coalesce(" + ", ".join(tries) + ")"


def parse_date(name: str) -> Column:
    """Parse date text into a ``DATE``; unreadable or impossible dates give null.

    Date-typed or timestamp-typed input should be cast directly instead.
    """
    return F.expr(parse_date_sql(quote(name)))


def parse_date_ts(name: str) -> Column:
    """:func:`parse_date` at midnight, as ``TIMESTAMP_NTZ``."""
    return F.expr(f"CAST({parse_date_sql(quote(name))} AS TIMESTAMP_NTZ)")


def with_parsed_dates(df, targets: dict[str, str], as_timestamp: bool = True):
    """Add or replace columns with dates read from text columns,
    ``{output: source}``, with the rules of :func:`parse_date`.

    The trimmed text is staged as its own column, so the ten spellings are
    tried against it without trimming again.  Dates come out at midnight as
    ``TIMESTAMP_NTZ``, or as ``DATE`` when ``as_timestamp`` is false.
    """
    temps = {out: f"_tf_date_{i}" for i, out in enumerate(targets)}
    df = df.withColumns({temps[out]: F.expr(trim_sql(quote(src))) for out, src in targets.items()})
    finals = {}
    for out in targets:
        t = quote(temps[out])
        tries = [f"CASE WHEN {t} RLIKE {raw(shape)} THEN try_to_date({t}, '{pattern}') END" for shape, pattern in DATE_FORMATS]
        sql = "coalesce(" + ", ".join(tries) + ")"
        finals[out] = F.expr(f"CAST({sql} AS TIMESTAMP_NTZ)" if as_timestamp else sql)
    return df.withColumns(finals).drop(*temps.values())
