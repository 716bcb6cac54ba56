"""Small helpers for writing column expressions as Spark SQL text.

A large expression built call by call from Python costs one round trip to
the JVM per node; the same expression written as SQL text is parsed in one
call.  The functions in this package therefore build SQL text and return
``F.expr(...)``.
"""

from __future__ import annotations


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def raw(pattern: str) -> str:
    """A regex or text as a raw SQL string literal (no escape processing)."""
    if "'" in pattern:
        raise ValueError("patterns with single quotes are not supported")
    return "r'" + pattern + "'"


def text_list(values) -> str:
    """Values as a list of SQL string literals."""
    return ", ".join(raw(v) for v in values)


# Trim Unicode white space (spaces, tabs, line breaks, ...) at both ends.
def trim_sql(expr: str) -> str:
    return f"regexp_replace(CAST({expr} AS STRING), {raw(r'(?U)^\s+|\s+$')}, '')"


_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def lower_sql(expr: str) -> str:
    """Unicode lower-case.  Pure-ASCII text, the common case, takes a plain
    character translation; full Unicode case mapping is much slower and is
    kept for text that needs it.  Both give the same result."""
    return (
        f"CASE WHEN {expr} RLIKE {raw(r'^[\x00-\x7F]*$')} "
        f"THEN translate({expr}, '{_UPPER}', '{_LOWER}') ELSE lower({expr}) END"
    )
