"""Reading free-form amounts: currency marks, separators, units, k/m suffixes
and English number words.

The whole parser is one native expression: regex tests and removals, a
number-word fold with ``aggregate`` over the split words, and casts that give
null instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidyframe.functions.sqltext import lower_sql, quote, raw, trim_sql

# English number words: the value each one adds to the current group.
UNIT_WORDS = {
    "zero": 0, "one": 1, "two": 2, "three": 3, "four": 4, "five": 5, "six": 6,
    "seven": 7, "eight": 8, "nine": 9, "ten": 10, "eleven": 11, "twelve": 12,
    "thirteen": 13, "fourteen": 14, "fifteen": 15, "sixteen": 16,
    "seventeen": 17, "eighteen": 18, "nineteen": 19,
    "twenty": 20, "thirty": 30, "forty": 40, "fifty": 50, "sixty": 60,
    "seventy": 70, "eighty": 80, "ninety": 90,
}
# Multiplier words: "hundred" scales the current group; the others close it
# into the running total.
SCALE_WORDS = {"hundred": 100, "thousand": 1000, "million": 1000000}

# A digit followed by optional spaces and a word-final suffix letter.
K_SUFFIX = r"\d\s*k(?![\p{L}\p{N}_])"
M_SUFFIX = r"\d\s*m(?![\p{L}\p{N}_])"
# Currency marks removed before reading: the rupee sign, "rs." and "rs".
CURRENCY = r"₹|rs\.?"
WORD_SPLIT = r"(?U)[\s-]+"


def _units_map() -> str:
    return "map(" + ", ".join(f"'{w}', {v}L" for w, v in UNIT_WORDS.items()) + ")"


def _words_sql(expr: str) -> str:
    return f"split({lower_sql(trim_sql(expr))}, {raw(WORD_SPLIT)})"


def is_number_words_sql(expr: str) -> str:
    known = ", ".join(f"'{w}'" for w in [*UNIT_WORDS, *SCALE_WORDS])
    return f"coalesce({trim_sql(expr)} != '' AND forall({_words_sql(expr)}, w -> w IN ({known})), false)"


def _fold_sql(words: str) -> str:
    """Value of an array of number words as a double, which never overflows.
    ``cur`` is null until the current group has a number, so a zero counts."""
    group = "coalesce(acc.cur, 1D)"
    step = (
        "(acc, w) -> CASE "
        f"WHEN w = 'hundred' THEN named_struct('total', acc.total, 'cur', {group} * 100D) "
        f"WHEN w = 'thousand' THEN named_struct('total', acc.total + {group} * 1000D, 'cur', CAST(NULL AS DOUBLE)) "
        f"WHEN w = 'million' THEN named_struct('total', acc.total + {group} * 1000000D, 'cur', CAST(NULL AS DOUBLE)) "
        f"ELSE named_struct('total', acc.total, 'cur', coalesce(acc.cur, 0D) + element_at({_units_map()}, w)) END"
    )
    start = "named_struct('total', 0D, 'cur', CAST(NULL AS DOUBLE))"
    return f"aggregate({words}, {start}, {step}, acc -> acc.total + coalesce(acc.cur, 0D))"


def _number_sql(kept: str, is_k: str, is_m: str) -> str:
    """Digits and dots read as a double at full precision, scaled by its exponent."""
    scale = f"CASE WHEN {is_k} THEN 'e3' WHEN {is_m} THEN 'e6' ELSE '' END"
    readable = f"{kept} RLIKE {raw(r'^[0-9]*[.]?[0-9]*$')} AND {kept} RLIKE {raw('[0-9]')}"
    return f"CASE WHEN {readable} THEN TRY_CAST(concat({kept}, {scale}) AS DOUBLE) END"


def number_words_value_sql(expr: str) -> str:
    return f"CASE WHEN {is_number_words_sql(expr)} THEN TRY_CAST({_fold_sql(_words_sql(expr))} AS BIGINT) END"


def parse_amount_sql(expr: str) -> str:
    text = lower_sql(trim_sql(expr))
    rest = f"regexp_replace({text}, {raw(CURRENCY)}, '')"
    kept = f"regexp_replace({rest}, {raw('[^0-9.]')}, '')"
    number = _number_sql(kept, f"({text} RLIKE {raw(K_SUFFIX)})", f"({text} RLIKE {raw(M_SUFFIX)})")
    return (
        f"CASE WHEN {expr} IS NULL THEN CAST(NULL AS DOUBLE) "
        f"WHEN {is_number_words_sql(rest)} THEN {_fold_sql(_words_sql(rest))} ELSE {number} END"
    )


def is_number_words(name: str) -> Column:
    """True when the trimmed text is one or more number words and nothing else."""
    return F.expr(is_number_words_sql(quote(name)))


def number_words_value(name: str) -> Column:
    """Value of English number words (``'sixty four'`` is 64); null when the
    text holds anything else.

    Tens and units add to the current group, ``hundred`` multiplies the group,
    ``thousand`` and ``million`` multiply it and move it into the total.
    """
    return F.expr(number_words_value_sql(quote(name)))


def parse_amount(name: str) -> Column:
    """Parse an amount typed as free text into a ``DOUBLE``.

    Steps: lower-case and trim; note a ``k`` or else ``m`` suffix after a digit;
    remove currency marks; if only number words remain, return their value
    unscaled; otherwise keep only digits and dots, read a decimal (null when
    there are none or more than one dot) and scale it by 1,000 or 1,000,000.
    Signs are lost and separate digit runs merge (``'12-17'`` reads 1217).
    """
    return F.expr(parse_amount_sql(quote(name)))


def with_parsed_amounts(df, targets: dict[str, str]):
    """Add or replace columns with amounts read from text columns,
    ``{output: source}``, with the same rules as :func:`parse_amount`.

    The reading is staged as intermediate columns (trimmed text, lower-cased
    text, suffix flags, text without currency, kept digits, split words), so
    every regex runs once per value; Spark does not inline an expensive
    intermediate column that is read more than once.
    """
    from tidyframe.functions.sqltext import quote as q

    stage = {}
    for i, (out, src) in enumerate(targets.items()):
        stage[i] = {k: f"_tf_amt{i}_{k}" for k in ["trim", "text", "k", "m", "rest", "rtrim", "kept", "words", "isw"]}
    df = df.withColumns({s["trim"]: F.expr(trim_sql(q(src))) for s in stage.values()})
    df = df.withColumns({s["text"]: F.expr(lower_sql(q(s["trim"]))) for s in stage.values()})
    df = df.withColumns(
        {
            **{s["k"]: F.expr(f"{q(s['text'])} RLIKE {raw(K_SUFFIX)}") for s in stage.values()},
            **{s["m"]: F.expr(f"{q(s['text'])} RLIKE {raw(M_SUFFIX)}") for s in stage.values()},
            **{s["rest"]: F.expr(f"regexp_replace({q(s['text'])}, {raw(CURRENCY)}, '')") for s in stage.values()},
        }
    )
    df = df.withColumns(
        {
            **{s["rtrim"]: F.expr(trim_sql(q(s["rest"]))) for s in stage.values()},
            **{s["kept"]: F.expr(f"regexp_replace({q(s['rest'])}, {raw('[^0-9.]')}, '')") for s in stage.values()},
        }
    )
    known = ", ".join(f"'{w}'" for w in [*UNIT_WORDS, *SCALE_WORDS])
    df = df.withColumns({s["words"]: F.expr(f"split({q(s['rtrim'])}, {raw(WORD_SPLIT)})") for s in stage.values()})
    df = df.withColumns(
        {s["isw"]: F.expr(f"coalesce({q(s['rtrim'])} != '' AND forall({q(s['words'])}, w -> w IN ({known})), false)") for s in stage.values()}
    )
    finals = {}
    for i, (out, src) in enumerate(targets.items()):
        s = stage[i]
        number = _number_sql(q(s["kept"]), q(s["k"]), q(s["m"]))
        finals[out] = F.expr(
            f"CASE WHEN {q(src)} IS NULL THEN CAST(NULL AS DOUBLE) "
            f"WHEN {q(s['isw'])} THEN {_fold_sql(q(s['words']))} ELSE {number} END"
        )
    df = df.withColumns(finals)
    return df.drop(*[c for s in stage.values() for c in s.values()])
