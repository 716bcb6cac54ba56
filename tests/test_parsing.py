"""Hand-built cases for the text, date, id, amount and number-word readers."""

from __future__ import annotations

import datetime as dt

import pytest

from tidyframe.functions import (
    coerce_id,
    is_number_words,
    normalize_name,
    normalize_text,
    null_tokens_to_null,
    number_words_value,
    parse_amount,
    with_parsed_amounts,
    parse_date,
)


def _one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, x {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn("x")).collect()]


AMOUNTS = [
    ("3k", 3000.0), ("2.5k", 2500.0), ("3.5 K", 3500.0), ("₹640", 640.0), ("640rs", 640.0),
    ("9,000", 9000.0), ("₹ 3,500", 3500.0), ("Rs. 3,500", 3500.0), ("INR 3500", 3500.0),
    ("12 units", 12.0), ("12pcs", 12.0), ("nine hundred", 900.0), ("sixty four", 64.0),
    ("three thousand five hundred", 3500.0), ("2 m", 2000000.0), ("1.2m", 1200000.0),
    ("5kg", 5.0), ("-5", 5.0), ("10-20", 1020.0), ("12-17", 1217.0), ("1.2.3", None), ("n/a", None),
    ("tbd", None), ("  3500.00 ", 3500.0), (None, None), ("", None), ("twelve", 12.0), ("12.0", 12.0),
    ("1.23456789", 1.23456789), ("9" * 30 + "m", 1e36), ("zero hundred", 0.0), (" ".join(["hundred"] * 10), 1e20),
]


def test_parse_amount(spark):
    got = _one_col(spark, [a for a, _ in AMOUNTS], parse_amount)
    df = spark.createDataFrame([(i, a) for i, (a, _) in enumerate(AMOUNTS)], "i int, x string")
    assert [r.v for r in with_parsed_amounts(df, {"v": "x"}).orderBy("i").collect()] == got
    for (text, want), value in zip(AMOUNTS, got):
        assert value == pytest.approx(want) if want is not None else value is None, (text, value)


WORDS = [
    ("sixty four", 64), ("one thousand two hundred", 1200), ("Twenty-One", 21), (" nine hundred ", 900),
    ("three thousand five hundred", 3500), ("two million", 2000000), ("zero", 0), ("one and two", None),
    ("12", None), ("", None), (None, None), ("five hundred seventy", 570),
]


def test_number_words(spark):
    got = _one_col(spark, [w for w, _ in WORDS], number_words_value)
    assert got == [v for _, v in WORDS]
    flags = _one_col(spark, [w for w, _ in WORDS], is_number_words)
    assert flags == [v is not None for _, v in WORDS]


DATES = [
    ("2019-07-04", dt.date(2019, 7, 4)), ("2019/07/04", dt.date(2019, 7, 4)), ("jul 4 2019", dt.date(2019, 7, 4)),
    ("July 4 2019", dt.date(2019, 7, 4)), ("04-07-2019", dt.date(2019, 4, 7)), ("04/07/2019", dt.date(2019, 4, 7)),
    ("07-23-2019", dt.date(2019, 7, 23)), ("23-07-2019", dt.date(2019, 7, 23)), ("23/07/2019", dt.date(2019, 7, 23)),
    ("2019-02-30", None), ("junk", None), ("TBD", None), ("20231030", dt.date(2023, 10, 30)),
    ("30 Oct 2023", dt.date(2023, 10, 30)), ("  2023-10-30 ", dt.date(2023, 10, 30)), (None, None),
    ("12023-01-02", None), ("Sept 3 2020", None),
]


def test_parse_date(spark):
    got = _one_col(spark, [d for d, _ in DATES], parse_date)
    assert got == [v for _, v in DATES]


IDS = [("7", 7), (" 7 ", 7), ("7.0", 7), ("7.5", None), ("ID-7", None), ("x", None), ("", None), (None, None),
       ("-3", -3), ("99999999999999999999", None), ("123.00", 123)]


def test_coerce_id(spark):
    got = _one_col(spark, [i for i, _ in IDS], coerce_id)
    assert got == [v for _, v in IDS]


def test_text_normalisation(spark):
    values = ["  Ab C\t", "None", " NULL ", "\t", "", "n/a", None, "Lower  Vipork"]
    assert _one_col(spark, values, normalize_text) == ["ab c", "none", "null", "", "", "n/a", None, "lower  vipork"]
    assert _one_col(spark, values, null_tokens_to_null) == ["ab c", None, None, None, None, "n/a", None, "lower  vipork"]
    assert _one_col(spark, values, normalize_name) == ["ab c", "none", "null", None, None, "n/a", None, "lower vipork"]
    twice = spark.createDataFrame([(v,) for v in values], "x string").select(normalize_text("x").alias("x"))
    assert [r[0] for r in twice.select(normalize_text("x")).collect()] == _one_col(spark, values, normalize_text)


# ---------------------------------------------------------------- every real value against a plain-Python reading

import re
from decimal import Decimal

_UNITS = dict(
    zero=0, one=1, two=2, three=3, four=4, five=5, six=6, seven=7, eight=8, nine=9, ten=10, eleven=11, twelve=12,
    thirteen=13, fourteen=14, fifteen=15, sixteen=16, seventeen=17, eighteen=18, nineteen=19,
    twenty=20, thirty=30, forty=40, fifty=50, sixty=60, seventy=70, eighty=80, ninety=90,
)
_SCALES = dict(hundred=100, thousand=1000, million=1000000)
_SPACE = " \t\n\r\x0b\x0c"


def _py_words(text):
    t = text.strip(_SPACE).lower()
    if not t:
        return None
    words = re.split(r"[\s-]+", t)
    if not all(w in _UNITS or w in _SCALES for w in words):
        return None
    total, cur = 0, None
    for w in words:
        if w == "hundred":
            cur = (1 if cur is None else cur) * 100
        elif w in _SCALES:
            total += (1 if cur is None else cur) * _SCALES[w]
            cur = None
        else:
            cur = (cur or 0) + _UNITS[w]
    return total + (cur or 0)


def _py_amount(x):
    if x is None:
        return None
    t = x.strip(_SPACE).lower()
    is_k = re.search(r"[0-9][ \t\n\r\x0b\x0c]*k(?!\w)", t) is not None
    is_m = not is_k and re.search(r"[0-9][ \t\n\r\x0b\x0c]*m(?!\w)", t) is not None
    rest = re.sub(r"₹|rs\.?", "", t)
    words = _py_words(rest)
    if words is not None:
        return float(words)
    kept = re.sub(r"[^0-9.]", "", rest)
    if not re.search(r"[0-9]", kept) or kept.count(".") > 1:
        return None
    return float(Decimal(kept) * (1000 if is_k else 1000000 if is_m else 1))


def _py_id(x):
    if x is None:
        return None
    m = re.fullmatch(r"([+-]?[0-9]+)(\.0*)?", x.strip(_SPACE))
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**63) <= v < 2**63 else None


@pytest.mark.parametrize("table,col", [("products", "price"), ("products", "stock"), ("order_feed", "quantity")])
def test_amounts_on_every_value(spark, odd_dir, mid_dir, table, col):
    for d in (odd_dir, mid_dir):
        df = spark.read.parquet(f"{d}/{table}.parquet").select(col).distinct()
        rows = df.select(col, parse_amount(col).alias("v"), number_words_value(col).alias("w")).collect()
        for r in rows:
            want = _py_amount(r[col])
            assert (r["v"] is None and want is None) or r["v"] == pytest.approx(want), (r[col], r["v"], want)
            if r[col] is not None:
                assert r["w"] == _py_words(r[col]), (r[col], r["w"])


@pytest.mark.parametrize("col", ["customer_id", "product_id", "quantity"])
def test_ids_on_every_value(spark, odd_dir, col):
    df = spark.read.parquet(f"{odd_dir}/order_feed.parquet").select(col).distinct()
    for r in df.select(col, coerce_id(col).alias("v")).collect():
        assert r["v"] == _py_id(r[col]), r[col]
