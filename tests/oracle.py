"""Compare a Spark result with the same question asked of DuckDB.

Tables under a data folder are registered in DuckDB as views under their own
names.  Rows are compared as multisets; numbers with a small tolerance.
"""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def _sortable(row):
    out = []
    for x in row:
        if x is None:
            out.append((0, ""))
        elif isinstance(x, (int, float)):
            out.append((1, f"{x:.6e}" if isinstance(x, float) else f"{x:025d}" if x >= 0 else f"-{-x:024d}"))
        else:
            out.append((2, str(x)))
    return tuple(out)


def same_value(a, b, rel=1e-9, abs_=1e-6) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a == b
    return a == b


def assert_same_rows(spark_df, sql: str, data_dir: str, ordered: bool = False, rel=1e-9, abs_=1e-6) -> None:
    cols, expected = duck_rows(sql, data_dir)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    got_n = [tuple(_norm(x) for x in r) for r in got]
    exp_n = [tuple(_norm(x) for x in r) for r in expected]
    if not ordered:
        got_n = sorted(got_n, key=_sortable)
        exp_n = sorted(exp_n, key=_sortable)
    for g, e in zip(got_n, exp_n):
        assert all(same_value(x, y, rel, abs_) for x, y in zip(g, e)), (g, e)
