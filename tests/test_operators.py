"""Distributed ordering and quantile operators against brute-force versions."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tidyframe.operators.ordering import global_dense_rank, group_dense_rank, number_rows, top_distinct
from tidyframe.operators.stats import approx_quantiles, exact_quantiles


def _values(seed, n=3000):
    rnd = random.Random(seed)
    # Many ties, a hot value holding a third of the rows, and some nulls.
    out = []
    for i in range(n):
        r = rnd.random()
        v = None if r < 0.05 else (7.0 if r < 0.38 else float(rnd.randint(-50, 400)))
        out.append((i, rnd.choice("abc"), v))
    return out


def test_global_dense_rank_matches_brute_force(spark):
    rows = _values(1)
    df = spark.createDataFrame(rows, "i long, g string, v double")
    got = {r["i"]: r["rnk"] for r in global_dense_rank(df, "v").collect()}
    distinct = sorted({v for _, _, v in rows if v is not None}, reverse=True)
    rank = {v: k + 1 for k, v in enumerate(distinct)}
    for i, _, v in rows:
        assert got[i] == (rank[v] if v is not None else len(distinct) + 1)


def test_group_dense_rank_and_top_distinct(spark):
    rows = _values(2)
    df = spark.createDataFrame(rows, "i long, g string, v double")
    got = {r["i"]: r["rnk"] for r in group_dense_rank(df, "v", ["g"]).collect()}
    for g in "abc":
        vals = sorted({v for _, gg, v in rows if gg == g and v is not None}, reverse=True)
        rank = {v: k + 1 for k, v in enumerate(vals)}
        for i, gg, v in rows:
            if gg == g:
                assert got[i] == (rank[v] if v is not None else len(vals) + 1)
    top = top_distinct(df, "v", 3).collect()
    best = sorted({v for _, _, v in rows if v is not None}, reverse=True)[:3]
    assert sorted({r["v"] for r in top}, reverse=True) == best
    assert len(top) == sum(1 for _, _, v in rows if v in best)


def test_exact_quantiles_match_numpy(spark):
    rows = _values(3)
    df = spark.createDataFrame(rows, "i long, g string, v double")
    qs = [0.25, 0.5, 0.75]
    got = {r["g"]: r for r in exact_quantiles(df, "v", qs, by=["g"]).collect()}
    for g in "abc":
        vals = np.array([v for _, gg, v in rows if gg == g and v is not None])
        for q in qs:
            assert got[g][f"q{int(q * 100)}"] == pytest.approx(np.quantile(vals, q))
        assert got[g]["n"] == len(vals)
    whole = exact_quantiles(df, "v", [0.5]).first()
    assert whole["q50"] == pytest.approx(np.median([v for _, _, v in rows if v is not None]))


def test_approx_quantiles_within_rank_error(spark):
    rows = _values(4)
    df = spark.createDataFrame(rows, "i long, g string, v double")
    got = approx_quantiles(df, "v", [0.25, 0.5, 0.75], relative_error=0.001).first()
    vals = sorted(v for _, _, v in rows if v is not None)
    n = len(vals)
    for q, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
        target = int(np.ceil(q * n))
        lo, hi = vals[max(0, target - 1 - int(np.ceil(0.01 * n)))], vals[min(n - 1, target - 1 + int(np.ceil(0.01 * n)))]
        assert lo <= got[name] <= hi


def test_number_rows_is_a_permutation_in_order(spark):
    rows = [(i, f"k{(i * 7919) % 500:04d}") for i in range(2000)]
    df = spark.createDataFrame(rows, "i long, k string")
    got = number_rows(df, ["k"], start=10).collect()
    assert sorted(r["_row_number"] for r in got) == list(range(10, 2010))
    ordered = sorted(got, key=lambda r: r["_row_number"])
    assert [r["k"] for r in ordered] == sorted(r["k"] for r in got)


def test_skew_safe_join_equals_plain_join(spark):
    from tidyframe.operators.joins import hot_keys, skew_safe_join

    # A third of the fact rows share one key; many have no key, some no match.
    fact = spark.createDataFrame(
        [(i, 1 if i % 3 == 0 else (None if i % 7 == 0 else i % 50 + 2)) for i in range(6000)], "row long, k long"
    )
    dim = spark.createDataFrame([(k, f"d{k}") for k in [*range(1, 40), 1, None]], "k long, label string")
    assert {r["k"]: r["_tf_parts"] for r in hot_keys(fact, "k", 500).collect()} == {1: 4, None: 2}
    for how in ("left", "inner"):
        want = sorted(map(tuple, fact.join(dim, "k", how).select("row", "k", "label").collect()), key=str)
        for limit, row_id in ((500, "row"), (10, None), (10_000, "row")):
            joined = skew_safe_join(fact, dim, "k", how=how, row_id=row_id, rows_per_part=limit)
            assert joined.columns == ["k", "row", "label"]
            assert sorted(map(tuple, joined.select("row", "k", "label").collect()), key=str) == want


def test_components_on_a_long_chain_and_a_star(spark):
    from tidyframe.operators.matching import connected_components

    # A chain 0-1-2-...-199 (each link its own group), a star around 1000, and a lone pair.
    chain = [(i, f"c{i}") for i in range(200)] + [(i + 1, f"c{i}") for i in range(199)]
    star = [(1000, f"s{j}") for j in range(50)] + [(1001 + j, f"s{j}") for j in range(50)]
    rows = chain + star + [(5000, "p"), (5001, "p")]
    df = spark.createDataFrame(rows, "node long, group string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert all(got[i] == 0 for i in range(200))
    assert all(got[1000 + j] == 1000 for j in range(51))
    assert got[5000] == got[5001] == 5000
