"""Filter audit, ranked search and vector search against brute force, on small
made-up rows with odd ones among them."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from tidyframe.llm import filter_audit, ranked_search, vector_index

DOCS = "doc_id long, text string, lang string, mask string, prefix int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def rows():
    """Invented texts that share words and beginnings, with copies, nulls,
    blanks, a very long one, and rows without an id."""
    rng = random.Random(3)
    words = ["".join(rng.choice("aeilnorst") for _ in range(rng.randint(1, 6))) for _ in range(150)] + ["Über", "x#1", "A|B"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.choice([2, 40, 230, 400]))) for _ in range(70)]
    opening = " ".join(rng.choice(words) for _ in range(900))
    texts += [opening + end for end in ("", " a", " b", " a c")] * 3
    texts += [texts[2]] * 9 + [None, "", "", " \n", "THE END", "a-b_c a", " ".join(rng.choice(words) for _ in range(30_000))]
    rng.shuffle(texts)
    out = [(i * 3, text, ("en", "de", None, "")[i % 4], "m", i) for i, text in enumerate(texts)]
    return [*out, out[4], (None, texts[1], "en", None, None), (None, "only here", "en", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def failed_filters(rows):
    """The letters of the filters that each row fails, from their definitions."""
    low = {}
    for key, text, *_ in rows:
        if key is not None:
            low[text or ""] = min(low.get(text or "", key), key)
    for key, text, *_ in rows:
        text = text or ""
        words = WORD.findall(text)
        yield "".join(letter for letter, bad in zip("ABCDE", (
            len(words) < 200,
            100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            re.search(r"[#$%&*|]", text),
            text in low and (key is None or low[text] < key),
        ), strict=True) if bad)


def test_filter_audit_matches_applying_every_order(spark, rows, docs, monkeypatch):
    monkeypatch.setattr(filter_audit, "TASK_BYTES", 2000)  # many ranges, and crowded beginnings
    marks = [(row[0], i % 2, int(i % 5 == 0)) for i, row in enumerate(rows[:40])] + [(rows[0][0], 0, 0), (-1, 1, 1)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    got = {(r["part"], r["filter_order"], r["step"]): r for r in filter_audit.audit_filters(filter_audit.filter_masks(docs), labels).collect()}
    known = {key: (quality, toxic) for key, quality, toxic in reversed(marks)}
    parts: dict[str, list] = {}
    for row, failed in zip(rows, failed_filters(rows), strict=True):
        parts.setdefault(row[2] or "", []).append((failed, *known.get(row[0], (0, 0))))
    assert len(got) == len(parts) * 600
    for part, members in parts.items():
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = members
            for step, letter in enumerate(order, 1):
                gone = [m for m in left if letter in m[0]]
                left = [m for m in left if letter not in m[0]]
                shapley[letter] += len(gone)
                r = got[part, "".join(order), step]
                assert (r["kept"], r["removed"]) == (len(left), len(gone))
                assert r["redundant"] == sum(letter in m[0] for m in members) - len(gone)
                assert r["unique_fails"] == sum(m[0] == letter for m in members)
                assert (r["good_lost"], r["toxic_lost"]) == (sum(m[1] for m in gone), sum(m[2] for m in gone))
        for order in permutations("ABCDE"):
            for step, letter in enumerate(order, 1):
                assert got[part, "".join(order), step]["shapley"] == shapley[letter]


def test_filter_audit_of_nothing(spark):
    docs = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(filter_audit.filter_masks(docs), labels).count() == 0


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def ranked(rows, queries, top):
    """Every document scored for every query, straight from the formula."""
    docs = [(key, Counter(terms_of(text))) for key, text, *_ in rows]
    docs = [(key, counts, sum(counts.values())) for key, counts in docs if counts]
    size, df = sum(n for *_, n in docs), Counter(t for _, counts, _ in docs for t in counts)
    out = set()
    for item, text in queries:
        scores = []
        for key, counts, n in docs:
            m = 75 + 25 * n * len(docs) // size
            score = sum(
                math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * m))
                for t in terms_of(text) if t in counts
            )
            if score > 0 and key is not None:
                scores.append((-score, key))
        out |= {(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:top], 1)}
    return out


@pytest.mark.parametrize("block", [1, 16 << 20])
def test_ranked_search_matches_scoring_everything(spark, rows, docs, monkeypatch, block):
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", block)
    monkeypatch.setattr(ranked_search, "PASS_TERMS", 200)
    rng = random.Random(9)
    texts = [row[1] for row in rows if row[1]]
    queries = [(i, " ".join(rng.choices(rng.choice(texts).split() or ["a"], k=2) * 2 + rng.choices(texts[i % 20].split() or ["b"], k=2))) for i in range(40)]
    queries += [(100, None), (101, ""), (102, "absent"), (103, texts[5]), (None, "the end")]
    asked = spark.createDataFrame([*queries, queries[0]], "item_id long, text string")
    found = ranked_search.search(docs, asked, top=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, ranked(rows, queries, 7)))


def test_ranked_search_of_nothing(spark, docs):
    none = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.search(docs, none).count() == 0
    assert ranked_search.search(docs.limit(0), some).count() == 0


def vectors_near(points, query, own, nearest):
    """True neighbours by comparing with every vector."""
    apart = sorted((math.dist(query, vector), key) for key, vector in points if key != own)
    return apart[:nearest]


def test_nearest_vectors_find_nearly_all_true_neighbours(spark, monkeypatch):
    monkeypatch.setattr(vector_index, "PART", 300)
    monkeypatch.setattr(vector_index, "SAMPLE", 1000)
    rng = np.random.default_rng(4)
    middles = rng.normal(size=(12, 16))
    plain = [(i, (middles[i % 12] + rng.normal(size=16) * 0.4).tolist()) for i in range(2000)]
    plain += [(i, plain[40][1]) for i in range(2000, 2600)]  # one vector very often
    odd = [(3000, None), (3020, [0.0] * 16), (3040, [None] + [1.0] * 15), (3060, [math.inf] * 16), (3080, [1.0, 2.0]), (None, plain[0][1]), plain[20]]
    table = spark.createDataFrame(plain + odd, "vec_id long, embedding array<double>")
    got: dict[int, list] = {}
    for r in vector_index.nearest_neighbours(table, every=20).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
        assert r["rank"] == len(got[r["query_id"]])
    assert set(got) == set(range(0, 2600, 20))
    hits = 0
    for query, found in got.items():
        true = vectors_near(plain, plain[query][1], query, 10)
        assert found == sorted(found) and len(found) == 10
        assert all(math.isclose(score, math.dist(plain[query][1], plain[key][1]), abs_tol=1e-12) for score, key in found)
        hits += len({key for _, key in true} & {key for _, key in found})
    assert hits >= 0.93 * 10 * len(got)
    assert [key for _, key in got[2000]] == [40, *range(2001, 2010)]


def test_nearest_vectors_of_few_or_none(spark):
    schema = "vec_id long, embedding array<float>"
    assert vector_index.nearest_neighbours(spark.createDataFrame([], schema)).count() == 0
    assert vector_index.nearest_neighbours(spark.createDataFrame([(0, [1.0, 0.0])], schema)).count() == 0
    pair = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.0])], schema)
    assert [tuple(r)[:3] for r in vector_index.nearest_neighbours(pair).orderBy("rank").collect()] == [(0, 1, 2), (0, 2, 1)]
