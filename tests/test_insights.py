"""Business views against SQL or brute-force versions; sketches against
exact answers; the category model against held-out rows."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tidyframe.plans import model as mdl
from tidyframe.plans.workforce import employee_departments


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def _within_rank(values, got, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = math.ceil(0.01 * n)
    lo, hi = values[max(0, target - 1 - slack)], values[min(n - 1, target - 1 + slack)]
    return lo <= got <= hi


def test_category_model_beats_majority_on_held_out_rows(spark, mid_dir):
    rows = mdl.labelled_products(spark, mid_dir).where(F.col("category").isNotNull() & F.col("name_text").isNotNull())
    train, test = rows.randomSplit([0.8, 0.2], seed=7)
    model = mdl.fit_category_model(train)
    pred = mdl.predict_categories(model, test.withColumnRenamed("category", "truth"))
    scored = pred.select((F.col("predicted_category") == F.col("truth")).cast("int").alias("hit")).toPandas()
    majority = test.groupBy("category").count().orderBy(F.desc("count")).first()["count"] / test.count()
    assert scored["hit"].mean() > majority


def test_category_accuracy_equals_learning_anew_without_each_row(spark):
    """Made-up products: shared words, copies, null names and a category with one row."""
    rows = [("red shoe", "wear"), ("blue shoe", "wear"), ("red shirt", "wear"), ("red phone", "tech"), ("blue phone phone", "tech"),
            ("phone case", "tech"), ("red shoe", "wear"), ("odd thing", "rare"), (None, "tech"), ("", "wear"), ("case", "wear"), ("case", "tech")]

    def predict(others, name):
        usable = [(n.split(), c) for n, c in others if n is not None]
        vocabulary = {w for n, _ in [*others] if n is not None for w in n.split()}
        scores = []
        for c in sorted({c for _, c in usable}):
            words = Counter(w for n, k in usable if k == c for w in n)
            score = math.log(sum(k == c for _, k in usable) + 1)
            known = sum(words.values()) + len(vocabulary)
            score += sum(math.log((words[w] + 1) / known) for w in (name or "").split())
            scores.append((-round(score, 9), c))
        return min(scores)[1]

    got = {(r["name_text"], r["category"]): (r["n"], r["predicted"]) for r in mdl.leave_one_out(
        spark.createDataFrame(rows, "name_text string, category string")).collect()}
    for i, row in enumerate(rows):
        assert got[row] == (rows.count(row), predict(rows[:i] + rows[i + 1 :], row[0])), row
    alone = mdl.leave_one_out(spark.createDataFrame(rows[:1], "name_text string, category string")).collect()
    assert [r["predicted"] for r in alone] == [None]


def test_category_accuracy_beats_always_guessing_the_commonest(spark, odd_dir):
    rows = mdl.category_imputation_accuracy(spark, odd_dir).collect()
    assert sum(r["correct"] for r in rows) > max(r["tested"] for r in rows)
    assert all(r["correct"] <= min(r["tested"], r["predicted"]) for r in rows)
