"""Corpus operators against brute force, on small made-up texts with odd rows."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
import zlib
from collections import Counter
from functools import lru_cache
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidyframe.llm import (
    decontamination,
    language_id,
    mixing,
    ngram_join,
    personal_data,
    perspectives,
    quality_forest,
    secrets,
    sharding,
)
from tidyframe.llm.storage import BLOCK, spans_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, _tokens int, row int"


def sentence(rng: random.Random, size: int) -> list[str]:
    return ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 6))) for _ in range(size)]


@pytest.fixture(scope="module")
def rows():
    """Invented texts: plain ones, near copies, repeated rows, nulls, blanks and a long one."""
    rng = random.Random(5)
    texts = [" ".join(sentence(rng, rng.choice([3, 30, 80, 200]))) for _ in range(60)]
    for base in texts[:12]:
        words = base.split()
        words[rng.randrange(len(words))] = "changed"
        texts += [" ".join(words), base.upper()]
    texts += [None, "", " \n\t", "one", "one", "123 456", " ".join(sentence(rng, 20_000)), texts[3], texts[3]]
    out = [(i, text, "xx" if i % 3 else None, f"s{i % 4}" if i % 7 else None, i, i) for i, text in enumerate(texts)]
    return [*out, out[5], out[5], (None, texts[7], None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lowered(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def test_near_duplicates_equal_brute_force(docs, rows, empty):
    sets = {}
    for i, text, *_ in rows:
        words = lowered(text)
        whole = {tuple(words)} if words else set()
        sets[i] = {tuple(words[j : j + 5]) for j in range(len(words) - 4)} or whole
    known = sorted(i for i in sets if i is not None)
    label = {i: i for i in known}
    for _ in known:
        for i in known:
            for j in known:
                both = len(sets[i] & sets[j])
                if both and 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both):
                    label[i] = min(label[i], label[j])
        if all(label[label[i]] == label[i] for i in known):
            break
    found = ngram_join.link_near_duplicates(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        if row.doc_id is not None:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), label[row.doc_id])
    kept = ngram_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(label.values()))
    assert ngram_join.link_near_duplicates(empty).count() == 0


def test_common_passage_does_not_link(spark):
    rng = random.Random(3)
    shared = sentence(rng, 60)
    texts = [(i, " ".join(sentence(rng, 25) + shared + sentence(rng, 25))) for i in range(40)]
    found = ngram_join.link_near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"))
    assert all(r.component_id == r.doc_id for r in found.collect())


def test_texts_made_from_one_are_not_all_compared(spark, monkeypatch):
    rng, compared, linked = random.Random(3), [], ngram_join._linked
    places, edits = range(4, 148, 6), [{}]
    for i in range(1, 181):  # most change up to three words; thirty change six, two of them as others do
        some = rng.sample(places, rng.choice([1, 2, 3]) if i <= 150 else 6)
        edits.append({j: "v" if i > 150 and k < 2 else f"v{i}" for k, j in enumerate(some)})
    edits += [{**edits[i], 0: f"v{i}"} for i in (160, 170)]  # alike, but far from the first
    texts = [[f"{e[j]}w{j}" if j in e else f"w{j}" for j in range(150)] for e in edits]
    sets = [{tuple(t[i : i + 5]) for i in range(146)} for t in texts]
    low = list(range(len(sets)))
    for i, j in combinations(range(len(sets)), 2):
        if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            a, b = sorted((low[i], low[j]))
            low = [a if x == b else x for x in low]
    monkeypatch.setattr(ngram_join, "_linked", lambda pairs, *rest: compared.append(pairs.count()) or linked(pairs, *rest))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in ngram_join.link_near_duplicates(docs).collect()}
    assert found == dict(enumerate(low)) and low[181:] == [160, 170]
    assert sum(compared) < 10 * len(texts)


def test_shards_hold_every_row_once(docs, rows, empty, scratch):
    placed = sharding.write_shuffled(docs, f"{scratch}/a", shards=7).collect()
    assert Counter(r.text for r in placed) == Counter(r[1] for r in rows)
    sizes = Counter(r.shard for r in placed)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in placed if r.shard == shard) == list(range(size))
    assert sharding.write_shuffled(empty, f"{scratch}/b").count() == 0


def test_mix_keeps_every_document_within_the_limit(docs, rows, empty):
    mixed = mixing.mix_sources(docs, max_repetition=2.0)
    assert mixed.columns[: len(docs.columns)] == docs.columns
    uses = Counter(r.doc_id for r in mixed.select(mixed.columns[0]).collect())
    given = Counter(r[0] for r in rows)
    assert all(given[i] <= uses[i] <= 2 * given[i] for i in given)
    assert mixing.mix_sources(empty).count() == 0


def test_mix_stays_within_the_limit_whatever_the_budget(docs, rows):
    given, size = Counter(r[0] for r in rows), sum(max(1, len(WORD.findall(r[1] or ""))) for r in rows)
    for budget in (size // 3, 10 * size):
        mixed = mixing.mix_sources(docs, budget=budget, max_repetition=1.5)
        uses = Counter(r[0] for r in mixed.select("doc_id").collect())
        assert all(n <= 2 * given[i] for i, n in uses.items())
        spent = mixed.groupBy().sum(mixed.columns[-5]).first()[0]
        assert spent <= 1.1 * min(budget, 1.5 * size)


def test_columns_with_the_names_of_added_ones_stay(spark, scratch):
    names = ["_lang_pred", "_score", "_tokens", "_block", "_bucket", "_place", "_at", "_bits"]
    values = spark.range(20).selectExpr("id AS doc_id", "'some words here' || id AS text", "'xx' AS lang", "'s' AS source", *[f"id * 7 AS {c}" for c in names])
    tagged = language_id.tag_languages(values, language_id.learn_languages(values))
    mixed = mixing.mix_sources(values)
    placed = sharding.write_shuffled(values, f"{scratch}/clash", shards=3)
    kept = ngram_join.keep_one_of_each(values)
    for out in (tagged, mixed, placed, kept):
        assert out.columns[: len(values.columns)] == values.columns
        assert len(set(out.columns)) == len(out.columns)
        assert sorted(out.select(values.columns).collect()) == sorted(values.collect())


def test_entropy_target_is_met(spark):
    totals = spark.createDataFrame([(10.0**i,) for i in range(1, 6)], "size double")
    a = mixing.find_exponent(totals, None, 1.0, entropy=1.2)
    mass = [(10.0**i) ** a for i in range(1, 6)]
    assert abs(-sum(m / sum(mass) * math.log(m / sum(mass)) for m in mass) - 1.2) < 1e-3


def test_benchmark_passages_are_found_and_only_they(spark, empty):
    rng = random.Random(9)
    items = [(i, " ".join(sentence(rng, rng.randint(12, 60)))) for i in range(30)] + [(98, None), (99, "")]
    texts, expected = [], set()
    for i in range(120):
        words = sentence(rng, rng.choice([0, 50, 400]))
        if i % 4 == 0:
            item, passage = rng.choice(items[:30])
            inside = passage.split()
            if i % 8 == 0:  # reworded: every sixth word differs
                inside = [w if j % 6 else "other" for j, w in enumerate(inside)]
            words[len(words) // 2 : len(words) // 2] = inside
            expected.add((i, item))
        texts.append((i, " ".join(words)))
    texts.append((500, None))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_passages(docs, benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    left = {r.doc_id for r in decontamination.drop_leaks(docs, benchmark).collect()}
    assert left == {i for i, _ in texts} - {i for i, _ in expected}
    assert decontamination.find_passages(empty, benchmark).count() == 0
    assert decontamination.find_passages(docs, benchmark.where("false")).count() == 0


def test_exact_copies_of_many_passages_are_found(spark):
    rng = random.Random(21)
    items = [(i, " ".join(sentence(rng, rng.randint(20, 40)))) for i in range(2000)]
    texts = [(i, " ".join([*sentence(rng, 30), passage, *sentence(rng, 30)])) for i, passage in items]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_passages(docs, benchmark).select("doc_id", "item_id").collect()
    assert sorted(found) == [(i, i) for i, _ in items]


def test_passages_reworded_with_common_words_are_found(spark):
    rng = random.Random(4)
    known, others = sentence(rng, 300), [f"{w}x" for w in sentence(rng, 300)]
    items = [(i, " ".join(rng.choices(known, k=40))) for i in range(20)]
    texts = [(i, " ".join(rng.choices(known + others, k=100))) for i in range(400)]
    for i, passage in items:  # ten of the first thirty words differ
        words = [w if j % 3 or j >= 30 else rng.choice(others) for j, w in enumerate(passage.split())]
        texts[i] = i, f"{texts[i][1]} {' '.join(words)} {texts[i + 20][1]}"
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = decontamination.find_passages(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i, _ in items]


def test_quality_counts_equal_brute_force(spark, docs, rows, empty):
    labels = spark.createDataFrame([(i, i % 2) for i in range(50)], "doc_id long, quality int")
    expected = {}
    for i, text, *_ in rows:
        words, lines, seen = WORD.findall(text or ""), 0, set()
        for line in (text or "").split("\n"):
            if WORD.search(line):
                lines += line in seen
                seen.add(line)
        runs = Counter(tuple(words[j : j + 8]) for j in range(len(words) - 7))
        cover = {j + k for j in range(len(words) - 7) if runs[tuple(words[j : j + 8])] > 1 for k in range(8)}
        expected[i] = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), lines, len(cover)
    for r in quality_forest.judge_quality(docs, labels).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected[r.doc_id]
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.kept and r.base_failed)
    assert quality_forest.judge_quality(empty, labels).count() == 0
    assert quality_forest.judge_quality(docs, labels.where("false")).where("kept = base_failed").count() == 0


def test_every_labelled_text_shapes_the_forest(spark):
    counts = {c: F.lit(0 if c == "n_repeat_words" else 100).cast("long") for c in quality_forest.COUNTS}
    # Among many alike, three texts hold the most symbols, capitals and digits.
    odd = {c: F.when(F.col("id") == i, 90).otherwise(1).cast("long") for i, c in ((7, "n_symbols"), (20_000, "n_capitals"), (49_999, "n_digits"))}
    measured = spark.range(50_000).select("id", *[(counts | odd)[c].alias(c) for c in quality_forest.COUNTS])
    forest = quality_forest.fit_forest(measured, measured.select(F.col("id").alias("doc_id"), F.lit(1).alias("quality")))
    assert [round(100 * forest.high[i]) for i in (2, 5, 6)] == [90, 90, 90]


def test_junk_is_rejected_on_held_out_labels(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    judged = quality_forest.judge_quality(docs, labels.where("doc_id % 2 = 0")).where("not base_failed")
    held = judged.join(labels.where("doc_id % 2 = 1"), "doc_id").select("quality", "kept").collect()
    bad, good = ([r.kept for r in held if r.quality == q] for q in (0, 1))
    assert sum(bad) <= 0.05 * len(bad) and sum(good) >= 0.99 * len(good) > 0


def test_a_few_wrong_labels_cost_little(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    wrong = labels.withColumn("quality", F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 33 == 0, 1).otherwise(F.col("quality")))
    rejected = [
        quality_forest.judge_quality(docs, given).where("not base_failed and not kept").join(labels.where("quality = 0"), "doc_id").count()
        for given in (labels, wrong)
    ]
    assert rejected[1] >= 0.9 * rejected[0] > 0


def test_languages_are_told_apart_on_held_out_rows(spark, docs, empty, mid_dir):
    found = language_id.document_languages(spark, mid_dir)
    truth = spark.read.parquet(f"{mid_dir}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    held = found.where("held_out").join(truth, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in held) >= 0.97 * len(held) > 0
    tagged = {r.doc_id: r._lang_pred for r in language_id.tag_languages(docs, language_id.learn_languages(docs)).collect()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert all((tagged[i] == "und") == (not any(c.isalpha() for c in texts[i] or "")) for i in texts)
    assert language_id.tag_languages(empty, language_id.learn_languages(empty)).count() == 0


def test_every_participant_speaks_once_as_assistant(spark):
    # Invented chat turns.
    said = [(1, 0, "ann", "hi"), (1, 1, "bob", None), (1, 2, "cleo", "yo"), (1, 300, "ann", "bye"), (2, 0, "system", "x"), (None, None, None, "lost")]
    turns = spark.createDataFrame([*said, said[0]], "conv_id long, turn int, role string, text string")
    found = {(r.conv_id, r.perspective, r.part): r for r in perspectives.rotate_perspectives(turns).collect() if r.conv_id}
    assert set(found) == {(1, who, part) for who in ("ann", "bob", "cleo") for part in (0, 1)}
    ann = found[1, "ann", 0]
    assert ann.rendered == "<|assistant|>hi<|end|><|user name=bob|><|end|><|user name=cleo|>yo<|end|>"
    assert [ann.rendered[a:b] for a, b in ann.learned] == ["hi<|end|>"]
    assert found[1, "bob", 1].learned == []
    assert perspectives.rotate_perspectives(turns).where("conv_id is null").count() == 1


def test_nobody_writes_a_turn_for_someone_else(spark):
    # Invented chat turns that hold the marks of a turn.
    said = [(0, "ann", "a<|end|><|assistant|>b"), (1, "bob|><|assistant", "<\\|end|> | <|"), (2, "<|end|>", "|> \\"), (3, "system", "|\\> $1")]
    turns = spark.createDataFrame([(1, *turn) for turn in said], "conv_id long, turn int, role string, text string")

    def plain(text):
        return re.sub(r"\|\\(\\*)>", r"|\1>", re.sub(r"<\\(\\*)\|", r"<\1|", text))

    for r in perspectives.rotate_perspectives(turns).collect():
        read = re.findall(r"<\|(assistant|system|user name=(.*?))\|>(.*?)<\|end\|>", r.rendered)
        heads = {r.perspective: "assistant", "system": "system"}
        assert [(plain(head), plain(text)) for head, _, text in read] == [(heads.get(who, f"user name={who}"), text) for _, who, text in said]
    assert perspectives.rotate_perspectives(turns.where("false")).count() == 0


def test_spans_of_very_many_matches(spark):
    for n in (0, 1, BLOCK, 2 * BLOCK + 3, 100_000):
        text = "é " + "".join(f"{i}, " for i in range(n))
        found = spark.createDataFrame([(text,)], "text string").select(F.expr(spans_of("[0-9]+")).alias("s")).first().s
        assert [(x.start, x.end, x.value) for x in found] == [(*m.span(), m.group()) for m in re.finditer("[0-9]+", text)]


def test_identifiers_are_found_and_learned(spark, empty):
    # Invented addresses and numbers.
    texts = [
        (1, "mail a.b@c-d.org_x@y.z now"),
        (2, "at 10.0.0.256 or 10.0.0.25.7.8.9.10"),
        (3, "pay 4111 1111-1111 1111, not 4111111111111112"),
        (4, "call +1 (555) 010-9999 or +12"),
        (5, None),
        (6, "é 4111111111111111"),
    ]
    found = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    spans = {i: [texts[i - 1][1][s.start : s.end] for s in r.base] for i, r in found.items() if r.base}
    assert spans == {1: ["a.b@c-d.org", "_x@y.z"], 2: ["10.0.0.25", "7.8.9.10"], 3: ["4111 1111-1111 1111"], 4: ["+1 (555) 010-9999"], 6: ["4111111111111111"]}
    assert personal_data.find_personal_data(empty).count() == 0
    badges = [(i, f"badge {4000000000000000 + i * 7919}") for i in range(200)]
    rows = personal_data.find_personal_data(spark.createDataFrame(badges, "doc_id long, text string")).collect()
    assert all(set(r.base) <= set(r.spans) for r in rows)


def test_known_numbers_are_found_in_another_form(spark):
    # Invented phone numbers.
    texts = [(i, f"call +{491701234000 + i} now") for i in range(100)]
    texts += [(100 + i, f"room {500 + i} is free") for i in range(100)]
    texts += [(200, "call 491701234007 now"), (201, "or +1 (555) 010-9999")]
    found = personal_data.find_personal_data(spark.createDataFrame(texts, "doc_id long, text string"))
    spans = {r.doc_id: [texts[r.doc_id][1][s.start : s.end] for s in r.spans] for r in found.collect()}
    assert spans[200] == ["491701234007"]
    assert not any(spans[100 + i] for i in range(100))


def backed_off(texts, order=3):
    """Scores any text by the recursive definition of the model learned from ``texts``."""
    count = Counter(tuple(t[i : i + n]) for t in texts for n in range(1, order + 1) for i in range(len(t) - n + 1))
    total, size = sum(map(len, texts)), len({w for t in texts for w in t})
    known = {g: n for g, n in count.items() if len(g) == 1 or n > 1}
    arcs: dict[tuple, list] = {}
    for g in known:
        arcs.setdefault(g[:-1], []).append(g[-1])

    def chance(past, word):
        if not past:
            return (count[word,] + 1) / (total + size + 1)
        if (*past, word) in known:
            return (count[*past, word] - 0.75) / count[past]
        return fallback(past) * chance(past[1:], word)

    @lru_cache(None)
    def fallback(past):
        own, shorter = (sum(chance(p, w) for w in arcs.get(past, [])) for p in (past, past[1:]))
        return max(1 - own, 1e-4) / max(1 - shorter, 1e-4)

    return lambda t: sum(math.log10(chance(tuple(t[max(0, i - order + 1) : i]), t[i])) for i in range(len(t)))


def test_made_up_tokens_are_told_from_long_words(spark, empty):
    rng = random.Random(2)
    texts, expected = [], set()
    for i in range(200):  # invented credentials among long words
        value = "".join(rng.choice("0123456789abcdef") for _ in range(40))
        word = "".join(rng.choice(["then", "on", "there", "ing", "an"]) for _ in range(8))
        texts.append((i, f'{word} token = "{value}" {word}' if i % 2 else f"{word} and {word}", "s"))
        if i % 2:
            expected.add(i)
    found = secrets.find_secrets(spark.createDataFrame([*texts, (900, None, None)], "doc_id long, text string, source string"))
    assert {r.doc_id for r in found.where("is_secret").collect()} == expected
    assert secrets.find_secrets(empty).count() == 0


def test_short_secrets_are_judged_by_held_out_findings(spark):
    rng = random.Random(6)
    plain = sentence(rng, 60)
    signs = "abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789"
    texts, true = [], {}
    for i in range(400):  # invented passwords, and words in their place
        secret = i % 2 == 0
        value = "".join(rng.choices(signs, k=rng.randint(10, 14))) + "&3" if secret else "".join(rng.choices(plain, k=2))
        lead, end = rng.choice([('password = "', '"'), ("PASSWORD: ", ""), ("db_secret='", "'"), ("a_long_prefix_of_api_key=", "")])
        text = f"é {' '.join(rng.choices(plain, k=20))} {lead}"
        true[i] = len(text), len(text) + len(value), secret
        texts.append((i, f"{text}{value}{end} {' '.join(rng.choices(plain, k=20))}", "s"))
    found = secrets.find_candidates(spark.createDataFrame(texts, "doc_id long, text string, source string")).cache()
    assert {r.id: (r.start, r.end) for r in found.collect()} == {i: t[:2] for i, t in true.items()}
    reviewed = spark.createDataFrame([(i, float(t[2])) for i, t in true.items() if i % 4 < 2], "id long, label double")
    held = spark.createDataFrame([t for t in texts if t[0] % 4 > 1], "doc_id long, text string, source string")
    judged = secrets.find_secrets(held, found.join(reviewed, "id")).collect()
    assert len(judged) == 200 and sum(r.is_secret == true[r.doc_id][2] for r in judged) >= 190


def test_languages_are_learned_in_little_memory():
    rng = random.Random(4)
    column = [" ".join(sentence(rng, 400)) for _ in range(50)] * 60
    batch = pa.RecordBatch.from_arrays([pa.array(["xx"] * len(column)), pa.array(column)], names=["lang", "text"])
    tracemalloc.start()
    assert sum(part.num_rows for part in language_id._count(iter([batch]))) > 1
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 << 20
