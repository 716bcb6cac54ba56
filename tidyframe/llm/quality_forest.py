"""Quality rules, with an isolation forest for what no single rule catches.

Every text gets the statistics that quality rules look at.  Two rules reject
outright: too few words, and too much repeated text.  An isolation forest
judges the rest by how far each statistic lies outside the range beyond which
nearly all labelled texts are bad, so that ordinary long or short texts don't look odd.  Random
splits isolate an unusual text after few steps, so a short path marks an
anomaly.  How short is too short is set on labelled texts.

Ranges, trees and threshold come from every labelled text.  Each is a matter of
counts, smallest and largest values, which Spark gathers over all of them, so
only as many rows as there are different values or tree nodes reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyframe.llm.storage import read_corpus, saved, spent
from tidyframe.llm.words import CHUNK_BYTES, SPACE, Texts, mix, split_words, sums, texts, windows

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED = 30
TREES = 100
#: A labelled text grows as many trees as it takes to give each this many rows,
#: and one at least.
TREE_ROWS = 256
DEPTH = 8
#: Share of texts labelled good among the labelled ones that the threshold rejects.
MAX_WRONG = 0.1

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_digits", "n_bytes"]

_BYTES = np.arange(256, dtype=np.uint8)
_SYMBOL = np.isin(_BYTES, np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_FIRST_BYTE = (_BYTES & 0xC0) != 0x80


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if len(twice) == 0:
        return np.zeros(len(keys), dtype=bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def _repeat_words(words, count: np.ndarray) -> np.ndarray:
    """Words of each text inside a window of WINDOW words that the text repeats."""
    runs, first = windows(words, WINDOW)
    each = np.diff(first)
    text = np.repeat(np.arange(len(each)), each)
    again = np.flatnonzero(_repeated(mix(runs ^ mix(text.astype(np.uint64)))))
    start = again - first[text[again]] + words.first[text[again]]
    cover = np.zeros(len(words.begin) + 1, dtype=np.int32)
    np.add.at(cover, start, 1)
    np.add.at(cover, start + WINDOW, -1)
    return sums((np.cumsum(cover[:-1]) > 0).astype(np.int8), words.first)


def _dup_lines(chunk: Texts) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line."""
    data, offsets = chunk.data, chunk.offsets
    if len(data) == 0:
        return np.zeros(chunk.count, dtype=np.int64)
    breaks = np.zeros(256, dtype=bool)
    breaks[10] = True
    lines = split_words(chunk, blank=breaks)
    inked = np.concatenate([[0], np.cumsum(~SPACE[data])])
    solid = inked[lines.end] > inked[lines.begin]
    text = np.repeat(np.arange(chunk.count), np.diff(lines.first))[solid]
    keys = mix(lines.hashes[solid] ^ mix(text.astype(np.uint64)))
    _, once = np.unique(keys, return_index=True)
    return np.bincount(text, minlength=chunk.count) - np.bincount(text[once], minlength=chunk.count)


def text_counts(chunk: Texts) -> np.ndarray:
    """COUNTS of each text, one column each."""
    words = split_words(chunk)
    count = np.diff(words.first)
    data, offsets = chunk.data, chunk.offsets
    per_text = [sums((table[data] & inside).astype(np.int8), offsets) for table, inside in (
        (_FIRST_BYTE, ~SPACE[data]), (_SYMBOL, True), (_CAPITAL, True), (_DIGIT, True))]
    chars, symbols, capitals, digits = per_text
    return np.stack([count, chars, symbols, _dup_lines(chunk), _repeat_words(words, count), capitals, digits, np.diff(offsets)], axis=1)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [text_counts(chunk) for chunk in texts(batch.column(1), CHUNK_BYTES)]
        table = np.concatenate(found) if found else np.zeros((0, len(COUNTS)), dtype=np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(np.ascontiguousarray(table[:, i]), pa.int64()) for i in range(len(COUNTS)))],
            names=["id", *COUNTS],
        )


def rates(counts: np.ndarray) -> np.ndarray:
    """The statistics that the forest judges by: sizes on a log scale, and shares."""
    words, chars, symbols, lines, repeats, capitals, digits, size = counts.astype(np.float64).T
    some = np.maximum(words, 1)
    table = np.stack([np.log1p(words), chars / some, symbols / some, np.log1p(lines), repeats / some, capitals / some, digits / np.maximum(size, 1)], axis=1)
    # Ten bits after the first leave a few thousand different values, however many texts there are.
    return ((table.astype(np.float32).view(np.uint32) + np.uint32(0x1000)) & np.uint32(0xFFFFE000)).view(np.float32).astype(np.float64)


STATISTICS = 7
_ENDS = [*(f"low{i}" for i in range(STATISTICS)), *(f"high{i}" for i in range(STATISTICS))]


@dataclass
class IsolationForest:
    """Random trees as arrays: feature and cut of each node (children of node i
    are 2i + 1 and 2i + 2), path length where a leaf ends, the usual range
    of each statistic, and the score from which on a text is an
    anomaly."""

    low: np.ndarray
    high: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    length: np.ndarray
    scale: float
    threshold: float = np.inf

    @classmethod
    def bare(cls, low: np.ndarray, high: np.ndarray, tree_rows: float) -> IsolationForest:
        """A forest whose trees have yet to grow, on ``tree_rows`` rows each."""
        shape = (TREES, 2 ** (DEPTH + 1) - 1)
        return cls(low, high, np.full(shape, -1), np.zeros(shape), np.zeros(shape), max(cls.expected(tree_rows), 1.0))

    @staticmethod
    def expected(n: float) -> float:
        """Mean path length of an unsuccessful search among n rows."""
        return 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else float(n == 2)

    def excess(self, rows: np.ndarray) -> np.ndarray:
        """How far each statistic lies outside its range; 0 inside."""
        return np.maximum(self.low - rows, 0) + np.maximum(rows - self.high, 0)

    def walk(self, excess: np.ndarray, tree: np.ndarray | int, steps: int = DEPTH) -> tuple[np.ndarray, np.ndarray]:
        """The node that each row reaches after ``steps`` splits, and whether it
        took them all rather than end in a leaf before."""
        node, every = np.zeros(len(excess), dtype=np.int64), np.arange(len(excess))
        inner = np.ones(len(excess), dtype=bool)
        for _ in range(steps):
            f = self.feature[tree, node]
            inner = f >= 0
            node = np.where(inner, 2 * node + 1 + (excess[every, np.maximum(f, 0)] > self.cut[tree, node]), node)
        return node, inner

    def grow(self, level: int, nodes: pa.Table, rng: np.random.Generator) -> bool:
        """Split the nodes of a level at random between the smallest and largest
        value of a random statistic.  Returns whether any was split."""
        low, high = (np.stack([nodes[c].to_numpy() for c in part], axis=1) for part in (_ENDS[:STATISTICS], _ENDS[STATISTICS:]))
        place, count = nodes["node"].to_numpy(), nodes["n"].to_numpy()
        split = False
        for i in np.argsort(place):
            tree, node = divmod(int(place[i]), self.feature.shape[1])
            spread = np.flatnonzero(low[i] < high[i])
            if level == DEPTH or len(spread) == 0:
                self.length[tree, node] = level + self.expected(count[i])
                continue
            f = rng.choice(spread)
            self.feature[tree, node], self.cut[tree, node] = f, rng.uniform(low[i, f], high[i, f])
            split = True
        return split

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly of each row, from 0 to 1, to four places."""
        excess, total = self.excess(rows), np.zeros(len(rows))
        for tree in range(TREES):
            total += self.length[tree, self.walk(excess, tree)[0]]
        return np.round(2.0 ** (-total / TREES / self.scale), 4)

    def calibrate(self, scores: np.ndarray, good: np.ndarray, bad: np.ndarray) -> None:
        """Reject from the score that best parts good from bad, if at most
        MAX_WRONG of what it rejects is good; without such a score, reject nothing.
        ``scores`` ascend, with the number of good and bad texts that have each."""
        if good.sum() == 0 or bad.sum() == 0:
            return
        lost, caught = (np.cumsum(n[::-1])[::-1] for n in (good, bad))
        gain = np.where(lost <= MAX_WRONG * (lost + caught), caught / bad.sum() - lost / good.sum(), 0)
        gain[bad == 0] = 0
        if gain.max() > 0:
            self.threshold = float(scores[gain.argmax()])


def upper_end(values: np.ndarray, good: np.ndarray, bad: np.ndarray) -> float:
    """Where the usual range of a statistic ends: beyond it, nearly all texts are
    bad (at most MAX_WRONG good).  A few wrong labels don't move it.  ``values``
    ascend, with the number of good and bad texts that have each."""
    weight = bad + good * (1 - 1 / MAX_WRONG)
    beyond = np.append(np.cumsum(weight[::-1])[::-1][1:], 0.0)
    return float(values[len(values) - 1 - beyond[::-1].argmax()])


def _statistics(batch: pa.RecordBatch) -> np.ndarray:
    return rates(np.stack([np.asarray(batch.column(c)) for c in COUNTS], axis=1))


def _count_values(labelled: DataFrame, judge) -> pa.Table:
    """How many good and bad texts have each value in each column of what
    ``judge`` makes of the statistics: ``(column, value, good, bad)``, ascending."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = np.asarray(batch.column("good")) > 0
            for i, column in enumerate(judge(_statistics(batch)).T):
                values, place = np.unique(column, return_inverse=True)
                n = np.bincount(place, minlength=len(values))
                right = np.bincount(place[good], minlength=len(values))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(values), i, dtype=np.int32)), pa.array(values), pa.array(right), pa.array(n - right)],
                    names=["column", "value", "good", "bad"],
                )

    counted = labelled.mapInArrow(run, "column int, value double, good long, bad long").groupBy("column", "value")
    return counted.agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).toArrow().sort_by([("column", "ascending"), ("value", "ascending")])


def _nodes(labelled: DataFrame, forest: IsolationForest, level: int, trees: int) -> pa.Table:
    """Rows of each node at ``level``, and the ends of each statistic among them.
    Every text is in ``trees`` trees, which follow from its id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            excess = np.repeat(forest.excess(_statistics(batch)), trees, axis=0)
            tree = (np.asarray(batch.column("tree"))[:, None] + np.arange(trees)).ravel() % TREES
            node, inner = forest.walk(excess, tree, level)
            place = (tree * forest.feature.shape[1] + node)[inner]
            order = np.argsort(place, kind="stable")
            place, excess = place[order], excess[inner][order]
            if len(place) == 0:
                continue
            first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
            ends = np.concatenate([np.minimum.reduceat(excess, first), np.maximum.reduceat(excess, first)], axis=1)
            columns = [place[first], np.diff(np.append(first, len(place))), *np.ascontiguousarray(ends.T)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["node", "n", *_ENDS])

    found = labelled.mapInArrow(run, "node long, n long, " + ", ".join(f"{c} double" for c in _ENDS))
    ends = [(F.min if c.startswith("low") else F.max)(c).alias(c) for c in _ENDS]
    return found.groupBy("node").agg(F.sum("n").alias("n"), *ends).toArrow()


def fit_forest(
    measured: DataFrame, labels: DataFrame, id_col: str = "doc_id", good_col: str = "quality", seed: int = 17
) -> IsolationForest | None:
    """A forest grown and calibrated on all labelled rows that pass the base
    rules; None without any."""
    known = labels.where(F.col(id_col).isNotNull() & F.col(good_col).isNotNull())
    known = known.select(F.col(id_col).alias("id"), F.col(good_col).cast("double").alias("good"))
    labelled = measured.join(known, "id").where(~base_rule())
    labelled = saved(labelled.select(*COUNTS, "good", F.pmod(F.xxhash64("id"), F.lit(TREES)).alias("tree")))
    found = _count_values(labelled, lambda rows: rows)
    if found.num_rows == 0:
        spent(labelled)
        return None
    column, value, good, bad = (found[c].to_numpy() for c in ("column", "value", "good", "bad"))
    parts = [(value[column == i], good[column == i], bad[column == i]) for i in range(STATISTICS)]
    low = np.array([-upper_end(-v[::-1], g[::-1], b[::-1]) for v, g, b in parts])
    high = np.array([upper_end(*part) for part in parts])
    rows = int(parts[0][1].sum() + parts[0][2].sum())
    trees = min(TREES, -(-TREES * TREE_ROWS // rows))
    forest, rng = IsolationForest.bare(low, high, rows * trees / TREES), np.random.default_rng(seed)
    for level in range(DEPTH + 1):
        if not forest.grow(level, _nodes(labelled, forest, level, trees), rng):
            break
    scored = _count_values(labelled, lambda rows: forest.score(rows)[:, None])
    forest.calibrate(*(scored[c].to_numpy() for c in ("value", "good", "bad")))
    spent(labelled)
    return forest


def base_rule():
    """Too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rule statistics of every row of ``docs`` and whether to keep it.

    Returns ``(id_col, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, anomaly)``.  A null or blank text has
    no words and fails.  Repeated rows and null ids stay; other columns are
    ignored.  Without labelled rows only the base rules decide, and
    ``anomaly`` is 0.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    fields = ", ".join(f"{c} long" for c in COUNTS)
    measured = saved(docs.select(id_col, text_col).mapInArrow(_measure, f"id {kind}, {fields}"))
    forest = fit_forest(measured, labels, id_col)
    threshold = forest.threshold if forest else np.inf

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = rates(np.stack([np.asarray(batch.column(i + 1)) for i in range(len(COUNTS))], axis=1))
            scores = forest.score(rows) if forest else np.zeros(len(rows))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=["id", *COUNTS, "anomaly"])

    scored = measured.mapInArrow(run, f"id {kind}, {fields}, anomaly double")
    return scored.select(
        F.col("id").alias(id_col),
        *COUNTS[:5],
        base_rule().alias("base_failed"),
        (~base_rule() & (F.col("anomaly") < threshold)).alias("kept"),
        "anomaly",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict on every document."""
    return judge_quality(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "labels"))
