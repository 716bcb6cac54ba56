"""Ranked search for many queries at once, one term at a time.

Each task goes through its documents in blocks.  It lists where the query
terms occur in a block, then adds up scores per query, rarest term first.
Once the terms left can't lift a new document to the k-th best score, no new
document gets a sum; those that have one are summed to the end, so every
score returned is exact.  The best of all tasks are ranked together.

Scores are whole numbers.  A term weighs ``floor(1000 ln((2N + 2) / (2df + 1)))``
and counts ``10^9 tf div (1000 tf + 12 m)`` times that, where ``m`` is 75 for
an empty document and 100 for one of mean length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyframe.llm.storage import read_corpus, saved
from tidyframe.llm.words import Tally, split_words, texts

TOP = 20
#: Query terms that are searched for in one pass over the documents.
PASS_TERMS = 2_000_000
#: Text that a task lists terms of before it adds up scores.
BLOCK_BYTES = 16 << 20

_BYTES = np.arange(256)
#: Terms are runs of digits, letters and everything outside ASCII.
BETWEEN = ~(((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 65) & (_BYTES <= 90)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128))


@dataclass
class Found:
    """Query terms in some documents: document, term and occurrences, and the
    row and number of terms of each document."""

    doc: np.ndarray
    term: np.ndarray
    times: np.ndarray
    length: np.ndarray


def find_terms(column: pa.Array, terms: np.ndarray) -> Iterator[Found]:
    """Where the sorted hashes ``terms`` occur in a column of texts."""
    for chunk in texts(column):
        words = split_words(chunk, fold_case=True, blank=BETWEEN)
        length = np.diff(words.first)
        doc = np.repeat(np.arange(chunk.count), length)
        place = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
        known = terms[place] == words.hashes
        both, times = np.unique(doc[known] * len(terms) + place[known], return_counts=True)
        yield Found(both // len(terms), both % len(terms), times, length)


def _count(terms: np.ndarray):
    """Documents that hold each term; a null term counts documents and terms in all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, docs, size = np.zeros(len(terms), dtype=np.int64), 0, 0
        for batch in batches:
            for found in find_terms(batch.column(0), terms):
                held += np.bincount(found.term, minlength=len(terms))
                docs += np.count_nonzero(found.length)
                size += int(found.length.sum())
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays(
            [pa.array([None, *some.tolist()], pa.int64()), pa.array([docs, *held[some].tolist()], pa.int64()), pa.array([size, *[0] * len(some)], pa.int64())],
            names=["term", "docs", "size"],
        )

    return run


@dataclass
class Queries:
    """Queries of one pass: the terms of each, rarest first, with their weight
    times how often the query has them; and the sorted hashes of all terms."""

    terms: np.ndarray
    each: list[tuple[np.ndarray, np.ndarray]]
    docs: int
    size: int

    @classmethod
    def weigh(cls, query: np.ndarray, term: np.ndarray, times: np.ndarray, queries: int, counts: pa.Table) -> Queries:
        """From the ``term`` hashes of each ``query`` number, and the rows of :func:`_count`."""
        terms = np.unique(term)
        held = np.zeros(len(terms), dtype=np.int64)
        of, docs, size = (np.asarray(counts.column(i).combine_chunks().fill_null(-1)) for i in range(3))
        held[of[of >= 0]] = docs[of >= 0]
        total = int(docs[of < 0].sum())
        weight = np.floor(1000 * np.log((2 * total + 2) / (2 * held + 1))).astype(np.int64)
        place = np.searchsorted(terms, term)
        order = np.lexsort((held[place], query))
        order = order[(held[place] > 0)[order] & (weight[place] > 0)[order]]
        cuts = np.searchsorted(query[order], np.arange(queries + 1))
        place, value = place[order], (weight[place] * times)[order]
        return cls(terms, [(place[a:b], value[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)], total, int(size[of < 0].sum()))


class Best:
    """The highest scores of one query so far, equal ones by smaller id."""

    __slots__ = ("scores", "ids")

    def __init__(self) -> None:
        self.scores, self.ids = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def least(self, top: int) -> int:
        """What a new document must reach."""
        return int(self.scores[-1]) if len(self.scores) == top else 1

    def add(self, scores: np.ndarray, ids: np.ndarray, top: int) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[:top]
        self.scores, self.ids = scores[order], ids[order]


def kth(sums: np.ndarray, top: int) -> int:
    """The ``top``-th highest of ``sums``."""
    return int(np.partition(sums, len(sums) - top)[len(sums) - top]) if len(sums) >= top else 0


def score_block(queries: Queries, best: list[Best], block: list[Found], ids: np.ndarray, top: int) -> None:
    """Add the best documents of a block to the ``best`` of each query."""
    starts = np.cumsum([0, *(len(found.length) for found in block)])
    doc = np.concatenate([found.doc + start for found, start in zip(block, starts, strict=False)])
    term, times, length = (np.concatenate([getattr(found, name) for found in block]) for name in ("term", "times", "length"))
    order = np.argsort(term, kind="stable")
    doc, term, times = doc[order], term[order], times[order]
    mean = 75 + 25 * length * queries.docs // max(queries.size, 1)
    value = 1_000_000_000 * times // (1000 * times + 12 * mean[doc])
    present, first = np.unique(term, return_index=True)
    ends = np.append(first[1:], len(term))
    highest = np.maximum.reduceat(value, first) if len(first) else value
    where = np.full(len(queries.terms), -1)
    where[present] = np.arange(len(present))
    for (terms, weights), found in zip(queries.each, best, strict=True):
        here = where[terms]
        weights, here = weights[here >= 0], here[here >= 0]
        left = np.cumsum((weights * highest[here])[::-1])[::-1]
        sums, needed, open_ = np.zeros(len(length), dtype=np.int64), found.least(top), True
        for weight, at, most in zip(weights, here, left, strict=True):
            docs, values = doc[first[at] : ends[at]], weight * value[first[at] : ends[at]]
            if open_ and most < needed:
                open_ = False
            if not open_:
                begun = sums[docs] > 0
                docs, values = docs[begun], values[begun]
            sums[docs] += values
            # Only a document above what is left to add can close the list.
            if open_ and len(docs) and sums[docs].max() > most - weight * highest[at]:
                needed = max(needed, kth(sums, top))
        enough = np.flatnonzero(sums >= max(found.least(top), kth(sums, top), 1))
        found.add(sums[enough], ids[enough], top)


def _search(queries: Queries, top: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best() for _ in queries.each]
        block: list[Found] = []
        ids: list[np.ndarray] = []
        held = 0
        for batch in batches:
            batch = batch.filter(pc.is_valid(batch.column(0)))
            keys = np.asarray(batch.column(0))
            for found in find_terms(batch.column(1), queries.terms):
                ids.append(keys[: len(found.length)])
                keys = keys[len(found.length) :]
                block.append(found)
                held += 1
                if held * 2 << 20 >= BLOCK_BYTES:
                    score_block(queries, best, block, np.concatenate(ids), top)
                    block, ids, held = [], [], 0
        if block:
            score_block(queries, best, block, np.concatenate(ids), top)
        sizes = [len(b.ids) for b in best]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), sizes)), pa.array(np.concatenate([b.ids for b in best])), pa.array(np.concatenate([b.scores for b in best]))],
            names=["query", "id", "score"],
        )

    return run


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(item, term, times)`` of ``(item, text)`` rows, the terms as hashes."""
    for batch in batches:
        for chunk in texts(batch.column(1)):
            words = split_words(chunk, fold_case=True, blank=BETWEEN)
            row = chunk.first + np.repeat(np.arange(chunk.count), np.diff(words.first))
            for i in np.unique(row):
                tally = Tally()
                tally.add(words.hashes[row == i])
                tally.merge()
                item = batch.column(0).take(pa.array(np.full(len(tally.keys), i)))
                yield pa.RecordBatch.from_arrays([item, pa.array(tally.keys.view(np.int64)), pa.array(tally.counts)], names=["item", "term", "times"])


def search(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text", top: int = TOP) -> DataFrame:
    """The ``top`` documents of each query: ``(item_col, rank, id_col, score)``.

    Both tables hold texts in ``text_col``; document ids are whole numbers.
    Repeated query rows count once, and the texts of rows that share an item
    id are searched for together.  A query without a term, or whose terms no
    document has, gets no rows; so do all queries without documents.  Repeated
    documents each take a rank.  A document with a null id counts in the
    statistics but is never returned.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    kind = queries.schema[item_col].dataType.simpleString()
    terms = saved(
        queries.select(F.col(item_col).alias("item"), F.col(text_col).alias("text")).distinct()
        .mapInArrow(_query_terms, f"item {kind}, term long, times long")
        .groupBy("item", "term").agg(F.sum("times").alias("times"))
    )
    passes = max(1, -(-terms.count() // PASS_TERMS))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    ranked = None
    for i in range(passes):
        part = terms.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == i).toArrow()
        items = part.column("item").combine_chunks().dictionary_encode("encode")
        query, term, times = np.asarray(items.indices), np.asarray(part.column("term")).view(np.uint64), np.asarray(part.column("times"))
        if len(term) == 0:
            term, times, query = np.zeros(1, dtype=np.uint64), np.ones(1, dtype=np.int64), np.zeros(1, dtype=np.int64)
        counts = docs.select("text").mapInArrow(_count(np.unique(term)), "term long, docs long, size long")
        counts = counts.groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("size").alias("size")).toArrow()
        weighed = Queries.weigh(query, term, times, len(items.dictionary), counts)
        found = docs.mapInArrow(_search(weighed, top), "query long, id long, score long")
        names = spark.createDataFrame(pa.table({"query": pa.array(range(len(items.dictionary)), pa.int64()), "item": items.dictionary}), f"query long, item {kind}")
        best = found.join(F.broadcast(names), "query").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        ranked = best if ranked is None else ranked.union(best)
    return ranked.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return search(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
