"""Nearest vectors through an inverted multi-index.

Each vector is cut in two halves, and each half has a codebook of its own, so
a pair of centroids names one of very many small cells.  A query goes through
the pairs by the sum of their distances, nearest first, until the cells passed
hold enough vectors; those are compared exactly.

How many are enough is measured, not guessed: on a sample of the vectors and
on a quarter of it, what exact neighbours need is read off, and the growth
between the two is carried on to the whole table.  Vectors without any
structure need a large share of the table, clustered ones very few.

The index is cut into parts of equal size along the cells, and a query is sent
only to parts that hold one of its cells.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyframe.llm.storage import read_corpus, saved

NEAREST = 10
#: Vectors that codebooks and the number of candidates are learned from.
SAMPLE = 20_000
#: Share of true neighbours that the candidates are to hold.
RECALL = 0.97
MAX_CENTROIDS = 256
#: Vectors in one part of the index.
PART = 50_000


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` to all of ``b``, nearly exact."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None] - 2 * a @ b.T, 0)


def centroids(rows: np.ndarray, count: int, rng: np.random.Generator, rounds: int = 10) -> np.ndarray:
    """Means of ``count`` clusters of ``rows``."""
    middle = rows[rng.choice(len(rows), count, replace=False)]
    for _ in range(rounds):
        near = distances(rows, middle).argmin(1)
        size = np.bincount(near, minlength=count)
        total = np.zeros_like(middle)
        np.add.at(total, near, rows)
        middle = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], middle)
    return middle


@dataclass
class Codebooks:
    """The centroids of both halves."""

    left: np.ndarray
    right: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, total: int, rng: np.random.Generator) -> Codebooks:
        """Learn from a sample of ``total`` vectors."""
        count = min(len(rows), MAX_CENTROIDS, max(1, int(total**0.5 / 4)))
        half = rows.shape[1] // 2
        return cls(centroids(rows[:, :half], count, rng), centroids(rows[:, half:], count, rng))

    def apart(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of the halves of each row to all centroids."""
        half = self.left.shape[1]
        return distances(rows[:, :half], self.left), distances(rows[:, half:], self.right)

    def cells(self, rows: np.ndarray) -> np.ndarray:
        left, right = self.apart(rows)
        return left.argmin(1) * len(self.right) + right.argmin(1)


def traverse(left: np.ndarray, right: np.ndarray, sizes: list[int], enough: int) -> tuple[list[int], float]:
    """Cells in the order of summed distance until they hold ``enough`` vectors,
    and the sum reached."""
    by_left, by_right = np.argsort(left, kind="stable"), np.argsort(right, kind="stable")
    near, far = left[by_left].tolist(), right[by_right].tolist()
    rows, columns = by_left.tolist(), by_right.tolist()
    heap, passed, held, reach = [(near[0] + far[0], 0, 0)], [], 0, 0.0
    while heap and held < enough:
        reach, i, j = heapq.heappop(heap)
        cell = rows[i] * len(columns) + columns[j]
        if sizes[cell]:
            passed.append(cell)
            held += sizes[cell]
        if j + 1 < len(columns):
            heapq.heappush(heap, (near[i] + far[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (near[i + 1] + far[0], i + 1, 0))
    return passed, reach


def needed(rows: np.ndarray, books: Codebooks, nearest: int, recall: float) -> int:
    """How many vectors a query must pass to meet ``recall`` of its true neighbours."""
    asked = rows[:: max(1, len(rows) // 500)]
    left, right = books.apart(rows)
    cell_left, cell_right = left.argmin(1), right.argmin(1)
    ranks = []
    for query, to_left, to_right in zip(asked, *books.apart(asked), strict=True):
        apart = distances(query[None], rows)[0]
        close = np.argpartition(apart, min(nearest, len(rows) - 1))[: nearest + 1]
        reach = to_left[cell_left] + to_right[cell_right]
        ranks.append(np.searchsorted(np.sort(reach), reach[close], side="right"))
    return int(np.quantile(np.concatenate(ranks), recall)) + 1


def enough_candidates(rows: np.ndarray, books: Codebooks, total: int, nearest: int, recall: float) -> int:
    """:func:`needed`, carried on from the sample ``rows`` to ``total`` vectors."""
    whole = needed(rows, books, nearest, recall)
    if total <= len(rows) or len(rows) < 400:
        return min(total, whole * -(-total // len(rows)))
    quarter = needed(rows[::4], books, nearest, recall)
    power = min(1.0, max(0.0, np.log(whole / quarter) / np.log(4)))
    return int(whole * (total / len(rows)) ** power) + 1


def _rows(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix of doubles."""
    values = np.asarray(column.flatten()).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 1)


def _place(books: Codebooks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = books.cells(_rows(batch.column(1))) if len(batch) else np.zeros(0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.int64())], names=["id", "vector", "cell"])

    return run


def _route(books: Codebooks, sizes: np.ndarray, enough: int):
    """Send each query to the parts of the index that hold its cells."""
    ends = np.cumsum(sizes)
    first, last = (ends - sizes) // PART, np.maximum(ends - 1, 0) // PART
    held = sizes.tolist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch) == 0:
                continue
            for i, (left, right) in enumerate(zip(*books.apart(_rows(batch.column(1))), strict=True)):
                passed, reach = traverse(left, right, held, enough)
                parts = np.unique(np.concatenate([np.arange(first[c], last[c] + 1) for c in np.unique(passed)]))
                row = batch.slice(i, 1).columns
                yield pa.RecordBatch.from_arrays(
                    [pa.array(parts, pa.int64()), *(c.take(pa.array(np.zeros(len(parts), dtype=np.int64))) for c in row), pa.array(np.full(len(parts), reach))],
                    names=["part", "id", "vector", "reach"],
                )

    return run


def closest(queries: np.ndarray, own: np.ndarray, reach: np.ndarray, vectors: np.ndarray, ids: np.ndarray, books: Codebooks, nearest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and distances of the nearest candidates of each query in one part."""
    left, right = books.apart(vectors)
    cells, of = np.unique(left.argmin(1) * len(books.right) + right.argmin(1), return_inverse=True)
    to_left, to_right = books.apart(queries)
    passed = to_left[:, cells // len(books.right)] + to_right[:, cells % len(books.right)] <= reach[:, None] * (1 + 1e-9)
    apart = distances(queries, vectors)
    apart[~passed[:, of] | (own[:, None] == ids[None])] = np.inf
    for query, row in zip(queries, apart, strict=True):
        limit = np.partition(row, nearest - 1)[nearest - 1] if len(row) > nearest else np.inf
        near = np.flatnonzero((row <= limit + 1e-9 * (1 + limit)) & np.isfinite(row)) if np.isfinite(limit) else np.flatnonzero(np.isfinite(row))
        exact = np.sqrt(((vectors[near] - query) ** 2).sum(1))
        order = np.lexsort((ids[near], exact))[:nearest]
        yield ids[near][order], exact[order]


def _compare(books: Codebooks, nearest: int):
    """Compare queries with the vectors of their part.  In each part the
    vectors come first; only they are held."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, vectors, ids = None, [], None, None
        for batch in batches:
            parts = np.asarray(batch.column(0))
            asks = np.asarray(batch.column(1).is_valid())
            cuts = np.flatnonzero(np.concatenate([[True], (parts[1:] != parts[:-1]) | (asks[1:] != asks[:-1])])) if len(parts) else []
            for a, b in zip(cuts, [*cuts[1:], len(parts)], strict=True):
                if parts[a] != current:
                    current, held, vectors = parts[a], [], None
                rows = batch.slice(a, b - a)
                if not asks[a]:
                    held.append((_rows(rows.column(3)), np.asarray(rows.column(2))))
                    continue
                if vectors is None:
                    vectors, ids = (np.concatenate(x) for x in zip(*held, strict=True))
                for start in range(0, len(rows), 64):
                    few = rows.slice(start, 64)
                    own = np.asarray(few.column(2))
                    found = list(closest(_rows(few.column(3)), own, np.asarray(few.column(1)), vectors, ids, books, nearest))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(own, [len(i) for i, _ in found])), pa.array(np.concatenate([i for i, _ in found])), pa.array(np.concatenate([d for _, d in found]))],
                        names=["query", "id", "score"],
                    )

    return run


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, vector)`` of rows whose vector can be compared."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = "forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')) AND exists(vector, x -> x <> 0)"
    return rows.where(f"id IS NOT NULL AND vector IS NOT NULL AND {finite}")


def nearest_neighbours(
    vectors: DataFrame, every: int = 100, nearest: int = NEAREST, recall: float = RECALL, id_col: str = "vec_id", vector_col: str = "embedding", seed: int = 17
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the vectors nearest to each one whose id
    is divisible by ``every``, by distance, equal ones by smaller id.

    Null and zero vectors, those with a null or non-finite component, and those
    of another length than most take no part, nor do rows with a null id.  A
    repeated row counts once.  Of equal vectors only the ``nearest + 1`` with
    the smallest ids can be among the nearest, so only they are indexed.  A
    query has fewer results where there are fewer other vectors.
    """
    spark = vectors.sparkSession
    rows = usable(vectors, id_col, vector_col)
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if length is None:
        return spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    rows = rows.where(F.size("vector") == length["length"])
    equal = Window.partitionBy("key", "vector").orderBy("id")
    once = (
        rows.withColumn("key", F.xxhash64("vector"))
        .withColumn("place", F.dense_rank().over(equal)).where(F.col("place") <= nearest + 1)
        .withColumn("before", F.lag("id").over(equal)).where("before IS NULL OR before <> id")
        .select("id", "vector")
    )
    once = saved(once)
    total = once.count()
    share = min(1.0, 1.1 * SAMPLE / total)
    rank = F.xxhash64("id", F.lit(seed))
    sample = _rows(once.where((F.pmod(rank, F.lit(1 << 20)) <= share * (1 << 20))).select("vector").limit(2 * SAMPLE).toArrow().column(0).combine_chunks())
    books = Codebooks.fit(sample, total, np.random.default_rng(seed))
    enough = enough_candidates(sample, books, total, nearest, recall)

    index = saved(once.mapInArrow(_place(books), "id long, vector array<double>, cell long"))
    sizes = np.zeros(len(books.left) * len(books.right), dtype=np.int64)
    for cell, count in index.groupBy("cell").count().collect():
        sizes[cell] = count
    starts = spark.createDataFrame(pa.table({"cell": np.flatnonzero(sizes), "start": (np.cumsum(sizes) - sizes)[sizes > 0], "size": sizes[sizes > 0]}))
    place = F.floor((F.col("start") + F.pmod(F.xxhash64("id"), F.col("size"))) / PART).cast("long")
    entries = index.join(F.broadcast(starts), "cell").select(place.alias("part"), F.lit(None).cast("double").alias("reach"), "id", "vector")
    asked = rows.where(F.col("id") % every == 0).groupBy("id").agg(F.min("vector").alias("vector"))
    queries = asked.mapInArrow(_route(books, sizes, enough), "part long, id long, vector array<double>, reach double").select("part", "reach", "id", "vector")

    dealt = entries.union(queries).repartition(-(-total // PART), "part").sortWithinPartitions("part", F.col("reach").asc_nulls_first())
    found = dealt.mapInArrow(_compare(books, nearest), "query long, id long, score double")
    order = Window.partitionBy("query").orderBy("score", "id")
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest)
        .select(F.col("query").alias("query_id"), "rank", F.col("id").alias(id_col), "score")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest neighbours of one embedding in a hundred."""
    return nearest_neighbours(read_corpus(spark, data_dir, "embeddings"))
