"""Finding benchmark passages in a corpus, also when they are reworded.

Benchmark passages and windows of the corpus are compared in a latent space:
a randomised singular value decomposition of the passages' TF-IDF vectors,
with word frequencies taken from the whole corpus.  A window that lies close
to a passage is a candidate.  Candidates are read word by word: the longest
common subsequence tells how much of the passage is there in order, and a
reworded passage also has to give its answer away.

Benchmark sets of any size are searched in blocks.  A block's passages are
dealt to latent spaces with as many dimensions as passages, so that a space
holds all of each passage, and an exact copy is as close as it can be.  A
window's words outside a space's vocabulary bound its cosine from above, which
rules out nearly all windows before the latent space is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyframe.llm.storage import read_corpus
from tidyframe.llm.words import Words, distinct, lowered, split_words, texts

#: Passages per block, which is one pass over the corpus, and about how many
#: share a latent space.
BLOCK = 2000
SPACE = 250
#: Words outside a block's vocabulary are counted in so many places.
SLOTS = 1 << 20
MIN_WORDS = 5
MIN_COSINE = 0.5
#: Share of the passage found in order: enough alone, and enough with its answer.
COPIED = 0.75
REWORDED = 0.5
ANSWERED = 0.75

_BYTES = np.arange(256, dtype=np.uint8)
#: Punctuation separates words here, so it can't hide a copy.
_BLANK = ~((_BYTES >= 128) | ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) | (_BYTES >= 48) & (_BYTES <= 57))


def _words(chunk) -> Words:
    return split_words(lowered(chunk), blank=_BLANK)


def _word_lists(column: pa.Array) -> list[np.ndarray]:
    found = []
    for chunk in texts(column):
        words = _words(chunk)
        found += np.split(words.hashes, words.first[1:-1]) if chunk.count else []
    return found


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[place] == wanted, place, -1)


def _places(vocabulary: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Position in ``vocabulary`` of each word; words outside it share SLOTS places after it."""
    place = _find(vocabulary, hashes)
    return np.where(place >= 0, place, len(vocabulary) + (hashes % np.uint64(SLOTS)).astype(np.int64))


def document_frequencies(docs: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many texts each place of :func:`_places` occurs, and the number of texts.

    For a word outside ``vocabulary`` that is never too low, so its weight is
    never too high, and a cosine with it never less than the true one.
    """
    size = len(vocabulary) + SLOTS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(size + 1, dtype=np.int64)
        for batch in batches:
            for chunk in texts(batch.column(0)):
                words = _words(chunk)
                text = np.repeat(np.arange(chunk.count), np.diff(words.first))
                pairs = distinct(text * size + _places(vocabulary, words.hashes))
                np.add.at(count, pairs % size, 1)
                count[-1] += chunk.count
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(count[used])], names=["word", "n"])

    table = docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    count = np.zeros(size + 1, dtype=np.int64)
    count[table["word"].to_numpy()] = table["n"].to_numpy()
    return count[:-1], int(count[-1])


def _rows(items: list[np.ndarray], vocabulary: np.ndarray, idf: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for words in items:
        place, n = np.unique(_find(vocabulary, words), return_counts=True)
        keep = place >= 0
        yield place[keep], n[keep] * idf[place[keep]]


def latent_space(passages: DataFrame, vocabulary: np.ndarray, idf: np.ndarray, rank: int, seed: int = 17) -> np.ndarray:
    """Right singular vectors of the passages' TF-IDF matrix, one column each.

    With a ``rank`` of at least the number of passages, they span them all.

    The matrix is never built: every task multiplies its own rows with a
    random matrix and sums the products, twice.
    """
    rank = min(rank, len(vocabulary))

    def summed(make) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                for place, value in _rows(_word_lists(batch.column(0)), vocabulary, idf):
                    total = make(total, place, value)
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["part"])

        parts = passages.select("text").coalesce(8).mapInArrow(run, "part binary").collect()
        return sum(np.frombuffer(row.part, dtype=np.float64) for row in parts)

    def widen(basis: np.ndarray):
        def make(total, place, value):
            total = np.zeros(basis.shape) if total is None else total
            total[place] += np.outer(value, value @ basis[place])
            return total

        return make

    start = np.random.default_rng(seed).standard_normal((len(vocabulary), rank))
    basis, _ = np.linalg.qr(summed(widen(start)).reshape(start.shape))

    def square(total, place, value):
        low = value @ basis[place]
        return np.outer(low, low) if total is None else total + np.outer(low, low)

    values, vectors = np.linalg.eigh(summed(square).reshape(rank, rank))
    return basis @ vectors[:, values > 1e-9 * max(values.max(), 1e-300)]


def common_subsequence(passage: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, a machine word at a time."""
    masks: dict[int, int] = {}
    for i, word in enumerate(passage.tolist()):
        masks[word] = masks.get(word, 0) | 1 << i
    full = (1 << len(passage)) - 1
    row = full
    for word in text.tolist():
        if mask := masks.get(word):
            hit = row & mask
            row = (row + hit | row - hit) & full
    return len(passage) - row.bit_count()


@dataclass
class LatentSpace:
    """Some passages of a block (``members``) in a latent space: the row of
    ``scaled`` of each word of the block's vocabulary, or -1, and the passages'
    own vectors, of length 1."""

    members: np.ndarray
    row: np.ndarray
    scaled: np.ndarray
    latent: np.ndarray


@dataclass
class PassageIndex:
    """One block of passages, ready to be looked for; ``idf`` weighs each place of :func:`_places`."""

    ids: list
    items: list[np.ndarray]
    answers: list[np.ndarray]
    vocabulary: np.ndarray
    idf: np.ndarray
    spaces: list[LatentSpace]

    def sizes(self) -> list[int]:
        """Window sizes that fit the passages: each at most a half longer."""
        return sorted({round(2 ** (np.ceil(2 * np.log2(len(words))) / 2)) for words in self.items})

    def search(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, float, float, float]]:
        """Text, passage, cosine and shares found of the passage and its answer."""
        place = _places(self.vocabulary, hashes)
        weight = self.idf[place] ** 2
        every = np.concatenate([[0], np.cumsum(weight)])
        last = len(self.vocabulary)
        rows = [np.append(space.row, -1)[np.minimum(place, last)] for space in self.spaces]
        insides = [np.concatenate([[0], np.cumsum(np.where(row >= 0, weight, 0.0))]) for row in rows]
        count = np.diff(first)
        best: dict[tuple[int, int], tuple[float, float, float]] = {}
        for size in self.sizes():
            step = size // 4
            windows = np.where(count > 0, -(-np.maximum(count - size, 0) // step) + 1, 0)
            text = np.repeat(np.arange(len(count)), windows)
            nth = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
            start = first[text] + nth * step
            end = np.minimum(start + size, first[text + 1])
            norm = every[end] - every[start]
            for space, row, inside in zip(self.spaces, rows, insides, strict=True):
                near = np.flatnonzero(inside[end] - inside[start] >= MIN_COSINE**2 * np.maximum(norm, 1e-9))
                for i in range(0, len(near), 1000):
                    part = near[i : i + 1000]
                    for window, item, cosine in self.near(space, place, row, start[part], end[part], norm[part]):
                        at = part[window]
                        # A passage may begin before the window or end after it.
                        t, slack = int(text[at]), len(self.items[item])
                        old = best.get((t, item))
                        if old and old[1] >= COPIED:
                            continue
                        words = hashes[max(first[t], start[at] - slack) : min(first[t + 1], end[at] + slack)]
                        found = common_subsequence(self.items[item], words) / slack
                        answer = common_subsequence(self.answers[item], words) / len(self.answers[item])
                        if old is None or found > old[1]:
                            best[t, item] = cosine, found, answer
        for (t, item), (cosine, found, answer) in best.items():
            if found >= COPIED or found >= REWORDED and answer >= ANSWERED:
                yield t, item, cosine, found, answer

    def near(
        self, space: LatentSpace, place: np.ndarray, row: np.ndarray, start: np.ndarray, end: np.ndarray, norm: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Windows close to a passage of ``space``, the passage and their cosine."""
        size = end - start
        window = np.repeat(np.arange(len(size)), size)
        at = np.arange(len(window)) + np.repeat(start - (np.cumsum(size) - size), size)
        word, known = place[at], row[at] >= 0
        # ``norm`` counts a repeated word as often as it stands there, not squared.
        pairs, n = np.unique((window * len(self.idf) + word)[word < len(self.vocabulary)], return_counts=True)
        more = self.idf[pairs % len(self.idf)] ** 2 * (n * n - n)
        norm = norm + np.bincount(pairs // len(self.idf), more, minlength=len(norm))
        used, edges = np.unique(window[known], return_index=True)
        if len(used) == 0:
            return
        low = np.add.reduceat(space.scaled[row[at[known]]], edges, axis=0)
        cosines = low @ space.latent.T / np.sqrt(norm[used])[:, None]
        for i, item in zip(*np.nonzero(cosines >= MIN_COSINE), strict=True):
            yield int(used[i]), int(space.members[item]), float(min(cosines[i, item], 1.0))


def build_index(passages: DataFrame, docs: DataFrame) -> PassageIndex | None:
    """Index one block of ``passages(id, text, answer)``; None if none has MIN_WORDS words."""
    parts = max(1, -(-passages.count() // SPACE))
    passages = passages.withColumn("space", F.pmod(F.xxhash64("text", "id"), F.lit(parts)))
    table = passages.toArrow().combine_chunks()
    batch = table.to_batches()[0] if table.num_rows else None
    if batch is None:
        return None
    items, answers = _word_lists(batch.column(1)), _word_lists(batch.column(2))
    keep = [i for i, words in enumerate(items) if len(words) >= MIN_WORDS]
    if not keep:
        return None
    ids = batch.column(0).to_pylist()
    items = [items[i] for i in keep]
    # Without an answer of its own, a passage's last quarter stands for it.
    answers = [answers[i] if len(answers[i]) else words[-max(1, len(words) // 4) :] for i, words in zip(keep, items, strict=True)]
    vocabulary = np.unique(np.concatenate(items))
    seen, total = document_frequencies(docs, vocabulary)
    idf = np.log((total + 1) / (seen + 1)) + 0.1
    dealt = batch.column(3).to_numpy()
    spaces = []
    for number in np.unique(dealt[keep]):
        members = np.flatnonzero(dealt[keep] == number)
        own = [items[i] for i in members]
        used = np.unique(_find(vocabulary, np.concatenate(own)))
        row = np.full(len(vocabulary), -1)
        row[used] = np.arange(len(used))
        rank = int((dealt == number).sum())
        space = latent_space(passages.where(F.col("space") == int(number)), vocabulary[used], idf[used], rank)
        latent = np.zeros((len(own), space.shape[1]))
        for i, (place, value) in enumerate(_rows(own, vocabulary[used], idf[used])):
            latent[i] = value @ space[place] / np.sqrt((value**2).sum())
        spaces.append(LatentSpace(members, row, (space * idf[used, None]).astype(np.float32), latent.astype(np.float32)))
    return PassageIndex([ids[i] for i in keep], items, answers, vocabulary, idf, spaces)


def _indexes(docs: DataFrame, benchmark: DataFrame, item_col: str, answer_col: str | None) -> Iterator[PassageIndex]:
    """The passages of ``benchmark``, indexed block by block."""
    answer = F.col(answer_col) if answer_col else F.lit("")
    passages = benchmark.select(F.col(item_col).alias("id"), F.col("text"), answer.alias("answer")).where("text is not null")
    blocks = -(-passages.count() // BLOCK)
    for block in range(blocks):
        index = build_index(passages.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block), docs)
        if index is not None:
            yield index


def _found(index: PassageIndex, column: pa.Array) -> Iterator[tuple]:
    """Row, passage, cosine and shares found, for each passage in a batch of texts."""
    for chunk in texts(column):
        words = _words(chunk)
        if len(words.hashes):
            for t, *rest in index.search(words.hashes, words.first):
                yield chunk.first + t, *rest


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    answer_col: str | None = None,
) -> DataFrame:
    """Which texts of ``docs`` hold which passages of ``benchmark``.

    Returns ``(id_col, item_col, cosine, found, answer)``, one row per row of
    ``docs`` and passage found in it: how near the best window came, and which
    shares of the passage and of its answer stand there in order.  Whole texts
    are searched.  Null and blank texts hold nothing, and passages of fewer
    than MIN_WORDS words are not looked for.  Repeated rows and null ids are
    reported like others; other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kinds = docs.schema["id"].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()
    schema = f"id {kinds[0]}, item {kinds[1]}, cosine double, found double, answer double"

    def search(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                if rows := list(_found(index, batch.column(1))):
                    at, item, *shares = zip(*rows, strict=True)
                    found = [batch.column(0).take(pa.array(at)), pa.array([index.ids[i] for i in item])]
                    found += [pa.array(s, pa.float64()) for s in shares]
                    yield pa.RecordBatch.from_arrays(found, names=["id", "item", "cosine", "found", "answer"])

        return run

    out = docs.sparkSession.createDataFrame([], schema)
    for index in _indexes(docs, benchmark, item_col, answer_col):
        out = out.union(docs.mapInArrow(search(docs.sparkSession.sparkContext.broadcast(index)), schema))
    return out.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "cosine", "found", "answer")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """``docs`` without the rows whose text holds a passage of ``benchmark``."""
    at, source = docs.columns.index(text_col), docs.select(F.col(text_col).alias("text"))

    def without(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, dtype=bool)
                clean[[row for row, *_ in _found(shared.value, batch.column(at))]] = False
                yield batch.filter(pa.array(clean))

        return run

    out = docs
    for index in _indexes(source, benchmark, item_col, None):
        out = out.mapInArrow(without(docs.sparkSession.sparkContext.broadcast(index)), docs.schema)
    return out


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, with the passages."""
    return find_passages(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
