"""Telling the language of a text from which languages know its letter runs.

Every language learns the four-byte letter runs that are common in its
labelled texts.  All languages share one Bloom filter cut into bit slices: a
cell holds one bit per language, so the cells of a run, combined with AND,
give the set of all languages that know it in one look-up.  A text counts,
for each language, how many of its runs the language knows, less the number
it would seem to know by chance, and the highest count decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tidyframe.llm.storage import free_names, read_corpus, saved
from tidyframe.llm.words import Tally, joined, lowered, mix, split_words, sums, texts

UNKNOWN = "und"
RUN = 4
#: A run is common in a language from this share of its runs on, so a language learns at most 1 / SHARE runs.
SHARE = 2e-5
CELLS = 1 << 20
HASHES = 3

_BYTES = np.arange(256, dtype=np.uint8)
_LETTER = (_BYTES >= 128) | ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122)


def _runs(chunk) -> tuple[np.ndarray, np.ndarray]:
    """All letter runs of some texts as numbers, and where each text's begin."""
    chunk = lowered(chunk)
    data, begins = joined(chunk, split_words(chunk, blank=~_LETTER, hashed=False))
    if len(data) < RUN:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(begins), dtype=np.int64)
    codes = np.zeros(len(data) - RUN + 1, dtype=np.uint64)
    for i in range(RUN):
        codes = codes << np.uint64(8) | data[i : i + len(codes)]
    # A text's runs begin at the space before it and end with the one after it.
    inside = np.zeros(len(codes) + 1, dtype=np.int64)
    starts, ends = begins[:-1] - 1, np.maximum(begins[1:] - RUN + 1, begins[:-1] - 1)
    np.add.at(inside, np.minimum(starts, len(codes)), 1)
    np.add.at(inside, np.minimum(ends, len(codes)), -1)
    keep = np.cumsum(inside[:-1]) > 0
    return codes[keep], np.concatenate([[0], np.cumsum(ends - starts)])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tallies: dict[str, Tally] = {}
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), dtype=object)
        for chunk in texts(batch.column(1)):
            codes, first = _runs(chunk)
            own = np.repeat(langs[chunk.first : chunk.first + chunk.count], np.diff(first))
            for lang in set(langs[chunk.first : chunk.first + chunk.count]):
                tallies.setdefault(lang, Tally()).add(codes[own == lang])
    for lang, tally in tallies.items():
        tally.merge()
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * (len(tally.keys) + 1)), pa.array(np.append(tally.keys.view(np.int64), -1)), pa.array(np.append(tally.counts, tally.counts.sum()))],
            names=["lang", "run", "n"],
        )


@dataclass
class LanguageFilter:
    """Languages, the filter's cells (one 64-bit word per 64 languages), and how
    likely each language seems to know a run by chance."""

    langs: list[str]
    cells: np.ndarray
    chance: np.ndarray

    @staticmethod
    def slots(codes: np.ndarray) -> Iterator[np.ndarray]:
        for i in range(HASHES):
            yield (mix(codes + np.uint64(i << 40)) % np.uint64(CELLS)).astype(np.int64)

    @classmethod
    def build(cls, known: dict[str, np.ndarray]) -> LanguageFilter:
        langs = sorted(known)
        cells = np.zeros((len(langs) // 64 + 1, CELLS), dtype=np.uint64)
        chance = np.zeros(len(langs))
        for i, lang in enumerate(langs):
            bit = np.uint64(1 << (i % 64))
            for slots in cls.slots(known[lang]):
                cells[i // 64][slots] |= bit
            chance[i] = np.mean((cells[i // 64] & bit) > 0) ** HASHES
        return cls(langs, cells, chance)

    def judge(self, chunk) -> tuple[np.ndarray, np.ndarray]:
        """Position of the likeliest language and its share of all known runs, per text."""
        codes, first = _runs(chunk)
        size = np.diff(first)
        found = np.zeros((len(self.langs), len(size)))
        slots = list(self.slots(codes))
        for plane in range(len(self.cells)):
            mask = self.cells[plane][slots[0]]
            for other in slots[1:]:
                mask &= self.cells[plane][other]
            for i in range(plane * 64, min(len(self.langs), plane * 64 + 64)):
                hits = sums((mask >> np.uint64(i % 64) & np.uint64(1)).astype(np.int8), first)
                found[i] = np.maximum(0, hits - size * self.chance[i]) / (1 - min(self.chance[i], 0.99))
        best = found.argmax(axis=0)
        total = found.sum(axis=0)
        return best, np.divide(found.max(axis=0), total, out=np.zeros(len(size)), where=total > 0)


def learn_languages(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text") -> LanguageFilter:
    """Learn from all rows of ``labelled`` that have a language and a text.

    Counting is distributed; the driver receives each language's common runs,
    at most 1 / SHARE of them however large the corpus is.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(lang_col, text_col)
    counts = saved(rows.mapInArrow(_count, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n")))
    totals = counts.where("run = -1").select("lang", F.col("n").alias("total"))
    common = counts.where("run <> -1").join(totals, "lang").where(F.col("n") >= F.col("total") * SHARE)
    table = common.select("lang", "run").toArrow()
    langs, runs = np.array(table["lang"].to_pylist(), dtype=object), table["run"].to_numpy().view(np.uint64)
    return LanguageFilter.build({lang: runs[langs == lang] for lang in set(langs)})


def tag_languages(docs: DataFrame, model: LanguageFilter, text_col: str = "text") -> DataFrame:
    """``docs`` with two more columns at the end, ``_lang_pred`` and ``_score``;
    where ``docs`` has such a column, the new one gets another underscore.

    The language is ``und`` with score 0 for a null text, a text without a
    letter, and when nothing was learned.  A text too short to hold a known
    run gets the first language with score 0.  Repeated rows and null ids
    stay.
    """
    added = free_names(docs, "_lang_pred", "_score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.langs, UNKNOWN], dtype=object)
        plain = _LETTER & (_BYTES < 128)
        for batch in batches:
            langs, scores = [np.zeros(0, dtype=object)], [np.zeros(0)]
            for chunk in texts(batch.column(at)):
                best, score = model.judge(chunk) if model.langs else (np.full(chunk.count, -1), np.zeros(chunk.count))
                silent = sums(plain[chunk.data].astype(np.int8), chunk.offsets) == 0
                for i in np.flatnonzero(silent):
                    text = bytes(chunk.data[chunk.offsets[i] : chunk.offsets[i + 1]]).decode("utf-8", "replace")
                    silent[i] = not any(c.isalpha() for c in text)
                best = np.where(silent, -1, best)
                langs.append(names[best])
                scores.append(np.where(best < 0, 0.0, score))
            found = [pa.array(np.concatenate(langs), pa.string()), pa.array(np.concatenate(scores))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], names=[*batch.schema.names, *added])

    schema = StructType([*docs.schema.fields, StructField(added[0], StringType()), StructField(added[1], DoubleType())])
    return docs.mapInArrow(run, schema)


def held_out(id_col: str = "doc_id"):
    """Whether a row is kept out of learning: a quarter of all ids, by checksum."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled three quarters."""
    docs = read_corpus(spark, data_dir, "documents")
    model = learn_languages(docs.where(~held_out() & F.col("doc_id").isNotNull()))
    tagged = tag_languages(docs.select("doc_id", "text"), model).drop("text")
    return tagged.select("doc_id", held_out().alias("held_out"), F.col("_lang_pred").alias("lang_pred"), F.col("_score").alias("score"))
