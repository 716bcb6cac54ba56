"""From raw documents to shuffled training shards.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that
go on, with the columns they came with; the last adds where each went.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyframe.llm.decontamination import drop_leaks
from tidyframe.llm.language_id import UNKNOWN, learn_languages, tag_languages
from tidyframe.llm.mixing import mix_sources
from tidyframe.llm.ngram_join import keep_one_of_each
from tidyframe.llm.sharding import write_shuffled
from tidyframe.llm.storage import read_corpus
from tidyframe.session import run_dir


def with_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language: without a text or without a letter."""
    tagged = tag_languages(docs, learn_languages(docs))
    return tagged.where(F.col(tagged.columns[-2]) != UNKNOWN).select(docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return drop_leaks(docs, read_corpus(spark, data_dir, "benchmark"))


def balanced(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of small sources until sources meet their weights."""
    return mix_sources(docs).select(docs.columns)


def sharded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Shuffle the documents into shards of equal row counts."""
    return write_shuffled(docs, run_dir(spark, "shards"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", with_language),
    ("near_duplicates", without_copies),
    ("benchmark_leaks", without_benchmarks),
    ("mixing", balanced),
    ("sharding", sharded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``, each written before the next reads it."""
    docs = read_corpus(spark, data_dir, "documents")
    out = run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
