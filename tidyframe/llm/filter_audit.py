"""Auditing a chain of text filters: what each would remove in any order.

Five filters judge every document; which of them it fails is a mask of five
bits.  Four look at the text alone.  The fifth fails a copy: a text that a
document with a smaller id has too.  Copies are found with compressed tries.
Texts are dealt to tasks by ranges of their beginnings, longer ones where many
texts begin alike, and each task inserts its texts whole into a trie whose
terminals hold the smallest id.  Every batch goes through a trie of its own
first, so of a text with very many copies few reach the task that decides.

Counts per mask then answer for all 120 orders of the filters at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyframe.llm.storage import mark_ids, read_corpus, saved
from tidyframe.llm.words import Texts, mix, split_words, sums, texts

FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 3
SYMBOLS = b"#$%&*|"
#: The bit of the filter that fails copies.
COPY = 16

#: Texts are told apart by this many first characters, by more where those
#: are shared by over TASK_BYTES of text, and in the end by the whole text.
PREFIXES = (16, 256, 4096)
TASK_BYTES = 16 << 20
NO_ID = (1 << 63) - 1

_BYTES = np.arange(256)
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_FIRST_BYTE = (_BYTES & 0xC0) != 0x80
_SYMBOL = np.isin(_BYTES, list(SYMBOLS))


def text_masks(chunk: Texts) -> np.ndarray:
    """The bits of the first four filters that each text fails."""
    words = split_words(chunk)
    count = np.diff(words.first)
    text = np.repeat(np.arange(chunk.count), count)
    _, once = np.unique(mix(words.hashes ^ mix(text.astype(np.uint64))), return_index=True)
    distinct = np.bincount(text[once], minlength=chunk.count)
    capitals, chars, symbols = (sums(table[chunk.data].view(np.int8), chunk.offsets) for table in (_CAPITAL, _FIRST_BYTE, _SYMBOL))
    failed = (
        count < MIN_WORDS,
        100 * distinct < MIN_DISTINCT_PERCENT * count,
        100 * capitals > MAX_CAPITAL_PERCENT * chars,
        symbols > 0,
    )
    return sum(f.astype(np.int32) << i for i, f in enumerate(failed))


class Node:
    """A trie node: the bytes that lead to it, what follows, and the smallest
    id of the texts that end here."""

    __slots__ = ("label", "children", "low")

    def __init__(self, label: bytes) -> None:
        self.label, self.children, self.low = label, {}, NO_ID


def shared_length(a: bytes, b: bytes, start: int) -> int:
    """How many first bytes of ``a`` stand in ``b`` from ``start`` on."""
    low, high = 0, min(len(a), len(b) - start)
    while low < high:
        middle = (low + high + 1) // 2
        if b.startswith(a[low:middle], start + low):
            low = middle
        else:
            high = middle - 1
    return low


def insert(root: Node, text: bytes, key: int) -> Node:
    """Insert a whole text and return the node where it ends."""
    node, at = root, 0
    while at < len(text):
        child = node.children.get(text[at])
        if child is None:
            child = node.children[text[at]] = Node(text[at:])
        elif not text.startswith(child.label, at):
            same = shared_length(child.label, text, at)
            fork = node.children[text[at]] = Node(child.label[:same])
            child.label = child.label[same:]
            fork.children[child.label[0]] = child
            child = fork
        at += len(child.label)
        node = child
    node.low = min(node.low, key)
    return node


def _ids(column: pa.Array) -> np.ndarray:
    return np.asarray(column.cast(pa.int64()).fill_null(NO_ID))


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Masks of ``(id, part, text, prefix)`` rows.  Copies of a text within a
    batch are settled here and lose their text."""
    for batch in batches:
        keys, root, masks, ends = _ids(batch.column(0)), Node(b""), [], []
        for chunk in texts(batch.column(2)):
            masks.append(text_masks(chunk))
            data = chunk.data.tobytes()
            ends += [insert(root, data[a:b], int(k)) for a, b, k in zip(
                chunk.offsets[:-1], chunk.offsets[1:], keys[chunk.first : chunk.first + chunk.count], strict=True)]
        copy = keys > np.array([end.low for end in ends], dtype=np.int64)
        mask = np.concatenate([*masks, np.zeros(0, dtype=np.int32)]).astype(np.int32) | np.where(copy, COPY, 0).astype(np.int32)
        whole = batch.column(2).cast(pa.large_string()).fill_null("")
        settled = pa.array(copy)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(mask),
             pc.if_else(settled, None, whole).cast(pa.string()), pc.if_else(settled, None, batch.column(3))],
            names=["id", "part", "mask", "text", "prefix"],
        )


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Masks of ``(id, part, mask, text)`` rows, with copies told by one trie."""
    root, held, ends = Node(b""), [], []
    for batch in batches:
        open_rows = batch.filter(pc.is_valid(batch.column(3)))
        yield batch.filter(pc.is_null(batch.column(3))).select([0, 1, 2])
        keys = _ids(open_rows.column(0))
        ends.append([insert(root, text.as_buffer().to_pybytes(), int(k)) for text, k in zip(open_rows.column(3), keys, strict=True)])
        held.append(open_rows.select([0, 1, 2]))
    for rows, found in zip(held, ends, strict=True):
        copy = _ids(rows.column(0)) > np.array([end.low for end in found], dtype=np.int64)
        mask = np.asarray(rows.column(2)) | np.where(copy, COPY, 0).astype(np.int32)
        yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(mask)], names=["id", "part", "mask"])


def with_prefix(docs: DataFrame) -> DataFrame:
    """``docs(id, part, text)`` with the beginning that places each text.

    Which beginnings are crowded is kept in bitmaps of fixed size; one taken
    for crowded by mistake only makes its texts use a longer one.
    """
    lengths = F.array(*[F.struct(F.lit(n).alias("length"), F.xxhash64(F.left("text", F.lit(n))).alias("start")) for n in PREFIXES])
    sizes = docs.select(F.octet_length("text").alias("bytes"), F.inline(lengths)).groupBy("length", "start").agg(F.sum("bytes").alias("bytes"))
    crowded = saved(sizes.where(F.col("bytes") > TASK_BYTES).select("length", "start"))
    out = docs.withColumn("prefix", F.left("text", F.lit(PREFIXES[0])))
    for n, longer in zip(PREFIXES, (*PREFIXES[1:], None), strict=True):
        marked = mark_ids(out.withColumn("start", F.xxhash64(F.left("text", F.lit(n)))), crowded.where(F.col("length") == n), "start")
        further = F.left("text", F.lit(longer)) if longer else F.col("text")
        out = marked.select("id", "part", "text", F.when(F.col("_listed"), further).otherwise(F.col("prefix")).alias("prefix"))
    return out


def filter_masks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """``(id, part, mask)`` for every row: the filters it fails, A as bit 0.

    A null text counts as empty, and empty texts are copies of each other.
    Repeated rows share their id, so none is a copy of the other.  A row with
    a null id is a copy of any equal text that has an id.  A null part reads
    as an empty string.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    judged = saved(with_prefix(rows).mapInArrow(_judge, "id long, part string, mask int, text string, prefix string"))
    size = judged.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Settled rows have no text to meet; they go wherever there is room.
    place = F.coalesce("prefix", F.hex(F.xxhash64("id")))
    dealt = judged.withColumn("prefix", place).repartitionByRange(max(1, -(-size // TASK_BYTES)), "prefix")
    return dealt.select("id", "part", "mask", "text").mapInArrow(_settle, "id long, part string, mask int")


def audit_filters(masks: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """What each filter removes at each place of each order, per part.

    ``masks`` are rows of :func:`filter_masks`; ``labels`` may mark documents
    as good (``quality`` 1) or ``toxic`` (1), and repeated labels count once.
    Without rows there are no parts and no result rows.
    """
    known = labels.groupBy(F.col(id_col).cast("long").alias("id")).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    counts = masks.join(known, "id", "left").groupBy("part", "mask").agg(
        F.count("*").alias("n"), F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic")
    )
    orders = ",".join("".join(order) for order in permutations(FILTERS))
    steps = (
        counts.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks"))
        .select("part", "masks", F.explode(F.split(F.lit(orders), ",")).alias("filter_order"))
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
        .withColumn("bits", F.expr(f"transform(sequence(1, {len(FILTERS)}), i -> shiftleft(1, ascii(substring(filter_order, i, 1)) - 65))"))
        .withColumn("this", F.expr("bits[step - 1]"))
        .withColumn("before", F.expr("aggregate(slice(bits, 1, step - 1), 0, (all, bit) -> all | bit)"))
    )

    def total(column: str, where: str) -> Column:
        return F.expr(f"aggregate(masks, 0L, (sum, m) -> sum + if({where}, {column}, 0L))")

    removed = "m.mask & before = 0 AND m.mask & this <> 0"
    return steps.select(
        "part",
        "filter_order",
        "step",
        total("m.n", "m.mask & (before | this) = 0").alias("kept"),
        total("m.n", removed).alias("removed"),
        total("m.n", "m.mask & before <> 0 AND m.mask & this <> 0").alias("redundant"),
        total("m.n", "m.mask = this").alias("unique_fails"),
        total("m.good", removed).alias("good_lost"),
        total("m.toxic", removed).alias("toxic_lost"),
        # A document that fails k filters meets each of them first in 120 / k orders.
        total("m.n * 120 div bit_count(m.mask)", "m.mask & this <> 0").alias("shapley"),
    )


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order of the filters over the documents, per language."""
    return audit_filters(filter_masks(read_corpus(spark, data_dir, "documents")), read_corpus(spark, data_dir, "labels"))
