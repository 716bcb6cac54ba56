"""Linking texts that share most of their word n-grams, without comparing all pairs.

Each text stands for the set of its distinct five-word shingles.  Two sets
whose Jaccard similarity reaches the threshold differ in few elements, and
how few follows from their sizes.  The space of shingle hashes is cut into
parts that hold up to six shingles of a set, and a set signs 112 parts with a
hash of what it holds there, however large it is.  Any one part is equal in two
similar sets with a chance of about a sixth or more, so a pair right at the
threshold is missed about once in 10^9, while texts with only a passage in
common rarely meet.  Small sets sign every shingle, which misses none.

Sets that share too few signatures with all others are dropped early, frequent
signatures are left out where rarer ones suffice, and a set that has too few
shingles in common with all others together is settled at once.  Only the rest
is compared, shingle by shingle.

Of many texts made from one, any two share a lot, similar or not.  They are told
apart by where they differ from a common neighbour, their hub: two of them that
are not linked by way of it can only be similar if they differ from it alike.

Sizes fall into bands that double.  A set signs for its own band, and also
for the next one when a similar set could lie there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyframe.llm.components import components
from tidyframe.llm.storage import mark_ids, read_corpus, saved, spent
from tidyframe.llm.words import distinct, mix, split_words, texts, windows

WIDTH = 5
PERCENT = 75
#: Up to this many shingles every shingle is a part of its own.
SINGLES = 64
#: Parts that a larger set signs.
SIGNED = 112
#: Shingles that a part holds of the largest sets of a size band.
HELD = 6
#: Accepted chance that a similar pair shares fewer signatures than it is held to.
MISSED = 1e-9
#: Signatures that similar sets still share once frequent ones are left out.
KEPT = 2


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingle hashes of each text of a batch."""
    for chunk in texts(column):
        values, first = windows(split_words(chunk, fold_case=True), width, whole=True)
        for i in range(chunk.count):
            yield chunk.first + i, distinct(values[first[i] : first[i + 1]])


def set_id(shingles: np.ndarray) -> int:
    """One hash for a whole set."""
    return int(mix(np.array([shingles.sum() + np.uint64(len(shingles))]))[0].astype(np.int64))


def most_different(n: int, m: int, percent: int) -> int:
    """How many elements only one of two similar sets of sizes ``n`` and ``m`` may have."""
    return (n + m) * (100 - percent) // (100 + percent)


@lru_cache(maxsize=100_000)
def least_shared(n: int, m: int, parts: int, percent: int) -> int:
    """How many of ``SIGNED`` parts a set of size ``n`` shares with any similar
    one of up to ``m`` elements, but for a chance of ``MISSED``; at least one."""
    differ = most_different(n, m, percent)
    same = (1 - 1 / parts) ** differ * (1 - (1 - 1 / parts) ** ((n + min(n, m) - differ) // 2)) if parts > 1 else 1.0
    below, shared = 0.0, 0
    while shared < SIGNED:
        below += comb(SIGNED, shared) * same**shared * (1 - same) ** (SIGNED - shared)
        if below > MISSED:
            break
        shared += 1
    return max(1, shared)


def sign_parts(shingles: np.ndarray, parts: int, band: np.uint64) -> np.ndarray:
    """Hashes of what the set holds in ``SIGNED`` parts of the hash space, which
    is cut into ``parts`` parts, and cut anew by another hash when those run out."""
    signed, left, values = [], SIGNED, shingles
    while left > 0:
        if left < parts:
            values = values[: np.searchsorted(values, np.uint64(-(-(left << 32) // parts) << 32))]
        if len(values):
            part = (values >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            signed.append(mix(np.add.reduceat(values, starts) + part[starts] ^ band + np.uint64(left)))
        left -= parts
        if left > 0:
            values = np.sort(mix(values))
    return np.concatenate(signed) if signed else values


def signatures(shingles: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, int]]:
    """Signatures of one set per size band, and how many of them any similar
    set of that band shares."""
    n = len(shingles)
    largest = 100 * n // percent
    top = 1 << (n - 1).bit_length()
    while True:
        band = mix(np.array([top], dtype=np.uint64))
        other = min(top, largest)
        if top > SINGLES:
            parts = top // HELD
            yield sign_parts(shingles, parts, band[0]), least_shared(n, other, parts, percent)
        else:
            yield mix(shingles ^ band), n - most_different(n, other, percent)
        if top >= largest:
            return
        top *= 2


def _table(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v) for v in columns.values()], names=list(columns))


def _sign(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies met by one task sign once
        for batch in batches:
            rows: list[tuple[np.ndarray, int, int, int]] = []
            held = 0
            for _, shingles in shingle_sets(batch.column(0), width):
                if len(shingles) == 0 or (key := set_id(shingles)) in seen:
                    continue
                seen.add(key)
                for signed, need in signatures(shingles, percent):
                    rows.append((signed, key, need, len(shingles)))
                    held += len(signed)
                if held > 200_000:
                    yield _signed(rows)
                    rows, held = [], 0
            if rows:
                yield _signed(rows)

    return run


def _signed(rows: list[tuple[np.ndarray, int, int, int]]) -> pa.RecordBatch:
    signed, sets, needs, counts = zip(*rows, strict=True)
    sizes = [len(x) for x in signed]
    return _table(
        # 48 bits keep chance matches rare and take less room in the shuffle.
        sig=(np.concatenate(signed) >> np.uint64(16)).view(np.int64),
        set=np.repeat(np.array(sets, dtype=np.int64), sizes),
        need=np.repeat(np.array(needs, dtype=np.int32), sizes),
        n=np.repeat(np.array(counts, dtype=np.int32), sizes),
    )


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by signature and set, the distinct ones whose signature
    occurs in two sets or more."""
    held, joined = None, False  # the last row so far, and whether its signature had another set before
    for batch in batches:
        cols = [np.asarray(batch.column(i)) for i in range(4)]
        if held is not None:
            cols = [np.concatenate([[h], c]).astype(c.dtype) for h, c in zip(held, cols, strict=True)]
        sig, key, need, n = cols
        if len(sig) == 0:
            continue
        new = np.concatenate([[True], (sig[1:] != sig[:-1]) | (key[1:] != key[:-1])])
        sig, key, need, n = sig[new], key[new], need[new], n[new]
        same = sig[1:] == sig[:-1]
        keep = np.concatenate([[joined], same])
        keep[:-1] |= same
        held, joined = (sig[-1], key[-1], need[-1], n[-1]), bool(keep[-1])
        keep[-1] = False
        if keep.any():
            yield _table(sig=sig[keep], set=key[keep], need=need[keep], n=n[keep])
    if joined:
        yield _table(**{k: np.array([v]) for k, v in zip(("sig", "set", "need", "n"), held, strict=True)})


def _describe(width: int, with_shingles: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes, sets = [], [], []
            for _, shingles in shingle_sets(batch.column(1), width):
                keys.append(set_id(shingles) if len(shingles) else None)
                sizes.append(len(shingles))
                sets.append(shingles.view(np.int64))
            arrays = [batch.column(0), pa.array(keys, pa.int64()), pa.array(sizes, pa.int64())]
            if with_shingles:
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                values = np.concatenate(sets) if sets else np.zeros(0, dtype=np.int64)
                arrays = [arrays[1], pa.ListArray.from_arrays(offsets, pa.array(values))]
                yield pa.RecordBatch.from_arrays(arrays, names=["set", "shingles"])
            else:
                yield pa.RecordBatch.from_arrays(arrays, names=["id", "set", "n"])

    return run


def _able(shared: DataFrame) -> DataFrame:
    """Rows of the sets that share enough signatures to have a similar set."""
    able = shared.groupBy("set", "need").agg(F.count("*").alias("common")).where("common >= need").select("set", "need")
    return shared.join(able, ["set", "need"]).select(shared.columns)


def _promising(members: DataFrame) -> DataFrame:
    """``members`` without signatures that only one component has, or sets of only
    one hub, and without sets that share too few of the others to have a similar
    set among them."""
    sides = [c for c in ("label", "hub") if c in members.columns]
    several = members.groupBy("sig").agg(*[(F.min(c) < F.max(c)).alias(c) for c in sides])
    return _able(members.join(several.where(" AND ".join(sides)).select("sig"), "sig"))


def _rarest(members: DataFrame) -> DataFrame:
    """``members`` without the most frequent signatures of each set.

    Similar sets share ``need`` signatures.  The rarest of those is not among
    the ``need - 1`` most frequent ones of either set, so sets may leave out as
    many and still meet.  ``KEPT`` more stay, to tell sets that share little.
    What very many texts have in common, a line or a passage, goes this way.
    """
    often = members.groupBy("sig").agg(F.count("*").alias("sets"))
    order = Window.partitionBy("set", "need").orderBy(F.desc("sets"), "sig")
    ranked = members.join(often, "sig").withColumn("place", F.row_number().over(order))
    least = F.least(F.col("need"), F.lit(KEPT))
    return ranked.where(F.col("place") > F.col("need") - least).select("sig", "set", least.alias("need"), "n", "label")


def _held(shingles: DataFrame) -> DataFrame:
    """``(set, held)``: how many of its shingles each set has in common with any
    other.  No pair can share more than that."""
    rows = shingles.select(F.explode("shingles").alias("sig"), "set", F.lit(0).alias("need"), F.lit(0).alias("n"))
    common = rows.repartition("sig").sortWithinPartitions("sig", "set").mapInArrow(_shared, "sig long, set long, need int, n int")
    return common.groupBy("set").agg(F.count("*").cast("int").alias("held"))


def _linked(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """The ``(a, b)`` of ``pairs`` that are similar, shingle by shingle."""
    left = shingles.select(F.col("set").alias("a"), F.col("shingles").alias("left"))
    right = shingles.select(F.col("set").alias("b"), F.col("shingles").alias("right"))
    both = F.size(F.array_intersect("left", "right"))
    similar = 100 * both >= percent * (F.size("left") + F.size("right") - both)
    return saved(pairs.join(left, "a").join(right, "b").where(similar).select("a", "b"))


def _relabelled(members: DataFrame, labels: DataFrame) -> DataFrame:
    """``members`` with the components that ``labels`` puts their sets in."""
    known = labels.withColumnRenamed("node", "set")
    label = F.coalesce("component", "set").alias("label")
    return members.join(known, "set", "left").select(*[label if c == "label" else c for c in members.columns])


def _apart(members: DataFrame, best: DataFrame, labels: DataFrame | None, shingles: DataFrame) -> DataFrame:
    """``(set, hub, n, label, hub_n, outside, apart)`` for sets that have much in
    common with their hub, the ``top`` they were compared with in ``best``.

    ``apart`` holds the shingles that only one of the two has, and ``outside``
    tells whether the set is in another component than its hub.  A set that is
    a hub is its own.
    """
    tops = best.select(F.col("top").alias("set"), F.col("top").alias("own")).distinct()
    sets = members.select("set", "n", "label").distinct().join(best, "set", "left").join(tops, "set", "left")
    sets = sets.select("set", "n", "label", F.coalesce("own", "top").alias("hub")).where("hub is not null")
    hubs = best.select(F.col("top").alias("set"), F.col("top").alias("label")).distinct()
    hubs = (hubs if labels is None else _relabelled(hubs, labels)).join(shingles, "set")
    hubs = hubs.select(F.col("set").alias("hub"), F.col("label").alias("hub_label"), F.col("shingles").alias("centre"))
    apart = F.concat(F.array_except("shingles", "centre"), F.array_except("centre", "shingles"))
    both = sets.join(shingles, "set").join(hubs, "hub").select(
        "set", "hub", "n", "label", F.size("centre").alias("hub_n"), (F.col("label") != F.col("hub_label")).alias("outside"), apart.alias("apart")
    )
    return both.where(2 * F.size("apart") <= F.col("n") + F.col("hub_n"))


def _alike(apart: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of sets with one hub, but in different components, that may
    be similar; no similar pair is missing.

    Sets that differ from their hub in d and e shingles differ from each other in
    d + e, less two for each difference they share.  As one of them is not similar
    to the hub, a similar pair must share some, and how many follows from the sizes.
    """
    more, less = 100 + percent, 100 - percent
    d = F.size("apart")
    own = F.when(F.col("outside"), more * d - less * (F.col("n") + F.col("hub_n"))).otherwise(more * d + less * (F.col("hub_n") - F.col("n")))
    need = F.greatest(F.lit(1), F.ceil(own / (2 * more)).cast("int"))
    rows = apart.select("set", "hub", need.alias("need"), "n", "label", F.explode("apart").alias("shingle"))
    shared = saved(_promising(rows.select(F.xxhash64("hub", "shingle").alias("sig"), "set", "need", "n", "label")))
    facts = shared.groupBy("set").agg(F.count("*").alias("shared")).join(apart.select("set", d.alias("d")), "set")
    rare = saved(_promising(_rarest(shared)).join(facts, "set"))
    other = rare.select("sig", *[F.col(c).alias(f"other_{c}") for c in rare.columns if c != "sig"])
    fits = F.expr(
        f"set < other_set AND label <> other_label AND"
        f" {more} * (d + other_d - 2 * least(shared, other_shared)) <= {less} * (n + other_n)"
    )
    met = rare.join(other, "sig").where(fits).groupBy(F.col("set").alias("a"), F.col("other_set").alias("b"))
    return met.agg(F.count("*").alias("common"), F.max(F.greatest("need", "other_need")).alias("least")).where("common >= least").select("a", "b")


def similar_sets(described: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame | None:
    """Components ``(node, component)`` of linked shingle sets, or None without links."""
    signed = docs.select("text").mapInArrow(_sign(width, percent), "sig long, set long, need int, n int")
    by_signature = signed.repartition("sig").sortWithinPartitions("sig", "set")
    shared = saved(by_signature.mapInArrow(_shared, "sig long, set long, need int, n int"))
    members = saved(_promising(_rarest(_able(shared.withColumn("label", F.col("set"))))))
    spent(shared)

    wanted = saved(members.select("set").distinct())
    picked = described.join(wanted, "set", "left_semi").groupBy("set").agg(F.min("id").alias("id"))
    shingles = saved(
        mark_ids(docs, picked).where("_listed").select("id", "text").mapInArrow(_describe(width, True), "set long, shingles array<long>")
        .join(wanted, "set", "left_semi")
        .groupBy("set")
        .agg(F.first("shingles").alias("shingles"))
    )

    # Most of what a text shares with no other rules out its similar sets, or all
    # but smaller ones, whatever else it has in common with very many.
    before = members
    members = members.join(_held(shingles), "set").where(F.col("held") * 100 >= F.col("n") * percent)
    members = saved(_promising(members.withColumn("hub", F.col("set"))))
    spent(before)

    # First each set meets only the one it seems to share most with, out of the
    # sets that come first in its signatures.  This links most of what is similar.
    # That one is its hub, and sets with the same hub are told apart by it.
    # From then on the first sets of each signature are compared with all others
    # that are not in their component, and leave; sixteen times as many each time.
    links, labels, compared, tops = None, None, None, 0
    while not members.isEmpty():
        # Sets with many shared signatures come first: others gather around them.
        weight = members.groupBy("set").agg(F.count("*").alias("weight"))
        order = Window.partitionBy("sig").orderBy(F.desc("weight"), "set")
        ranked = saved(members.join(weight, "set").withColumn("place", F.row_number().over(order)).drop("weight"))
        spent(members)
        first = F.col("place") <= max(tops, 1)
        firsts = ranked.where(first).select(
            "sig", F.col("set").alias("top"), *[F.col(c).alias(f"top_{c}") for c in ("label", "hub", "n", "held")]
        )
        fits = F.expr(
            f"label <> top_label AND hub <> top_hub AND 100 * least(n, top_n) >= {percent} * greatest(n, top_n)"
            f" AND {100 + percent} * least(held, top_held) >= {percent} * (n + top_n)"
        )
        met = ranked.join(firsts, "sig").where(fits).groupBy("set", "top").agg(F.count("*").alias("common"))
        if tops == 0:
            met = saved(met.groupBy("set").agg(F.max(F.struct("common", "top")).alias("best")).select("set", "best.top"))
        members = (ranked if tops == 0 else ranked.where(~first)).drop("place")
        pairs = met.select(F.least("set", "top").alias("a"), F.greatest("set", "top").alias("b")).distinct()
        # Two sets meet again wherever another signature of theirs has them first.
        pairs = saved(pairs if compared is None else pairs.join(compared, ["a", "b"], "left_anti"))
        compared = pairs if compared is None else compared.union(pairs)
        found = _linked(pairs, shingles, percent)
        if not found.isEmpty():
            links = found if links is None else links.union(found)
            labels = saved(components(links))
        if labels is not None:
            members = _relabelled(members, labels)
        if tops == 0:
            left = saved(_promising(members))
            apart = saved(_apart(left, met, labels, shingles))
            found = _linked(_alike(apart, percent), shingles, percent)
            if not found.isEmpty():
                links = found if links is None else links.union(found)
                labels = saved(components(links))
                left = _relabelled(left, labels)
            hubs = apart.select("set", F.col("hub").alias("of"))
            members = left.join(hubs, "set", "left").withColumn("hub", F.coalesce("of", "hub")).drop("of")
        members = saved(_promising(members))
        spent(ranked)
        tops = max(1, tops * 16)
    return labels


def link_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = WIDTH,
    percent: int = PERCENT,
) -> DataFrame:
    """One row per row of ``docs`` with the component of similar texts it is in.

    Returns ``(id_col, n_shingles, component_id)``.  A text's set holds its
    distinct runs of ``width`` words, A-Z read as a-z; a text with fewer words
    has its whole word sequence as its only element.  Texts link when the
    intersection is at least ``percent`` per cent of the union (at least 50),
    and links chain; ``component_id`` is the smallest id reached, its own
    included.

    A null, empty or blank text has no elements and links with nothing: its
    component is its own id.  Repeated rows stay and share a component.  A row
    with a null id stays too; its component is the smallest id among its
    equals, or null.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    described = saved(docs.mapInArrow(_describe(width, False), f"id {kind}, set long, n long"))
    labels = similar_sets(described, docs, width, percent)
    sets = described.where("set is not null").groupBy("set").agg(F.min("id").alias("low"))
    if labels is not None:
        sets = sets.join(labels.withColumnRenamed("node", "set"), "set", "left").withColumn(
            "component", F.coalesce("component", "set")
        )
        lowest = sets.groupBy("component").agg(F.min("low").alias("lowest"))
        sets = sets.join(lowest, "component").select("set", F.col("lowest").alias("low"))
    return described.join(sets, "set", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("low", "id").alias("component_id")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of near-duplicate documents."""
    return link_near_duplicates(read_corpus(spark, data_dir, "documents"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest
    id.  Rows that repeat an id count as one document; rows without an id stay."""
    linked = saved(link_near_duplicates(docs).select("doc_id", "component_id"))
    extra = linked.where("component_id <> doc_id").select("doc_id").distinct()
    again = linked.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    # Only documents that may have to go are shuffled.
    marked = mark_ids(docs, extra.union(again), "doc_id")
    sure = F.col("doc_id").isNull() | ~F.col("_listed")
    doubtful = marked.where(~sure).join(extra, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    columns = [f"`{c}`" for c in docs.columns]
    return marked.where(sure).select(columns).union(doubtful.select(columns))
