"""Mixing sources to target weights.

Sampling sources by their size lets the largest drown the others; sampling
all alike repeats the smallest too often.  Temperature mixing lies between:
each source weighs its token count raised to an exponent.  The exponent is
found by bisection, so that no source repeats more than allowed, or so that
the weights reach a given entropy.  The weights are then realised in blocks:
each source's documents are dealt into blocks of bounded size, and every
block gives its share of the token budget in a seeded random order.
"""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyframe.llm.storage import free_names, read_corpus, saved
from tidyframe.session import shuffle_partitions

MAX_REPETITION = 1.5
BLOCK_TOKENS = 2_000_000
#: Source tables of up to this many rows are broadcast.
SMALL = 10_000
WORD = "[^\\\\x20\\\\x09-\\\\x0D]+"


def _measure(totals: DataFrame, exponents: list[float]) -> list[dict[str, float]]:
    """Sums over all sources that tell entropy and repetition at each exponent."""
    parts = []
    for i, a in enumerate(exponents):
        size = F.pow("size", F.lit(a))
        ratio = F.pow("size", F.lit(a - 1))
        parts += [F.sum(size).alias(f"sum{i}"), F.sum(size * F.ln("size")).alias(f"log{i}")]
        parts += [F.max(ratio).alias(f"high{i}"), F.min(ratio).alias(f"low{i}")]
    row = totals.agg(*parts).first()
    return [{k: row[f"{k}{i}"] for k in ("sum", "log", "high", "low")} for i in range(len(exponents))]


def find_exponent(totals: DataFrame, budget: float | None, max_repetition: float, entropy: float | None = None) -> float:
    """The smallest exponent from 0 to 1 within the limit on repetition or, if
    ``entropy`` is given (in nats), the largest that reaches it.

    ``totals`` has a positive ``size`` per source.  Each pass over it measures
    several exponents at once and keeps the interval between two of them.
    """

    def steep_enough(a: float, m: dict[str, float]) -> bool:
        if entropy is not None:
            return log(m["sum"]) - a * m["log"] / m["sum"] < entropy
        most = m["high"] / m["low"] if budget is None else m["high"] * budget / m["sum"]
        return most <= max_repetition * (1 + 1e-9)

    low, high = 0.0, 1.0
    for _ in range(4):
        steps = [low + (high - low) * i / 16 for i in range(17)]
        fits = [steep_enough(a, m) for a, m in zip(steps, _measure(totals, steps), strict=True)]
        at = fits.index(True) if True in fits else 16
        low, high = steps[max(at - 1, 0)], steps[at]
    return high


def mix_sources(
    docs: DataFrame,
    budget: int | None = None,
    max_repetition: float = MAX_REPETITION,
    entropy: float | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    block_tokens: int = BLOCK_TOKENS,
    seed: int = 17,
) -> DataFrame:
    """``docs`` repeated or thinned so that sources meet their weights.

    Adds ``_tokens``, ``_weight`` (the source's share of the mix), ``_epoch``
    (0 for a document's first use), ``_block`` and ``_order`` at the end: read
    by epoch, block and order, each epoch is a random permutation of its
    blocks.  Columns of ``docs`` stay as they are; where one has such a name,
    the added column gets another underscore.

    Without a ``budget`` (in tokens) the mix is as small as it can be with
    every document in it at least once.  A budget of more tokens than the
    repetition limit allows is cut to what it allows, unless an ``entropy``
    is asked for, which sets no limit.  A null source is a source of its own.
    A null or blank text counts one token, so it keeps its place.  Repeated
    rows and null ids are mixed like others.  An empty table stays empty.
    """
    spark = docs.sparkSession
    added = free_names(docs, "_tokens", "_weight", "_epoch", "_block", "_order")
    tokens = F.greatest(F.coalesce(F.expr(f"regexp_count(`{text_col}`, '{WORD}')"), F.lit(0)), F.lit(1)).cast("bigint")
    source = F.coalesce(F.concat(F.lit("s"), F.col(source_col).cast("string")), F.lit(""))
    where = F.xxhash64(F.lit(seed), F.col(id_col), F.monotonically_increasing_id())
    sized = docs.select(F.struct("*").alias("doc"), tokens.alias("_tokens"), source.alias("_source"), where.alias("_hash"))
    totals = saved(sized.groupBy("_source").agg(F.sum("_tokens").alias("size")))
    sources = totals.count()
    if sources == 0:
        weights = totals.withColumn("_weight", F.lit(0.0)).withColumn("_use", F.lit(0.0))
    else:
        if budget is not None and entropy is None:
            budget = min(budget, max_repetition * _measure(totals, [1.0])[0]["sum"])
        exponent = find_exponent(totals, budget, max_repetition, entropy)
        mass = _measure(totals, [exponent])[0]
        use = F.pow("size", F.lit(exponent - 1))  # in proportion to how often the source is used
        use = use / F.lit(mass["low"]) if budget is None else use * F.lit(budget / mass["sum"])
        weights = totals.withColumn("_weight", F.pow("size", F.lit(exponent)) / F.lit(mass["sum"])).withColumn("_use", use)
    weights = weights.withColumn("_blocks", F.ceil(F.col("size") / block_tokens)).drop("size")

    if sources <= SMALL:
        joined = sized.join(F.broadcast(weights), "_source")
    else:  # a large source is spread over as many keys as there are tasks
        salts = shuffle_partitions(spark)
        salted = weights.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        joined = sized.withColumn("_salt", F.pmod("_hash", F.lit(salts)).cast("int")).join(salted, ["_source", "_salt"])

    # Whole uses take every document; the rest of the budget is filled block by block.
    joined = joined.withColumn("_block", F.pmod(F.xxhash64("_hash"), F.col("_blocks")))
    block = Window.partitionBy("_source", "_block")
    before = F.coalesce(F.sum("_tokens").over(block.orderBy("_hash").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    whole = F.floor(F.col("_use") + 1e-9)
    rest = F.greatest(F.col("_use") - whole, F.lit(0.0)) * F.sum("_tokens").over(block)
    uses = whole + F.when(before + F.col("_tokens") / 2 < rest, 1).otherwise(0)
    mixed = joined.withColumn("_uses", uses.cast("int")).where("_uses > 0")
    mixed = mixed.withColumn("_epoch", F.explode(F.sequence(F.lit(0), F.col("_uses") - 1)))
    values = ["_tokens", "_weight", "_epoch", "_block", F.xxhash64("_hash", "_epoch")]
    return mixed.select("doc.*", *[(F.col(v) if isinstance(v, str) else v).alias(name) for v, name in zip(values, added, strict=True)])


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents a balanced mix of sources uses, how often and in which order."""
    mixed = mix_sources(read_corpus(spark, data_dir, "documents"))
    names = ["tokens", "weight", "epoch", "block", "order_key"]
    return mixed.select("doc_id", "source", *[F.col(c).alias(name) for c, name in zip(mixed.columns[-5:], names, strict=True)])
