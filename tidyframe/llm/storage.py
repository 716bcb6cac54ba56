"""Reading corpus tables, and cutting lineage through shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyframe.session import saved, spent

__all__ = ["blocks_of", "free_names", "mark_ids", "read_corpus", "saved", "spans_of", "spent"]

#: Elements of a long array that are handled together.
BLOCK = 256


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the corpus under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, each led by as many underscores as it takes to differ from
    every column of ``df``."""
    taken = {c.lower() for c in df.columns}
    free = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        free.append(name)
    return free


def mark_ids(df: DataFrame, ids: DataFrame, id_col: str = "id", bitmaps: int = 1024) -> DataFrame:
    """``df`` with a column ``_listed``: false where the id is surely not in ``ids``.

    The ids set bits in ``bitmaps`` bitmaps of 4 KB, which are broadcast, so
    wide rows are told apart where they are read instead of being shuffled.
    The bitmaps never grow: very many ids only mark more other rows too, which
    the caller's own join then sorts out.
    """
    slot = F.pmod(F.xxhash64(id_col), F.lit(bitmaps * 32768)) + 1
    place = F.bitmap_bit_position(slot)
    bucket, held = free_names(df, "_bucket", "_bits")
    bits = ids.groupBy(F.bitmap_bucket_number(slot).alias(bucket)).agg(F.bitmap_construct_agg(place).alias(held))
    byte = F.conv(F.hex(F.substring(held, (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    listed = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    joined = df.withColumn(bucket, F.bitmap_bucket_number(slot)).join(F.broadcast(bits), bucket, "left")
    return joined.select(*[f"`{c}`" for c in df.columns], listed.alias("_listed"))


def blocks_of(array: str) -> str:
    """SQL for the parts of BLOCK elements that an array consists of; the last may be shorter or empty."""
    return f"""flatten(transform(array({array}), whole ->
        transform(sequence(0, size(whole) div {BLOCK}), i -> slice(whole, int(i * {BLOCK} + 1), {BLOCK}))))"""


def spans_of(pattern: str, text: str = "text") -> str:
    """SQL for all matches of a regular expression in a text column, as an array
    of ``(start, end, value, gap)`` in characters; ``gap`` is the text since the
    match before.  ``pattern`` must not match the empty string."""
    quoted = pattern.replace("\\", "\\\\").replace("'", "\\'")
    span = "struct<start: int, end: int, value: string, gap: string>"
    # Adding to an array copies it, so positions are found block by block.
    return f"""flatten(aggregate(
        {blocks_of(f"""filter(zip_with(split({text}, '{quoted}', -1), regexp_extract_all({text}, '{quoted}', 0),
            (g, v) -> struct(g, v)), x -> x.v IS NOT NULL)""")},
        cast(array() AS array<array<{span}>>),
        (done, block) -> concat(done, array(aggregate(
            block,
            named_struct(
                'at', coalesce(get(get(done, size(done) - 1), {BLOCK - 1}).end, 0),
                'found', cast(array() AS array<{span}>)),
            (acc, x) -> named_struct(
                'at', acc.at + length(x.g) + length(x.v),
                'found', concat(acc.found, array(named_struct(
                    'start', acc.at + length(x.g), 'end', acc.at + length(x.g) + length(x.v), 'value', x.v, 'gap', x.g)))),
            acc -> acc.found)))))"""
