"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyframe.llm.storage import saved


def settled(edges: DataFrame) -> bool:
    """Whether every node of ``edges(v, u)`` has one smaller neighbour, itself
    without any, or only larger ones."""
    ends = edges.select(F.col("v").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")).union(
        edges.select("u", F.lit(0), F.lit(1))
    )
    counts = ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
    return counts.where("smaller > 1 OR smaller = 1 AND larger = 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``.

    ``component`` is the smallest node reachable.  Each pass hangs every
    node's larger neighbours on its smallest neighbour, then does the same
    for its smaller ones, which keeps the number of links from growing and
    halves chains, until every link points straight at its component's
    smallest node.  Minima are combined before the shuffle, so a node with
    very many links is no burden to one task.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct())
    while not settled(edges):
        both = edges.union(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        low = both.groupBy("v").agg(F.least(F.min("u"), F.col("v")).alias("low"))
        large = (
            edges.select(F.col("u").alias("v"), F.col("v").alias("child"))
            .join(low, "v")
            .select(F.col("child").alias("v"), F.col("low").alias("u"))
            .distinct()
        )
        low = large.groupBy("v").agg(F.min("u").alias("low"))
        small = large.join(low, "v")
        edges = saved(
            small.select("v", F.col("low").alias("u"))
            .union(small.select(F.col("u").alias("v"), F.col("low").alias("u")))
            .where("v <> u")
            .distinct()
        )
    return edges.select(F.col("v").alias("node"), F.col("u").alias("component")).union(
        edges.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct()
    )
