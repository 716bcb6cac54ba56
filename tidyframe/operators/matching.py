"""Finding records that describe the same thing.

Exact duplicates on a key are a count per key joined back.  Chains of
matches (a links to b, b links to c) are connected components, found by
repeatedly passing the smallest id through shared match keys, with pointer
jumping, until nothing changes; each round is two aggregations and three
joins, whose result is saved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyframe.operators.joins import skew_safe_join
from tidyframe.session import saved, spent


def duplicate_groups(
    df: DataFrame,
    id_col: str,
    keys: Sequence[str],
    first_out: str = "first_id",
    size_out: str = "group_size",
    unique_ids: bool = False,
) -> DataFrame:
    """Rows in groups of two or more equal ``keys`` (nulls equal to nulls),
    with the group's smallest id and its number of distinct ids.

    Group totals are aggregated once (partially on each mapper) and joined
    back on the null-safe key, so a very large group never sits in one task.
    With ``unique_ids``, no id comes twice, and ids are counted without keeping
    each in memory.
    """
    ids = F.count(id_col) if unique_ids else F.count_distinct(id_col)
    groups = (
        df.groupBy(*keys)
        .agg(F.min(id_col).alias(first_out), ids.alias(size_out))
        .where(F.col(size_out) > 1)
    )
    renamed = groups.select(*[F.col(k).alias(f"_tf_k{i}") for i, k in enumerate(keys)], first_out, size_out)
    cond = [F.col(k).eqNullSafe(F.col(f"_tf_k{i}")) for i, k in enumerate(keys)]
    return df.join(renamed, cond, "inner").drop(*[f"_tf_k{i}" for i in range(len(keys))])


def connected_components(
    memberships: DataFrame,
    node: str = "node",
    group: str = "group",
) -> DataFrame:
    """Connected components of nodes that share groups.

    ``memberships`` holds ``(node, group)`` pairs: nodes in one group are
    linked, and links chain.  Returns ``(node, component)`` where
    ``component`` is the smallest node id of the component, for every node
    that has a membership.

    Each round takes the smallest label per group, then per node, and then
    lets every node take its label's own label (pointer jumping), so long
    chains shrink geometrically instead of by one link per round.  The jump
    is a self-join keyed by label, and a large component shares one label,
    so it goes through :func:`skew_safe_join`.  Rounds stop when no label
    changes; each round's labels are saved to cut the lineage.
    """
    pairs = memberships.select(F.col(node).alias("n"), F.col(group).alias("g")).distinct()
    # From here on a group goes by its smallest node, and those of one node are done.
    firsts = pairs.groupBy("g").agg(F.min("n").alias("first"), F.count("n").alias("size")).where("size > 1")
    links = saved(pairs.where("n IS NOT NULL").join(firsts, "g").select("n", F.col("first").alias("g")).distinct())
    labels = saved(links.groupBy("n").agg(F.min("g").alias("label")))
    while True:
        group_min = links.join(labels, "n").groupBy("g").agg(F.min("label").alias("label"))
        # A node is in a group at least, whose smallest label is no larger than its own.
        stepped = saved(links.join(group_min, "g").groupBy("n").agg(F.min("label").alias("label")))
        targets = stepped.select(F.col("n").alias("label"), F.col("label").alias("jump"))
        jumped = skew_safe_join(stepped, targets, "label", how="left", row_id="n")
        following = saved(jumped.select("n", F.least("label", "jump").alias("label")))
        changed = following.join(labels, ["n", "label"], "left_anti").limit(1).count()
        spent(labels, stepped)
        labels = following
        if changed == 0:
            break
    spent(links)
    alone = pairs.select("n").distinct().join(labels, "n", "left_anti").withColumn("label", F.col("n"))
    return labels.union(alone).select(F.col("n").alias(node), F.col("label").alias("component"))
