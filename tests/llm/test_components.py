"""Connected components on chains, stars, repeated links and no links."""

from __future__ import annotations

import random

from tidyframe.llm.components import components


def test_components_reach_the_smallest_node(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(8, 30)]
    bridge = [(60, 50), (61, 51), (61, 60), (50, 60), (62, 62)]
    links = chain + star + bridge
    random.Random(1).shuffle(links)
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {
        **{i: 100 for i in range(100, 141)},
        **{i: 7 for i in range(7, 30)},
        **{i: 50 for i in (50, 51, 60, 61)},
    }


def test_no_links_have_no_components(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
