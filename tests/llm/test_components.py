"""Components of small random graphs and of a long path, spread over several tasks."""

import random

import pytest

from agrolens.llm.components import connected_components


def components(edges):
    low = {node: node for edge in edges for node in edge}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


@pytest.mark.parametrize("edges", [
    [(random.Random(7).randrange(10**6) + i % 90, random.Random(i).randrange(120)) for i in range(150)],
    [(i, i + 1) for i in random.Random(1).sample(range(300), 300)],
    [(5, 3), (5, 3), (3, 5), (9, 8)],
])
def test_components_match_a_plain_search(spark, edges):
    table = spark.createDataFrame(edges, "a long, b long").repartition(5)
    got = connected_components(table).collect()
    assert len(got) == len({r.id for r in got})
    assert {r.id: r.component for r in got} == components(edges)


def test_no_edges_have_no_components(spark):
    assert connected_components(spark.createDataFrame([(4, 4)], "a long, b long")).count() == 0
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
