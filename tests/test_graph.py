"""Connected components and PageRank against small brute-force versions."""

import random

import pytest

from starlens.operators import graph


def _components(nodes, edges):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for u, v in edges:
            low = min(label[u], label[v])
            if label[u] != low or label[v] != low:
                label[u] = label[v] = low
                changed = True
    return label


def _path(n):
    return [(i, i + 1) for i in range(n - 1)]


@pytest.mark.parametrize(
    "edges",
    [
        [],
        [(0, 1), (0, 2), (5, 6)],
        [(3, 3), (2, 1), (1, 2), (1, 2)],
        _path(40),
        [(random.Random(7).randrange(60), random.Random(i).randrange(60)) for i in range(45)],
        [(random.Random(2 * i).randrange(60), random.Random(2 * i + 1).randrange(60)) for i in range(40)],
    ],
    ids=["no edges", "stars", "loops and repeats", "path", "hub", "random"],
)
def test_components_match_brute_force(spark, edges):
    nodes = list(range(60))
    got = graph.connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node long"), spark.createDataFrame(edges, "u long, v long")
    )
    assert {r["node"]: r["component"] for r in got.collect()} == _components(nodes, edges)


def test_pagerank_matches_power_iteration(spark):
    links = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "b"), ("d", "a")]
    nodes = "abcde"  # e has no links at all
    rank = {n: 0.2 for n in nodes}
    for _ in range(300):
        loose = rank["e"]
        rank = {
            n: 0.03 + 0.85 * (loose / 5 + sum(rank[s] / sum(x == s for x, _ in links) for s, t in links if t == n))
            for n in nodes
        }
    got = graph.pagerank(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(links, "src string, dst string"),
        tol=1e-4,
    )
    assert {r["node"]: r["rank"] for r in got.collect()} == pytest.approx(rank, abs=1e-3)
