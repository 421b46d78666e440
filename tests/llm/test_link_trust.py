"""Trust over links against a direct solution."""

import random

import numpy as np
import pytest

from shelfline.llm.link_trust import DAMPING, host_trust


def solved(edges, start, nodes):
    """Scores that stay as they are when passed on once more."""
    at = {node: i for i, node in enumerate(nodes)}
    passing = np.zeros((len(nodes), len(nodes)))
    for src, dst, links in edges:
        passing[at[dst], at[src]] += links
    passing /= np.maximum(passing.sum(axis=0), 1)
    seeds = np.array([start.get(node, 0) for node in nodes]) / sum(start.values())
    return dict(zip(nodes, np.linalg.solve(np.eye(len(nodes)) - DAMPING * passing, (1 - DAMPING) * seeds)))


def test_trust_equals_the_direct_solution(spark):
    chance = random.Random(3)
    nodes = [f"h{i}.org" for i in range(40)]
    links = [(*pair, chance.randrange(1, 5)) for pair in {tuple(chance.sample(nodes, 2)) for _ in range(110)}]
    trusted, blocked = {nodes[0]: 3, nodes[1]: 1}, {nodes[2]: 1, nodes[3]: 2}
    seeds = [("trust", *s) for s in trusted.items()] + [("distrust", *s) for s in blocked.items()]
    got = {r.host: r for r in host_trust(spark.createDataFrame(links, "host string, target string, links long"),
                                         spark.createDataFrame(seeds, "kind string, node string, weight long")).collect()}
    trust = solved(links, trusted, nodes)
    distrust = solved([(dst, src, n) for src, dst, n in links], blocked, nodes)
    for node in nodes:
        found = got.get(node)
        assert (found.trust if found else 0) == pytest.approx(trust[node], abs=0.001)
        assert (found.distrust if found else 0) == pytest.approx(distrust[node], abs=0.001)


def test_without_seeds_no_host_has_trust(spark):
    links = spark.createDataFrame([("a", "b", 1)], "host string, target string, links long")
    assert host_trust(links, spark.createDataFrame([], "kind string, node string, weight long")).isEmpty()
