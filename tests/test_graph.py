"""Connected components against a brute-force union-find."""

import random

from splitledger.operators.graph import connected_components


def _brute(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_long_chain_and_random_graph(spark):
    rng = random.Random(5)
    nodes = [f"n{i:04d}" for i in range(400)]
    order = nodes[:]
    rng.shuffle(order)
    chain = list(zip(order[:150], order[1:151]))
    extra = [(rng.choice(nodes[200:]), rng.choice(nodes[200:])) for _ in range(120)]
    edges = chain + extra
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(edges, "u string, v string"))
    assert {r.node: r.component for r in got.collect()} == _brute(nodes, edges)
