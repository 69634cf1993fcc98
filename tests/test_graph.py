"""Connected components against a plain union-find, and on a long chain."""

import random

from tickerflow.operators.graph import connected_components


def components_by_union_find(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in list(parent)}


def found(spark, edges):
    rows = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.component for r in rows}


def test_random_graph_matches_union_find(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(7, 7), (900, 900)]
    assert found(spark, edges) == components_by_union_find(edges)


def test_long_chain_is_one_component(spark):
    order = list(range(1, 1101))
    random.Random(1).shuffle(order)
    assert set(found(spark, list(zip(order, order[1:]))).values()) == {1}
    straight = list(range(1, 1101))
    assert set(found(spark, list(zip(straight, straight[1:]))).values()) == {1}


def test_empty_graph(spark):
    assert found(spark, []) == {}
