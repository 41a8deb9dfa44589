"""Connected components agree with a union-find over the same edges."""

from __future__ import annotations

import random

import pytest

from panelprep.operators.graph import connected_components


def _union_find(nodes, edges):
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
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    return {n: min(members) for members in comps.values() for n in members}


@pytest.mark.parametrize("seed", [0, 1])
def test_random_graph(spark, seed):
    rnd = random.Random(seed)
    nodes = list(range(1, 300))
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(200)]
    df = spark.createDataFrame(edges, "src long, dst long")
    node_df = spark.createDataFrame([(n,) for n in nodes], "node long")
    got = {r.node: r.component for r in connected_components(df, node_df).collect()}
    assert got == _union_find(nodes, edges)


def test_long_chain_and_star_with_string_nodes(spark):
    chain = [(f"n{i:04d}", f"n{i + 1:04d}") for i in range(0, 200)]
    star = [("hub", f"s{i:03d}") for i in range(50)]
    edges = chain[::-1] + star + [("x", "x")]
    nodes = sorted({n for e in edges for n in e})
    df = spark.createDataFrame(edges, "src string, dst string")
    node_df = spark.createDataFrame([(n,) for n in nodes], "node string")
    got = {r.node: r.component for r in connected_components(df, node_df).collect()}
    assert got == _union_find(nodes, edges)


def test_node_between_two_smaller_ones(spark):
    edges = [(4, 1), (4, 3), (5, 3), (5, 2)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == dict.fromkeys(range(1, 6), 1)


@pytest.mark.parametrize("seed", range(8))
def test_small_random_graphs_one_at_a_time(spark, seed):
    rnd = random.Random(seed)
    edges = [tuple(rnd.sample(range(1, 8), 2)) for _ in range(6)]
    nodes = sorted({n for e in edges for n in e})
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == _union_find(nodes, edges)
