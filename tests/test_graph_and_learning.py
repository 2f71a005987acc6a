"""Graph and learning jobs against brute-force computations and held-out data."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from tripmart.operators.graph import connected_components, pagerank
from tripmart.plans import network
from tripmart.plans.warehouse import fact_of


def _edge_counts(fact):
    return [tuple(r) for r in fact.groupBy("pickup_location_id", "dropoff_location_id").count().collect()]


def test_pagerank_matches_power_iteration(spark, sf_small):
    fact = fact_of(spark, sf_small)
    got = {r["zone_id"]: r["rank"] for r in network.zone_flow_pagerank_of(fact).collect()}
    edges = _edge_counts(fact)
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, c in edges:
        w[idx[a], idx[b]] += c
    out = w.sum(axis=1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        nr = 0.15 / n + 0.85 * (p.T @ r + r[out == 0].sum() / n)
        if np.abs(nr - r).sum() < 1e-14:
            r = nr
            break
        r = nr
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[k] - r[idx[k]]) for k in nodes) < 1e-9


def test_pagerank_with_dangling_node(spark):
    # A small made-up graph: c has no out-links.
    edges = spark.createDataFrame([("a", "b", 2.0), ("b", "a", 1.0), ("b", "c", 1.0)], "src string, dst string, weight double")
    got = {r["node"]: r["rank"] for r in pagerank(edges).collect()}
    p = np.array([[0, 1, 0], [0.5, 0, 0.5], [0, 0, 0]])
    r = np.full(3, 1 / 3)
    for _ in range(500):
        r = 0.05 + 0.85 * (p.T @ r + r[2] / 3)
    assert max(abs(got[k] - r[i]) for i, k in enumerate("abc")) < 1e-9


def test_components_match_union_find(spark, sf_small):
    fact = fact_of(spark, sf_small)
    got = {r["zone_id"]: (r["component"], r["component_size"]) for r in network.zone_flow_components_of(fact).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, _ in _edge_counts(fact):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    for members in groups.values():
        for m in members:
            assert got[m] == (min(members), len(members))


def test_components_of_disconnected_graph(spark):
    # Made-up edges: {1, 2, 3} and {7, 8} plus a self-loop on 9.
    edges = spark.createDataFrame([("2", "3"), ("3", "1"), ("8", "7"), ("9", "9")], "src string, dst string")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {"1": "1", "2": "1", "3": "1", "7": "7", "8": "7", "9": "9"}


def test_components_of_a_long_chain(spark):
    edges = spark.range(1000).selectExpr("(id * 7) % 1001 as src", "((id + 1) * 7) % 1001 as dst")
    assert connected_components(edges).select("component").distinct().collect() == [(0,)]
