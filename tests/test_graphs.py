"""Connected components and PageRank against brute-force versions."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from crmflow import jobs
from crmflow.operators import graphs, sales
from tests.conftest import data_dir


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        if u in parent and v in parent:
            a, b = find(u), find(v)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_long_chains_and_stars(spark):
    rng = random.Random(7)
    names = [f"n{i:05d}" for i in range(3000)]
    shuffled = names[:]
    rng.shuffle(shuffled)
    # a 1500-node chain in random label order, a 500-node star, scattered pairs and loners
    chain = list(zip(shuffled[:1499], shuffled[1:1500]))
    star = [(shuffled[1500], x) for x in shuffled[1501:2000]]
    pairs = [(shuffled[i], shuffled[i + 1]) for i in range(2000, 2600, 2)]
    edges = chain + star + pairs + [(shuffled[5], shuffled[5]), (shuffled[2700], "not-a-node")]
    nodes_df = spark.createDataFrame([(n,) for n in names], "node string")
    edges_df = spark.createDataFrame(edges, "u string, v string")
    got = {r["node"]: r["component"] for r in graphs.connected_components(nodes_df, edges_df).collect()}
    assert got == _union_find(names, edges)


def _pagerank_dense(pairs, damping=0.85):
    ids = sorted({a for a, _, _ in pairs} | {b for _, b, _ in pairs})
    pos = {x: i for i, x in enumerate(ids)}
    w = np.zeros((len(ids), len(ids)))
    for a, b, c in pairs:
        w[pos[a], pos[b]] += c
        w[pos[b], pos[a]] += c
    t = w / w.sum(axis=1, keepdims=True)
    r = np.full(len(ids), 1.0 / len(ids))
    for _ in range(2000):
        r = (1 - damping) / len(ids) + damping * (t.T @ r)
    return dict(zip(ids, r))


def test_pagerank_on_built_graph(spark):
    pairs = [(1, 2, 3.0), (2, 3, 1.0), (3, 1, 2.0), (3, 4, 5.0), (5, 6, 1.0), (4, 7, 0.5)]
    df = spark.createDataFrame(pairs, "a long, b long, w double")
    got = {r["node"]: r["rank"] for r in graphs.pagerank(df).collect()}
    want = _pagerank_dense(pairs)
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_project_rank_lists_no_pairs(spark, monkeypatch):
    """One account may buy everything, and then the pairs are far too many for a row each."""
    seen = []
    plain = graphs.pagerank
    monkeypatch.setattr(graphs, "pagerank", lambda edges: seen.append(edges.count()) or plain(edges))
    ranks = jobs.project_co_purchase_rank(spark, data_dir("sf0.001"))
    assert 0 < seen[0] <= int(spark.conf.get("spark.sql.shuffle.partitions")) < ranks.count()


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_project_rank_matches_dense_power_iteration(spark, folder):
    source = data_dir(folder)
    b = jobs.build(spark, source)
    pairs = [tuple(r) for r in sales.co_purchased_project_pairs(b.details, b.order_keys, 1)
             .select("project_a", "project_b", F.col("buyers").cast("double")).collect()]
    got = {r["project_id"]: r["rank"] for r in jobs.project_co_purchase_rank(spark, source).collect()}
    want = _pagerank_dense(pairs) if pairs else {}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)
