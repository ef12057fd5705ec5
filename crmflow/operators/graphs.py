"""Graph algorithms on edge DataFrames: connected components and PageRank.

Both iterate joins and aggregates until a fixed point. Each round's result is
checkpointed to the session's checkpoint folder, so the plan does not grow
with the number of rounds and a lost executor costs one round, not the whole
history.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmflow.operators.cooccurrence import unpacked

# The matrices of a block of nodes are dealt to so many tasks.
PARTS = 8


def star_edges(members: DataFrame, node: str, group: str) -> DataFrame:
    """Edges ``(u, v)`` linking every member of a group to the group's smallest
    node: as connected as all pairs, but one edge per member, so a group
    shared by many nodes costs linear work, not quadratic."""
    m = members.where(F.col(group).isNotNull()).select(F.col(node).alias("u"), F.col(group).alias("g"))
    centers = m.groupBy("g").agg(F.min("u").alias("v"))
    return m.join(centers, "g").where(F.col("u") != F.col("v")).select("u", "v")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the smallest node of that
    node's closed neighbourhood."""
    sym = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()
    low = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return sym.join(low, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    low = oriented.groupBy("u").agg(F.min("v").alias("m"))
    j = oriented.join(low, "u")
    return (
        j.select(F.col("v").alias("u"), F.col("m").alias("v")).where(F.col("u") != F.col("v"))
        .unionByName(j.select("u", F.col("m").alias("v")))
        .distinct()
    )


def _converged(edges: DataFrame) -> bool:
    """True when the edges form stars around their smallest node: each node
    links to one smaller node, and that node links to nothing smaller."""
    parents = edges.groupBy("u").agg(F.min("v").alias("p"), F.max("v").alias("p2"))
    if parents.where(F.col("p") != F.col("p2")).limit(1).count():
        return False
    roots = parents.select(F.col("p").alias("u")).distinct()
    return roots.join(parents, "u", "left_semi").limit(1).count() == 0


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``(node, component)``: each node with the smallest node of its connected
    component, by alternating large-star and small-star rounds (a logarithmic
    number of rounds in the chain length, however long the chains).

    ``nodes`` has column ``node``; ``edges`` has ``u`` and ``v``. Edges whose
    ends are not nodes are ignored.
    """
    ids = nodes.select("node").distinct()
    e = edges.select("u", "v").where(F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v")))
    e = e.join(ids.select(F.col("node").alias("u")), "u", "left_semi").join(
        ids.select(F.col("node").alias("v")), "v", "left_semi"
    )
    e = e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    for _ in range(max_rounds):
        e = _small_star(_large_star(e)).checkpoint()
        if _converged(e):
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    parent = e.groupBy("u").agg(F.min("v").alias("component"))
    return ids.join(parent.withColumnRenamed("u", "node"), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def pagerank(
    edges: DataFrame, damping: float = 0.85, tol: float = 1e-12, max_rounds: int = 1000, check_every: int = 10
) -> DataFrame:
    """``(node, rank)`` of PageRank on an undirected weighted graph.

    ``edges`` has ``a``, ``b`` and ``w``, each undirected edge once. Nodes are
    the edge ends; each spreads its rank over its edges in proportion to their
    weight, with uniform teleport. Ranks sum to 1. Rounds run in groups of
    ``check_every``; after each group the ranks are checkpointed and the L1
    change of the last round is compared with ``tol``.

    Edges may also come packed in matrices, as ``cooccurrence.pair_counts`` returns
    them. They are then never listed, and each round is checked.
    """
    if "width" in edges.columns:
        return _packed_pagerank(edges, damping, tol, max_rounds)
    both = edges.select(F.col("a").alias("src"), F.col("b").alias("dst"), "w").unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst"), "w")
    )
    out = both.groupBy("src").agg(F.sum("w").alias("out_w"))
    trans = both.join(out, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")).checkpoint()
    nodes = trans.select(F.col("src").alias("node")).distinct()
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(0.0))
    teleport = (1.0 - damping) / n
    ranks = nodes.withColumn("rank", F.lit(1.0 / n)).checkpoint()

    def step(r: DataFrame) -> DataFrame:
        flow = trans.join(r.withColumnRenamed("node", "src"), "src").groupBy("dst").agg(
            F.sum(F.col("p") * F.col("rank")).alias("s")
        )
        return flow.select(F.col("dst").alias("node"), (F.lit(teleport) + F.lit(damping) * F.col("s")).alias("rank"))

    for _ in range(0, max_rounds, check_every):
        for _ in range(check_every - 1):
            ranks = step(ranks)
        prev = ranks.checkpoint()
        ranks = step(prev).join(prev.withColumnRenamed("rank", "prev"), "node").checkpoint()
        change = ranks.agg(F.sum(F.abs(F.col("rank") - F.col("prev")))).first()[0]
        ranks = ranks.select("node", "rank")
        if change < tol:
            break
    else:
        raise RuntimeError(f"PageRank did not converge in {max_rounds} rounds")
    return ranks


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the nodes of each matrix get from the ``shares`` of those they are linked with."""
    for batch in batches:
        for row in range(batch.num_rows):
            r = batch.slice(row, 1)
            a, b, nodes, shares = (r.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("a", "b", "nodes", "shares"))
            w = unpacked(len(a), len(b), r.column("width")[0].as_py(), r.column("w")[0].as_py())
            if r.column("turned")[0].as_py():
                a, b, w = b, a, w.T
            order = np.argsort(nodes)
            given = shares[order.take(np.searchsorted(nodes, a, sorter=order), mode="clip")]  # unlinked nodes have no share
            to = pa.array(np.full(len(b), r.column("to")[0].as_py()), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(b), to, pa.array(given @ w)], ["node", "block", "s"])


def _rank_block(damping: float, tol: float, max_rounds: int) -> Callable[[pa.Table], pa.Table]:
    """PageRank of a graph that has all its nodes in one block."""
    def rank(links: pa.Table) -> pa.Table:
        nodes = np.unique(links["a"].combine_chunks().flatten().to_numpy(zero_copy_only=False))
        w = np.zeros((len(nodes), len(nodes)))
        for a, b, width, packed in zip(*(links[c] for c in ("a", "b", "width", "w"))):
            a, b = (np.searchsorted(nodes, x.values.to_numpy(zero_copy_only=False)) for x in (a, b))
            w[np.ix_(a, b)] += unpacked(len(a), len(b), width.as_py(), packed.as_py())
        w += w.T
        linked = w.any(axis=0)
        nodes, w = nodes[linked], w[np.ix_(linked, linked)]
        w /= w.sum(axis=0)
        ranks = np.full(len(nodes), 1.0 / max(len(nodes), 1))
        for _ in range(max_rounds):
            before, ranks = ranks, (1.0 - damping) / max(len(nodes), 1) + damping * (w @ ranks)
            if np.abs(ranks - before).sum() < tol:
                return pa.table({"node": nodes, "rank": ranks})
        raise RuntimeError(f"PageRank did not converge in {max_rounds} rounds")

    return rank


def _packed_pagerank(edges: DataFrame, damping: float, tol: float, max_rounds: int) -> DataFrame:
    """PageRank by products of matrices and ranks, block by block."""
    kind = edges.schema["a"].dataType.elementType.simpleString()
    blocks = edges.select("i", "j").distinct().limit(2).collect()
    if len(blocks) < 2 and all(x.i == x.j for x in blocks):
        return edges.groupBy("i").applyInArrow(_rank_block(damping, tol, max_rounds), f"node {kind}, rank double")
    tasks = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    matrix = ["a", "b", "width", "w"]
    # Kept in the order of the join, so that a round moves ranks and no matrices.
    links = edges.select(F.col("i").alias("block"), F.col("j").alias("to"), F.lit(False).alias("turned"), *matrix).unionByName(
        edges.select(F.col("j").alias("block"), F.col("i").alias("to"), F.lit(True).alias("turned"), *matrix)
    ).withColumn("part", F.col("to") % F.lit(PARTS)).repartition(tasks, "block", "part").persist(StorageLevel.MEMORY_AND_DISK)

    def received(shares: DataFrame) -> DataFrame:
        by_block = shares.groupBy("block").agg(F.collect_list(F.struct("node", "share")).alias("x")).select(
            "block", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"), F.col("x.node").alias("nodes"), F.col("x.share").alias("shares")
        )
        return links.join(by_block.hint("shuffle_hash"), ["block", "part"]).mapInArrow(_spread, f"node {kind}, block int, s double")

    ends = links.select(F.explode(F.when(F.col("turned"), F.col("b")).otherwise(F.col("a"))).alias("node"), "block").distinct()
    weights = received(ends.withColumn("share", F.lit(1.0))).groupBy("node", "block").agg(F.sum("s").alias("out_w"))
    ranks = weights.where(F.col("out_w") > 0).checkpoint()
    n = ranks.count()
    ranks = ranks.withColumn("rank", F.lit(1.0 / max(n, 1)))
    for _ in range(max_rounds if n else 0):
        flow = received(ranks.select("node", "block", (F.col("rank") / F.col("out_w")).alias("share")))
        none = F.lit(0.0)
        ranks = flow.select("node", "block", "s", none.alias("out_w"), none.alias("prev")).unionByName(
            ranks.select("node", "block", none.alias("s"), "out_w", F.col("rank").alias("prev"))
        ).groupBy("node", "block").agg(F.sum("s").alias("s"), F.sum("out_w").alias("out_w"), F.sum("prev").alias("prev")).where(F.col("out_w") > 0).select(
            "node", "block", "out_w", "prev", (F.lit((1.0 - damping) / n) + F.lit(damping) * F.col("s")).alias("rank")
        ).checkpoint()
        if ranks.agg(F.sum(F.abs(F.col("rank") - F.col("prev")))).first()[0] < tol:
            break
    else:
        if n:
            raise RuntimeError(f"PageRank did not converge in {max_rounds} rounds")
    links.unpersist()
    return ranks.select("node", "rank")
