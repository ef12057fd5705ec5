"""Centroid clustering (k-means in exact integers) over a VA-file.

Every component of a vector is compressed to the number of its cell, one byte. For
given centroids, lookup tables say how much a cell adds to the distance from each
centroid at least and at most, so the cells alone give an interval for each distance.
Where one interval lies below all others, the vector's cluster is known. Only where
intervals overlap, or the cluster changed, is the full vector fetched.

A centroid is the floor of its vectors' mean, so the sums behind it are kept exact: the
first round adds up all vectors, each later one only what the fetched vectors change.
The vectors lie in a bucketed table, so a fetch moves the wanted row numbers, never the
vectors.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmflow.llm.common import materialize
from crmflow.session import fresh_dir

CELLS = 256
# Components up to this size give squared distances that fit into 64 bits.
LARGEST = 1 << 27
MOST_DIMENSIONS = 64


def whole_vectors(vectors: DataFrame, dims: int, scale: int) -> DataFrame:
    """``(vec_id, v)`` with components ``floor(scale * x)`` of the usable ``embedding``s:
    those of ``dims`` components, none null, NaN, infinite or too large to square."""
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    usable = (F.size("embedding") == dims) & F.forall(scaled, lambda x: F.abs(x) < LARGEST)
    return vectors.where(usable).select("vec_id", F.transform(scaled, lambda x: F.floor(x).cast("int")).alias("v"))


def first_centroids(whole: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest SHA-256 digests after ``seed:``."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    chosen = whole.select(draw.alias("draw"), "v").orderBy("draw", "v").limit(k).collect()
    return np.array([r["v"] for r in chosen], dtype=np.int64)


def cell_edges(whole: DataFrame, dims: int) -> list[np.ndarray]:
    """For each dimension the lowest value of every cell, and one above the highest.
    Cells hold about equally many vectors; where they end doesn't affect any result."""
    shares = F.array(*(F.lit(i / CELLS) for i in range(1, CELLS)))
    at = [F.get("v", F.lit(d)) for d in range(dims)]
    found = whole.agg(F.array(*(F.concat(F.array(F.min(x), F.max(x) + 1), F.percentile_approx(x, shares, 2000)) for x in at)).alias("edges")).first()
    return [np.unique(np.array(edges, dtype=np.int64)) for edges in found["edges"]]


def _rows_of(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def nearest(v: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equally near ones, and the
    squared distance."""
    cluster, best = np.zeros(len(v), dtype=np.int64), np.full(len(v), np.iinfo(np.int64).max)
    for number, centroid in enumerate(centroids):
        distance = ((v - centroid) ** 2).sum(axis=1)
        nearer = distance < best
        cluster[nearer], best[nearer] = number, distance[nearer]
    return cluster, best


class DistanceIntervals:
    """Lookup tables for some centroids.

    Intervals leave out ``|x - m|^2 - |m|^2``, with ``m`` near the centroids' mean: it is part of
    every centroid's distance alike, and without it the intervals are far narrower.
    """

    def __init__(self, edges: list[np.ndarray], centroids: np.ndarray):
        aside = centroids - centroids.mean(axis=0).astype(np.int64)
        self.length = (centroids**2).sum(axis=1)
        self.tables = []
        for d, edge in enumerate(edges):
            ends = -2 * aside[:, d] * np.stack([edge[:-1], edge[1:] - 1])[:, :, None]
            self.tables.append((ends.min(axis=0), ends.max(axis=0)))

    def only_candidate(self, cells: np.ndarray) -> np.ndarray:
        """The centroid whose interval lies below all others, or -1 if some overlap."""
        low = np.repeat(self.length[None], len(cells), axis=0)
        high = low.copy()
        for d, (least, most) in enumerate(self.tables):
            low += least[cells[:, d]]
            high += most[cells[:, d]]
        possible = low <= high.min(axis=1)[:, None]
        return np.where(possible.sum(axis=1) == 1, possible.argmax(axis=1), -1)


def _change(v: np.ndarray, old: np.ndarray | None, new: np.ndarray, k: int) -> np.ndarray:
    """What these vectors add to each cluster's sums; the last column counts them."""
    rows = np.c_[v, np.ones(len(v), dtype=np.int64)]
    total = np.zeros((k, rows.shape[1]), dtype=np.int64)
    np.add.at(total, new, rows)
    if old is not None:
        np.subtract.at(total, old, rows)
    return total


def _sums(rows: DataFrame, change: Callable[[pa.RecordBatch], np.ndarray], k: int, dims: int) -> np.ndarray:
    """Sum of ``change`` over all batches; each task returns one row for each centroid and dimension."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((change(b) for b in batches if b.num_rows), np.zeros((k, dims + 1), dtype=np.int64))
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "n": total.ravel()})

    out = np.zeros(k * (dims + 1), dtype=np.int64)
    for row in rows.mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect():
        out[row["place"]] = row["n"]
    return out.reshape(k, dims + 1)


def cluster_vectors(
    vectors: DataFrame, k: int, rounds: int, dims: int = MOST_DIMENSIONS, scale: int = 1024, seed: int = 0
) -> DataFrame:
    """``(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` for each
    usable row of ``vectors(vec_id, embedding)``, see ``whole_vectors``; others have none.

    Each of ``rounds`` rounds assigns all vectors to their nearest centroid, the smaller
    number on ties, and moves every centroid that has vectors to the floor of their
    mean. ``distance`` is squared and in units of ``1 / scale``; inertias are sums of it, null beyond 64 bits.
    Repeated rows and null ids each take part; fewer vectors than ``k`` give fewer
    centroids; further columns are ignored; an empty table gives no rows.
    """
    if dims > MOST_DIMENSIONS:
        raise ValueError(f"distances are exact up to {MOST_DIMENSIONS} dimensions")
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, dims, scale)
    centroids = first_centroids(whole, k, seed)
    schema = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not len(centroids):
        return spark.createDataFrame([], schema)
    k, edges = len(centroids), cell_edges(whole, dims)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _rows_of(batch["v"], dims)
            cells = np.stack([np.searchsorted(edge, v[:, d], side="right") - 1 for d, edge in enumerate(edges)], axis=1)
            data = pa.array([row.tobytes() for row in cells.astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, data], ["row", "vec_id", "v", "cells"])

    numbered = whole.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"), "v")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name, path = f"vectors_{uuid.uuid4().hex}", fresh_dir(spark, "llm/vectors")
    numbered.mapInArrow(compress, "row long, vec_id long, v array<int>, cells binary").repartition(buckets, "row").write.bucketBy(
        buckets, "row").option("path", path).saveAsTable(name)
    stored = spark.table(name)
    try:
        sums = _sums(stored.select("v"), lambda b: _change(v := _rows_of(b["v"], dims).astype(np.int64), None, nearest(v, centroids)[0], k), k, dims)
        for number in range(rounds):
            moved = np.where(sums[:, -1:] > 0, sums[:, :-1] // np.maximum(sums[:, -1:], 1), centroids)
            before, centroids = centroids, moved
            if number == rounds - 1 or np.array_equal(before, centroids):
                break
            sums += _moves(stored, edges, before, centroids, dims)
    finally:
        spark.sql(f"DROP TABLE {name}")  # only its name; the files stay

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(_rows_of(batch["v"], dims).astype(np.int64), centroids)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    files = spark.read.parquet(path).select("vec_id", "v")
    found = materialize(files.mapInArrow(assign, "vec_id long, cluster int, distance long"), "vector-clusters")
    totals = {r["cluster"]: int(r["n"]) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("n")).collect()}
    fits = lambda n: n if n < 1 << 63 else None
    digest = lambda c: hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()
    about = [(c, fits(n), fits(sum(totals.values())), digest(centroids[c])) for c, n in totals.items()]
    clusters = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def _moves(stored: DataFrame, edges: list[np.ndarray], before: np.ndarray, after: np.ndarray, dims: int) -> np.ndarray:
    """How the clusters' sums change between two sets of centroids."""
    def unclear(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        then, now = DistanceIntervals(edges, before), DistanceIntervals(edges, after)
        for batch in batches:
            cells = np.frombuffer(b"".join(batch["cells"].to_pylist()), dtype=np.uint8).reshape(-1, dims)
            old, new = then.only_candidate(cells), now.only_candidate(cells)
            yield batch.select(["row"]).filter(pa.array((old != new) | (old < 0)))

    def change(batch: pa.RecordBatch) -> np.ndarray:
        v = _rows_of(batch["v"], dims).astype(np.int64)
        return _change(v, nearest(v, before)[0], nearest(v, after)[0], len(after))

    wanted = materialize(stored.select("row", "cells").mapInArrow(unclear, "row long"), "unclear-vectors")
    return _sums(stored.select("row", "v").join(wanted, "row").select("v"), change, len(after), dims)
