"""Similarity join on word shingles by MinHash banding.

Texts are sets of five-word shingles; two are linked when the sets' Jaccard similarity
reaches the threshold. MinHash signatures are cut into bands, and texts that agree in a
band are candidates. The number of bands and rows follows from the recall wanted.

Copies share one set and are joined once. Candidates that hang together form a group,
and only within groups are full sets compared, every pair once. A large group is cut
into chunks, and each pair of chunks is one task, so no task holds a whole group. Tasks
return counts of links and one edge for each text, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmflow.llm.common import materialize, text_or_empty, texts_in_batches
from crmflow.operators.graphs import connected_components

WORDS = 5
# A task compares up to two chunks of this many texts or shingles.
CHUNK_TEXTS = 512
CHUNK_SHINGLES = 500_000


def banding(threshold: float, recall: float, most_hashes: int = 256) -> tuple[int, int]:
    """``(bands, rows)`` with the most rows, thus the fewest false candidates, that
    find a pair at ``threshold`` with probability ``recall`` within ``most_hashes``."""
    for rows in range(most_hashes, 0, -1):
        bands = most_hashes // rows
        if 1 - (1 - threshold**rows) ** bands >= recall:
            return bands, rows
    raise ValueError(f"a recall of {recall} needs more than {most_hashes} hashes")


class Shingler(dict):
    """Shingle sets of texts as sorted 64-bit hashes; the dict holds word hashes."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 1_000_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def shingles(self, text: str) -> np.ndarray:
        """Shingles of the words between ASCII white space, A-Z lower-cased. Fewer
        than five words are one shingle; no word gives none."""
        words = text.encode().lower().split()
        if not words:
            return np.array([], dtype=np.uint64)
        hashes = np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))
        width = min(WORDS, len(words))
        out = np.zeros(len(words) - width + 1, dtype=np.uint64)
        for i in range(width):
            out = (out ^ hashes[i : i + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
            out ^= out >> np.uint64(29)
        return np.unique(out)


def _set_key(shingles: np.ndarray) -> bytes:
    return xxhash.xxh128_digest(shingles.tobytes())


def _row_key() -> list[Column]:
    """``key`` and ``digest`` name a row by its id and text; neither is null, so that a
    plain equi-join serves."""
    return [F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("key"), F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")]


def signatures(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """``(row, doc_id, key, digest, set_key, n_shingles, bands)``: equal sets have equal
    set keys, and ``bands`` holds one hash for each band."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler()
        rng = np.random.default_rng(5)
        flip = rng.integers(0, 1 << 32, bands * rows, dtype=np.uint32)[:, None]
        odd = rng.integers(0, 1 << 31, bands * rows, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
        power = rng.integers(1, 1 << 62, rows, dtype=np.int64) * 2 + 1
        for batch in batches:
            out = []
            for row, doc_id, key, digest, text in zip(*(batch[c] for c in ("row", "doc_id", "key", "digest", "text"))):
                found = shingler.shingles(text)
                short = (found >> np.uint64(32)).astype(np.uint32)
                low = np.full(bands * rows, 0xFFFFFFFF, dtype=np.uint32)
                for at in range(0, len(short), 2048):
                    low = np.minimum(low, ((short[None, at : at + 2048] ^ flip) * odd).min(axis=1))
                keys = (low.reshape(bands, rows).astype(np.int64) * power).sum(axis=1)
                out.append((row, doc_id, key, digest, _set_key(found), len(found), keys if len(found) else None))
            yield pd.DataFrame(out, columns=["row", "doc_id", "key", "digest", "set_key", "n_shingles", "bands"]).astype({"doc_id": "Int64"})

    texts = texts_in_batches(docs, F.monotonically_increasing_id().alias("row"), *_row_key())
    return texts.mapInPandas(run, "row long, doc_id long, key string, digest binary, set_key binary, n_shingles int, bands array<long>")


def _candidate_groups(sets: DataFrame) -> DataFrame:
    """``(node, component)`` of the sets that agree with another in a band, directly
    or through others."""
    banded = sets.select("node", F.posexplode("bands").alias("band", "hash"))
    centers = materialize(
        banded.groupBy("band", "hash").agg(F.min("node").alias("center"), F.count("*").alias("n")).where("n > 1").drop("n"), "band-centers"
    )
    edges = materialize(
        banded.join(centers, ["band", "hash"]).where("node != center").select(F.col("node").alias("u"), F.col("center").alias("v")).distinct(),
        "band-edges",
    )
    ends = edges.select(F.col("u").alias("node")).union(edges.select("v"))
    return connected_components(ends, edges)


def _links(nodes: np.ndarray, copies: np.ndarray, sets: list[np.ndarray], side: np.ndarray, across: bool, threshold: float):
    """``(node, root, links)`` of one group's texts that have a partner here:
    ``links`` counts partners with their copies, ``root`` names those that hang together. ``across``
    compares texts of different sides only."""
    size = np.array([len(s) for s in sets])
    every = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), size)
    order = np.argsort(every, kind="stable")
    first = np.r_[True, every[order][1:] != every[order][:-1]]
    kind = np.empty(len(every), dtype=np.int64)
    kind[order] = np.cumsum(first) - 1
    start = np.flatnonzero(first)
    count = np.diff(np.r_[start, len(every)])
    holders = owner[order]
    begin = np.r_[0, np.cumsum(size)]
    root, links = np.arange(len(sets)), np.zeros(len(sets), dtype=np.int64)
    for a in range(len(sets)):
        mine = kind[begin[a] : begin[a + 1]]
        mine = mine[count[mine] > 1]
        if not len(mine):
            continue
        n = count[mine]
        places = np.repeat(start[mine] - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())
        common = np.bincount(holders[places], minlength=len(sets))
        near = common >= threshold * (size[a] + size - common) - 1e-9
        near[a] = False
        if across:
            near &= side != side[a]
        partners = np.flatnonzero(near)
        if len(partners):
            links[a] = copies[partners].sum()
            joined = np.unique(root[np.r_[a, partners]])
            root[np.isin(root, joined)] = joined[0]
    linked = links > 0
    return nodes[linked], nodes[root[linked]], links[linked]


def _compare(groups: DataFrame, threshold: float) -> DataFrame:
    """``(node, root, links)`` from ``(component, node, copies, shingles)``: counts
    of partners, in one or several rows for each node."""
    size = F.size("shingles")
    totals = materialize(
        groups.groupBy("component").agg(F.countDistinct("node").alias("texts"), F.sum(size).alias("shingles_in")), "group-sizes"
    )
    chunks = F.ceil(F.greatest(F.col("texts") / CHUNK_TEXTS, F.col("shingles_in") / CHUNK_SHINGLES)).cast("int")
    small = totals.where(chunks == 1).agg(F.sum("shingles_in"), F.count("*")).first()
    units = max(1, (small[0] or 0) // CHUNK_SHINGLES, small[1] // 200)
    sized = groups.join(totals.select("component", chunks.alias("chunks")), "component")
    # Small groups share a task; of a large one, each pair of chunks is a task.
    own = F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int")
    dealt = sized.withColumn("chunk", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).select(
        F.when(F.col("chunks") == 1, -1 - F.pmod(F.xxhash64("component"), F.lit(units))).otherwise(F.col("component")).alias("unit"),
        F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"), "component", "node", "copies", "chunk", "shingles",
    )

    def run(task: pd.DataFrame) -> pd.DataFrame:
        across = bool(task["low"].iloc[0] != task["high"].iloc[0])
        out = []
        for _, group in task.drop_duplicates("node").groupby("component"):
            if len(group) > 1:
                sets = [np.asarray(s, dtype=np.int64) for s in group["shingles"]]
                out.append(_links(group["node"].to_numpy(), group["copies"].to_numpy(), sets, group["chunk"].to_numpy(), across, threshold))
        if not out:
            return pd.DataFrame({"node": [], "root": [], "links": []}, dtype="int64")
        return pd.DataFrame(dict(zip(("node", "root", "links"), map(np.concatenate, zip(*out)))))

    return dealt.groupBy("unit", "low", "high").applyInPandas(run, "node long, root long, links long")


def _classes(docs: DataFrame, threshold: float, recall: float) -> tuple[DataFrame, DataFrame]:
    """``(doc_id, key, digest, component, n_links)`` of the rows with shingles, and
    ``(doc_id, key, digest)`` of those without."""
    bands, rows = banding(threshold, recall)
    signed = materialize(signatures(docs, bands, rows), "signatures")
    filled = signed.where("n_shingles > 0")
    sets = materialize(
        filled.groupBy("set_key").agg(F.min("row").alias("node"), F.count("*").alias("copies"), F.first("bands").alias("bands")), "sets"
    )
    groups = _candidate_groups(sets)
    wanted = materialize(
        groups.join(sets.drop("bands"), "node").join(signed.select(F.col("row").alias("node"), "key", "digest"), "node"), "wanted"
    )

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler()
        for batch in batches:
            found = [shingler.shingles(t) for t in batch["text"]]
            same = [_set_key(s) == bytes(k) for s, k in zip(found, batch["set_key"])]
            yield batch[["component", "node", "copies"]].assign(shingles=[s.view(np.int64) for s in found])[same]

    # The candidates grow with the corpus, so at no size do they go to every task.
    texts = texts_in_batches(docs, *_row_key()).join(wanted.hint("merge"), ["key", "digest"]).select("component", "node", "copies", "set_key", "text")
    full = materialize(texts.mapInPandas(read, "component long, node long, copies long, shingles array<long>"), "shingles")
    linked = materialize(_compare(full, threshold), "links")
    classes = connected_components(linked.select("node"), linked.select(F.col("node").alias("u"), F.col("root").alias("v")))
    counts = linked.groupBy("node").agg(F.sum("links").alias("links")).join(classes, "node")
    by_set = materialize(sets.drop("bands").join(counts, "node", "left").select(
        "set_key", F.coalesce("component", "node").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    ), "set-classes")
    placed = materialize(filled.select("doc_id", "key", "digest", "set_key").join(by_set, "set_key").drop("set_key"), "placed")
    return placed, signed.where("n_shingles = 0").select("doc_id", "key", "digest")

def near_duplicates(docs: DataFrame, threshold: float = 0.8, recall: float = 0.9995) -> DataFrame:
    """``(doc_id, class_id, n_links)`` for each row of ``docs(doc_id, text)``.

    ``n_links`` counts the other rows whose similarity reaches ``threshold``, copies
    included. Rows linked directly or through others share ``class_id``, the smallest
    ``doc_id`` among them. A null or empty text has no shingles and no links, so
    it is its own class. A repeated row is a copy; a null id takes part and is never a
    ``class_id`` unless its class has no other; further columns are ignored; an empty
    table gives no rows. ``recall`` is the least chance that a pair at the
    threshold becomes a candidate.
    """
    placed, single = _classes(docs, threshold, recall)
    names = materialize(placed.groupBy("component").agg(F.min("doc_id").alias("class_id")), "class-names")
    alone = single.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return placed.join(names, "component").select("doc_id", "class_id", "n_links").unionByName(alone)


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8, recall: float = 0.9995) -> DataFrame:
    """The rows of ``docs`` without near duplicates, with all columns: of each class
    the document with the smallest id stays, one with a null id only if no other has
    an id. Rows are told apart by id and text, so different texts that share an id, or
    have none, don't affect each other. Rows repeated with the same id and text stay once."""
    placed, single = _classes(docs, threshold, recall)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "digest")
    first = placed.groupBy("component").agg(F.min(order)["digest"].alias("digest"), F.min(order)["doc_id"].alias("doc_id"))
    first = materialize(first.select("component", _row_key()[0].alias("first_key"), F.col("digest").alias("first_digest")), "first-rows")
    rows = materialize(placed.join(first, "component").select(
        "key", "digest", ((F.col("key") == F.col("first_key")) & (F.col("digest") == F.col("first_digest"))).alias("stays")
    ), "classes")
    dropped = materialize(rows.where("NOT stays").select("key", "digest").distinct(), "dropped")
    keyed = docs.select(F.struct(*docs.columns).alias("row"), *_row_key())
    kept = keyed.join(dropped, ["key", "digest"], "left_anti").select("row.*")
    staying = rows.where("stays").select("key", "digest").unionByName(single.select("key", "digest"))
    if staying.groupBy("key", "digest").count().where("count > 1").isEmpty():
        return kept
    return kept.dropDuplicates(["doc_id", "text"])
