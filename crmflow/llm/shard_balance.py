"""Sharding by longest-processing-time scheduling.

Documents with equal text form a group and stay together. Groups go to the shards one
by one, the largest first, each to the shard with the least load, which a heap names.

The heap sees a bounded number of items at any corpus size: a group above one
``ITEMS``-th of all bytes is an item of its own, of which there can't be more than
``ITEMS``, and the smaller groups are dealt by hash into ``ITEMS`` bundles. So shards
differ by about one bundle, unless a single group outweighs a shard.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crmflow.llm.common import materialize, text_or_empty

ITEMS = 1 << 15
# What a stored document takes besides its text.
OVERHEAD = 8


def schedule(sizes: list[int], shards: int) -> list[int]:
    """The shard of each item: by falling size, each to the least loaded shard. Equal
    sizes go by place, equal loads to the smaller shard number."""
    loads = [(0, shard) for shard in range(shards)]
    out = [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        load, out[item] = loads[0]
        heapq.heapreplace(loads, (load + sizes[item], out[item]))
    return out


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for each row of ``docs(doc_id, text)``.

    ``size`` counts the text's UTF-8 bytes and ``OVERHEAD``; ``slot`` numbers the rows of
    a shard from 0 without gaps. A null text counts as empty, and all empty texts form one group.
    Repeated rows take a slot each; null ids are kept; further columns are ignored;
    with few groups some shards stay empty; an empty table gives no rows.
    """
    text = text_or_empty()
    rows = materialize(docs.select(
        "doc_id", (F.octet_length(text) + OVERHEAD).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("digest"), F.spark_partition_id().alias("part"),
    ), "document-sizes")
    total = rows.agg(F.sum("size")).first()[0] or 0
    groups = rows.groupBy("digest").agg(F.sum("size").alias("size"))
    large = F.col("size") * ITEMS > total
    bundle = F.pmod(F.xxhash64("digest"), F.lit(ITEMS)).cast("int")
    items = groups.groupBy(F.when(large, F.col("digest")).alias("digest"), F.when(~large, bundle).alias("bundle")).agg(F.sum("size").alias("size"))
    dealt = sorted(items.collect(), key=lambda r: (r["bundle"] is None, r["bundle"] or 0, bytes(r["digest"] or b"")))
    placed = [(*r[:2], shard) for r, shard in zip(dealt, schedule([r["size"] for r in dealt], shards))]
    spark = docs.sparkSession
    # At most ITEMS rows each.
    by_text = F.broadcast(spark.createDataFrame([(d, s) for d, b, s in placed if b is None], "digest binary, own int"))
    by_bundle = F.broadcast(spark.createDataFrame([(b, s) for _, b, s in placed if b is not None], "bundle int, shared int"))
    known = rows.withColumn("bundle", bundle).join(by_text, "digest", "left").join(by_bundle, "bundle", "left")
    sharded = known.select("doc_id", "size", "text_crc32", "part", F.coalesce("own", "shared").alias("shard"))
    return _with_slots(sharded).select("doc_id", "size", "text_crc32", "shard", "slot")


def _with_slots(rows: DataFrame) -> DataFrame:
    """Add ``slot``: rows are numbered within each shard of a ``part``, after the rows that
    earlier parts have in that shard. So no task sorts a whole shard."""
    counts = rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32"))
    return rows.withColumn("place", place).join(starts, ["shard", "part"]).withColumn("slot", F.col("start") + F.col("place") - 1)
