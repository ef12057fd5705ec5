"""Exact duplicates by naming text blocks with integers.

Each text is cut into blocks of a fixed size. Equal blocks get the same integer
name and different blocks different ones; then adjacent names are paired and the
pairs named in turn, halving a document's names each time until one is left. Two
documents of equally many blocks have the same last name exactly if their texts
are equal, so nothing rests on a hash being free of collisions.

Names are ranks in a sort of the distinct values. To sort text only once, the
first level sorts blocks into buckets of a 64-bit hash; a bucket with several
distinct blocks ranks them, so the pair (bucket, rank) stands for one block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmflow.llm.common import lower_ascii, materialize, text_or_empty

KEY = ["doc_id", "digest"]


def _named(parts: DataFrame, level: int) -> DataFrame:
    """Replace each pair ``(a, b)`` by one integer ``name``: its place among the
    sorted distinct pairs. The names are stored before use, so a recomputed task
    can't number them anew."""
    names = materialize(
        parts.select("a", "b").distinct().sortWithinPartitions("a", "b").withColumn("name", F.monotonically_increasing_id()),
        f"names-{level}",
    )
    return materialize(parts.join(names, ["a", "b"]).drop("a", "b"), f"named-{level}")


def _ranked(blocks: DataFrame) -> DataFrame:
    """Turn each ``block`` into the pair ``(a, b)`` of its bucket and its rank
    among the bucket's distinct blocks."""
    shared = materialize(
        blocks.select("bucket", "block").distinct().groupBy("bucket").count().where("count > 1").select("bucket"), "shared-buckets"
    )
    bare = blocks.withColumnRenamed("bucket", "a")
    if shared.isEmpty():
        return bare.withColumn("b", F.lit(0).cast("long")).drop("block")
    ranks = (
        blocks.join(shared, "bucket", "left_semi").select("bucket", "block").distinct()
        .withColumn("b", F.row_number().over(Window.partitionBy("bucket").orderBy("block")).cast("long"))
        .withColumnRenamed("bucket", "a")
    )
    return bare.join(materialize(ranks, "ranks"), ["a", "block"], "left").withColumn("b", F.coalesce("b", F.lit(0).cast("long"))).drop("block")


def text_identities(docs: DataFrame, block_chars: int = 4096, bucket: Column | None = None) -> DataFrame:
    """``(doc_id, digest, level, name)`` per distinct row: equal ``(level, name)``
    means equal text. ``digest`` is the text's SHA-256, which tells rows with the
    same id apart. ``bucket`` may replace the hash of column ``block``."""
    text = lower_ascii(text_or_empty())
    cut = docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest"), F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0)).alias("blocks"))
    blocks = cut.select(
        *KEY, F.greatest(F.size("blocks"), F.lit(1)).alias("left"), F.posexplode_outer("blocks").alias("pos", "block")
    ).select(*KEY, "left", F.coalesce("pos", F.lit(0)).alias("pos"), F.coalesce("block", F.lit("")).alias("block"))
    blocks = blocks.withColumn("bucket", F.xxhash64("block") if bucket is None else bucket.cast("long"))
    level = 0
    parts = _named(_ranked(blocks), level)
    found = []
    while True:
        found.append(parts.where("left = 1").select(*KEY, F.lit(level).alias("level"), "name").distinct())
        parts = parts.where("left > 1")
        if parts.isEmpty():
            break
        level += 1
        side = lambda odd: F.max(F.when(F.col("pos") % 2 == odd, F.col("name")))
        pairs = parts.groupBy(*KEY, F.ceil(F.col("left") / 2).cast("int").alias("half"), F.floor(F.col("pos") / 2).cast("int").alias("at")).agg(
            side(0).alias("a"), F.coalesce(side(1), F.lit(-1).cast("long")).alias("b")
        )
        parts = _named(pairs.select(*KEY, F.col("half").alias("left"), F.col("at").alias("pos"), "a", "b"), level)
    out = found[0]
    for df in found[1:]:
        out = out.unionByName(df)
    return out


def exact_duplicates(docs: DataFrame, block_chars: int = 4096) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, digest)`` for ``docs(doc_id, text)``.

    Texts are equal when identical after lower-casing A-Z; a null text is empty.
    Of equal texts the row with the largest ``doc_id`` stays. A row repeated
    with the same id and text counts once and is returned once; a null id is
    smaller than every other; rows with one id and different texts are judged
    apart. Further columns are ignored; an empty table gives no rows.
    """
    ids = materialize(text_identities(docs, block_chars), "identities")
    groups = materialize(
        ids.groupBy("level", "name").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "groups"
    )
    return ids.join(groups, ["level", "name"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``exact_duplicates`` keeps, each once, with all
    columns; of rows with equal id and text any one stays."""
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))  # null-safe, so that a plain equi-join serves
    kept = exact_duplicates(docs).where("kept").select(key.alias("key"), "digest")
    digest = F.unhex(F.sha2(lower_ascii(text_or_empty()), 256))
    rows = docs.select(F.struct(*docs.columns).alias("row"), key.alias("key"), digest.alias("digest"))
    return rows.join(kept, ["key", "digest"], "left_semi").dropDuplicates(["key", "digest"]).select("row.*")
