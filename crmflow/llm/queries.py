"""The text operators applied to the tables of a folder.

Each function takes ``(spark, folder)``, reads ``<folder>/<table>.parquet`` and returns
one row for each document, page or piece, with digests where whole texts or token ids
would be too long to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmflow.llm import (
    block_identity,
    cell_clustering,
    host_reputation,
    language_mixture,
    piece_codec,
    quality_discriminant,
    quality_rules,
    sequence_packing,
    shard_balance,
    shingle_join,
    suffix_tree_lm,
)
from crmflow.llm.common import held_out
from crmflow.llm.host_reputation import Rule

URL_RULES = [
    Rule("org", "/", True),
    Rule("example.org", "/es/", False),
    Rule("example.org", "/en/1", False),
    Rule("com", "/fr/", True),
    Rule("com", "/de/", False),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_tokenizer() -> str:
    """JSON of the tokenizer that packing counts in, from ``$TOKENIZER_DIR``."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and the text they decode to, as digests."""
    return piece_codec.encode_digests(_table(spark, folder, "documents"), piece_codec.read_model())


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents' pieces in sequences of 4096 tokens."""
    return sequence_packing.pack_documents(_table(spark, folder, "documents"), word_tokenizer())


def score_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document, learned from six of seven folds."""
    docs = _table(spark, folder, "documents")
    out = held_out("doc_id", 7)
    return suffix_tree_lm.score_documents(docs, docs.where(~out)).select("doc_id", out.alias("held_out"), *(
        "n_tokens", "n_known", "train_tokens", "base_score", "score"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three of four folds."""
    docs = _table(spark, folder, "documents")
    out = held_out("doc_id", 4)
    found = language_mixture.identify_languages(docs, docs.where(~out))
    return found.select("doc_id", out.alias("held_out"), "lang_pred", "score", "shares")


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's URL by rule or host reputation."""
    return host_reputation.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from labels in three of four folds."""
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").select("doc_id", "quality")
    scored = quality_discriminant.score_quality(docs, docs.where(~held_out("doc_id", 4)), labels)
    return scored.select("doc_id", held_out("doc_id", 4).alias("held_out"), "score", "predicted")


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether it passes the proven rules."""
    ruled = quality_rules.apply_rules(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return ruled.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules"
    )


def join_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return shingle_join.near_duplicates(_table(spark, folder, "documents"))


def find_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of its copies stays."""
    found = block_identity.exact_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest of eight centroids for every embedding, after ten rounds."""
    return cell_clustering.cluster_vectors(_table(spark, folder, "embeddings"), k=8, rounds=10, seed=3)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A place in one of 24 shards of about equal bytes for every document."""
    placed = shard_balance.shard_documents(_table(spark, folder, "documents"), shards=24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
