"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and works on all documents that the stage
before it kept. All but the last return rows of ``documents``; the last returns where
each document's tokens lie in the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crmflow.llm import block_identity, language_mixture, quality_discriminant, sequence_packing, shingle_join
from crmflow.llm.queries import word_tokenizer
from crmflow.session import fresh_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no known language, such as those without a letter."""
    return language_mixture.drop_unknown_languages(docs, docs)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that resemble those labelled as bad."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    return quality_discriminant.drop_low_quality(docs, labels)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with equal text, keep the latest."""
    return block_identity.drop_exact_duplicates(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that share most of their text, keep the first."""
    return shingle_join.drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all documents that are left into sequences."""
    return sequence_packing.pack_documents(docs, word_tokenizer())


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("exact duplicates", keep_one_copy),
    ("near duplicates", keep_one_version),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next starts."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = fresh_dir(spark, f"pipeline/{number}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
