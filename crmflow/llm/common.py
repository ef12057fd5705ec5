"""Expressions and storage shared by the text operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmflow.session import fresh_dir

# ASCII white space, as a character class body: the separators between words.
SPACE = r"\x20\x09-\x0D"


def text_or_empty(col: Column | str = "text") -> Column:
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(""))


def lower_ascii(col: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    return F.translate(col, string.ascii_uppercase, string.ascii_lowercase)


def held_out(doc_id: Column | str, folds: int, fold: int = 2) -> Column:
    """True for documents kept out of training: crc32 of the id's digits modulo
    ``folds`` equals ``fold``. A null id counts as the empty string."""
    key = F.coalesce(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string"), F.lit(""))
    return F.crc32(key.cast("binary")) % F.lit(folds) == F.lit(fold)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read
    it back: later steps start from the files, also after an executor is lost."""
    spark: SparkSession = df.sparkSession
    path = fresh_dir(spark, f"llm/{name}")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_batches(docs: DataFrame) -> None:
    """Let Python tasks read few rows at a time, since single texts may be very long."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def texts_in_batches(docs: DataFrame, *columns: Column) -> DataFrame:
    """``doc_id``, ``text`` (null: empty) and ``columns``, for Python tasks."""
    small_batches(docs)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"), *columns)
