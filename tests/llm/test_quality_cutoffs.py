"""Cutoffs of the quality rules: what they may reject, and what proves them."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from crmflow.llm import quality_rules


def measures(spark, n: int, seed: int, copies: bool = False):
    """Made-up measures of good documents with a small, varying share of symbols."""
    rng = random.Random(seed)
    rows = [(i, 200, 1000, rng.randrange(20), rng.randrange(50), 0, 10, rng.randrange(9), 1 if copies else i) for i in range(n)]
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_capitals", "n_dup_lines", "n_lines", "n_repeat_words", "text_hash"]
    return spark.createDataFrame(rows, names)


def test_proven_cutoffs_keep_the_risk_on_new_documents(spark):
    found = quality_rules.safe_cutoffs(measures(spark, 6000, 1), risk=0.01, error=0.05).collect()
    assert [r.stratum for r in found] == [1]
    rejected = quality_rules._exceeded(quality_rules._rates(), F.array(*map(F.lit, found[0].cutoffs)))
    fresh = measures(spark, 20_000, 2)
    assert fresh.where(F.size(rejected) > 0).count() <= 200
    spam = fresh.limit(5).withColumn("n_symbols", F.lit(400))
    assert spam.where(F.array_contains(rejected, "symbols")).count() == 5


def test_copies_prove_nothing(spark):
    good = measures(spark, 6000, 3, copies=True)
    assert quality_rules.safe_cutoffs(good, risk=0.01, error=0.05).count() == 0


def test_few_labels_prove_nothing(spark):
    assert quality_rules.safe_cutoffs(measures(spark, 300, 4), risk=0.01, error=0.05).count() == 0
