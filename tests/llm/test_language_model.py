"""The language model on small made-up texts."""

from __future__ import annotations

import numpy as np
import pytest

from crmflow.llm import suffix_tree_lm


def test_contexts_rare_in_a_large_corpus_are_learned(spark):
    """A word seen 20 times is predicted, however much other text there is."""
    # Made up for the test: one odd word between long rows of two letters.
    rows = [(i, "qzxjkv") for i in range(20)] + [(i, "a b " * 500_000) for i in range(20, 32)]
    training = spark.createDataFrame(rows, "doc_id long, text string")
    found = suffix_tree_lm.score_documents(training.where("doc_id = 0"), training).first()
    assert found.score > -3


def test_parts_score_like_the_whole_tree(spark, monkeypatch):
    """With no gram common enough to be scored beside the text, the sums stay the same."""
    rng = np.random.default_rng(1)
    syllables = ["ka", "to", "mi", "ren", "sol", "ü", "中"]
    texts = [(i, " ".join("".join(rng.choice(syllables, 3)) for _ in range(200))) for i in range(30)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    scores = lambda: {r.doc_id: r.score for r in suffix_tree_lm.score_documents(docs, docs.where("doc_id < 20")).collect()}
    beside = scores()
    monkeypatch.setattr(suffix_tree_lm, "COMMON_GRAMS", 0)
    assert scores() == pytest.approx(beside)
