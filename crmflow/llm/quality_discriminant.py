"""Quality scores from a regularised quadratic discriminant.

A text is described by a few statistics (word and line lengths, shares of capitals,
symbols and digits, repetition), transformed so that their spread is about the same
at every level. Each class is a normal distribution over them. Its covariance is
shrunk towards the classes' common one and towards a diagonal, so that it can always
be inverted. The score is the probability of the good class by the difference of
the two log densities, computed from cached Cholesky factors.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmflow.llm.common import small_batches, text_or_empty

STATISTICS = (
    "words", "word_length", "capitals", "symbols", "marks", "digits", "bars", "distinct_words", "repeated_neighbours",
    "repeated_lines", "compression",
)
_CLASS_OF_BYTE = np.zeros(256, dtype=np.int64)
for _i, _chars in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#*$%&<>=@\\^_~{}[]", b"!?", b"0123456789", b"|"), start=1):
    _CLASS_OF_BYTE[list(_chars)] = _i
# Weights of the common covariance and of the diagonal in each class covariance.
POOLED, DIAGONAL = 0.1, 0.05


def text_statistics(text: str) -> list[float]:
    """The transformed statistics of one text, in the order of STATISTICS."""
    raw = text.encode()
    words = text.split()
    lines = [x for x in text.split("\n") if x.strip()]
    n, size = max(len(words), 1), max(len(raw), 1)
    kinds = np.bincount(_CLASS_OF_BYTE[np.frombuffer(raw, dtype=np.uint8)], minlength=6) / size
    near = sum(map(str.__eq__, words, words[1:]))
    return [
        math.log1p(len(words)), math.log(size / n), *np.sqrt(kinds[1:]),
        # Fewer words are new in a long text; the power makes lengths comparable.
        (len(set(words)) + 1) / (n + 1) ** 0.85, math.sqrt(near / n),
        math.sqrt((len(lines) - len(set(lines))) / max(len(lines), 1)),
        math.log((len(zlib.compress(raw, 1)) + 1) / (size + 20)),
    ]


class Discriminant:
    """Two normal classes fitted from ``count``, ``sums`` and ``products`` by class."""

    def __init__(self, count: np.ndarray, sums: np.ndarray, products: np.ndarray):
        size = len(STATISTICS)
        self.prior = np.log((count + 1) / (count.sum() + 2))
        known = count > 0
        self.means = np.where(known[:, None], sums / np.maximum(count, 1)[:, None], sums.sum(axis=0) / max(count.sum(), 1))
        scatter = products - count[:, None, None] * self.means[:, :, None] * self.means[:, None, :]
        pooled = scatter.sum(axis=0) / max(count.sum() - 2, 1) + 1e-4 * np.eye(size)
        self.inverse_factors, self.log_det = [], []
        for k in range(2):
            own = (scatter[k] + size * pooled) / (count[k] + size)
            mixed = (1 - POOLED - DIAGONAL) * own + POOLED * pooled + DIAGONAL * np.diag(np.diag(pooled))
            factor = np.linalg.cholesky(mixed)
            self.inverse_factors.append(np.linalg.inv(factor))
            self.log_det.append(2 * np.log(np.diag(factor)).sum())

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        density = [
            self.prior[k] - 0.5 * (self.log_det[k] + (((x - self.means[k]) @ self.inverse_factors[k].T) ** 2).sum(axis=1))
            for k in range(2)
        ]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit_discriminant(docs: DataFrame, labels: DataFrame) -> Discriminant:
    """Fit on every document of ``docs(doc_id, text)`` that ``labels(doc_id, quality)``
    marks with 0 or 1. Labels meet the statistics, so no text is shuffled, and tasks
    send only sums, whose number depends on the statistics alone."""
    size = len(STATISTICS)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, 1 + size, 1 + size))
        for batch in batches:
            for quality, x in zip(batch["quality"], batch["x"]):
                x = np.r_[1.0, x]
                total[int(quality)] += np.outer(x, x)
        yield pd.DataFrame({"cell": np.arange(total.size), "value": total.ravel()})

    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return pd.Series([text_statistics(t) for t in texts], dtype=object)

    small_batches(docs)
    marked = labels.where("quality IN (0, 1)").select("doc_id", "quality")
    rows = docs.select("doc_id", statistics(text_or_empty()).alias("x")).join(marked, "doc_id").select("quality", "x")
    sums = rows.mapInPandas(run, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    total = np.zeros(2 * (1 + size) ** 2)
    for r in sums:
        total[r["cell"]] = r["value"]
    total = total.reshape(2, 1 + size, 1 + size)
    return Discriminant(total[:, 0, 0], total[:, 0, 1:], total[:, 1:, 1:])


def quality_of(text: Column, model: Discriminant, spark: SparkSession) -> Column:
    """The probability that each text is good; a null text is scored as an empty one."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        x = np.array([text_statistics(t) for t in texts]).reshape(-1, len(STATISTICS))
        return pd.Series(shared.value.score(x))

    return score(text_or_empty(text))


def score_quality(docs: DataFrame, training: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``(doc_id, score, predicted)`` for each row of ``docs(doc_id, text)``, learned from
    the documents of ``training`` that ``labels`` marks, see ``fit_discriminant``.

    ``predicted`` is 1 from ``threshold`` on. Without labels every score is 0.5.
    Repeated rows and null ids give a row each; further columns are ignored; an empty
    table gives no rows."""
    model = fit_discriminant(training, labels)
    scored = docs.select("doc_id", quality_of(F.col("text"), model, docs.sparkSession).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, with all columns."""
    model = fit_discriminant(docs, labels)
    score = quality_of(F.col("text"), model, docs.sparkSession)
    return docs.select(F.struct(*docs.columns).alias("row"), score.alias("score")).where(F.col("score") >= threshold).select("row.*")
