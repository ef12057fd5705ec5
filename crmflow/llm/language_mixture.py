"""Language identification by the mixture of languages in each text.

Each language is a distribution over hashed 3-byte grams of the lower-cased text. A
text is taken as a mixture of languages: expectation-maximisation estimates their
shares from the grams' likelihoods. Languages enter the text's set one by one, as long
as the likelihood gains more than a penalty for each further language; the language
with the largest share is the prediction.

A text in a language that wasn't learned still has a nearest one. So its grams are
finally shared out between the languages found and an even spread over all grams: what falls to
the spread is text that no learned language explains.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmflow.llm.common import small_batches, text_or_empty, texts_in_batches

BUCKETS = 1 << 16
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
# Neighbouring grams overlap, so a text holds about a third as much evidence as grams.
EVIDENCE = 1 / 3
ROUNDS = 25


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The text's distinct gram buckets and their counts."""
    data = np.frombuffer(b" " + text.lower().encode() + b" ", dtype=np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.array([], dtype=np.int64), np.array([], dtype=np.int64)
    packed = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    buckets = (packed * np.uint32(2654435761)) >> np.uint32(16)
    counts = np.bincount(buckets, minlength=BUCKETS)
    seen = np.flatnonzero(counts)
    return seen, counts[seen]


class LanguageModel:
    """Languages and ``p[bucket, language]``, the likelihood of each gram."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        smooth = counts + 0.5
        self.p = smooth / smooth.sum(axis=0)

    @staticmethod
    def _shares(p: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, float]:
        """Shares of the languages in ``p``'s columns and the log-likelihood."""
        w = np.full(p.shape[1], 1 / p.shape[1])
        for _ in range(ROUNDS if p.shape[1] > 1 else 1):
            mixed = p @ w
            w = w * ((n / mixed) @ p) / n.sum()
        return w, float(n @ np.log(p @ w))

    def predict(self, text: str) -> tuple[str, float, dict[str, float], float]:
        """The main language, how sure it is (0 to 1), all shares, and how much of the
        text they explain. A text without letters is ``und`` with certainty 0."""
        if not self.languages or not LETTER.search(text):
            return UNKNOWN, 0.0, {}, 0.0
        seen, n = gram_counts(text)
        p = self.p[seen]
        alone = n @ np.log(p)
        chosen = [int(alone.argmax())]
        shares, best = np.ones(1), float(alone.max())
        others, _ = self._shares(p, n)
        penalty = np.log(max(n.sum(), 2)) / EVIDENCE
        for extra in np.argsort(-others):
            if extra in chosen:
                continue
            w, likelihood = self._shares(p[:, [*chosen, extra]], n)
            if likelihood - best <= penalty:
                break
            chosen, shares, best = [*chosen, int(extra)], w, likelihood
        top = chosen[int(shares.argmax())]
        # The share in the mixture, times the chance that no other single language explains the text.
        rivals = np.exp(np.clip((np.delete(alone, chosen) - alone[top]) * EVIDENCE, -700, 0)).sum()
        (explained, _), _ = self._shares(np.stack([p[:, chosen] @ shares, np.full(len(seen), 1 / BUCKETS)], axis=1), n)
        found = {self.languages[c]: float(s) for c, s in zip(chosen, shares)}
        return self.languages[top], float(shares.max() / (1 + rivals)), found, float(explained)


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Gram counts of every language in ``labelled(text, lang)``, over all rows with
    both. The driver receives at most ``BUCKETS`` numbers for each language."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                seen, n = gram_counts(text)
                total.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))[seen] += n
        for lang, n in total.items():
            seen = np.flatnonzero(n)
            yield pd.DataFrame({"lang": lang, "bucket": seen, "n": n[seen]})

    rows = texts_in_batches(labelled.where("text IS NOT NULL AND lang IS NOT NULL").withColumn("doc_id", F.lit(None)), F.col("lang"))
    counts = rows.mapInPandas(run, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = counts.toArrow().to_pandas()
    languages = sorted(table["lang"].unique())
    matrix = np.zeros((BUCKETS, len(languages)))
    matrix[table["bucket"].to_numpy(np.int64), np.searchsorted(languages, table["lang"].to_numpy(str)) if languages else []] = table["n"]
    return LanguageModel(languages, matrix)


def language_of(text: Column, labelled: DataFrame) -> Column:
    """A struct of ``lang_pred``, ``score``, ``shares`` and ``explained`` for each text, with
    the languages learned from ``labelled(text, lang)``.

    ``score`` is the certainty from 0 to 1, ``shares`` maps each language found to its
    share, ``explained`` is the share of the text that they explain. A text that is null, empty or without a letter, or any text when nothing is
    labelled, gives ``und`` and 0.
    """
    shared = labelled.sparkSession.sparkContext.broadcast(learn_languages(labelled))

    @F.pandas_udf("lang_pred string, score double, shares map<string,double>, explained double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score", "shares", "explained"])

    return predict(text_or_empty(text))


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``(doc_id, lang_pred, score, shares, explained)`` for each row of ``docs(doc_id, text)``,
    see ``language_of``. Repeated rows and null ids give a row each; further columns
    are ignored; an empty table gives no rows."""
    small_batches(docs)
    return docs.select("doc_id", language_of(F.col("text"), labelled).alias("found")).select("doc_id", "found.*")


def drop_unknown_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is in learned languages for the most part, with all
    columns. Texts without a letter go too. Without any labelled text all rows stay."""
    if labelled.where("text IS NOT NULL AND lang IS NOT NULL").isEmpty():
        return docs
    small_batches(docs)
    rows = docs.select(F.struct(*docs.columns).alias("row"), language_of(F.col("text"), labelled).alias("found"))
    return rows.where((F.col("found.lang_pred") != UNKNOWN) & (F.col("found.explained") >= 0.5)).select("row.*")
