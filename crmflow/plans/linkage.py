"""Links between two sets of profiles that are probably the same people.

Two profiles may agree on guest id, email, phone and name. How much each agreement
tells is learned from the data: a share of all pairs is taken to be the same person, who
agree on each field more often than others do. All pairs are counted, but none is
written out: how many agree on some fields follows from how often each value occurs on both sides.
"""

from __future__ import annotations

import unicodedata
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from crmflow.functions import email_norm, phone_norm

FIELDS = ("guest_id", "email", "phone", "name")
SUBSETS = [s for n in range(1, len(FIELDS) + 1) for s in combinations(range(len(FIELDS)), n)]


@F.pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Names in Unicode NFC and lower case with single spaces; NULL when empty."""
    return names.map(lambda n: " ".join(unicodedata.normalize("NFC", n).lower().split()) or None if n else None)


def _by_agreement(profiles: DataFrame) -> DataFrame:
    """``(fields, value, profile_key)``: each profile once for every set of fields it has."""
    values = [
        F.when(F.col("guest_id") > 0, F.col("guest_id").cast("string")), email_norm("email"), phone_norm("phone"), plain_name("name"),
    ]
    named = profiles.select("profile_key", *(v.alias(f) for v, f in zip(values, FIELDS))).checkpoint()
    sets = [
        F.struct(F.lit(i).alias("fields"), F.array(*(F.col(FIELDS[f]) for f in s)).alias("value")) for i, s in enumerate(SUBSETS)
    ]
    rows = named.select("profile_key", F.explode(F.array(*sets)).alias("s"))
    return rows.select("s.fields", "s.value", "profile_key").where(~F.exists("value", lambda v: v.isNull()))


def agreement_counts(common: dict[int, int], pairs: int) -> np.ndarray:
    """How many pairs agree on exactly the fields of each bit mask, from how many agree on
    at least those of each subset."""
    counts = np.zeros(1 << len(FIELDS), dtype=object)
    counts[0] = pairs
    for i, n in common.items():
        counts[sum(1 << f for f in SUBSETS[i])] = n
    for f in range(len(FIELDS)):
        for mask in range(len(counts)):
            if not mask >> f & 1:
                counts[mask] -= counts[mask | 1 << f]
    return counts.astype(float)


def learn_weights(counts: np.ndarray) -> np.ndarray:
    """Log odds that a pair is one person, for each bit mask of agreeing fields.

    Expectation-maximisation finds the share of such pairs and how often they agree on
    each field; how often all pairs agree stands for the others. It starts from several
    shares and keeps the likeliest end. A field without any agreement is left out.
    """
    agrees = np.array([[mask >> f & 1 for f in range(len(FIELDS))] for mask in range(len(counts))])
    total = counts.sum()
    u = counts @ agrees / total if total else np.zeros(len(FIELDS))
    used = u > 0
    if not used.any():
        return np.full(len(counts), -np.inf)
    agrees, u = agrees[:, used], u[used]
    chance = lambda rate: np.where(agrees, rate, 1 - rate).prod(axis=1)
    best = (-np.inf, 0.0, u)
    for share in (1e-1, 1e-3, 1e-5, 1e-7):
        p, m = share, np.full(len(u), 0.9)
        for _ in range(20_000):
            same, other = p * chance(m), (1 - p) * chance(u)
            belief = counts * same / (same + other)
            before = np.r_[np.log(p), m]
            p, m = belief.sum() / total, belief @ agrees / belief.sum()
            if np.abs(np.r_[np.log(p), m] - before).max() < 1e-13:
                break
        likelihood = float(counts @ np.log(p * chance(m) + (1 - p) * chance(u)))
        best = max(best, (likelihood, p, m), key=lambda b: b[0])
    _, p, m = best
    with np.errstate(divide="ignore"):
        return np.log(p * chance(m)) - np.log((1 - p) * chance(u))


def probable_same_person(profiles: DataFrame, others: DataFrame) -> DataFrame:
    """For each of ``profiles`` the most probable partner in ``others``, if the odds are
    above even: ``(counter_key, profile_key, weight, same_guest_id, same_email, same_phone, same_name)``.

    A value that very many profiles share is one row on the side of ``others``, so it
    brings no pairs. Of the sets of fields on which a profile has a partner, the one with
    the largest weight is the whole agreement, since a further field would add to it.
    """
    mine = _by_agreement(profiles)
    theirs = _by_agreement(others).groupBy("fields", "value").agg(
        F.min("profile_key").alias("profile_key"), F.count("*").alias("n")
    ).checkpoint()
    both = mine.groupBy("fields", "value").agg(F.count("*").alias("times")).join(theirs, ["fields", "value"])
    common = {r["fields"]: int(r["n"]) for r in both.groupBy("fields").agg(F.sum((F.col("times") * F.col("n")).cast("decimal(38,0)")).alias("n")).collect()}
    weights = learn_weights(agreement_counts(common, profiles.count() * others.count()))
    masks = [sum(1 << f for f in s) for s in SUBSETS]
    weight = F.get(F.array(*(F.lit(float(weights[m])) for m in masks)), F.col("fields"))
    linked = mine.withColumnRenamed("profile_key", "counter_key").withColumn("weight", weight).where("weight > 0").join(theirs, ["fields", "value"])
    best = linked.groupBy("counter_key").agg(F.min(F.struct((-F.col("weight")).alias("less"), "profile_key", "fields")).alias("b"))
    agreed = F.get(F.array(*(F.lit(m) for m in masks)), F.col("b.fields"))
    flags = [(agreed.bitwiseAND(F.lit(1 << f)) != 0).alias(f"same_{name}") for f, name in enumerate(FIELDS)]
    return best.select("counter_key", "b.profile_key", (-F.col("b.less")).alias("weight"), *flags)
