"""Revenue levels and learned links against plain versions."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import unicodedata

import duckdb
import numpy as np
import pytest

from crmflow import jobs
from crmflow.operators.breaks import level_spans
from crmflow.plans import linkage
from tests.conftest import data_dir


def test_planted_breaks_are_found_and_a_flat_series_has_none():
    rng = random.Random(6)
    noisy = lambda level, n: [level + rng.randrange(-50, 51) for _ in range(n)]
    spans = list(level_spans(noisy(1000, 200) + noisy(400, 100) + noisy(2000, 150)))
    assert [a for a, _ in spans] == [0, 200, 300] and spans[-1][1] == 450
    assert list(level_spans([700] * 90)) == [(0, 90)] and list(level_spans([5])) == [(0, 1)]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_revenue_spans_by_definition(spark, folder):
    path = f"{data_dir(folder)}/shop_order.parquet"
    ask = lambda sql: duckdb.connect().execute(sql).fetchall()
    (first, last), = ask(f"SELECT min(created_at)::date, max(created_at)::date FROM '{path}'")
    sums = ask(f"""SELECT promoter_id, created_at::date, coalesce(sum(payment), 0) FROM (SELECT DISTINCT * FROM '{path}')
        WHERE status IN ('paid', 'delivered', 'completed') AND promoter_id IN (SELECT id FROM '{data_dir(folder)}/promoter.parquet') GROUP BY ALL""")
    series: dict[int, list[float]] = {}
    for promoter, day, amount in sums:
        series.setdefault(promoter, [0.0] * ((last - first).days + 1))[(day - first).days] = float(amount)

    def cut(x, start):
        n, drift = len(x), np.abs(np.cumsum(x) - np.arange(1, len(x) + 1) * np.mean(x))
        t = int(np.argmax(np.round(drift, 6)))
        if drift[t] > 1.36 * np.std(x) * math.sqrt(n) + 1e-9:
            return cut(x[: t + 1], start) + cut(x[t + 1 :], start + t + 1)
        return [(start, start + n - 1, float(np.mean(x)))]

    day = lambda n: first + dt.timedelta(n)
    want = {(p, day(a), day(b), round(mean, 6)) for p, x in series.items() for a, b, mean in cut(np.array(x), 0)}
    found = jobs.promoter_revenue_breaks(spark, data_dir(folder)).collect()
    assert {(r.promoter_id, r.started_on, r.ended_on, round(r.daily_revenue, 6)) for r in found} == want
    assert len(found) == len(want) > 0


def agreement(a, b) -> tuple[bool, ...]:
    name = lambda n: " ".join(unicodedata.normalize("NFC", n or "").lower().split())
    return (
        a.guest_id is not None and a.guest_id > 0 and a.guest_id == b.guest_id,
        a.email_norm is not None and a.email_norm == b.email_norm,
        a.phone_norm is not None and a.phone_norm == b.phone_norm,
        name(a.name) != "" and name(a.name) == name(b.name),
    )


def test_links_by_comparing_all_pairs(spark):
    t = jobs.tables(spark, data_dir("sf0.001"))
    from crmflow.functions import email_norm, phone_norm
    from crmflow.plans.profiles import normalize_customers

    sides = [normalize_customers(rows).select("*", email_norm("email").alias("email_norm"), phone_norm("phone").alias("phone_norm")).collect()
             for rows in (t.counter_customers, t.customers)]
    pairs = {(a.profile_key, b.profile_key): agreement(a, b) for a, b in itertools.product(*sides)}
    counts = np.zeros(16)
    for flags in pairs.values():
        counts[sum(f << i for i, f in enumerate(flags))] += 1
    weights = linkage.learn_weights(counts)
    want = {}
    for (a, b), flags in pairs.items():
        w = weights[sum(f << i for i, f in enumerate(flags))]
        if w > 0:
            want[a] = min(want.get(a, (math.inf,)), (-w, b, *flags))
    found = {r[0]: (-r.weight, r.profile_key, *r[3:]) for r in jobs.probable_same_person(spark, data_dir("sf0.001")).collect()}
    assert found.keys() == want.keys() and found
    assert all(found[k][1:] == want[k][1:] and math.isclose(found[k][0], want[k][0], rel_tol=1e-6) for k in want)


def test_weights_recover_planted_rates():
    """Counts follow from known rates, so the likeliest rates are these."""
    p, m, u = 1e-4, [0.5, 0.7, 0.8, 0.9], [1e-5, 1e-4, 2e-4, 1e-3]
    chance = lambda mask, rate: math.prod(r if mask >> f & 1 else 1 - r for f, r in enumerate(rate))
    # ``u`` is how often all pairs agree, those of one person included.
    counts = np.array([1e12 * (p * chance(k, m) + (1 - p) * chance(k, u)) for k in range(16)])
    weights = linkage.learn_weights(counts)
    assert (np.diff([weights[0], weights[2], weights[6], weights[14], weights[15]]) > 0).all()
    assert weights[0] < 0 < weights[14]
