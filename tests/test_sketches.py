"""Approximate counts and quantiles against exact DuckDB answers, within the
error each estimate promises."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from pathlib import Path

import pytest

from crmflow import jobs
from tests.conftest import data_dir
from tests.oracle import duckdb_rows

PKG = Path(jobs.__file__).resolve().parent
KEYS = (PKG / "operators/order_profile_keys.sql").read_text()
LATEST = (PKG / "operators/outbox_latest_staging.sql").read_text()
FOLDERS = ["odd", "sf0.01"]


def _close(est: int, exact: int) -> bool:
    return est == exact if exact < 100 else abs(est - exact) <= 0.05 * exact


def _rank_ok(value, ordered: list, p: float) -> bool:
    n = len(ordered)
    target = math.ceil(p * n)
    lo, hi = bisect_left(ordered, value) + 1, bisect_right(ordered, value)
    return lo <= hi and (lo - 0.01 * n <= target <= hi + 0.01 * n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_buyers_per_project(spark, folder):
    source = data_dir(folder)
    _, exact = duckdb_rows(
        f"WITH k AS ({KEYS}) SELECT d.project_id, count(DISTINCT k.profile_key) FROM order_detail d "
        "LEFT JOIN k ON k.order_id = d.id AND k.reason IS NULL WHERE d.project_id IS NOT NULL GROUP BY 1",
        source,
    )
    got = {r[0]: r[1] for r in jobs.approx_buyers_per_project(spark, source).collect()}
    assert set(got) == {p for p, _ in exact}
    assert all(_close(got[p], n) for p, n in exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_active_buyers(spark, folder):
    source = data_dir(folder)
    _, exact = duckdb_rows(
        f"WITH k AS ({KEYS}), o AS (SELECT DISTINCT id, created_at FROM shop_order) "
        "SELECT CAST(o.created_at AS DATE), count(DISTINCT k.profile_key) FROM o JOIN k ON k.order_id = o.id "
        "WHERE k.reason IS NULL GROUP BY 1",
        source,
    )
    got = {r[0]: r[1] for r in jobs.approx_daily_active_buyers(spark, source).collect()}
    assert set(got) == {d for d, _ in exact}
    assert all(_close(got[d], n) for d, n in exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_payment_quantiles_by_category(spark, folder):
    source = data_dir(folder)
    _, rows = duckdb_rows(
        "WITH o AS (SELECT DISTINCT id, payment FROM shop_order WHERE payment IS NOT NULL), "
        "c AS (SELECT DISTINCT b.category_id, d.id FROM order_detail d JOIN project_to_category b "
        "ON b.project_id = d.project_id JOIN category k ON k.id = b.category_id) "
        "SELECT c.category_id, o.payment FROM c JOIN o ON o.id = c.id",
        source,
    )
    payments = defaultdict(list)
    for c, p in rows:
        payments[c].append(p)
    got = jobs.approx_payment_quantiles_by_category(spark, source).collect()
    assert {r["category_id"] for r in got} == set(payments)
    for r in got:
        ordered = sorted(payments[r["category_id"]])
        assert r["n"] == len(ordered)
        assert _rank_ok(r["p50"], ordered, 0.5) and _rank_ok(r["p95"], ordered, 0.95)


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters(spark, folder):
    source = data_dir(folder)
    _, rows = duckdb_rows("SELECT project_id, count(*) FROM order_detail GROUP BY 1", source)
    total = sum(n for _, n in rows)
    got = {r[0]: r[1] for r in jobs.heavy_hitter_projects(spark, source).collect()}
    exact = {p: n for p, n in rows if p is not None}
    assert {p for p, n in exact.items() if n >= 0.01 * total} <= set(got)
    assert all(exact[p] >= 0.009 * total and abs(got[p] - exact[p]) <= 0.001 * total for p in got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_delivery_latency(spark, folder):
    source = data_dir(folder)
    _, rows = duckdb_rows(
        f"WITH s AS ({LATEST}), a AS (SELECT run_id, profile_key, min(received_at) AS t FROM sync_receipt "
        "WHERE ok GROUP BY 1, 2) SELECT s.run_id, (epoch_us(a.t) - epoch_us(s.staged_at)) / 1e6 "
        "FROM s JOIN a USING (run_id, profile_key)",
        source,
    )
    lat = defaultdict(list)
    for run, x in rows:
        lat[run].append(round(x, 6))
    got = jobs.delivery_latency_quantiles(spark, source).collect()
    assert {r["run_id"] for r in got} == set(lat)
    for r in got:
        ordered = sorted(lat[r["run_id"]])
        assert r["n"] == len(ordered)
        assert _rank_ok(round(r["p50_seconds"], 6), ordered, 0.5)
        assert _rank_ok(round(r["p95_seconds"], 6), ordered, 0.95)
