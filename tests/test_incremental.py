"""Change feeds, JSON batches, bulk export and deltas, checked against
brute-force versions, exact round trips and the SQL stating the results."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from crmflow import jobs
from crmflow.operators import changes, json_batches
from crmflow.operators import outbox as ob
from crmflow.plans import incremental
from crmflow.plans.profiles import ProfileBuild
from crmflow.session import fresh_dir
from crmflow.sinks.export import JsonLinesExport
from crmflow.sinks.outbox import Outbox
from crmflow.sources.schemas import SHOP_CUSTOMER
from tests.conftest import data_dir
from tests.oracle import diff

PKG = Path(jobs.__file__).resolve().parent


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_late_orders_across_many_blocks(spark, folder):
    source = data_dir(folder)
    df = changes.late_orders(jobs.tables(spark, source).orders, rows_per_block=400)
    assert diff(df, (PKG / "operators/late_order_report.sql").read_text(), source) == ""


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_json_batches_hold_every_row_in_seq_order(spark, folder):
    customers = jobs.tables(spark, data_dir(folder)).customers
    docs = json_batches.pack_batches(customers, SHOP_CUSTOMER, "seq", batch_size=700).collect()
    by_seq = {r["seq"]: r for r in customers.collect()}
    seen = 0
    for d in docs:
        items = json.loads(d["json"])
        assert len(items) == d["row_count"]
        seqs = [o["seq"] for o in items]
        assert seqs == sorted(seqs) and all(s // 700 == d["batch_id"] for s in seqs)
        for o in items:
            row = by_seq[o["seq"]]
            assert set(o) == set(SHOP_CUSTOMER.fieldNames())
            for c in ("id", "guest_id", "first_name", "last_name", "mobile", "tpps", "email", "password"):
                assert o[c] == row[c]
            for c in ("created_at", "updated_at"):
                assert o[c] == (None if row[c] is None else row[c].isoformat(timespec="microseconds"))
        seen += len(items)
    assert seen == len(by_seq)


def test_json_round_trip_with_small_batches(spark):
    source = data_dir("odd")
    df = jobs.customer_json_roundtrip(spark, source, batch_size=3)
    assert diff(df, (PKG / "operators/customer_json_roundtrip.sql").read_text(), source) == ""


def test_bulk_export_writes_each_profile_once(spark):
    source = data_dir("sf0.01")
    root = fresh_dir(spark, "export_test")
    files = jobs.profile_bulk_export(spark, source, output_dir=root, max_lines=700).collect()
    payloads = {r["profile_key"]: json.loads(r["payload"]) for r in jobs.build(spark, source).payloads.collect()}
    assert all(f["lines"] <= 700 for f in files) and len(files) > 1
    assert sum(f["lines"] for f in files) == len(payloads)
    lines = [json.loads(r["value"]) for r in JsonLinesExport(spark, root).read().collect()]
    keys = [o.pop("profile_key") for o in lines]
    assert len(keys) == len(set(keys)) == len(payloads)
    assert all(payloads[k] == o for k, o in zip(keys, lines))
    # a second export replaces the first as a whole
    again = jobs.profile_bulk_export(spark, source, output_dir=root, max_lines=5000).collect()
    assert sum(f["lines"] for f in again) == len(payloads)
    assert JsonLinesExport(spark, root).read().count() == len(payloads)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_delta_matches_brute_force(spark, folder):
    source = data_dir(folder)
    t = jobs.tables(spark, source)
    fresh = {r["profile_key"]: r["payload"] for r in jobs.build(spark, source).payloads.collect()}
    sent = {r["profile_key"]: r["payload"] for r in ob.latest_delivered(t.outbox, t.receipts).collect()}

    def parsed(text):
        try:
            return json.loads(text)
        except ValueError:
            return None

    expected = set()
    for k, p in fresh.items():
        if k not in sent:
            expected.add((k, "new"))
            continue
        old, new = parsed(sent[k]), json.loads(p)
        if isinstance(old, dict) and "updated_at" not in old:
            del new["updated_at"]
        if old != new:
            expected.add((k, "changed"))
    got = {(r["profile_key"], r["change"]) for r in jobs.changed_profiles_delta(spark, source, "delta").collect()}
    assert got == expected


def test_delta_skips_unchanged_payloads(spark):
    source = data_dir("odd")
    payloads = jobs.build(spark, source).payloads
    # the destination holds the same JSON with keys reordered and spaced out
    reordered = payloads.select(
        "profile_key",
        F.udf(lambda p: json.dumps(dict(reversed(list(json.loads(p).items()))), indent=1))("payload").alias("payload"),
    )
    assert incremental.changed_profiles(payloads, reordered).count() == 0


def test_refresh_after_rows_in_any_time_order(spark, tmp_path):
    """Customers and orders that arrive later are found whatever the other table's newest time is."""
    source = data_dir("odd")
    part = tmp_path / "part"
    full = jobs.tables(spark, source)
    for name in ("order_detail", "project_to_category", "category", "promoter"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{part}/{name}.parquet")
    last = full.customers.agg(F.max("seq")).first()[0]
    # Customers in the order of seq, whatever their dates; orders in the order of their changes.
    full.customers.where(F.col("seq") <= last // 2).write.parquet(f"{part}/shop_customer.parquet")
    middle = dt.datetime(2018, 3, 1)
    full.orders.where(F.col("updated_at") < middle).write.parquet(f"{part}/shop_order.parquet")
    table = str(tmp_path / "table")
    jobs.build_profile_table(spark, str(part), dt.datetime(2017, 6, 1), table)
    jobs.refresh_profile_table(spark, str(part), table)
    again = jobs.refresh_profile_table(spark, source, table)
    assert diff(again, (PKG / "plans/customer_profiles.sql").read_text(), source) == ""


def test_first_extract_without_a_watermark_has_all_orders(spark):
    source = data_dir("odd")
    assert jobs.orders_changed_since(spark, source).count() == jobs.tables(spark, source).orders.distinct().count()


@pytest.mark.parametrize("run_id", ["007", "2018-12-29"])
def test_run_names_stay_text(spark, run_id):
    assert jobs.outbox_stage(spark, data_dir("odd"), run_id).count() > 0
    box = Outbox(spark, fresh_dir(spark, "named"))
    box.stage(spark.createDataFrame([("uid1", "{}")], "profile_key string, payload string"), run_id)
    assert box.is_staged(run_id) and [r["run_id"] for r in box.records(run_id).collect()] == [run_id]


def test_orders_are_resolved_once_for_a_profile_build(spark):
    t = jobs.tables(spark, data_dir("odd"))
    want = sorted(map(str, ProfileBuild.from_tables(t).finished.collect()))
    build = ProfileBuild.from_tables(t)
    with build.orders_kept():
        kept = build.keyed_orders
        assert kept.storageLevel.useDisk
        assert sorted(map(str, build.finished.collect())) == want
    assert not kept.storageLevel.useDisk
