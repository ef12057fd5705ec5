"""A run that stops with records pending resumes from the outbox alone."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from crmflow import jobs
from crmflow.operators import outbox as ob
from crmflow.session import fresh_dir
from crmflow.sinks.outbox import Outbox
from tests.conftest import data_dir


class FailThreesFirst:
    """Test destination: rejects keys ending in '3' on their first attempt."""

    def send(self, profile_key, payload, attempt):
        if profile_key.endswith("3") and attempt == 1:
            return False, '{"errors":[{"code":"test_reject"}]}'
        return True, None


class Unreachable:
    """Test destination that must never be called."""

    def send(self, profile_key, payload, attempt):
        raise AssertionError("nothing should be sent")


def test_resumable_sync_finishes_a_stopped_run(spark):
    source = data_dir("odd")
    root = fresh_dir(spark, "resumable")
    first = jobs.resumable_sync_run_with(spark, source, FailThreesFirst(), root, "run").first()
    staged = jobs.build(spark, source).payloads.count()
    threes = jobs.build(spark, source).payloads.where("profile_key LIKE '%3'").count()
    assert (first["staged"], first["pending"], first["sent"]) == (staged, threes, staged)
    # the source folder is not read again: a missing folder would fail the build
    second = jobs.resumable_sync_run_with(spark, "/nonexistent", FailThreesFirst(), root, "run").first()
    assert (second["pending"], second["sent"], second["done"]) == (0, threes, True)
    third = jobs.resumable_sync_run_with(spark, "/nonexistent", Unreachable(), root, "run").first()
    assert (third["sent"], third["done"]) == (0, True)


def test_compaction_replaces_the_outbox_and_is_stable(spark):
    source = data_dir("odd")
    t = jobs.tables(spark, source)
    root = fresh_dir(spark, "compacted")
    box = Outbox(spark, root)
    box.rewrite(t.outbox)
    delivered = sorted(ob.latest_delivered(t.outbox, t.receipts).collect())
    for job in (jobs.outbox_latest_staging, jobs.outbox_retention_compaction, jobs.outbox_retention_compaction):
        kept = job(spark, source, outbox_dir=root).select("run_id", "profile_key", "payload", "staged_at")
        assert sorted(kept.collect()) == sorted(box.records().collect())
        assert sorted(ob.latest_delivered(box.records(), t.receipts).collect()) == delivered
    assert {r.run_id for r in t.outbox.collect()} == {r.run_id for r in box.current_stages().collect()}


def test_full_records_carry_unknown_columns(spark, tmp_path):
    source = data_dir("odd")
    for name in ("shop_order", "order_detail", "project_to_category", "category", "promoter"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    customers = spark.read.parquet(f"{source}/shop_customer.parquet")
    customers.withColumn("loyalty level", F.col("seq") % 3).write.parquet(f"{tmp_path}/shop_customer.parquet")
    plain = {r.profile_key: json.loads(r.payload) for r in jobs.build(spark, source).payloads.collect()}
    rows = {r.seq: r for r in customers.collect()}
    staged = jobs.stage_full_records(spark, str(tmp_path), "full", ["password", "mobile", "no such field"]).collect()
    assert len(staged) == len(plain)
    for r in staged:
        full = json.loads(r.payload)
        assert full.items() >= plain[r.profile_key].items()
        assert full["loyalty level"] == full["seq"] % 3 and full["tpps"] == rows[full["seq"]].tpps
        assert set(full) == {*customers.columns, *plain[r.profile_key], "loyalty level"} - {"password", "mobile"}


class RefuseOnce:
    """Test destination: refuses to remove keys ending in '1' until ``willing``."""

    def __init__(self, willing):
        self.willing = willing

    def remove(self, profile_key):
        return self.willing or not profile_key.endswith("1"), None


def test_each_profile_is_staged_or_set_aside(spark):
    source, root = data_dir("odd"), fresh_dir(spark, "preflight")
    found = {tuple(r) for r in jobs.stage_with_preflight(spark, source, "run", max_length=20, outbox_dir=root).collect()}
    norms = {r.profile_key: r.email_norm for r in jobs.contact_normalization(spark, source).collect()}
    profiles = jobs.customer_profiles(spark, source).collect()
    tags = ("project_slug_string", "category_slug_string", "promoter_username_string")
    expected = {(p.profile_key, c, "too_long", len(p[c])) for p in profiles for c in tags if len(p[c]) > 20}
    expected |= {(p.profile_key, "email", "invalid_email", len(p.email)) for p in profiles if p.email and not norms[p.profile_key]}
    assert found == expected
    staged = [r.profile_key for r in Outbox(spark, root).records("run").collect()]
    assert sorted(staged) == sorted({p.profile_key for p in profiles} - {f[0] for f in found})
