"""Streaming jobs: final results against the SQL stating their results, restarts from the
checkpoint after more files arrive, and the watermark's dropping of late rows."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from crmflow import jobs
from crmflow.session import fresh_dir
from crmflow.sources.schemas import SHOP_ORDER
from crmflow.streaming import feeds
from tests.conftest import data_dir
from tests.oracle import diff

SQL = Path(feeds.__file__).resolve().parent

STREAMS = {
    "order_stream_dedupe": "order_stream_dedupe.sql",
    "order_stream_daily_counts": "order_stream_daily_counts.sql",
    "customer_change_stream_upsert": "customer_change_stream_upsert.sql",
    "order_sessions": "order_sessions.sql",
}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stream_final_state(spark, name, folder):
    source = data_dir(folder)
    df = getattr(jobs, name)(spark, source)
    assert diff(df, (SQL / STREAMS[name]).read_text(), source) == ""


def _split_feed(spark, table_path: str, parts: int, tmp_path) -> list[str]:
    """The table cut into ``parts`` files by id order, in a staging folder."""
    staging = str(tmp_path / "staging")
    df = spark.read.parquet(table_path)
    key = "id" if "customer_id" in df.columns else "seq"
    df.repartitionByRange(parts, key).write.parquet(staging)
    return sorted(glob.glob(os.path.join(staging, "part-*.parquet")))


def _arrive(files: list[str], feed_dir: str) -> None:
    os.makedirs(feed_dir, exist_ok=True)
    for i, f in enumerate(files):
        shutil.copy(f, os.path.join(feed_dir, f"{i:05d}-" + os.path.basename(f)))


@pytest.mark.parametrize(
    "run, table, sql",
    [
        (feeds.dedupe_orders, "shop_order", "order_stream_dedupe.sql"),
        (feeds.daily_counts, "shop_order", "order_stream_daily_counts.sql"),
        (feeds.customer_upserts, "shop_customer", "customer_change_stream_upsert.sql"),
    ],
)
def test_restart_after_more_files_arrive(spark, tmp_path, run, table, sql):
    source = data_dir("sf0.01")
    files = _split_feed(spark, f"{source}/{table}.parquet", 6, tmp_path)
    feed_dir = str(tmp_path / "feed")
    root = fresh_dir(spark, "restart")
    _arrive(files[:2], feed_dir)
    run(spark, feed_dir, root, max_files_per_trigger=1)
    _arrive(files[2:], feed_dir + "-late")
    for f in sorted(glob.glob(feed_dir + "-late/*.parquet")):
        shutil.copy(f, feed_dir)
    # the same root: only the new files are read, state carries over
    df = run(spark, feed_dir, root, max_files_per_trigger=2)
    assert diff(df, (SQL / sql).read_text(), source) == ""


def test_sessions_join_when_orders_arrive_late(spark, tmp_path):
    """The split of the feed into batches, and its order, change nothing."""
    source = data_dir("sf0.001")
    folder = str(tmp_path / "orders")
    spark.read.parquet(f"{source}/shop_order.parquet").repartition(5, F.rand(1)).write.parquet(folder)
    customers = jobs.tables(spark, source).customers
    root = fresh_dir(spark, "sessions")
    late = sorted(glob.glob(f"{folder}/part-*.parquet"))[3:]
    for file in late:
        shutil.move(file, tmp_path / os.path.basename(file))
    feeds.order_sessions(spark, folder, customers, root, max_files_per_trigger=1)
    for file in late:
        shutil.move(tmp_path / os.path.basename(file), file)
    found = feeds.order_sessions(spark, folder, customers, root, max_files_per_trigger=1)
    assert diff(found, (SQL / "order_sessions.sql").read_text(), source) == ""


def test_watermark_drops_orders_that_arrive_too_late(spark, tmp_path):
    day = dt.datetime(2018, 3, 1)

    def row(i, created):
        return (i, 1, None, "paid", None, None, None, created, created)

    # made-up orders: a first batch up to 20:00, then a batch with one order
    # two days old (behind the watermark), one on time and a copy of an earlier id
    first = [row(1, day.replace(hour=10)), row(2, day.replace(hour=10, minute=30)), row(3, day.replace(hour=20))]
    second = [row(4, day - dt.timedelta(days=2)), row(5, day.replace(hour=19)), row(2, day.replace(hour=10, minute=30))]
    feed_dir = str(tmp_path / "orders")
    spark.createDataFrame(first, SHOP_ORDER).coalesce(1).write.parquet(feed_dir + "/a")
    spark.createDataFrame(second, SHOP_ORDER).coalesce(1).write.parquet(feed_dir + "/b")
    root = fresh_dir(spark, "hourly")
    _arrive(sorted(glob.glob(feed_dir + "/a/*.parquet")), feed_dir + "/all")
    feeds.hourly_watermarked(spark, feed_dir + "/all", root, delay="6 hours")
    for f in sorted(glob.glob(feed_dir + "/b/*.parquet")):
        shutil.copy(f, os.path.join(feed_dir, "all", "b-" + os.path.basename(f)))
    got = feeds.hourly_watermarked(spark, feed_dir + "/all", root, delay="6 hours")
    counts = {r["hour_start"]: r["orders"] for r in got.collect()}
    assert counts == {day.replace(hour=10): 2, day.replace(hour=20): 1, day.replace(hour=19): 1}


def test_hourly_counts_whole_table_in_one_batch(spark):
    source = data_dir("odd")
    got = jobs.order_stream_hourly_watermarked(spark, source)
    orders = jobs.tables(spark, source).orders.dropDuplicates(["id"])
    want = orders.groupBy(F.date_trunc("hour", "created_at").alias("h")).count()
    assert sorted((r["hour_start"], r["orders"]) for r in got.collect()) == sorted(
        (r["h"], r["count"]) for r in want.collect()
    )
