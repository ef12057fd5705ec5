"""Approximate counts and quantiles with mergeable sketches.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``): each task
builds a sketch per group from its rows, only the sketches are shuffled and
merged, so memory per group is fixed (``2**lg_k`` registers) however many rows
or distinct keys a group has, and a hot group costs no more than any other.
Small groups stay in the sketch's exact list mode, so counts below a few
thousand come out exact. The sketches can also be stored and unioned later
(``hll_union_agg``), so history need not be re-read to extend a count.

Quantiles use ``percentile_approx``, a mergeable summary whose rank error is at
most ``n / accuracy``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmflow.functions import seconds_between
from crmflow.operators.outbox import RECORD, acknowledged, latest_staging
from crmflow.operators.sales import placed_keys

# 2**16 registers: relative standard error about 0.4%.
LG_K = 16
# Rank error of quantile summaries: at most n / ACCURACY.
ACCURACY = 10000


def distinct_estimate(key: str, lg_k: int = LG_K) -> Column:
    """Estimated number of distinct non-NULL ``key`` values in a group."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(key), lg_k))


def quantiles(value: Column, probs: Sequence[float], accuracy: int = ACCURACY) -> Column:
    """Approximate quantiles of ``value`` in a group, as an array in ``probs`` order."""
    return F.percentile_approx(value, list(probs), accuracy)


def buyers_per_project(details: DataFrame, order_keys: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """``(project_id, buyers_est)`` for every project with a ticket line: the
    estimated number of distinct profiles placing its orders."""
    sold = details.where(F.col("project_id").isNotNull()).select("project_id", "id")
    return (
        sold.join(placed_keys(order_keys), "id", "left")
        .groupBy("project_id")
        .agg(distinct_estimate("profile_key", lg_k).alias("buyers_est"))
    )


def daily_active_buyers(orders: DataFrame, order_keys: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """``(day, buyers_est)``: estimated distinct profiles placing orders each day."""
    placed = orders.select("id", F.to_date("created_at").alias("day")).join(placed_keys(order_keys), "id")
    return placed.groupBy("day").agg(distinct_estimate("profile_key", lg_k).alias("buyers_est"))


def category_payment_quantiles(
    orders: DataFrame, details: DataFrame, bridge: DataFrame, categories: DataFrame, accuracy: int = ACCURACY
) -> DataFrame:
    """``(category_id, n, p50, p95)`` of the payments of each category's distinct
    orders (those with a payment and a line of a project linked to it)."""
    links = (
        bridge.join(categories.select(F.col("id").alias("category_id")), "category_id", "left_semi")
        .select("project_id", "category_id")
        .distinct()
    )
    cat_orders = (
        details.where(F.col("project_id").isNotNull()).select("id", "project_id").distinct()
        .join(links, "project_id")
        .select("category_id", "id")
        .distinct()
    )
    paid = orders.where(F.col("payment").isNotNull()).select("id", "payment")
    q = quantiles(F.col("payment"), [0.5, 0.95], accuracy)
    return (
        cat_orders.join(paid, "id")
        .groupBy("category_id")
        .agg(F.count("*").alias("n"), q.alias("_q"))
        .select("category_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )


def heavy_hitters(details: DataFrame, share: float = 0.01) -> DataFrame:
    """``(project_id, lines_est)`` of projects holding at least ``share`` of all
    ticket lines.

    The counts are exact: a grouped count is combined inside each map task, so
    the shuffle carries one row per project and task, as little as a sketch
    would, and the hot project is reduced before the exchange. The total line
    count (NULL project included) is one scalar read first.
    """
    total = details.count()
    per_project = details.where(F.col("project_id").isNotNull()).groupBy("project_id").agg(
        F.count("*").alias("lines_est")
    )
    return per_project.where(F.col("lines_est") >= F.lit(share * total))


def delivery_latency(outbox: DataFrame, receipts: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """``(run_id, n, p50_seconds, p95_seconds)``: per run, quantiles of the
    seconds from each delivered record's latest staging to its first ok receipt."""
    acked = acknowledged(receipts).select(*RECORD, "acked_at")
    seconds = seconds_between("staged_at", "acked_at")
    q = quantiles(F.col("latency"), [0.5, 0.95], accuracy)
    return (
        latest_staging(outbox).select(*RECORD, "staged_at")
        .join(acked, RECORD)
        .withColumn("latency", seconds)
        .groupBy("run_id")
        .agg(F.count("*").alias("n"), q.alias("_q"))
        .select("run_id", "n", F.col("_q")[0].alias("p50_seconds"), F.col("_q")[1].alias("p95_seconds"))
    )
