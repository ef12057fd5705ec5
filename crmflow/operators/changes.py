"""Change-feed operators: incremental extracts, current-state merges, version
history and arrival-order checks.

The shop's extracts are append-only feeds: an order row is re-extracted when it
changes (``updated_at``), a customer row is superseded by a later row with a
larger ``seq``. These operators turn such feeds into the tables a warehouse
keeps: the rows changed since a watermark, the current row per key, and every
version with its validity range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crmflow.functions import id_present, ntz, seconds_between
from crmflow.operators.identity import distinct_orders


def changed_since(orders: DataFrame, watermark: dt.datetime) -> DataFrame:
    """Distinct orders updated strictly after ``watermark``.

    The filter is a plain comparison on a scanned column, so it reaches the
    Parquet reader as a pushed filter and row groups older than the watermark
    are skipped by their statistics.
    """
    return distinct_orders(orders.where(F.col("updated_at") > ntz(watermark)))


def registered_rows(customers: DataFrame) -> DataFrame:
    """Customer rows that carry a registered id (neither NULL nor 0)."""
    return customers.where(id_present("id"))


def history_versions(customers: DataFrame) -> DataFrame:
    """Every version of each registered customer with its validity range.

    ``valid_from_seq`` is the row's ``seq``, ``valid_to_seq`` the next larger
    ``seq`` of the same id (NULL for the current version), and ``version``
    counts from 1. The window is partitioned by id, so one shuffle by id
    places all versions of a customer in one task; a customer has few
    versions.
    """
    w = Window.partitionBy("id").orderBy("seq")
    rows = registered_rows(customers)
    return rows.select(
        "id",
        F.col("seq").alias("valid_from_seq"),
        F.lead("seq").over(w).alias("valid_to_seq"),
        F.row_number().over(w).alias("version"),
        "first_name",
        "last_name",
        "mobile",
        "email",
    ).select(
        "id",
        "valid_from_seq",
        "valid_to_seq",
        F.col("valid_to_seq").isNull().alias("is_current"),
        F.col("version").cast("int").alias("version"),
        "first_name",
        "last_name",
        "mobile",
        "email",
    )


def _blocks(ids: DataFrame, rows_per_block: int) -> list[float]:
    """Split points that cut the id order into blocks of about ``rows_per_block``
    rows, from an approximate quantile sketch; only the split points reach the
    driver, and there are as many as blocks, not rows."""
    n = ids.count()
    k = max(1, -(-n // rows_per_block))
    if k == 1:
        return []
    probs = [i / k for i in range(1, k)]
    cuts = ids.approxQuantile("_id", probs, 1.0 / (4 * k))
    return sorted(set(cuts))


def _with_block(df: DataFrame, cuts: list[float]) -> DataFrame:
    """``df`` with ``block``, the index of the id range holding each row, found
    by binary search over the sorted split points inside the JVM."""
    if not cuts:
        return df.withColumn("block", F.lit(0.0))
    from pyspark.ml.feature import Bucketizer

    splits = [float("-inf"), *cuts, float("inf")]
    return Bucketizer(splits=splits, inputCol="_id", outputCol="block").transform(
        df.withColumn("_id", F.col("id").cast("double"))
    ).drop("_id")


def late_orders(
    orders: DataFrame, threshold: dt.timedelta = dt.timedelta(hours=24), rows_per_block: int = 2_000_000
) -> DataFrame:
    """Orders created well before an order that arrived ahead of them.

    Arrival order is ascending id. ``prior_max`` is the largest ``created_at``
    among smaller ids, a running maximum over the whole id order. A single
    global window would run in one task, so the id order is cut into blocks
    of bounded size by quantiles of the id: each block computes its running
    maximum in its own task, and the maximum of all earlier blocks comes from a
    per-block summary (one row per block) that is joined back.
    """
    # read three times (row count, id quantiles, the pass itself): materialized once
    d = distinct_orders(orders.select("id", "created_at")).checkpoint()
    cuts = _blocks(d.select(F.col("id").cast("double").alias("_id")), rows_per_block)
    blocked = _with_block(d, cuts)
    summary = blocked.groupBy("block").agg(F.max("created_at").alias("block_max"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per block: a window without partitioning over the summary is small.
    carried = summary.select("block", F.max("block_max").over(before).alias("carried_max"))
    inside = Window.partitionBy("block").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    seconds = threshold.total_seconds()
    return (
        blocked.withColumn("in_block_max", F.max("created_at").over(inside))
        .join(carried, "block", "left")
        .withColumn("prior_max", F.greatest("in_block_max", "carried_max"))
        .where(F.col("created_at") < F.col("prior_max") - F.expr(f"INTERVAL {int(seconds)} SECONDS"))
        .select(
            "id",
            "created_at",
            F.floor(seconds_between("created_at", "prior_max"))
            .cast("bigint").alias("lag_seconds"),
        )
    )
