"""Lasting changes of promoters' daily revenue."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmflow.options import PAYABLE_STATUSES

# A level counts as changed when the largest drift from the mean exceeds 1.36 standard
# deviations of its sum; squared, in hundredths of a hundredth.
LIMIT_SQUARED = 136 * 136


def level_spans(cents: list[int]) -> Iterator[tuple[int, int]]:
    """``(first, last + 1)`` of the spans with one level, in order.

    A span is cut where the running sum drifts furthest from a straight line, if it
    drifts further than chance would explain, and its parts are treated alike. All
    comparisons are in whole numbers.
    """
    x = np.array(cents, dtype=object)
    left = [(0, len(x))]
    while left:
        start, end = left.pop()
        part, n = x[start:end], end - start
        total = int(part.sum())
        drift = np.abs(n * np.cumsum(part) - total * np.arange(1, n + 1))
        at = int(drift.argmax())
        if 10_000 * int(drift[at]) ** 2 > LIMIT_SQUARED * n * (n * int((part**2).sum()) - total**2):
            left += [(start + at + 1, end), (start, start + at + 1)]
        else:
            yield start, end


def promoter_revenue_breaks(orders: DataFrame, promoters: DataFrame) -> DataFrame:
    """``(promoter_id, started_on, ended_on, daily_revenue)``: the spans of each
    promoter with payable orders, over all days on which the shop had orders.

    Orders are summed up by day first; a task then holds one promoter's days.
    """
    first, last = orders.agg(F.min(F.to_date("created_at")), F.max(F.to_date("created_at"))).first()
    days = (last - first).days + 1 if first else 0
    daily = (
        orders.where(F.col("status").isin(*PAYABLE_STATUSES))
        .join(promoters.select(F.col("id").alias("promoter_id")).distinct(), "promoter_id", "left_semi")
        .groupBy("promoter_id", F.to_date("created_at").alias("day"))
        .agg(F.coalesce(F.sum(F.col("payment") * 100), F.lit(0)).cast("bigint").alias("cents"))
    )

    def spans(series: pd.DataFrame) -> pd.DataFrame:
        cents = [0] * days
        for day, value in zip(series["day"], series["cents"]):
            cents[(day - first).days] = int(value)
        return pd.DataFrame([
            (series["promoter_id"].iloc[0], first + dt.timedelta(a), first + dt.timedelta(b - 1), sum(cents[a:b]) / 100 / (b - a))
            for a, b in level_spans(cents)
        ], columns=["promoter_id", "started_on", "ended_on", "daily_revenue"])

    return daily.groupBy("promoter_id").applyInPandas(spans, "promoter_id bigint, started_on date, ended_on date, daily_revenue double")
