"""Buying sessions: orders of a profile that follow each other within a gap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmflow.functions import epoch_micros
from crmflow.options import PAYABLE_STATUSES

SESSION = "profile_key string, started_at timestamp_ntz, ended_at timestamp_ntz, orders bigint, payable_amount decimal(28,2)"
MICROS = 1_000_000


def _totals(orders: Column, amount: Column) -> list[Column]:
    return [F.sum(orders).cast("bigint").alias("orders"), F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(28,2)").alias("payable_amount")]


def session_parts(keyed: DataFrame, gap_seconds: int) -> DataFrame:
    """Pieces of sessions from distinct orders with a profile key: orders within the same
    stretch of ``gap_seconds`` belong together in any case. So a profile brings a bounded
    number of pieces for each day, however many orders it has."""
    paid = F.when(F.col("status").isin(*PAYABLE_STATUSES), F.col("payment"))
    stretch = F.floor(epoch_micros("created_at") / (gap_seconds * MICROS)).alias("_stretch")
    return keyed.groupBy("profile_key", stretch).agg(
        F.min("created_at").alias("started_at"), F.max("created_at").alias("ended_at"), *_totals(F.lit(1), paid)
    ).drop("_stretch")


def join_sessions(parts: DataFrame, gap_seconds: int) -> DataFrame:
    """Sessions from pieces and earlier sessions: what lies less than the gap apart is one."""
    line = Window.partitionBy("profile_key").orderBy("started_at", "ended_at")
    ended = F.max("ended_at").over(line.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(epoch_micros("started_at") - epoch_micros(ended) >= gap_seconds * MICROS, F.lit(True))
    numbered = parts.withColumn("_new", apart.cast("int")).withColumn("_session", F.sum("_new").over(line.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("profile_key", "_session").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), *_totals(F.col("orders"), F.col("payable_amount"))
    ).drop("_session")
