"""Joins and roll-ups that must not bring most of the rows, or all payloads, to one task."""

from __future__ import annotations

from pyspark.sql import functions as F

from crmflow.operators import lines
from crmflow.operators import outbox as ob


def test_orders_without_ids_stay_spread_out(spark, settings):
    settings({"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    none = F.lit(None).cast("bigint")
    orders = spark.range(0, 8000, 1, 8).select("id", none.alias("customer_id"), none.alias("guest_id"))
    customers = spark.createDataFrame([(1, 1, 1), (2, None, None)], "id long, guest_id long, seq long")
    found = lines.order_customer_or_join(orders, customers)
    sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 8000 and max(sizes) <= 1000


def test_delivered_records_are_dropped_before_payloads_are_compared(spark):
    staged = "run_id string, profile_key string, payload string, staged_at timestamp_ntz"
    outbox = spark.createDataFrame([], staged)
    receipts = spark.createDataFrame([], "run_id string, profile_key string, ok boolean")
    plan = ob.pending(outbox, receipts)._jdf.queryExecution().analyzed().toString()
    assert -1 < plan.index("Aggregate") < plan.index("LeftAnti")
