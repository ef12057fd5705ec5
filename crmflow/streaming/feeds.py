"""Streaming jobs over the order, receipt and customer feeds.

Every job takes the feed's location, a static side where it needs one, and a
folder of its own (``root``) holding its checkpoint and its sink table. Run
again with the same ``root`` after new files arrived (or after a crash), a job
processes only what it has not processed yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmflow.functions import epoch_micros, from_epoch_micros, id_present, prefixed_key, profile_key
from crmflow.operators import outbox as ob
from crmflow.operators.identity import guest_alias_map, resolve_orders, with_profile_key
from crmflow.operators.sessions import SESSION, join_sessions, session_parts
from crmflow.options import PAYABLE_STATUSES
from crmflow.sinks.buckets import BucketedTable
from crmflow.sources.schemas import SHOP_CUSTOMER, SHOP_ORDER, SYNC_OUTBOX, SYNC_RECEIPT
from crmflow.streaming.runner import feed, run_to_end, use_rocksdb_state


def _wall_clock(instant: str) -> F.Column:
    """An instant back as the UTC wall-clock time without zone."""
    return from_epoch_micros(F.unix_micros(F.col(instant)))


def _payable() -> F.Column:
    return F.coalesce(F.col("status").isin(*PAYABLE_STATUSES), F.lit(False))


def dedupe_orders(spark: SparkSession, orders_path: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each order id once to a Parquet sink, dropping re-extracted copies.

    The ids seen so far live in the state store, keyed by id and spread over
    the shuffle partitions; the file sink's own commit log makes the appends
    exactly-once across restarts.
    """
    use_rocksdb_state(spark)
    orders = feed(spark, orders_path, SHOP_ORDER, max_files_per_trigger)
    writer = orders.dropDuplicates(["id"]).writeStream.format("parquet").option("path", f"{root}/orders").outputMode("append")
    run_to_end(writer, f"{root}/_checkpoint")
    return spark.read.schema(SHOP_ORDER).parquet(f"{root}/orders")


def daily_counts(spark: SparkSession, orders_path: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per created day: distinct orders, payable orders and exact payable amount.

    No watermark: a late order still counts in its own day, so the per-day
    totals stay in the state store (one row per day) and each micro-batch
    merges the days it changed into the day-keyed sink table.
    """
    use_rocksdb_state(spark)
    orders = feed(spark, orders_path, SHOP_ORDER, max_files_per_trigger)
    totals = (
        orders.dropDuplicates(["id"])
        .groupBy(F.to_date("created_at").alias("day"))
        .agg(
            F.count("*").alias("orders"),
            F.count_if(_payable()).alias("payable_orders"),
            F.coalesce(F.sum(F.when(_payable(), F.col("payment"))), F.lit(0)).cast("decimal(28,2)").alias("payable_amount"),
        )
    )
    table = BucketedTable(spark, f"{root}/tables", "order_daily_counts", ["day"])
    run_to_end(totals.writeStream.outputMode("update").foreachBatch(table.merge_batch), f"{root}/_checkpoint")
    return table.read_or_empty("day date, orders bigint, payable_orders bigint, payable_amount decimal(28,2)")


def hourly_watermarked(
    spark: SparkSession, orders_path: str, root: str, delay: str = "6 hours", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Distinct orders per created hour, with an event-time watermark.

    Orders whose ``created_at`` is older than the newest ``created_at`` seen in
    earlier micro-batches minus ``delay`` are dropped as too late, and state
    for hours behind the watermark is discarded, so state stays bounded by the
    delay rather than growing with history. Copies of an order within the
    watermark count once.
    """
    use_rocksdb_state(spark)
    # Watermarks need an instant; the wall-clock time is read as UTC, so hours
    # stay aligned to the shop's clock whatever the session time zone.
    orders = (
        feed(spark, orders_path, SHOP_ORDER, max_files_per_trigger)
        .withColumn("event_time", F.timestamp_micros(epoch_micros("created_at")))
        .withWatermark("event_time", delay)
    )
    counts = (
        orders.dropDuplicatesWithinWatermark(["id"])
        .groupBy(F.window("event_time", "1 hour").alias("w"))
        .agg(F.count("*").alias("orders"))
        .select(_wall_clock("w.start").alias("hour_start"), _wall_clock("w.end").alias("hour_end"), "orders")
    )
    table = BucketedTable(spark, f"{root}/tables", "order_hourly_counts", ["hour_start"])
    run_to_end(counts.writeStream.outputMode("update").foreachBatch(table.merge_batch), f"{root}/_checkpoint")
    return table.read_or_empty("hour_start timestamp_ntz, hour_end timestamp_ntz, orders bigint")


def profile_order_counters(
    spark: SparkSession,
    orders_path: str,
    customers: DataFrame,
    root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running per-profile order count and first and last order time.

    Orders stream in and are placed on profiles with a stream-static join
    against the customer table (guest aliases and known profile keys);
    unresolved orders are left out. Copies count once. The running counters
    live in the state store; each micro-batch upserts the profiles it changed
    into the profile-keyed sink table.
    """
    use_rocksdb_state(spark)
    aliases = guest_alias_map(customers)
    known = with_profile_key(customers).select("profile_key").distinct()
    orders = feed(spark, orders_path, SHOP_ORDER, max_files_per_trigger).dropDuplicates(["id"])
    guest_only = ~id_present("customer_id") & id_present("guest_id")
    placed = (
        # Orders that need no alias join by their own id, which no alias has, so they spread over all tasks.
        orders.withColumn("_g", F.when(guest_only, F.col("guest_id").cast("string")).otherwise(F.concat(F.lit("order "), "id")))
        .join(aliases.select(F.col("guest_id").cast("string").alias("_g"), "alias_key"), "_g", "left")
        .withColumn(
            "profile_key",
            F.when(id_present("customer_id"), prefixed_key("uid", "customer_id"))
            .when(id_present("guest_id"), F.coalesce(F.col("alias_key"), prefixed_key("gid", "guest_id"))),
        )
        .join(known, "profile_key", "left_semi")
    )
    counters = placed.groupBy("profile_key").agg(
        F.count("*").alias("orders"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
    )
    table = BucketedTable(spark, f"{root}/tables", "profile_order_counters", ["profile_key"])
    run_to_end(counters.writeStream.outputMode("update").foreachBatch(table.merge_batch), f"{root}/_checkpoint")
    return table.read_or_empty(
        "profile_key string, orders bigint, first_order_at timestamp_ntz, last_order_at timestamp_ntz"
    )


def pending_records(
    spark: SparkSession, receipts_path: str, outbox: DataFrame, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Staged records still awaiting an ok receipt, kept up to date as receipts arrive.

    The acknowledged ``(run_id, profile_key)`` pairs are appended to a Parquet
    sink, deduplicated in the state store and checkpointed; the pending set is
    the outbox's latest stagings without an acknowledged pair. Repeated or
    out-of-order receipts only re-acknowledge a pair already known.
    """
    use_rocksdb_state(spark)
    receipts = feed(spark, receipts_path, SYNC_RECEIPT, max_files_per_trigger)
    acks = receipts.where(F.col("ok")).select(*ob.RECORD).dropDuplicates(ob.RECORD)
    writer = acks.writeStream.format("parquet").option("path", f"{root}/acked").outputMode("append")
    run_to_end(writer, f"{root}/_checkpoint")
    acked = spark.read.schema("run_id string, profile_key string").parquet(f"{root}/acked")
    return ob.latest_undelivered(outbox, acked).select(*SYNC_OUTBOX.fieldNames())


def order_sessions(
    spark: SparkSession, orders_path: str, customers: DataFrame, root: str, gap_seconds: int = 86_400,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Buying sessions of each profile, kept up to date as orders arrive.

    Copies are dropped by id in the state store. Each micro-batch joins its new orders
    to the stored sessions of the same profiles and replaces these, so a late order may
    extend a session or join two. No order is too late.
    """
    use_rocksdb_state(spark)
    aliases = guest_alias_map(customers)
    table = BucketedTable(spark, f"{root}/tables", "order_sessions", ["profile_key"])

    def take(batch: DataFrame, batch_id: int) -> None:
        parts = session_parts(resolve_orders(batch, aliases).where(F.col("profile_key").isNotNull()), gap_seconds)
        stored = table.lookup(parts.select("profile_key").distinct(), SESSION)
        table.merge_batch(join_sessions(stored.unionByName(parts), gap_seconds), batch_id)

    orders = feed(spark, orders_path, SHOP_ORDER, max_files_per_trigger).dropDuplicates(["id"])
    run_to_end(orders.writeStream.outputMode("append").foreachBatch(take), f"{root}/_checkpoint")
    return table.read_or_empty(SESSION)


CHANGE_COLUMNS = ["profile_key", "seq", "id", "guest_id", "first_name", "last_name", "mobile", "email"]


def customer_upserts(spark: SparkSession, customers_path: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply the customer change feed to a profile-keyed current table.

    Each micro-batch is merged into the table by ``profile_key``; the row with
    the largest ``seq`` wins, so the table is the same for any batch split and
    arrival order. Rows with neither id are skipped.
    """
    rows = feed(spark, customers_path, SHOP_CUSTOMER, max_files_per_trigger)
    changes = rows.withColumn("profile_key", profile_key("id", "guest_id")).where(F.col("profile_key").isNotNull())
    table = BucketedTable(spark, f"{root}/tables", "customer_current", ["profile_key"], order="seq")
    writer = changes.select(*CHANGE_COLUMNS).writeStream.outputMode("append").foreachBatch(table.merge_batch)
    run_to_end(writer, f"{root}/_checkpoint")
    return table.read_or_empty(
        "profile_key string, seq bigint, id bigint, guest_id bigint, first_name string, last_name string, "
        "mobile string, email string"
    )
