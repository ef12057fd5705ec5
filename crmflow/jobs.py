"""Runnable jobs: each takes a Spark session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns its result as a DataFrame.

Jobs that must leave a table behind (the profile table, side tables of
rejected rows) publish it under the session's shared folder
(``spark.checkpoint.dir``) and return what they published.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crmflow.functions import ntz
from crmflow.operators import (
    as_of,
    breaks,
    changes,
    clusters,
    contacts,
    graphs,
    identity,
    json_batches,
    lines,
    quality,
    rollups,
    sales,
    sketches,
)
from crmflow.operators import outbox as ob
from crmflow.plans import bulk_sync, disclosure, incremental, linkage, models, people, sync
from crmflow.plans import profiles as profile_plans
from crmflow.plans.profiles import BASE_COLUMNS, ProfileBuild, full_payload, profile_columns, profile_payload
from crmflow.session import configure, fresh_dir, shared_dir
from crmflow.sinks.buckets import BucketedTable
from crmflow.sinks.export import JsonLinesExport
from crmflow.sinks.outbox import Outbox, ReceiptLog
from crmflow.sinks.state import WatermarkLog
from crmflow.sinks.tables import TableStore
from crmflow.sources import ShopTables
from crmflow.sources.schemas import SHOP_CUSTOMER, SHOP_ORDER
from crmflow.streaming import feeds, profile_feed


def tables(spark: SparkSession, source_dir: str) -> ShopTables:
    configure(spark)
    return ShopTables(spark, source_dir)


def build(spark: SparkSession, source_dir: str) -> ProfileBuild:
    return ProfileBuild.from_tables(tables(spark, source_dir))


def store(spark: SparkSession) -> TableStore:
    """The session's versioned table store, under its shared folder."""
    return TableStore(spark, f"{shared_dir(spark)}/crmflow/tables")


# Identity and profiles


def normalize_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """One base profile per profile key, newest customer row winning."""
    return build(spark, source_dir).profiles.select(*BASE_COLUMNS)


def guest_alias_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Guest id -> the registered profile that claimed it last."""
    return build(spark, source_dir).aliases


def order_profile_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct order with its profile key, or the reason it has none."""
    return build(spark, source_dir).order_keys


def unresolved_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders that reach no profile, with the reason; written to a side table."""
    rejected = build(spark, source_dir).order_keys.where(F.col("reason").isNotNull())
    s = store(spark)
    return spark.read.parquet(s.publish(rejected, "unresolved_orders"))


def orders_per_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders per profile, guest orders included through aliases."""
    b = build(spark, source_dir)
    counts = rollups.order_counts(b.keyed_orders)
    return b.profiles.select("profile_key").join(counts, "profile_key", "left").select(
        "profile_key", F.coalesce("num_orders", F.lit(0).cast("bigint")).alias("num_orders")
    )


def purchase_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order count and distinct project and category tags per profile."""
    b = build(spark, source_dir)
    empty = F.array().cast("array<string>")
    return b.profiles.select("profile_key").join(b.purchase, "profile_key", "left").select(
        "profile_key",
        F.coalesce("num_orders", F.lit(0).cast("bigint")).alias("num_orders"),
        F.coalesce("project_slugs", empty).alias("project_slugs"),
        F.coalesce("category_slugs", empty).alias("category_slugs"),
    )


def status_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status counters, payable spend and promoter names per profile."""
    b = build(spark, source_dir)
    s = b.status.withColumn("_hit", F.lit(True))
    counters = [f"status_num_{x}" for x in b.options.status_buckets]
    return b.profiles.select("profile_key").join(s, "profile_key", "left").select(
        "profile_key",
        *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in counters],
        F.when(F.col("_hit").isNotNull(), F.col("total_payment")).otherwise(F.lit(0).cast("bigint"))
        .alias("total_payment"),
        F.coalesce("promoters", F.array().cast("array<string>")).alias("promoters"),
    )


def customer_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The finished CRM profiles, published as the new profile table."""
    finished = build(spark, source_dir).finished.select(*profile_columns())
    s = store(spark)
    return spark.read.parquet(s.publish(finished, "customer_profiles"))


def tag_string_render(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three tag strings of each profile as the CRM stores them."""
    return build(spark, source_dir).finished.select(
        "profile_key", "project_slug_string", "category_slug_string", "promoter_username_string"
    )


# Extracts and line-level joins


def customer_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer rows under their declared schema, flagged where they cannot
    become profiles or carry broken login JSON; flagged rows go to quarantine."""
    flagged = quality.flag_customer_rows(tables(spark, source_dir).customers)
    s = store(spark)
    s.publish(flagged.where(F.col("problem").isNotNull()), "customer_quarantine")
    return flagged.select(*SHOP_CUSTOMER.fieldNames(), "problem")


def order_status_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order columns the status roll-up needs, every row kept."""
    return tables(spark, source_dir).orders.select(
        "customer_id", "guest_id", "status", "promoter_id", "payment", "id"
    )


def order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders flattened into ticket lines with project and category slugs."""
    t = tables(spark, source_dir)
    return lines.order_lines(t.orders, t.details, t.bridge, t.categories)


def order_promoter_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with their promoter's raw username; unknown promoters left out."""
    t = tables(spark, source_dir)
    return lines.order_promoter_lines(t.orders, t.promoters)


def order_customer_or_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders left-joined to customers on guest id or customer id."""
    t = tables(spark, source_dir)
    return lines.order_customer_or_join(t.orders, t.customers)


def pair_purchase_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase roll-up per raw (customer_id, guest_id) pair."""
    t = tables(spark, source_dir)
    return rollups.pair_purchase_rollup(
        identity.distinct_orders(t.orders), t.details, t.bridge, t.categories
    )


# Outbox and receipts


def _open_outbox(spark: SparkSession, source_dir: str, outbox_dir: str | None) -> Outbox:
    """The outbox under ``outbox_dir``, or a new one that holds the ``sync_outbox`` extract."""
    if outbox_dir:
        return Outbox(spark, outbox_dir)
    box = Outbox(spark, fresh_dir(spark, "outbox"))
    box.rewrite(tables(spark, source_dir).outbox)
    return box


def order_customer_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order with its customer's name and contact details as they stood when it was placed."""
    b = build(spark, source_dir)
    return as_of.order_customer_as_of(b.resolved, b.customers)


def outbox_latest_staging(spark: SparkSession, source_dir: str, outbox_dir: str | None = None) -> DataFrame:
    """Compact the outbox to one current staging per run and key; returns what it now holds."""
    configure(spark)
    box = _open_outbox(spark, source_dir, outbox_dir)
    compacted = ob.latest_staging(box.records()).checkpoint()
    box.rewrite(compacted)
    return compacted.select("run_id", "profile_key", "payload", "staged_at", "stagings")


def outbox_retention_compaction(spark: SparkSession, source_dir: str, outbox_dir: str | None = None) -> DataFrame:
    """Bound the outbox across runs: keep each profile's last delivered staging,
    and its newest one if that still awaits delivery."""
    receipts = tables(spark, source_dir).receipts
    box = _open_outbox(spark, source_dir, outbox_dir)
    kept = ob.retained(box.records(), receipts).checkpoint()
    box.rewrite(kept)
    return kept


def outbox_ack(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records with an ok receipt, with the first ok time and ok receipt count."""
    return ob.acknowledged(tables(spark, source_dir).receipts)


def outbox_pending(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged records still awaiting an ok receipt, with the payload to resend."""
    t = tables(spark, source_dir)
    return ob.pending(t.outbox, t.receipts)


def delivery_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run: staged, delivered, pending and done."""
    t = tables(spark, source_dir)
    return ob.delivery_summary(t.outbox, t.receipts)


def receipt_final_outcome(spark: SparkSession, source_dir: str) -> DataFrame:
    """Final delivery state of each received record."""
    return ob.final_outcome(tables(spark, source_dir).receipts)


def delivery_error_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failed attempts per run and destination error code."""
    return ob.error_breakdown(tables(spark, source_dir).receipts)


def latest_delivered_payloads(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per profile, the payload the destination last accepted, merged by key
    into the delivered-state table under ``state_dir`` (by default a new one)."""
    t = tables(spark, source_dir)
    state = BucketedTable(spark, state_dir or fresh_dir(spark, "delivered_state"), "delivered_state", ["profile_key"],
                          order=F.struct("staged_at", "run_id"))
    return state.merge(ob.latest_delivered(t.outbox, t.receipts))


def profile_run_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per staged profile: runs staging it, runs delivering it, last delivery time."""
    t = tables(spark, source_dir)
    return ob.run_history(t.outbox, t.receipts)


def failed_delivery_retry_queue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged records whose every attempt failed and that may be retried (max 3 attempts)."""
    t = tables(spark, source_dir)
    return ob.retry_queue(t.outbox, t.receipts, max_attempts=3)


def stray_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipts for records their run never staged."""
    t = tables(spark, source_dir)
    return ob.stray_receipts(t.outbox, t.receipts)


def outbox_payload_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged payloads that cannot be sent; published as a quarantine table."""
    bad = ob.payload_problems(tables(spark, source_dir).outbox)
    s = store(spark)
    return spark.read.parquet(s.publish(bad, "outbox_quarantine")).select(
        "run_id", "profile_key", "staged_at", "problem"
    )


# Delivery runs


def outbox_stage(spark: SparkSession, source_dir: str, run_id: str) -> DataFrame:
    """Stage every finished profile as keyed JSON under ``run_id`` in a new outbox."""
    box = Outbox(spark, fresh_dir(spark, "outbox"))
    sync.stage_payloads(box, build(spark, source_dir).payloads, run_id)
    return box.records(run_id).select("run_id", "profile_key", "payload")


def stage_with_preflight(
    spark: SparkSession, source_dir: str, run_id: str, max_length: int = 255, outbox_dir: str | None = None
) -> DataFrame:
    """Stage the finished profiles that the destination will take, and put the others
    into the ``profile_quarantine`` table. Returns each problem found.

    ``max_length`` is the longest tag string the destination stores."""
    b = build(spark, source_dir)
    checked = b.finished.withColumn("problems", quality.profile_problems(max_length)).checkpoint()
    failed = F.size("problems") > 0
    sync.stage_payloads(
        Outbox(spark, outbox_dir or fresh_dir(spark, "outbox")), profile_payload(checked.where(~failed), b.options), run_id
    )
    aside = spark.read.parquet(store(spark).publish(checked.where(failed), "profile_quarantine"))
    return aside.select("profile_key", F.inline("problems"))


def stage_full_records(
    spark: SparkSession, source_dir: str, run_id: str, unused_fields: Collection[str] = ()
) -> DataFrame:
    """Stage every finished profile under ``run_id`` with all columns of its customer
    row, apart from ``unused_fields``."""
    b = build(spark, source_dir)
    customers = spark.read.parquet(_table_path(source_dir, "shop_customer"))
    box = Outbox(spark, fresh_dir(spark, "outbox"))
    sync.stage_payloads(box, full_payload(b.finished, customers, unused_fields), run_id)
    return box.records(run_id).select("run_id", "profile_key", "payload")


def full_sync_run_with(
    spark: SparkSession, source_dir: str, transport: sync.Transport, run_id: str
) -> DataFrame:
    """A fresh run into a new outbox and receipt log: build, stage, send, summarize."""
    root = fresh_dir(spark, "sync")
    box = Outbox(spark, f"{root}/outbox")
    receipts = ReceiptLog(spark, f"{root}/receipts")
    return sync.full_sync(build(spark, source_dir).payloads, box, receipts, run_id, transport)


def batched_sync_with(
    spark: SparkSession, source_dir: str, transport: bulk_sync.BulkTransport, run_id: str,
    max_records: int = 50, max_bytes: int = 100_000, root: str | None = None,
) -> DataFrame:
    """Deliver a run in bulk requests; a rejected request is cut up until only bad
    records are left out. Called again with the same ``root``, it sends what is still open."""
    folder = root or fresh_dir(spark, "batched_sync")
    log = ReceiptLog(spark, f"{folder}/receipts", further=StructType().add("request_records", "integer"))
    payloads = build(spark, source_dir).payloads
    return bulk_sync.batched_sync(payloads, Outbox(spark, f"{folder}/outbox"), log, run_id, transport, max_records, max_bytes)


def resume_sync_run_with(
    spark: SparkSession, source_dir: str, transport: sync.Transport, run_id: str, receipts_path: str | None = None,
) -> DataFrame:
    """Resend what ``run_id`` left undelivered in the stored outbox.

    The stored receipts are read-only history; new receipts go to
    ``receipts_path`` (a new folder when not given)."""
    t = tables(spark, source_dir)
    log = ReceiptLog(spark, receipts_path or fresh_dir(spark, "receipts"), prior=t.receipts)
    return sync.resume(t.outbox, log, run_id, transport).select(
        "run_id", "staged", "delivered", "pending", "done", "sent"
    )


def resumable_sync_run_with(
    spark: SparkSession, source_dir: str, transport: sync.Transport, root: str, run_id: str
) -> DataFrame:
    """Stage and send ``run_id`` into the outbox and receipt log under ``root``,
    or, if that run is already staged there, send only what it left pending."""
    box = Outbox(spark, f"{root}/outbox")
    receipts = ReceiptLog(spark, f"{root}/receipts")
    return sync.resumable_sync(lambda: build(spark, source_dir).payloads, box, receipts, run_id, transport)


def resume_sync_run(spark: SparkSession, source_dir: str, run_id: str) -> DataFrame:
    """Resume a stopped run, as a dry run that accepts every record."""
    return resume_sync_run_with(spark, source_dir, sync.AcceptAll(), run_id)


def sync_deletions_with(
    spark: SparkSession, source_dir: str, transport: sync.RemovalTransport, removals_path: str | None = None
) -> DataFrame:
    """Remove the contacts that the destination once accepted and the shop no longer has.

    Removals are recorded under ``removals_path`` (a new folder when not given); with
    the same folder, a later call sends only what was rejected or delivered since."""
    b, t = build(spark, source_dir), tables(spark, source_dir)
    removals = ReceiptLog(spark, removals_path or fresh_dir(spark, "removals"))
    return sync.remove_vanished(t.outbox, t.receipts, b.profiles, b.aliases, removals, transport)


def prebuilt_profile_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ready-made nested profiles read under their declared schema, flattened."""
    p = tables(spark, source_dir).prebuilt
    return p.select(
        F.col("user_id").alias("profile_key"),
        "name",
        "email",
        "phone",
        F.col("custom_attributes.guest_id").alias("guest_id"),
        F.col("custom_attributes.purchase_times").alias("purchase_times"),
    )


def sync_prebuilt_profiles_with(
    spark: SparkSession, source_dir: str, transport: sync.Transport, run_id: str
) -> DataFrame:
    """Stage and send ready-made profiles as they are, keyed by user id."""
    root = fresh_dir(spark, "prebuilt")
    box = Outbox(spark, f"{root}/outbox")
    receipts = ReceiptLog(spark, f"{root}/receipts")
    payloads = sync.prebuilt_payloads(tables(spark, source_dir).prebuilt)
    return sync.full_sync(payloads, box, receipts, run_id, transport)


def sync_prebuilt_profiles(spark: SparkSession, source_dir: str, run_id: str) -> DataFrame:
    """Stage and send ready-made profiles, as a dry run that accepts every record."""
    return sync_prebuilt_profiles_with(spark, source_dir, sync.AcceptAll(), run_id)


# Data quality


def invalid_tpps_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer rows whose login field is not a usable JSON object."""
    return quality.invalid_tpps_rows(tables(spark, source_dir).customers)


def customer_field_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs, empty and blank strings and distinct values of each customer column."""
    return quality.field_quality(tables(spark, source_dir).customers).select(
        "column_name", "row_count", "nulls", "empties", "blank", "distinct_values"
    )


def orphan_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ticket lines pointing at orders missing from the order extract."""
    t = tables(spark, source_dir)
    return quality.orphan_order_lines(t.details, t.orders).select("id", "lines", "projects")


def project_slug_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Projects sold under more than one slug spelling."""
    return quality.project_slug_conflicts(tables(spark, source_dir).details).select("project_id", "slug", "lines")


def category_mapping_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sold projects without categories, and bridge rows naming no category."""
    t = tables(spark, source_dir)
    return quality.category_mapping_gaps(t.details, t.bridge, t.categories)


def promoter_name_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Promoter ids whose usernames merge into one tag after lower-casing."""
    return quality.promoter_name_collisions(tables(spark, source_dir).promoters).select("name", "n", "ids")


def unknown_status_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders per status outside the shop's status list."""
    return quality.unknown_status_orders(tables(spark, source_dir).orders)


def duplicate_order_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order ids extracted more than once, and whether the copies agree."""
    return quality.duplicate_order_rows(tables(spark, source_dir).orders)


def contact_normalization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each profile's email and phone in comparable forms, beside the raw values."""
    return contacts.normalized_contacts(build(spark, source_dir).profiles)


def duplicate_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalized emails and phones shared by two or more profiles."""
    return contacts.shared_contacts(contacts.normalized_contacts(build(spark, source_dir).profiles))


def probable_same_person(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box-office customers with the online profile that is probably the same person."""
    t = tables(spark, source_dir)
    shared_dir(spark)
    counter, online = (profile_plans.normalize_customers(rows) for rows in (t.counter_customers, t.customers))
    return linkage.probable_same_person(counter, online)


def unified_customer_profiles(spark: SparkSession, source_dir: str, merges: DataFrame | None = None) -> DataFrame:
    """One finished profile per person from online and box-office customers. ``merges(u, v)``
    are pairs of profile keys confirmed as one person; by default those that share
    an email and a name."""
    t = tables(spark, source_dir)
    b = ProfileBuild(people.all_customers(t.customers, t.counter_customers), t.orders, t.details, t.bridge, t.categories, t.promoters)
    return people.unified_profiles(b, people.same_email_and_name(b.profiles) if merges is None else merges)


def customer_data_export(spark: SparkSession, source_dir: str, ids: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Every row held about the registered customers in ``ids(id)``, as JSON records. Also
    writes them into ``output_dir``, a new folder, as one file for each customer."""
    configure(spark)
    names = ("shop_customer", "shop_order", "order_detail", "sync_outbox", "sync_receipt")
    held = disclosure.held_records(ids, *(spark.read.parquet(_table_path(source_dir, name)) for name in names)).checkpoint()
    disclosure.write_documents(held, output_dir or fresh_dir(spark, "customer_data"))
    return held


def oauth_provider_census(spark: SparkSession, source_dir: str) -> DataFrame:
    """Login providers on current profiles, and how many are truthy."""
    t = tables(spark, source_dir)
    winners = identity.latest_per_key(
        identity.with_profile_key(t.customers).select("profile_key", "seq", "tpps"), ["profile_key"], "seq"
    )
    return contacts.provider_census(winners)


# Sales analytics


def project_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per project: ticket lines, orders, distinct buyers and most used slug."""
    b = build(spark, source_dir)
    return sales.project_sales(b.details, b.orders, b.order_keys)


def category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per category: linked projects, their ticket lines and distinct orders."""
    t = tables(spark, source_dir)
    return sales.category_sales(t.categories, t.bridge, t.details)


def promoter_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per promoter: orders, payable orders, exact revenue and distinct buyers."""
    b = build(spark, source_dir)
    return sales.promoter_performance(b.promoters, b.distinct_orders, b.order_keys)


def promoter_monthly_top10(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten promoters with the most payable revenue in each month."""
    b = build(spark, source_dir)
    return sales.promoter_monthly_top(b.distinct_orders, b.promoters, k=10)


def top_projects_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five projects of each category with the most distinct orders."""
    t = tables(spark, source_dir)
    return sales.top_projects_per_category(t.categories, t.bridge, t.details, k=5)


def top_buyers_per_project(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three profiles with the most ticket lines of each project."""
    b = build(spark, source_dir)
    return sales.top_buyers_per_project(b.details, b.order_keys, k=3)


def customer_rfm(spark: SparkSession, source_dir: str, as_of: dt.datetime) -> DataFrame:
    """Recency at ``as_of``, frequency and monetary value per profile from payable orders."""
    b = build(spark, source_dir)
    return sales.customer_rfm(b.distinct_orders, b.order_keys, as_of)


def monthly_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active profiles per first-purchase month and months after it."""
    b = build(spark, source_dir)
    return sales.monthly_cohort_retention(b.distinct_orders, b.order_keys)


def guest_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders placed as guest and as registered customer, per claimed guest id."""
    b = build(spark, source_dir)
    return sales.guest_conversion(b.aliases, b.distinct_orders)


def refund_rate_by_project(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each project's orders that went into a refund status."""
    b = build(spark, source_dir)
    return sales.refund_rate_by_project(b.details, b.distinct_orders)


def co_purchased_project_pairs(spark: SparkSession, source_dir: str, min_support: int = 5) -> DataFrame:
    """Project pairs bought by at least ``min_support`` common profiles."""
    b = build(spark, source_dir)
    return sales.co_purchased_project_pairs(b.details, b.order_keys, min_support)


def category_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confidence and lift of buying one category given another."""
    b = build(spark, source_dir)
    return sales.category_affinity(b.details, b.order_keys, b.bridge, b.categories)


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, amount and buyers by month, promoter and status, with every subtotal."""
    return sales.sales_cube(build(spark, source_dir).resolved)


def promoter_revenue_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The spans in which each promoter's daily revenue kept its level."""
    b = build(spark, source_dir)
    return breaks.promoter_revenue_breaks(b.distinct_orders, b.promoters)


def payment_truncation_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact versus truncated payable spend per profile, over the status roll-up's orders."""
    b = build(spark, source_dir)
    promoters = b.promoters.select(F.col("id").alias("promoter_id"))
    counted = b.keyed_orders.where(sales.payable()).join(promoters, "promoter_id", "left_semi")
    # Summed before profiles are looked up, so a profile with very many orders is one row in that join.
    return sales.payment_truncation_audit(counted).join(b.profiles.select("profile_key"), "profile_key", "left_semi")


# Incremental extracts and change feeds

def orders_changed_since(
    spark: SparkSession, source_dir: str, watermark: dt.datetime | None = None, state_dir: str | None = None
) -> DataFrame:
    """Distinct orders updated after the watermark, with the next watermark.

    The watermark is the given one, else the last one recorded under
    ``state_dir``; without either, all orders are returned. The rows are written first; the
    new watermark (their largest ``updated_at``) is recorded only after that
    write has committed, so a stop in between repeats rows but never loses any.
    """
    root = state_dir or fresh_dir(spark, "order_changes")
    marks = WatermarkLog(spark, f"{root}/_watermarks")
    since = watermark or marks.last("shop_order")
    orders = tables(spark, source_dir).orders
    rows = changes.changed_since(orders, since) if since else orders.distinct()
    written = spark.read.parquet(TableStore(spark, root).publish(rows, "orders_changed"))
    nxt = written.agg(F.max("updated_at").alias("w")).collect()[0]["w"]
    if nxt is not None:
        marks.record("shop_order", nxt, root)
    return written.select(*SHOP_ORDER.fieldNames(), (ntz(nxt) if nxt is not None else F.lit(None).cast("timestamp_ntz")).alias("next_watermark"))


def customer_current_upsert(spark: SparkSession, source_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the customer feed into the current-state table keyed by id
    (newest ``seq`` wins) and return the merged table."""
    current = BucketedTable(spark, table_dir or fresh_dir(spark, "customer_current"), "customer_current", ["id"], order="seq")
    return current.merge(changes.registered_rows(tables(spark, source_dir).customers))


def customer_history_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each registered customer with its validity range."""
    return changes.history_versions(tables(spark, source_dir).customers)


def late_order_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders created more than 24 hours before an order that arrived ahead of them."""
    return changes.late_orders(tables(spark, source_dir).orders)


# JSON documents and bulk export


def customer_json_batches(spark: SparkSession, source_dir: str, batch_size: int = 10000) -> DataFrame:
    """Customer rows packed into JSON array documents by ``seq`` window."""
    return json_batches.pack_batches(tables(spark, source_dir).customers, SHOP_CUSTOMER, "seq", batch_size)


def customer_json_roundtrip(spark: SparkSession, source_dir: str, batch_size: int = 10000) -> DataFrame:
    """Customer rows packed into JSON batches and read back under their schema."""
    docs = customer_json_batches(spark, source_dir, batch_size)
    return json_batches.unpack_batches(docs, SHOP_CUSTOMER)


def profile_bulk_export(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, max_lines: int = 50000
) -> DataFrame:
    """Finished profiles as JSON Lines files of at most ``max_lines`` lines,
    replacing the folder's previous export; one row per written file."""
    export = JsonLinesExport(spark, output_dir or fresh_dir(spark, "export"))
    return export.write(sync.export_lines(build(spark, source_dir).payloads), max_lines)


# Incremental profiles and deltas


def changed_profiles_delta(spark: SparkSession, source_dir: str, run_id: str) -> DataFrame:
    """Profiles that are new or differ from what the destination last accepted,
    staged as a new run in a new outbox."""
    t = tables(spark, source_dir)
    delta = incremental.changed_profiles(build(spark, source_dir).payloads, ob.latest_delivered(t.outbox, t.receipts)).checkpoint()
    box = Outbox(spark, fresh_dir(spark, "delta_outbox"))
    box.stage(delta.select("profile_key", "payload"), run_id)
    staged = box.records(run_id).select("profile_key")
    return staged.join(delta.select("profile_key", "change"), "profile_key").select("profile_key", "change")


def build_profile_table(spark: SparkSession, source_dir: str, cutoff: dt.datetime, table_dir: str) -> str:
    """Publish the profile table as of ``cutoff`` (customer rows created and
    orders updated before it) into ``table_dir``; returns its folder."""
    t = tables(spark, source_dir)
    at = ntz(cutoff)
    before = ProfileBuild(t.customers.where(F.col("created_at") < at), t.orders.where(F.col("updated_at") < at),
                          t.details, t.bridge, t.categories, t.promoters)
    s = TableStore(spark, table_dir)
    with before.orders_kept():
        path = s.publish(before.finished.select(*profile_columns()), "customer_profiles")
    # Rows are taken by time here and by seq later: the first row left out is where the refresh starts.
    seqs = t.customers.agg(F.min(F.when(F.col("created_at") >= at, F.col("seq") - 1)).alias("out"), F.max("seq").alias("last")).first()
    _record_marks(spark, table_dir, seqs["last"] if seqs["out"] is None else seqs["out"], cutoff, path)
    return path


def _marks(spark: SparkSession, table_dir: str) -> tuple[WatermarkLog, WatermarkLog]:
    """How far the profile table has come: customers by ``seq``, orders by ``updated_at``."""
    return WatermarkLog(spark, f"{table_dir}/_customer_marks", "bigint"), WatermarkLog(spark, f"{table_dir}/_order_marks")


def _record_marks(spark: SparkSession, table_dir: str, seq: int | None, updated: dt.datetime, path: str) -> None:
    customers, orders = _marks(spark, table_dir)
    customers.record("customer_profiles", -1 if seq is None else seq, path)
    orders.record("customer_profiles", updated, path)


def refresh_profile_table(spark: SparkSession, source_dir: str, table_dir: str) -> DataFrame:
    """Rebuild the profiles touched since the table's recorded cutoff from all
    rows, merge them in by key, publish the merged table and record the newest
    customer ``seq`` and order change time seen."""
    s = TableStore(spark, table_dir)
    last_seq, cutoff = (m.last("customer_profiles") for m in _marks(spark, table_dir))
    if last_seq is None or cutoff is None:
        raise FileNotFoundError(f"no profile table with a cutoff under {table_dir}")
    b = build(spark, source_dir)
    with b.orders_kept():
        keys = incremental.touched_keys(b, last_seq, cutoff).checkpoint()
        merged = incremental.merge_profiles(s.read("customer_profiles"), incremental.rebuild(b, keys), keys)
        path = s.publish(merged, "customer_profiles")
    seq = b.customers.agg(F.max("seq")).first()[0]
    updated = b.orders.agg(F.max("updated_at")).first()[0]
    _record_marks(spark, table_dir, last_seq if seq is None else seq, updated or cutoff, path)
    return spark.read.parquet(path)


def incremental_profile_refresh(spark: SparkSession, source_dir: str, cutoff: dt.datetime) -> DataFrame:
    """Profile table built as of ``cutoff``, then refreshed with every row."""
    table_dir = fresh_dir(spark, "profile_table")
    build_profile_table(spark, source_dir, cutoff, table_dir)
    return refresh_profile_table(spark, source_dir, table_dir)


# Approximate analytics


def approx_buyers_per_project(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buyers per project, from HyperLogLog sketches."""
    b = build(spark, source_dir)
    return sketches.buyers_per_project(b.details, b.order_keys)


def approx_daily_active_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buyers per order day, from HyperLogLog sketches."""
    b = build(spark, source_dir)
    return sketches.daily_active_buyers(b.distinct_orders, b.order_keys)


def approx_payment_quantiles_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order count and approximate median and 95th percentile payment per category."""
    t = tables(spark, source_dir)
    return sketches.category_payment_quantiles(
        identity.distinct_orders(t.orders), t.details, t.bridge, t.categories
    )


def heavy_hitter_projects(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    """Projects holding at least ``share`` of all ticket lines, with their line counts."""
    return sketches.heavy_hitters(tables(spark, source_dir).details, share)


def delivery_latency_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run: delivered records and approximate median and 95th percentile latency."""
    t = tables(spark, source_dir)
    return sketches.delivery_latency(t.outbox, t.receipts)


# Graphs


def identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profiles grouped transitively through shared guest ids, aliases, emails and phones."""
    shared_dir(spark)
    b = build(spark, source_dir)
    return clusters.identity_clusters(b.profiles, b.aliases)


def project_co_purchase_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """PageRank of projects in the co-purchase graph weighted by common buyers."""
    shared_dir(spark)
    b = build(spark, source_dir)
    # One account that buys everything links all projects, so the pairs stay packed.
    pairs = sales.co_purchased_project_pairs(b.details, b.order_keys, min_support=1, packed=True).checkpoint()
    return graphs.pagerank(pairs).select(F.col("node").alias("project_id"), "rank")


# Streaming


def _table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def order_stream_dedupe(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Each order id once, from the order feed read as a stream."""
    configure(spark)
    return feeds.dedupe_orders(spark, _table_path(source_dir, "shop_order"), root or fresh_dir(spark, "order_dedupe"))


def order_stream_daily_counts(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Per-day order and payable totals, kept up to date from the order stream."""
    configure(spark)
    return feeds.daily_counts(spark, _table_path(source_dir, "shop_order"), root or fresh_dir(spark, "order_daily"))


def order_stream_hourly_watermarked(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Hourly order counts by event time; orders later than the watermark are dropped."""
    configure(spark)
    return feeds.hourly_watermarked(spark, _table_path(source_dir, "shop_order"), root or fresh_dir(spark, "order_hourly"))


def streaming_profile_order_counters(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Running order counts and first and last order time per profile."""
    t = tables(spark, source_dir)
    return feeds.profile_order_counters(
        spark, _table_path(source_dir, "shop_order"), t.customers, root or fresh_dir(spark, "profile_counters")
    )


def order_sessions(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Each profile's orders in sessions that end with a day without orders."""
    t = tables(spark, source_dir)
    return feeds.order_sessions(spark, _table_path(source_dir, "shop_order"), t.customers, root or fresh_dir(spark, "order_sessions"))


def receipt_stream_pending(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Staged records still undelivered, after consuming the receipt stream."""
    t = tables(spark, source_dir)
    return feeds.pending_records(
        spark, _table_path(source_dir, "sync_receipt"), t.outbox, root or fresh_dir(spark, "receipt_pending")
    )


def customer_change_stream_upsert(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The customer change feed merged by profile key as it streams in."""
    configure(spark)
    return feeds.customer_upserts(spark, _table_path(source_dir, "shop_customer"), root or fresh_dir(spark, "customer_stream"))


def continuous_profile_sync_with(
    spark: SparkSession, source_dir: str, transport: sync.Transport, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Send each profile that the arrived customers, orders and ticket lines change.
    Returns what the destination last accepted. A call with the ``root`` of an earlier
    one goes on where that stopped."""
    t = tables(spark, source_dir)
    return profile_feed.sync_continuously(
        spark, source_dir, t.bridge, t.categories, t.promoters, root or fresh_dir(spark, "continuous_sync"), transport,
        max_files_per_trigger=max_files_per_trigger,
    )


def continuous_profile_sync(spark: SparkSession, source_dir: str) -> DataFrame:
    """A dry run of the continuous sync over all rows: every record is accepted."""
    return continuous_profile_sync_with(spark, source_dir, sync.AcceptAll())


# Models


def _keep(spark: SparkSession, fitted: models.Fitted, name: str) -> DataFrame:
    """Save the fitted pipeline with its held-out metric under the shared
    folder, and return its scores."""
    folder = fresh_dir(spark, f"models/{name}")
    fitted.model.write().save(f"{folder}/pipeline")
    spark.createDataFrame([(name, fitted.metric_name, float(fitted.metric))], "model string, metric string, value double") \
        .coalesce(1).write.parquet(f"{folder}/metrics")
    return fitted.scores


def _placed(b: ProfileBuild) -> DataFrame:
    """Placed orders, materialized once: the models read them for the end of
    history and for every training, test and scoring snapshot."""
    return b.placed.checkpoint()


def profile_categories(b: ProfileBuild) -> DataFrame:
    """``(profile_key, category_id)`` per ticket line of a placed order, through the bridge."""
    links = b.bridge.join(b.categories.select(F.col("id").alias("category_id")), "category_id", "left_semi").select(
        "project_id", "category_id"
    ).distinct()
    lines_ = b.details.where(F.col("project_id").isNotNull()).select("id", "project_id")
    return lines_.join(sales.placed_keys(b.order_keys), "id").join(links, "project_id").select("profile_key", "category_id")


def customer_segments(spark: SparkSession, source_dir: str, k: int = 6) -> DataFrame:
    """Behavioural segments of profiles by k-means over order, spend, recency and category mix."""
    b = build(spark, source_dir)
    fitted = models.customer_segments(b.profiles, _placed(b), profile_categories(b), b.categories, k=k)
    return _keep(spark, fitted, "customer_segments")


def refund_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refund risk per order from a model trained on earlier orders."""
    b = build(spark, source_dir)
    # the orders are read by several passes (time split, rates, features): materialized once
    orders = b.distinct_orders.checkpoint()
    return _keep(spark, models.refund_risk(orders, b.details, b.promoters), "refund_risk")


def repeat_purchase_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that each profile orders again within 90 days."""
    b = build(spark, source_dir)
    return _keep(spark, models.repeat_purchase(_placed(b), b.profiles, days=90), "repeat_purchase")


def lifetime_value_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast payable spend per profile over the next year."""
    b = build(spark, source_dir)
    return _keep(spark, models.lifetime_value(_placed(b), b.profiles, days=365), "lifetime_value")


def project_recommendations(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Per profile, the k unbought projects most similar to what it bought."""
    b = build(spark, source_dir)
    # read several times (project count, pair counts, scoring): materialized once
    bought = sales.profile_projects(b.details, b.order_keys).checkpoint()
    from crmflow.operators.cooccurrence import pair_counts

    return models.recommend_projects(bought, pair_counts(bought, "profile_key", "project_id", 1), k)
