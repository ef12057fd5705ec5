"""Roll-ups of orders onto profiles: order counts, tag sets, status counters, spend.

Every roll-up is one hash aggregate on its group key. Partial aggregation runs
before the shuffle, so a profile or id pair holding a large share of all
orders (a box-office guest account) reaches its reducer as one partial row
per map task, not as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmflow.functions import sorted_set_with_null, truncate_amount
from crmflow.operators.lines import project_category_slugs
from crmflow.options import ProfileOptions


def _tag_set(values: Column, name: str, drop_null: bool) -> list[Column]:
    return [
        F.collect_set(values).alias(f"_{name}_set"),
        (F.lit(False) if drop_null else F.max(values.isNull())).alias(f"_{name}_null"),
    ]


def _finish_tag_set(name: str) -> Column:
    return sorted_set_with_null(F.col(f"_{name}_set"), F.col(f"_{name}_null")).alias(name)


def keyed_lines(
    orders: DataFrame,
    details: DataFrame,
    bridge: DataFrame,
    categories: DataFrame,
    keys: Sequence[str],
    detail_order_key: str = "id",
) -> DataFrame:
    """``(*keys, id, project_slug, category_slug)``: distinct orders joined to
    their lines and the categories of each line's project, left joins all."""
    lines = details.select(F.col(detail_order_key).alias("id"), "project_id", "project_slug")
    slugs = project_category_slugs(bridge, categories)
    return (
        orders.select(*keys, "id")
        .join(lines, "id", "left")
        .join(slugs, "project_id", "left")
        .select(*keys, "id", "project_slug", "category_slug")
    )


def tag_rollup(lines: DataFrame, keys: Sequence[str], drop_null_tags: bool = False) -> DataFrame:
    """Per key: distinct orders, and sorted distinct project and category slugs
    with NULL kept as the last element when a line or category was missing."""
    return (
        lines.groupBy(*keys)
        .agg(
            F.count_distinct("id").alias("num_orders"),
            *_tag_set(F.col("project_slug"), "project_slugs", drop_null_tags),
            *_tag_set(F.col("category_slug"), "category_slugs", drop_null_tags),
        )
        .select(*keys, "num_orders", _finish_tag_set("project_slugs"), _finish_tag_set("category_slugs"))
    )


def pair_purchase_rollup(
    orders: DataFrame, details: DataFrame, bridge: DataFrame, categories: DataFrame,
    options: ProfileOptions = ProfileOptions(),
) -> DataFrame:
    """First-stage roll-up per raw ``(customer_id, guest_id)`` pair, NULLs grouped
    together and 0 an ordinary value. Repeated rows change nothing, so it runs
    on distinct orders."""
    keys = ["customer_id", "guest_id"]
    lines = keyed_lines(orders, details, bridge, categories, keys, options.detail_order_key)
    return tag_rollup(lines, keys, options.drop_null_tags)


def purchase_rollup(
    placed: DataFrame, details: DataFrame, bridge: DataFrame, categories: DataFrame,
    options: ProfileOptions = ProfileOptions(),
) -> DataFrame:
    """Per profile key of the placed (distinct, resolved) orders: num_orders,
    project_slugs and category_slugs."""
    lines = keyed_lines(placed, details, bridge, categories, ["profile_key"], options.detail_order_key)
    return tag_rollup(lines, ["profile_key"], options.drop_null_tags)


def status_bucket(status: Column, deleted_at: Column | None) -> Column:
    """The status, except that a soft-deleted 'pending' order is 'pending_deleted'."""
    if deleted_at is None:
        return status
    return F.when((status == F.lit("pending")) & deleted_at.isNotNull(), F.lit("pending_deleted")).otherwise(status)


def status_rollup(
    placed: DataFrame, promoters: DataFrame, options: ProfileOptions = ProfileOptions()
) -> DataFrame:
    """Per profile key: the status counters, payable spend and promoter names.

    Orders join their promoter first (inner by default, so only orders with a
    known promoter count). Spend sums each payable payment truncated toward zero
    and is NULL when any payable order lacks an amount. Promoter names are
    lower-cased, NULL names skipped. Promoters may have a column ``usernames``, an
    array: where it is set, its names count instead and keep their case.
    """
    names = F.array(F.lower("username"))
    if "usernames" in promoters.columns:
        names = F.coalesce("usernames", names)
    p = promoters.select(F.col("id").alias("_pid"), names.alias("_names"))
    rows = placed.join(p, placed.promoter_id == p._pid, options.promoter_join)
    deleted = F.col("deleted_at") if "deleted_at" in placed.columns else None
    bucket = status_bucket(F.col("status"), deleted)
    payable = F.coalesce(F.col("status").isin(*options.payable_statuses), F.lit(False))
    counters = [F.count_if(bucket == F.lit(b)).alias(f"status_num_{b}") for b in options.status_buckets]
    return (
        rows.groupBy("profile_key")
        .agg(
            *counters,
            F.count_if(payable & truncate_amount("payment").isNull()).alias("_null_payments"),
            F.sum(F.when(payable, truncate_amount("payment"))).alias("_spend"),
            F.collect_set("_names").alias("_promoters"),
        )
        .select(
            "profile_key",
            *[f"status_num_{b}" for b in options.status_buckets],
            F.when(F.col("_null_payments") == 0, F.coalesce(F.col("_spend"), F.lit(0).cast("bigint")))
            .alias("total_payment"),
            F.array_sort(F.array_distinct(F.array_compact(F.flatten("_promoters")))).alias("promoters"),
        )
    )


def order_counts(placed: DataFrame) -> DataFrame:
    """``(profile_key, num_orders)`` over distinct placed orders."""
    return placed.groupBy("profile_key").agg(F.count("*").alias("num_orders"))
