"""Sales analytics over orders, ticket lines, the catalogue and profiles.

Inputs are the raw line table, distinct orders and the order -> profile key
table of the profile build. Lines are reduced to distinct ``(project, order)``
pairs before they meet the order table, so the big join carries one row per
pair instead of one per ticket. Top-k reports rank with a window limited to
its first k rows, which Spark evaluates as a per-partition top-k before the
shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmflow.functions import ntz, seconds_between, truncate_amount
from crmflow.operators.cooccurrence import pair_counts
from crmflow.options import PAYABLE_STATUSES, REFUND_STATUSES


def _zero() -> Column:
    return F.lit(0).cast("bigint")


def _money(c: Column) -> Column:
    return c.cast("decimal(28,2)")


def _month(ts: str = "created_at") -> Column:
    return F.trunc(F.to_date(F.col(ts)), "month")


def payable(statuses: tuple[str, ...] = PAYABLE_STATUSES) -> Column:
    return F.coalesce(F.col("status").isin(*statuses), F.lit(False))


def placed_keys(order_keys: DataFrame) -> DataFrame:
    """``(id, profile_key)`` of orders placed on a known profile."""
    return order_keys.where(F.col("reason").isNull()).select(F.col("order_id").alias("id"), "profile_key")


def project_sales(details: DataFrame, orders: DataFrame, order_keys: DataFrame) -> DataFrame:
    """Per project: ticket lines, existing orders, distinct buyers and its most used slug."""
    sold = details.where(F.col("project_id").isNotNull())
    per_order = sold.groupBy("project_id", "id").agg(F.count("*").alias("lines"))
    known = orders.select("id").distinct().withColumn("_exists", F.lit(True))
    joined = per_order.join(known, "id", "left").join(placed_keys(order_keys), "id", "left")
    counts = joined.groupBy("project_id").agg(
        F.sum("lines").alias("lines"),
        F.count_if(F.col("_exists").isNotNull()).alias("orders"),
        F.count_distinct("profile_key").alias("buyers"),
    )
    slugs = sold.groupBy("project_id").agg(F.mode("project_slug", deterministic=True).alias("slug"))
    return counts.join(slugs, "project_id").select("project_id", "slug", "lines", "orders", "buyers")


def category_sales(categories: DataFrame, bridge: DataFrame, details: DataFrame) -> DataFrame:
    """Per category: linked projects, their ticket lines and distinct orders."""
    links = bridge.where(F.col("category_id").isNotNull()).select("category_id", "project_id").distinct()
    lines = details.where(F.col("project_id").isNotNull()).select("project_id", "id")
    per_project = links.groupBy("category_id").agg(F.count("*").alias("projects"))
    sold = links.join(lines, "project_id").groupBy("category_id").agg(
        F.count("*").alias("lines"), F.count_distinct("id").alias("orders")
    )
    return (
        categories.select(F.col("id").alias("category_id"), "slug")
        .join(per_project, "category_id", "left")
        .join(sold, "category_id", "left")
        .select(
            "category_id",
            "slug",
            F.coalesce("projects", _zero()).alias("projects"),
            F.coalesce("lines", _zero()).alias("lines"),
            F.coalesce("orders", _zero()).alias("orders"),
        )
    )


def promoter_performance(promoters: DataFrame, orders: DataFrame, order_keys: DataFrame) -> DataFrame:
    """Per promoter: distinct orders, payable orders, exact payable revenue and buyers."""
    mine = orders.where(F.col("promoter_id").isNotNull()).join(placed_keys(order_keys), "id", "left")
    stats = mine.groupBy("promoter_id").agg(
        F.count("*").alias("orders"),
        F.count_if(payable()).alias("payable_orders"),
        F.sum(F.when(payable(), F.col("payment"))).alias("revenue"),
        F.count_distinct("profile_key").alias("buyers"),
    )
    return (
        promoters.select(F.col("id").alias("promoter_id"), "username")
        .join(stats, "promoter_id", "left")
        .select(
            "promoter_id",
            "username",
            F.coalesce("orders", _zero()).alias("orders"),
            F.coalesce("payable_orders", _zero()).alias("payable_orders"),
            _money(F.coalesce("revenue", F.lit(0))).alias("revenue"),
            F.coalesce("buyers", _zero()).alias("buyers"),
        )
    )


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a total order), with ``rank``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def promoter_monthly_top(orders: DataFrame, promoters: DataFrame, k: int = 10) -> DataFrame:
    """Per month, the k promoters with the most payable revenue."""
    sales = (
        orders.where(payable())
        .join(promoters.select(F.col("id").alias("promoter_id")), "promoter_id", "left_semi")
        .groupBy(_month().alias("month"), "promoter_id")
        .agg(_money(F.sum("payment")).alias("revenue"), F.count("*").alias("orders"))
    )
    ranked = top_k(sales, ["month"], [F.col("revenue").desc_nulls_last(), F.col("promoter_id")], k)
    return ranked.select("month", "rank", "promoter_id", "revenue", "orders")


def project_orders(details: DataFrame) -> DataFrame:
    """``(project_id, orders)``: distinct order ids among each project's lines."""
    return (
        details.where(F.col("project_id").isNotNull())
        .groupBy("project_id")
        .agg(F.count_distinct("id").alias("orders"))
    )


def top_projects_per_category(
    categories: DataFrame, bridge: DataFrame, details: DataFrame, k: int = 5
) -> DataFrame:
    """Per category, its k projects with the most distinct orders."""
    links = (
        bridge.join(categories.select(F.col("id").alias("category_id")), "category_id", "left_semi")
        .select("category_id", "project_id")
        .distinct()
    )
    sold = links.join(project_orders(details).where(F.col("orders") > 0), "project_id")
    ranked = top_k(sold, ["category_id"], [F.col("orders").desc(), F.col("project_id")], k)
    return ranked.select("category_id", "rank", "project_id", "orders")


def top_buyers_per_project(details: DataFrame, order_keys: DataFrame, k: int = 3) -> DataFrame:
    """Per project, the k profiles with the most ticket lines of it."""
    per_order = details.where(F.col("project_id").isNotNull()).groupBy("project_id", "id").agg(
        F.count("*").alias("n")
    )
    tickets = (
        per_order.join(placed_keys(order_keys), "id")
        .groupBy("project_id", "profile_key")
        .agg(F.sum("n").alias("tickets"))
    )
    ranked = top_k(tickets, ["project_id"], [F.col("tickets").desc(), F.col("profile_key")], k)
    return ranked.select("project_id", "rank", "profile_key", "tickets")


def customer_rfm(orders: DataFrame, order_keys: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Recency (whole days to ``as_of``), frequency and monetary value of payable orders."""
    mine = orders.where(payable()).join(placed_keys(order_keys), "id")
    stats = mine.groupBy("profile_key").agg(
        F.max("created_at").alias("last_order_at"),
        F.count("*").alias("frequency"),
        _money(F.coalesce(F.sum("payment"), F.lit(0))).alias("monetary"),
    )
    seconds = seconds_between(F.col("last_order_at"), ntz(as_of))
    return stats.select(
        "profile_key",
        "last_order_at",
        F.floor(seconds / F.lit(86400)).cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )


def monthly_cohort_retention(orders: DataFrame, order_keys: DataFrame) -> DataFrame:
    """Per first-purchase month and months after it: active profiles and cohort size.

    Orders are reduced to distinct ``(profile, month)`` pairs first, so even a
    profile holding a third of all orders adds at most one row per month.
    """
    active = (
        orders.select("id", "created_at")
        .join(placed_keys(order_keys), "id")
        .select("profile_key", _month().alias("month"))
        .distinct()
    )
    first = active.groupBy("profile_key").agg(F.min("month").alias("cohort"))
    months = F.expr("cast(months_between(month, cohort) as int)")
    return (
        active.join(first, "profile_key")
        .groupBy("cohort", months.alias("months_after"))
        .agg(F.count("*").alias("active"))
        .withColumn("cohort_size", F.max(F.when(F.col("months_after") == 0, F.col("active"))).over(
            Window.partitionBy("cohort")))
        .select("cohort", "months_after", "active", "cohort_size")
    )


def guest_conversion(aliases: DataFrame, orders: DataFrame) -> DataFrame:
    """Per claimed guest id: orders placed as guest and as the registered customer."""
    customer = F.col("customer_id").isNotNull() & (F.col("customer_id") != 0)
    as_guest = orders.where(~customer & F.col("guest_id").isNotNull()).groupBy("guest_id").agg(
        F.count("*").alias("guest_orders"), F.min("created_at").alias("first_guest_order_at")
    )
    as_customer = orders.where(customer).groupBy("customer_id").agg(
        F.count("*").alias("registered_orders"), F.min("created_at").alias("first_registered_order_at")
    )
    claimed = aliases.withColumn("customer_id", F.expr("cast(substring(alias_key, 4) as bigint)"))
    return (
        claimed.join(as_guest, "guest_id", "left")
        .join(as_customer, "customer_id", "left")
        .select(
            "guest_id",
            "alias_key",
            F.coalesce("guest_orders", _zero()).alias("guest_orders"),
            F.coalesce("registered_orders", _zero()).alias("registered_orders"),
            "first_guest_order_at",
            "first_registered_order_at",
        )
    )


def refund_rate_by_project(details: DataFrame, orders: DataFrame) -> DataFrame:
    """Per project: distinct existing orders, those in a refund status, and the rate."""
    pairs = details.where(F.col("project_id").isNotNull()).select("project_id", "id").distinct()
    refund = F.coalesce(F.col("status").isin(*REFUND_STATUSES), F.lit(False))
    return (
        pairs.join(orders.select("id", "status"), "id")
        .groupBy("project_id")
        .agg(F.count("*").alias("orders"), F.count_if(refund).alias("refunds"))
        .withColumn("rate", F.col("refunds").cast("double") / F.col("orders").cast("double"))
    )


def profile_projects(details: DataFrame, order_keys: DataFrame) -> DataFrame:
    """Distinct ``(profile_key, project_id)``: which profiles bought which projects."""
    per_order = details.where(F.col("project_id").isNotNull()).select("id", "project_id").distinct()
    return per_order.join(placed_keys(order_keys), "id").select("profile_key", "project_id").distinct()


def co_purchased_project_pairs(
    details: DataFrame, order_keys: DataFrame, min_support: int = 5, packed: bool = False
) -> DataFrame:
    """Project pairs bought by at least ``min_support`` common profiles, a row each
    or ``packed`` in matrices (see ``pair_counts``)."""
    pairs = pair_counts(profile_projects(details, order_keys), "profile_key", "project_id", min_support, packed=packed)
    if packed:
        return pairs
    return pairs.select(F.col("a").alias("project_a"), F.col("b").alias("project_b"), F.col("baskets").alias("buyers"))


def category_affinity(
    details: DataFrame, order_keys: DataFrame, bridge: DataFrame, categories: DataFrame
) -> DataFrame:
    """Ordered category pairs with common buyers: confidence and lift."""
    links = bridge.join(categories.select(F.col("id").alias("category_id")), "category_id", "left_semi").select(
        "project_id", "category_id"
    ).distinct()
    bought = profile_projects(details, order_keys).join(links, "project_id").select(
        "profile_key", "category_id"
    ).distinct()
    buyers = bought.groupBy("category_id").agg(F.count("*").alias("buyers"))
    total = bought.select(F.count_distinct("profile_key")).scalar()
    pairs = pair_counts(bought, "profile_key", "category_id")
    both_ways = pairs.select(F.col("a").alias("category_a"), F.col("b").alias("category_b"), "baskets").unionByName(
        pairs.select(F.col("b").alias("category_a"), F.col("a").alias("category_b"), "baskets")
    )
    a = buyers.select(F.col("category_id").alias("category_a"), F.col("buyers").alias("buyers_a"))
    b = buyers.select(F.col("category_id").alias("category_b"), F.col("buyers").alias("buyers_b"))
    confidence = F.col("baskets").cast("double") / F.col("buyers_a").cast("double")
    return (
        both_ways.join(a, "category_a")
        .join(b, "category_b")
        .select(
            "category_a",
            "category_b",
            F.col("baskets").alias("both"),
            confidence.alias("confidence"),
            (confidence / (F.col("buyers_b").cast("double") / total.cast("double"))).alias("lift"),
        )
    )


def payment_truncation_audit(placed_payable: DataFrame) -> DataFrame:
    """Per profile: exact payment sum, sum of truncated payments, and the difference."""
    return (
        placed_payable.where(F.col("payment").isNotNull())
        .groupBy("profile_key")
        .agg(_money(F.sum("payment")).alias("exact_total"), F.sum(truncate_amount("payment")).alias("truncated_total"))
        .select(
            "profile_key",
            "exact_total",
            "truncated_total",
            _money(F.col("exact_total") - F.col("truncated_total")).alias("lost"),
        )
    )


def sales_cube(resolved: DataFrame) -> DataFrame:
    """Orders, amount and distinct buyers by month, promoter and status, with all
    subtotals; ``by_`` columns tell which of the three a row is grouped by.

    Orders are summed up for each buyer first, so what is copied for the eight
    groupings is smaller and a hot promoter or month is spread over its buyers.
    """
    dims = [_month().alias("month"), F.col("promoter_id"), F.col("status")]
    by_buyer = resolved.groupBy(*dims, "profile_key").agg(F.count("*").alias("n"), F.sum("payment").alias("paid"))
    flags = [(F.grouping(c) == 0).alias(f"by_{c.removesuffix('_id')}") for c in ("month", "promoter_id", "status")]
    return by_buyer.cube("month", "promoter_id", "status").agg(
        *flags, F.sum("n").alias("orders"), _money(F.coalesce(F.sum("paid"), F.lit(0))).alias("amount"),
        F.count_distinct("profile_key").alias("buyers"),
    )
