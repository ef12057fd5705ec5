"""Order lines: orders joined to ticket lines, the category bridge and promoters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def project_category_slugs(bridge: DataFrame, categories: DataFrame) -> DataFrame:
    """``(project_id, category_slug)`` for every bridge row; a NULL or unknown
    category id, or a NULL slug, gives a NULL slug. Repeated links collapse."""
    cats = categories.select(F.col("id").alias("category_id"), F.col("slug").alias("category_slug"))
    return bridge.join(cats, "category_id", "left").select("project_id", "category_slug").distinct()


def order_lines(
    orders: DataFrame,
    details: DataFrame,
    bridge: DataFrame,
    categories: DataFrame,
    detail_order_key: str = "id",
) -> DataFrame:
    """Orders flattened into lines with project and category slugs, as SQL left
    joins give them: an order without lines yields one row with NULL slugs and
    repeated rows in any input multiply."""
    lines = details.select(
        F.col(detail_order_key).alias("_order_id"), "project_id", "project_slug"
    )
    cats = categories.select(F.col("id").alias("_cat_id"), F.col("slug").alias("category_slug"))
    o = orders.select(F.col("id").alias("order_id"), "customer_id", "guest_id")
    return (
        o.join(lines, o.order_id == lines._order_id, "left")
        .join(bridge, "project_id", "left")
        .join(cats, F.col("category_id") == F.col("_cat_id"), "left")
        .select("order_id", "customer_id", "guest_id", "project_slug", "category_slug")
    )


def order_promoter_lines(orders: DataFrame, promoters: DataFrame) -> DataFrame:
    """Orders with the raw username of their promoter; orders whose promoter is
    NULL or unknown are left out. Repeated order rows are kept."""
    p = promoters.select(F.col("id").alias("_pid"), F.col("username").alias("promoter_username"))
    return orders.join(p, orders.promoter_id == p._pid, "inner").select(
        "customer_id",
        "guest_id",
        "status",
        "deleted_at",
        "promoter_username",
        F.col("id").alias("order_id"),
        "payment",
    )


def _by_key(rows: DataFrame, key: str) -> DataFrame:
    """The ``rows`` that have a ``key``, dealt out by it. The number of partitions is given,
    since a few bytes of these ids are many rows to sort."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.where(F.col(key).isNotNull()).repartition(parts, key)


def _without_match(rows: DataFrame, key: str, found: DataFrame) -> DataFrame:
    """The ``rows`` whose ``key`` isn't in the one column of ``found``. Rows without a key
    are kept out of the join, which would bring them all to one task."""
    unmatched = _by_key(rows, key).join(found, F.col(key) == F.col(found.columns[0]), "left_anti")
    return rows.where(F.col(key).isNull()).unionByName(unmatched)


def order_customer_or_join(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders left-joined to customers on equal guest id OR equal customer id.

    A disjunctive join condition would plan as a nested-loop join, so it is
    rewritten as three disjoint equi-join parts: matches on guest id; matches on
    customer id whose guest ids differ (those were counted in the first part);
    and orders matching neither, once, with NULL customer columns. Plain SQL
    equality: NULL never matches and 0 matches 0.
    """
    o = orders.select(F.col("id").alias("order_id"), "customer_id", "guest_id")
    c = customers.select(
        F.col("id").alias("_c_id"), F.col("guest_id").alias("_c_guest"), F.col("seq").alias("customer_seq")
    )
    by_guest = _by_key(o, "guest_id").join(c, F.col("guest_id") == F.col("_c_guest"))
    by_id = _by_key(o, "customer_id").join(c, F.col("customer_id") == F.col("_c_id")).where(
        ~F.coalesce(F.col("guest_id") == F.col("_c_guest"), F.lit(False))
    )
    no_guest = _without_match(o, "guest_id", c.select("_c_guest"))
    unmatched = _without_match(no_guest, "customer_id", c.select("_c_id")).withColumn("customer_seq", F.lit(None).cast("bigint"))
    cols = ["order_id", "customer_id", "guest_id", "customer_seq"]
    return by_guest.select(*cols).unionByName(by_id.select(*cols)).unionByName(unmatched.select(*cols))
