"""Identity: profile keys, guest aliases, last-row-wins dedupe and order placement.

A registered customer's profile key is ``uid<id>``; a guest shopper's is
``gid<guest_id>``. A guest id that a registered customer once held aliases to
that customer's key (one hop, the newest claim wins), so guest orders land on
the registered profile.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmflow.functions import id_present, prefixed_key, profile_key

NO_IDENTITY = "no_identity"
UNKNOWN_PROFILE = "unknown_profile"


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Column | str) -> DataFrame:
    """One row per key: the whole row with the largest ``order`` value.

    Written as a ``max_by`` aggregate rather than a ranking window, so the
    shuffle carries one partial winner per key and map task, and a hot key is
    reduced before it reaches a single reducer.
    """
    order = F.col(order) if isinstance(order, str) else order
    cols = [c for c in df.columns if c not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*cols), order).alias("_row"))
        .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])
    )


def with_profile_key(customers: DataFrame) -> DataFrame:
    """Customer rows with their ``profile_key``; rows with neither id are dropped."""
    return customers.withColumn("profile_key", profile_key("id", "guest_id")).where(
        F.col("profile_key").isNotNull()
    )


def guest_alias_map(customers: DataFrame, seq: str = "seq") -> DataFrame:
    """``(guest_id, alias_key)``: each guest id held together with a registered
    id maps to ``uid<id>`` of the newest such row, superseded rows included."""
    both = customers.where(id_present("id") & id_present("guest_id"))
    return (
        both.groupBy("guest_id")
        .agg(F.max_by(F.col("id"), F.col(seq)).alias("id"))
        .select("guest_id", prefixed_key("uid", "id").alias("alias_key"))
    )


def distinct_orders(orders: DataFrame) -> DataFrame:
    """One row per order id; rows equal in id are copies of one order."""
    return orders.dropDuplicates(["id"])


def resolve_orders(orders: DataFrame, aliases: DataFrame) -> DataFrame:
    """Orders with the ``profile_key`` they belong to (NULL without identity).

    A present customer id wins, even if no customer has it; else the guest
    id's alias; else ``gid<guest_id>``. Only guest-only orders take part in the
    alias join, so orders placed by customers, and orders without any
    identity, never pile up on a NULL join key. A box-office guest id that holds
    a large share of orders is a hot key on the order side of a left join,
    which AQE splits across tasks (``spark.sql.adaptive.skewJoin``).
    """
    has_customer = id_present("customer_id")
    has_guest = id_present("guest_id")
    by_customer = orders.where(has_customer).withColumn(
        "profile_key", prefixed_key("uid", "customer_id")
    )
    guest_only = orders.where(~has_customer & has_guest)
    by_guest = (
        guest_only.join(aliases, "guest_id", "left")
        .withColumn("profile_key", F.coalesce(F.col("alias_key"), prefixed_key("gid", "guest_id")))
        .drop("alias_key")
    )
    nobody = orders.where(~has_customer & ~has_guest).withColumn(
        "profile_key", F.lit(None).cast("string")
    )
    return by_customer.unionByName(by_guest.select(*by_customer.columns)).unionByName(nobody)


def order_profile_keys(resolved: DataFrame, profile_keys: DataFrame) -> DataFrame:
    """``(order_id, profile_key, reason)`` for every order.

    reason is NULL when the key names a profile, 'no_identity' when there is
    no key, and 'unknown_profile' otherwise. Keyless orders skip the lookup
    join, so they never meet on one NULL join key.
    """
    known = profile_keys.select("profile_key").withColumn("_known", F.lit(True))
    keyed = resolved.where(F.col("profile_key").isNotNull())
    looked_up = keyed.select(F.col("id").alias("order_id"), "profile_key").join(
        known, "profile_key", "left"
    ).select(
        "order_id",
        "profile_key",
        F.when(F.col("_known").isNull(), F.lit(UNKNOWN_PROFILE)).alias("reason"),
    )
    keyless = resolved.where(F.col("profile_key").isNull()).select(
        F.col("id").alias("order_id"), "profile_key", F.lit(NO_IDENTITY).alias("reason")
    )
    return looked_up.unionByName(keyless)


def placed_orders(resolved: DataFrame, profile_keys: DataFrame) -> DataFrame:
    """Resolved orders whose key names a profile (unresolved ones left out)."""
    return resolved.join(profile_keys.select("profile_key"), "profile_key", "left_semi")
