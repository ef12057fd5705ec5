"""The profile build: customer rows and orders into finished CRM profiles.

``ProfileBuild`` holds the shared intermediate DataFrames of one build, so
that jobs reading several of them (normalized customers, aliases, resolved
orders, roll-ups) describe one plan in which Spark reuses the common
exchanges instead of recomputing them.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmflow.functions import (
    full_name,
    is_from_guest,
    json_key_truthy,
    phone_from_mobile,
    profile_key,
    render_tags,
    to_json_keep_nulls,
)
from crmflow.operators import identity, rollups
from crmflow.options import ProfileOptions

BASE_COLUMNS = [
    "profile_key",
    "user_id",
    "guest_id",
    "name",
    "phone",
    "email",
    "created_at",
    "updated_at",
    "is_from_guest",
    "is_oauth_wechat",
    "is_oauth_qq",
]

TAG_COLUMNS = ["project_slug_string", "category_slug_string", "promoter_username_string"]


def normalize_customers(customers: DataFrame, seq: str = "seq") -> DataFrame:
    """One base profile per profile key; the row with the largest ``seq`` wins whole.

    Derives name, phone and the guest and login flags from the winning row.
    ``created_at`` is always NULL (the CRM sets its own); ``email`` and
    ``updated_at`` pass through.
    """
    keyed = identity.with_profile_key(customers)
    latest = identity.latest_per_key(
        keyed.select("profile_key", seq, "id", "guest_id", "first_name", "last_name", "mobile", "tpps",
                     "email", "updated_at"),
        ["profile_key"],
        seq,
    )
    return latest.select(
        "profile_key",
        F.col("id").alias("user_id"),
        "guest_id",
        full_name("first_name", "last_name").alias("name"),
        phone_from_mobile("mobile").alias("phone"),
        "email",
        F.lit(None).cast("timestamp_ntz").alias("created_at"),
        "updated_at",
        is_from_guest("guest_id").alias("is_from_guest"),
        json_key_truthy("tpps", "wechat").alias("is_oauth_wechat"),
        json_key_truthy("tpps", "qq").alias("is_oauth_qq"),
    )


def status_columns(options: ProfileOptions) -> list[str]:
    return [f"status_num_{b}" for b in options.status_buckets]


def profile_columns(options: ProfileOptions = ProfileOptions()) -> list[str]:
    return BASE_COLUMNS + ["num_orders", "total_payment"] + TAG_COLUMNS + status_columns(options)


def attach_rollups(
    profiles: DataFrame, purchase: DataFrame, status: DataFrame, options: ProfileOptions = ProfileOptions()
) -> DataFrame:
    """Profiles with their roll-ups; profiles without orders keep the defaults.

    Defaults apply only where no roll-up row matched, so a NULL total (a
    payable order without payment) stays NULL.
    """
    p = purchase.withColumn("_has_purchase", F.lit(True))
    s = status.withColumn("_has_status", F.lit(True))
    joined = profiles.join(p, "profile_key", "left").join(s, "profile_key", "left")
    has_p = F.col("_has_purchase").isNotNull()
    has_s = F.col("_has_status").isNotNull()
    empty = F.array().cast("array<string>")
    counters = [F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in status_columns(options)]
    return joined.select(
        *BASE_COLUMNS,
        F.coalesce(F.col("num_orders"), F.lit(0).cast("bigint")).alias("num_orders"),
        F.when(has_s, F.col("total_payment")).otherwise(F.lit(0).cast("bigint")).alias("total_payment"),
        render_tags(F.when(has_p, F.col("project_slugs")).otherwise(empty)).alias("project_slug_string"),
        render_tags(F.when(has_p, F.col("category_slugs")).otherwise(empty)).alias("category_slug_string"),
        render_tags(F.when(has_s, F.col("promoters")).otherwise(empty)).alias("promoter_username_string"),
        *counters,
    )


def _attributes(options: ProfileOptions) -> F.Column:
    """The attribute block of a finished profile."""
    return F.struct(
        "guest_id",
        "is_from_guest",
        "is_oauth_wechat",
        "is_oauth_qq",
        "num_orders",
        "total_payment",
        *TAG_COLUMNS,
        *status_columns(options),
    ).alias("custom_attributes")


def profile_payload(profiles: DataFrame, options: ProfileOptions = ProfileOptions()) -> DataFrame:
    """``(profile_key, payload)``: each profile as the JSON object the CRM takes,
    with its attribute block nested under ``custom_attributes``; NULLs written
    as null."""
    record = F.struct("user_id", "name", "phone", "email", "created_at", "updated_at", _attributes(options))
    return profiles.select("profile_key", to_json_keep_nulls(record).alias("payload"))


def full_payload(
    profiles: DataFrame, customers: DataFrame, unused_fields: Collection[str] = (), options: ProfileOptions = ProfileOptions()
) -> DataFrame:
    """``(profile_key, payload)`` with every column of the profile's newest customer
    row, also those this library does not know. The profile's own members replace
    columns of the same name; ``unused_fields`` are left out last."""
    row = F.struct(*[F.col(f"`{c}`") for c in customers.columns]).alias("_row")
    rows = identity.latest_per_key(
        customers.select(profile_key("id", "guest_id").alias("profile_key"), F.col("seq").alias("_seq"), row)
        .where(F.col("profile_key").isNotNull()), ["profile_key"], "_seq")
    own = profiles.select("profile_key", F.struct("user_id", "name", "phone", "created_at", _attributes(options)).alias("_own"))
    members = {c: F.col("_row")[c] for c in customers.columns}
    members |= {c: F.col("_own")[c] for c in ("user_id", "name", "phone", "created_at", "custom_attributes")}
    record = F.struct(*[value.alias(name) for name, value in members.items() if name not in unused_fields])
    return own.join(rows, "profile_key").select("profile_key", to_json_keep_nulls(record).alias("payload"))


@dataclass
class ProfileBuild:
    """The intermediate tables of one profile build over the six shop tables."""

    customers: DataFrame
    orders: DataFrame
    details: DataFrame
    bridge: DataFrame
    categories: DataFrame
    promoters: DataFrame
    options: ProfileOptions = field(default_factory=ProfileOptions)

    @classmethod
    def from_tables(cls, tables, options: ProfileOptions | None = None) -> "ProfileBuild":
        return cls(tables.customers, tables.orders, tables.details, tables.bridge,
                   tables.categories, tables.promoters, options or ProfileOptions())

    @cached_property
    def profiles(self) -> DataFrame:
        return normalize_customers(self.customers)

    @cached_property
    def aliases(self) -> DataFrame:
        return identity.guest_alias_map(self.customers)

    @cached_property
    def distinct_orders(self) -> DataFrame:
        return identity.distinct_orders(self.orders)

    @cached_property
    def resolved(self) -> DataFrame:
        """Distinct orders with their profile key (NULL without identity)."""
        return identity.resolve_orders(self.distinct_orders, self.aliases)

    @cached_property
    def keyed_orders(self) -> DataFrame:
        """Distinct orders that have a profile key, known or not."""
        return self.resolved.where(F.col("profile_key").isNotNull())

    @contextmanager
    def orders_kept(self) -> Iterator[None]:
        """Within this block, ``keyed_orders`` are resolved once and kept, in memory or on disk, with
        the columns that profiles need. Each reader would otherwise deduplicate and resolve all orders again."""
        resolved = self.keyed_orders
        self.keyed_orders = resolved.drop("customer_id", "guest_id", "created_at").persist()
        try:
            yield
        finally:
            self.keyed_orders.unpersist()
            self.keyed_orders = resolved

    @cached_property
    def placed(self) -> DataFrame:
        """Distinct orders whose key names a profile."""
        return identity.placed_orders(self.keyed_orders, self.profiles)

    @cached_property
    def order_keys(self) -> DataFrame:
        return identity.order_profile_keys(self.resolved, self.profiles)

    @cached_property
    def purchase(self) -> DataFrame:
        """Purchase roll-up over keyed orders; unknown keys fall away when joined to profiles."""
        return rollups.purchase_rollup(self.keyed_orders, self.details, self.bridge, self.categories, self.options)

    @cached_property
    def status(self) -> DataFrame:
        return rollups.status_rollup(self.keyed_orders, self.promoters, self.options)

    @cached_property
    def finished(self) -> DataFrame:
        """One finished profile per profile key, in the CRM's column order."""
        return attach_rollups(self.profiles, self.purchase, self.status, self.options)

    @cached_property
    def payloads(self) -> DataFrame:
        return profile_payload(self.finished, self.options)
