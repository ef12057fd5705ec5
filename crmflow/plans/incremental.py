"""Incremental maintenance of the profile table and of what is sent.

``refresh_profiles`` rebuilds only the profiles that new customer or order
rows touch and merges them into the stored table by key; ``changed_profiles``
compares freshly built payloads with what the destination last accepted, so a
run can send a delta instead of every profile.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmflow.functions import id_present, ntz, parse_json, prefixed_key
from crmflow.operators import identity
from crmflow.plans.profiles import ProfileBuild, attach_rollups, profile_columns
from crmflow.operators import rollups


def touched_keys(build: ProfileBuild, last_seq: int, cutoff: dt.datetime) -> DataFrame:
    """Profile keys whose profile may differ between the stored table
    and all rows. Customer rows after ``last_seq`` are new, and orders updated at or
    after ``cutoff``: keys of new customer rows, every key a new customer row can
    move guest orders from or to (the guest key and the guest id's alias
    before and after), and the keys of new orders.
    """
    new_customers = build.customers.where(F.col("seq") > last_seq)
    own = identity.with_profile_key(new_customers).select("profile_key")
    claimed = new_customers.where(id_present("id") & id_present("guest_id")).select("guest_id").distinct()
    old_aliases = identity.guest_alias_map(build.customers.where(F.col("seq") <= last_seq))
    moved_from = claimed.join(old_aliases, "guest_id").select(F.col("alias_key").alias("profile_key"))
    moved_to = claimed.join(build.aliases, "guest_id").select(F.col("alias_key").alias("profile_key"))
    guest_keys = claimed.select(prefixed_key("gid", "guest_id").alias("profile_key"))
    new_orders = build.keyed_orders.where(F.col("updated_at") >= ntz(cutoff)).select("profile_key")
    return own.unionByName(moved_from).unionByName(moved_to).unionByName(guest_keys).unionByName(new_orders).distinct()


def rebuild(build: ProfileBuild, keys: DataFrame) -> DataFrame:
    """Finished profiles for ``keys`` only, from all rows.

    The key set is applied to the customer rows' profiles and to the resolved
    orders before any roll-up, so the roll-ups aggregate only the touched
    profiles' orders and lines.
    """
    profiles = build.profiles.join(keys, "profile_key", "left_semi")
    orders = build.keyed_orders.join(keys, "profile_key", "left_semi")
    purchase = rollups.purchase_rollup(orders, build.details, build.bridge, build.categories, build.options)
    status = rollups.status_rollup(orders, build.promoters, build.options)
    return attach_rollups(profiles, purchase, status, build.options).select(*profile_columns(build.options))


def merge_profiles(stored: DataFrame, rebuilt: DataFrame, keys: DataFrame) -> DataFrame:
    """The stored table with every touched key replaced by its rebuilt row:
    rebuilt keys are replaced or inserted, touched keys without a rebuilt row
    are deleted, and untouched rows are kept as they are."""
    kept = stored.join(keys, "profile_key", "left_anti")
    return kept.select(*rebuilt.columns).unionByName(rebuilt)


def _members(text: str) -> F.Column:
    """The members of a JSON object in the order of their names, or NULL for any other text."""
    return F.try_variant_get(parse_json(text), "$", "map<string,variant>")


def changed_profiles(payloads: DataFrame, delivered: DataFrame) -> DataFrame:
    """``(profile_key, change, payload)`` for profiles that are new or whose
    payload differs, as JSON, from the one last delivered; an unparsable
    delivered payload counts as different. Where the destination stored no
    ``updated_at``, that member is not compared."""
    sent = _members("payload")
    last = delivered.select(
        "profile_key", F.to_json(sent).alias("_sent"), F.map_contains_key(sent, "updated_at").alias("_dated"), F.lit(True).alias("_has")
    )
    joined = payloads.join(last, "profile_key", "left")
    compared = F.map_filter(_members("payload"), lambda name, _: F.col("_dated") | (name != F.lit("updated_at")))
    change = (
        F.when(F.col("_has").isNull(), F.lit("new"))
        .when(F.col("_sent").isNull() | (F.to_json(compared) != F.col("_sent")), F.lit("changed"))
    )
    return joined.select("profile_key", change.alias("change"), "payload").where(F.col("change").isNotNull())
