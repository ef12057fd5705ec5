"""Contact details: normalized email and phone, shared contacts, login providers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmflow.functions import email_norm, phone_norm
from crmflow.functions.expressions import _json_value_falsy, parse_json


def normalized_contacts(profiles: DataFrame) -> DataFrame:
    """``(profile_key, email, email_norm, phone, phone_norm)`` per profile."""
    return profiles.select(
        "profile_key",
        "email",
        email_norm("email").alias("email_norm"),
        "phone",
        phone_norm("phone").alias("phone_norm"),
    )


def shared_contacts(contacts: DataFrame) -> DataFrame:
    """Normalized emails and phones held by two or more profiles, with the
    sorted profile keys. Grouped on the contact value, so the list per value
    is bounded by the profiles that share it."""
    long_form = contacts.select(
        "profile_key",
        F.explode(
            F.array(
                F.struct(F.lit("email").alias("kind"), F.col("email_norm").alias("value")),
                F.struct(F.lit("phone").alias("kind"), F.col("phone_norm").alias("value")),
            )
        ).alias("c"),
    ).select("profile_key", "c.kind", "c.value").where(F.col("value").isNotNull())
    return (
        long_form.groupBy("kind", "value")
        .agg(F.array_sort(F.collect_set("profile_key")).alias("profiles"))
        .withColumn("n", F.size("profiles").cast("bigint"))
        .where(F.col("n") >= 2)
        .select("kind", "value", "n", "profiles")
    )


def provider_census(winners: DataFrame) -> DataFrame:
    """Per top-level tpps key (exact case): profiles carrying it, and how many
    of them hold a truthy value. A repeated key counts once, its last value."""
    parsed = parse_json("tpps")
    as_map = F.try_variant_get(parsed, "$", "map<string,variant>")
    entries = winners.select("profile_key", F.explode(as_map).alias("provider", "value"))
    truthy = ~_json_value_falsy(F.to_json("value"))
    return (
        entries.groupBy("provider")
        .agg(F.count_distinct("profile_key").alias("profiles"), F.count_if(truthy).alias("truthy"))
    )
