"""One profile per person: profiles confirmed to belong together become one.

Confirmed pairs chain, so a person is a connected component of profiles. Orders are
given to the person before they are rolled up, so counts, spend and tags are those of one
customer with all these orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmflow.functions import email_norm
from crmflow.operators import identity, rollups
from crmflow.operators.graphs import connected_components, star_edges
from crmflow.plans.linkage import plain_name
from crmflow.plans.profiles import ProfileBuild, attach_rollups, profile_columns


def all_customers(customers: DataFrame, counter_customers: DataFrame) -> DataFrame:
    """Rows of both tables, with ``seq`` a pair that orders them: of rows with
    the same number, the box-office one is newer."""
    sides = [rows.withColumn("seq", F.struct("seq", F.lit(counter).alias("counter")))
             for rows, counter in ((customers, False), (counter_customers, True))]
    return sides[0].unionByName(sides[1])


def same_email_and_name(profiles: DataFrame) -> DataFrame:
    """Pairs ``(u, v)`` that connect the profiles sharing an email and a name in their
    comparable forms: each with the smallest key among them, so that a value shared
    by many profiles costs one pair for each."""
    named = profiles.select("profile_key", email_norm("email").alias("email"), plain_name("name").alias("name"))
    both = F.when(F.col("email").isNotNull() & F.col("name").isNotNull(), F.struct("email", "name"))
    return star_edges(named.select("profile_key", both.alias("shared")), "profile_key", "shared")


def _first_filled(column: str, rank: Column) -> Column:
    """The best-ranked value that is neither NULL nor '', else the best-ranked one."""
    filled = F.col(column) != ""
    return F.coalesce(F.min_by(F.when(filled, F.col(column)), F.when(filled, rank)), F.min_by(column, rank)).alias(column)


def unified_profiles(build: ProfileBuild, merges: DataFrame) -> DataFrame:
    """Finished profiles, one for each person, with the keys merged into it.

    ``build`` is over ``all_customers``; ``merges(u, v)`` holds pairs of profile keys
    confirmed as one person, of which those naming no profile are ignored. Registered
    profiles come before guests, then the newest. The first gives the key, ids and
    times, and the first with a name, phone or email gives that; a login flag of
    any counts.
    """
    newest = identity.with_profile_key(build.customers).groupBy("profile_key").agg(F.max("seq.seq").alias("newest"))
    persons = connected_components(build.profiles.select(F.col("profile_key").alias("node")), merges)
    members = build.profiles.join(newest, "profile_key").join(persons.withColumnRenamed("node", "profile_key"), "profile_key")
    rank = F.struct(F.col("profile_key").startswith("gid"), -F.coalesce("newest", F.lit(-1)), F.col("profile_key"))
    people = members.groupBy("component").agg(
        *(F.min_by(c, rank).alias(c) for c in ("profile_key", "user_id", "guest_id", "created_at", "updated_at")),
        *(_first_filled(c, rank) for c in ("name", "phone", "email")),
        *(F.max(c).alias(c) for c in ("is_from_guest", "is_oauth_wechat", "is_oauth_qq")),
        F.collect_list("profile_key").alias("keys"),
    ).withColumn("merged_keys", F.array_sort(F.array_remove("keys", F.col("profile_key")))).checkpoint()
    moved = people.select(F.explode("merged_keys").alias("profile_key"), F.col("profile_key").alias("person"))
    orders = build.keyed_orders.join(moved, "profile_key", "left").withColumn("profile_key", F.coalesce("person", "profile_key")).drop("person")
    purchase = rollups.purchase_rollup(orders, build.details, build.bridge, build.categories, build.options)
    status = rollups.status_rollup(orders, build.promoters, build.options)
    finished = attach_rollups(people, purchase, status, build.options).select(*profile_columns(build.options))
    return finished.join(people.select("profile_key", "merged_keys"), "profile_key")
