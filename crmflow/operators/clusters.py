"""Identity clusters: profiles that are probably one person.

Two profiles are linked when their current rows share a guest id, when one's
guest id is claimed by the other (the guest alias), or when they share a
normalized email or phone. Clusters are the connected components of those
links, found by ``graphs.connected_components``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmflow.functions import id_present
from crmflow.operators.contacts import normalized_contacts
from crmflow.operators.graphs import connected_components, star_edges


def identity_edges(profiles: DataFrame, aliases: DataFrame) -> DataFrame:
    """``(u, v)`` profile-key links from shared guest ids, guest aliases and
    shared normalized contacts."""
    guests = profiles.where(id_present("guest_id")).select("profile_key", "guest_id")
    contacts = normalized_contacts(profiles)
    claimed = guests.join(aliases, "guest_id").select(F.col("profile_key").alias("u"), F.col("alias_key").alias("v"))
    return (
        star_edges(guests, "profile_key", "guest_id")
        .unionByName(claimed)
        .unionByName(star_edges(contacts, "profile_key", "email_norm"))
        .unionByName(star_edges(contacts, "profile_key", "phone_norm"))
    )


def identity_clusters(profiles: DataFrame, aliases: DataFrame) -> DataFrame:
    """``(profile_key, cluster_id, cluster_size)``: each profile with the
    smallest profile key of its cluster and the cluster's profile count."""
    comp = connected_components(profiles.select(F.col("profile_key").alias("node")), identity_edges(profiles, aliases))
    sizes = comp.groupBy("component").agg(F.count("*").alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("profile_key"), F.col("component").alias("cluster_id"), "cluster_size"
    )
