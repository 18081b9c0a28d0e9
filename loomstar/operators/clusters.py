"""Probable duplicate factories: members linked by near-identical names or shared sites,
grouped into connected components.

Links come from groups, never from pairs: every member whose name reduces to the same
letters and digits is in one group, and so is every member of one supplier group with facts
at one canonical site. Each member is linked with the first of its group, so a large group
costs linear work, and components are found in rounds that grow with the logarithm of the
longest chain of groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstar.operators.components import connected_components
from loomstar.session import cut_lineage


def _site_key():
    return F.concat_ws(
        "\u0001",
        F.lower(F.trim("address")),
        F.upper(F.trim(F.substring_index("city", "/", 1))),
        F.lower(F.trim("state")),
        F.trim("postal_code"),
        F.upper(F.trim("country")),
        F.upper(F.trim("region")),
    )


def factory_memberships(dim_factory: DataFrame, dim_location: DataFrame, facts: DataFrame) -> DataFrame:
    """(factory_id, group) pairs: a name group per member, a site group per supplier and site."""
    by_name = dim_factory.select(
        "factory_id", F.concat(F.lit("n:"), F.regexp_replace(F.upper("factory_name"), "[^A-Z0-9]", "")).alias("grp")
    )
    sites = (
        facts.select("factory_id", "location_id")
        .dropna()
        .distinct()
        .join(dim_location.select("location_id", _site_key().alias("site")), "location_id")
        .join(
            dim_factory.filter(F.col("supplier_group").isNotNull()).select(
                "factory_id", F.upper(F.trim("supplier_group")).alias("sg")
            ),
            "factory_id",
        )
        .select("factory_id", F.concat(F.lit("s:"), F.col("sg"), F.lit("\u0001"), F.col("site")).alias("grp"))
    )
    return by_name.unionByName(sites).distinct()


def member_labels(memberships: DataFrame) -> DataFrame:
    """(node, label) where label is the smallest member id in the member's component."""
    members = cut_lineage(memberships.select(F.col("factory_id").alias("node"), "grp").distinct())
    first = members.groupBy("grp").agg(F.min("node").alias("b"))
    joined = connected_components(members.join(first, "grp").select(F.col("node").alias("a"), "b"))
    return (
        members.select("node").distinct().join(joined, "node", "left")
        .select("node", F.coalesce("component", "node").alias("label"))
    )


def factory_member_clusters(dim_factory: DataFrame, dim_location: DataFrame, facts: DataFrame) -> DataFrame:
    labels = member_labels(factory_memberships(dim_factory, dim_location, facts))
    sized = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        dim_factory.select(F.col("factory_id").alias("node"))
        .join(labels, "node", "left")
        .join(sized, "label", "left")
        .select(
            F.col("node").alias("factory_id"),
            F.coalesce("label", "node").alias("cluster_id"),
            F.coalesce("cluster_size", F.lit(1)).cast("long").alias("cluster_size"),
        )
    )
