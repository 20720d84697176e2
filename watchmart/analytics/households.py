"""Group subscribers into households by directly or transitively shared contracts and devices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, lower

from watchmart.functions.text import empty_to_null, spelled_null_to_null
from watchmart.operators.components import connected_components, relabel
from watchmart.operators.joins import lookup_join
from watchmart.operators.reshape import compute_once
from watchmart.workspace import materialize


def link_households(contracts: DataFrame, content: DataFrame) -> DataFrame:
    """Return each subscriber's household ID (the household's minimum `user_id`) and household size.

    Only users and devices linked to at least two contracts are added to the graph, each as a star centered on its
    minimum contract ID. Most contracts share neither, so the graph is much smaller than the logs.
    """
    edges = materialize(_build_edges(contracts, content), "household-links")
    hubs = edges.groupBy("user_id", "box").agg(
        F.min("contract").alias("hub"), count("contract").alias("contracts")
    )
    hubs = materialize(
        hubs.filter("user_id IS NOT NULL OR contracts > 1"), "household-hubs"
    )
    star_edges = lookup_join(
        edges, hubs.filter("contracts > 1"), ["user_id", "box"], null_safe=True
    )
    components = connected_components(
        star_edges.select("hub", "contract").toDF("a", "b")
    )

    owners = hubs.filter("user_id IS NOT NULL").select("user_id", "hub")
    members = materialize(relabel(owners, "hub", components), "household-members")
    households = members.groupBy("hub").agg(
        F.min("user_id").alias("least_user"), count("*").alias("users")
    )
    return lookup_join(members, households, ["hub"], "left").select(
        "user_id",
        coalesce("least_user", "user_id").alias("household_id"),
        coalesce("users", lit(1)).alias("household_size"),
    )


def _build_edges(contracts: DataFrame, content: DataFrame) -> DataFrame:
    """Return distinct edges from a `contract` to a `user_id` or `box` (MAC address). A user's contract may be null."""
    owner_edges = contracts.select(
        _nullify_placeholders("contract").alias("contract"), "user_id"
    )
    contract_macs = contracts.select("contract", "mac").union(
        content.select("contract", "mac_address")
    )
    normalized = compute_once(contract_macs, {"box": lower("mac")}).select(
        "contract", "box"
    )
    device_edges = normalized.filter(
        _nullify_placeholders("contract").isNotNull()
        & _nullify_placeholders("box").isNotNull()
    )
    return owner_edges.unionByName(device_edges, allowMissingColumns=True).distinct()


def _nullify_placeholders(column: str) -> Column:
    """Replace placeholder IDs with null so they do not merge unrelated users into one giant household."""
    return spelled_null_to_null(empty_to_null(column))
