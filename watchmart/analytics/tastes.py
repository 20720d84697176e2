"""Cluster contracts by their share of watch time per content type."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    desc,
    expr,
    greatest,
    lit,
)

from watchmart.models.content import DURATION_COLUMNS
from watchmart.workspace import materialize

SHARE_COLUMNS = [
    name.replace("duration_", "share_") for name in DURATION_COLUMNS.values()
]

Centroids = Sequence[Sequence[float]]


def compute_taste_shares(stats: DataFrame) -> DataFrame:
    """Compute each content type's share of a contract's positive watch time, excluding contracts with none."""
    durations = [
        greatest(name, lit(0)).cast("double") for name in DURATION_COLUMNS.values()
    ]
    total = sum(durations)
    return stats.filter(total > 0).select(
        "contract",
        *(
            (seconds / total).alias(name)
            for seconds, name in zip(durations, SHARE_COLUMNS)
        ),
    )


def cluster_tastes(
    shares: DataFrame, tolerance: float = 0.002, max_passes: int = 500
) -> DataFrame:
    """Add a `cluster_id` using k-means, with one cluster per content type.

    Centroids are initialized to one-hot vectors rather than at random, which converges quickly and keeps cluster
    IDs and their meaning stable across runs. Each iteration computes the new centroids in a single aggregation.
    Raises `RuntimeError` if any centroid still moves by more than `tolerance` after `max_passes` iterations.
    """
    shares = materialize(shares, "taste-shares")
    centroids: Centroids = [
        [float(name == dominant_col) for name in SHARE_COLUMNS]
        for dominant_col in SHARE_COLUMNS
    ]
    for _iteration in range(max_passes):
        previous = centroids
        centroids = _update_centroids(shares, centroids)
        if max(map(math.dist, previous, centroids)) <= tolerance:
            return _assign_clusters(shares, centroids).drop("distance")
    raise RuntimeError(f"the clusters have not settled after {max_passes} passes")


def _assign_clusters(shares: DataFrame, centroids: Centroids) -> DataFrame:
    distances = shares.withColumn(
        "distances", array(*map(_squared_distance, centroids))
    )
    min_distance = array_min("distances")
    cluster_id = (array_position("distances", min_distance) - 1).cast("int")
    return distances.withColumns(
        {"cluster_id": cluster_id, "distance": min_distance}
    ).drop("distances")


def _squared_distance(centre: Sequence[float]) -> Column:
    return expr(
        " + ".join(
            f"pow({name} - {value!r}D, 2)" for name, value in zip(SHARE_COLUMNS, centre)
        )
    )


def _update_centroids(shares: DataFrame, centroids: Centroids) -> Centroids:
    assigned = _assign_clusters(shares, centroids)
    new_centroids = {
        row[0]: row[1:]
        for row in assigned.groupBy("cluster_id").avg(*SHARE_COLUMNS).collect()
    }
    empty_clusters = [
        cluster_id
        for cluster_id in range(len(centroids))
        if cluster_id not in new_centroids
    ]
    if empty_clusters and (
        outlier := assigned.filter("distance > 1e-12")
        .orderBy(desc("distance"), *SHARE_COLUMNS)
        .first()
    ):
        # Reinitialize one empty cluster at the contract farthest from its assigned centroid.
        new_centroids[empty_clusters[0]] = [outlier[name] for name in SHARE_COLUMNS]
    return [
        new_centroids.get(cluster_id, centroid)
        for cluster_id, centroid in enumerate(centroids)
    ]
