"""Cluster series by the seasonal profiles of their models, using k-means.

Initialization follows "Scalable K-Means++" (Bahmani et al., 2012): Spark samples a few candidates
and aggregates all series by nearest candidate, and the initial centroids are chosen from those
aggregates. Lloyd's algorithm then runs on Spark. Unlike the built-in k-means, sampling uses a hash
of the series keys, so clusters don't depend on the file layout. The best of many initializations
is used, because a single one often merges two true clusters. Only a fixed number of candidates and
means is collected to the driver.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    col,
    concat,
    count,
    count_if,
    desc,
    from_json,
    get,
    lit,
    log,
    pmod,
    size,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from shelfcast.session import cached
from shelfcast.settings import MULTIPLICATIVE, SERIES_KEYS, WEEKLY, YEARLY
from shelfcast.solvers.centres import init_centres

N_GROUPS = 8

_PROFILE_LENGTH = WEEKLY.n_terms + YEARLY.n_terms
_SAMPLING_ROUNDS = 2
_CANDIDATES_PER_GROUP = 6
_CONVERGENCE_THRESHOLD = 0.005


def cluster_seasonal_profiles(
    models: DataFrame, n_clusters: int = N_GROUPS
) -> DataFrame:
    """Return each series' cluster (``group_no``) and squared ``distance`` to the cluster mean.

    A profile is the weekly and yearly coefficients of a multiplicative model. These are relative
    to the trend, so they are comparable across volumes. Series with other models are excluded.
    """
    eligible = models.filter(
        (col("seasonality_mode") == MULTIPLICATIVE)
        & (size("weekly") == WEEKLY.n_terms)
        & (size("yearly") == YEARLY.n_terms)
    )
    profiles = eligible.select(
        *SERIES_KEYS, concat("weekly", "yearly").alias("profile")
    )
    with cached(profiles):
        centroids, means = _run_kmeans(profiles, _init_centroids(profiles, n_clusters))

    assigned = profiles.withColumn("group_no", _nearest_centroid(centroids)["group_no"])
    distance = _squared_distance(get(_centroids_literal(means), "group_no"))
    return assigned.select(*SERIES_KEYS, "group_no", distance.alias("distance"))


def _init_centroids(profiles: DataFrame, n_clusters: int) -> np.ndarray:
    """Choose initial centroids by sampling candidates, weighted by distance to earlier ones."""
    candidates = np.zeros((1, _PROFILE_LENGTH))
    for round_idx in range(_SAMPLING_ROUNDS):
        uniform = (pmod(xxhash64(*SERIES_KEYS, lit(round_idx)), 2**32) + 0.5) / 2**32
        priority = _nearest_centroid(candidates)["distance"] / -log(uniform)
        ranked = profiles.withColumn("priority", priority).orderBy(
            desc("priority"), *SERIES_KEYS
        )
        sampled = ranked.limit(n_clusters * _CANDIDATES_PER_GROUP).collect()
        candidates = np.unique([*candidates, *(row.profile for row in sampled)], axis=0)
    means, sizes, _ = _update_centroids(profiles, candidates, candidates)
    return (
        init_centres(means[sizes > 0], sizes[sizes > 0], n_clusters)
        if sizes.any()
        else means
    )


def _run_kmeans(
    profiles: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm and return the centroids and their clusters' means.

    Stops when the fraction of reassigned series is at most ``_CONVERGENCE_THRESHOLD``. Every
    iteration that reassigns a series lowers the total distance, so the loop terminates.
    """
    means, _, _ = _update_centroids(profiles, centroids, centroids)
    while True:
        next_means, sizes, n_moved = _update_centroids(profiles, means, centroids)
        if n_moved <= _CONVERGENCE_THRESHOLD * sizes.sum():
            return centroids, means
        centroids, means = means, next_means


def _update_centroids(
    profiles: DataFrame, centroids: np.ndarray, previous_centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Compute cluster means, cluster sizes and the number of reassigned series in one pass."""
    assigned = profiles.select(
        "profile",
        _nearest_centroid(centroids)["group_no"].alias("group_no"),
        _nearest_centroid(previous_centroids)["group_no"].alias("former_no"),
    )
    cluster_stats = assigned.groupBy("group_no").agg(
        array(*(avg(get("profile", i)) for i in range(_PROFILE_LENGTH))).alias("mean"),
        count("*").alias("size"),
        count_if(col("group_no") != col("former_no")).alias("n_moved"),
    )
    means = centroids.copy()
    sizes = np.zeros(len(centroids))
    n_moved = 0
    for cluster in cluster_stats.collect():
        means[cluster.group_no], sizes[cluster.group_no] = cluster.mean, cluster.size
        n_moved += cluster.n_moved
    return means, sizes, n_moved


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the nearest centroid's squared ``distance`` and ``group_no`` (the lowest on ties)."""

    def to_distance_struct(centroid: Column, group_no: Column) -> Column:
        return struct(
            _squared_distance(centroid).alias("distance"), group_no.alias("group_no")
        )

    return array_min(transform(_centroids_literal(centroids), to_distance_struct))


def _squared_distance(centroid: Column) -> Column:
    diffs = zip_with("profile", centroid, lambda x, y: x - y)
    return aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)


def _centroids_literal(centroids: np.ndarray) -> Column:
    """Encode all centroids as one literal, so the query plan doesn't grow with their number."""
    return from_json(lit(json.dumps(centroids.tolist())), "array<array<double>>")
