"""Test that sketch estimates and clustering results stay within their stated error bounds."""

from __future__ import annotations

import math

import numpy as np
import pytest

from shelfcast.operators.clustering import cluster_seasonal_profiles
from shelfcast.operators.feed_quality import active_series_by_month
from shelfcast.queries import accuracy, accuracy_sql, inputs, sales, sales_sql, serving
from shelfcast.schemas import MODELS
from tests.brute_force import SERIES, to_sorted_tuples, to_pandas
from tests.builders import make_dataframe, model
from tests.compare import assert_same_rows, run_sql


def test_active_series_count_is_exact_at_low_cardinality(spark, any_dir):
    exact = run_sql(sales_sql.ACTIVE_SERIES, any_dir)
    assert_same_rows(sales.approx_active_series(spark, any_dir), exact)


def test_high_cardinality_estimate_is_accurate_and_ignores_duplicates(spark):
    records = spark.range(300_000).selectExpr(
        "DATE '2017-05-09' AS date", "id % 6 AS store", "id div 6 AS item", "1 AS sales"
    )
    (row,) = active_series_by_month(records).collect()
    assert (row.n_series, row.n_stores, row.n_items) == pytest.approx(
        (300_000, 6, 50_000), 0.04
    )
    (with_duplicates,) = active_series_by_month(
        records.union(records).repartition(5)
    ).collect()
    assert with_duplicates.asDict() == row.asDict() | {"n_records": 600_000}


def test_error_quantiles_are_within_half_a_percent_in_rank(spark, any_dir):
    exact = run_sql(accuracy_sql.SORTED_ERRORS, any_dir).to_pylist()
    errors_by_key = {
        (row["training_date"], row["store"]): row["errors"] for row in exact
    }
    rows = accuracy.approx_error_quantiles(spark, any_dir).collect()

    assert len(rows) == len(errors_by_key)
    for row in rows:
        errors = errors_by_key[row.training_date, row.store]
        assert (row.n_days, row.max_error) == (len(errors), errors[-1])
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = max(math.floor((quantile - 0.005) * len(errors)) - 1, 0)
            max_rank = min(math.ceil((quantile + 0.005) * len(errors)), len(errors) - 1)
            assert errors[min_rank] <= estimate <= errors[max_rank]


def best_kmeans_cost(points: np.ndarray) -> float:
    """Return the lowest k-means cost over 100 random restarts."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(100):
        centroids = rng.permutation(points)[:8]
        for _ in range(15):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def test_seasonal_clusters_converge_with_low_cost(spark, any_dir):
    rows = to_pandas(serving.cluster_seasonal_profiles(spark, any_dir)).sort_values(
        SERIES
    )
    is_comparable = (
        "seasonality_mode = 'multiplicative' AND size(weekly) = 6 AND size(yearly) = 20"
    )
    models = to_pandas(
        inputs.serving_models(spark, any_dir).where(is_comparable).sort(*SERIES)
    )
    assert to_sorted_tuples(rows, SERIES) == to_sorted_tuples(models, SERIES)
    assert rows.group_no.between(0, 7).all()

    points = np.hstack([np.stack(models.weekly), np.stack(models.yearly)])
    centroids = {
        label: points[rows.group_no == label].mean(axis=0)
        for label in set(rows.group_no)
    }
    assigned_dist = ((points - [centroids[label] for label in rows.group_no]) ** 2).sum(
        axis=1
    )
    nearest_dist = (
        ((points[:, None] - list(centroids.values())) ** 2).sum(axis=2).min(axis=1)
    )
    np.testing.assert_allclose(rows.distance, assigned_dist, atol=1e-12)
    assert np.mean(assigned_dist <= nearest_dist + 1e-12) >= 0.98
    assert assigned_dist.sum() <= 1.2 * best_kmeans_cost(points) + 1e-12


def test_outliers_form_singleton_clusters_regardless_of_partitioning(spark):
    levels = [0.1 * (n % 5) + 1e-4 * (n % 7) for n in range(3000)] + [
        50.0,
        -50.0,
        200.0,
    ]
    models = [model(n, 1, n, weekly=[level] * 6) for n, level in enumerate(levels)]
    clustered = cluster_seasonal_profiles(
        make_dataframe(spark, models, MODELS)
    ).toArrow()
    assert sorted(to_pandas(clustered).group_no.value_counts()) == [1, 1, 1] + [600] * 5
    reordered = make_dataframe(spark, models[::-1], MODELS).repartition(3)
    assert_same_rows(cluster_seasonal_profiles(reordered), clustered)
