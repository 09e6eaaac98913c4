"""Tests of sampled interval coverage against exact integration or a reference simulation."""

from __future__ import annotations

import numpy as np
import pytest

from shelfcast.operators.forecasting import forecast_horizon
from shelfcast.operators.uncertainty import horizon_demand, sampled_intervals
from shelfcast.queries import inputs, serving, serving_sql
from shelfcast.schemas import MODELS
from shelfcast.solvers.futures import Uncertainty
from tests.brute_force import (
    SERIES,
    assert_ordered_bounds,
    predict,
    compute_seasonality,
    to_pandas,
)
from tests.builders import day, make_dataframe, model
from tests.compare import assert_same_rows, run_sql

MODELS_BY_KIND = {
    "mostly noise": model(1, 1, 1),
    "mostly trend": model(2, 1, 2, sigma=0.001, deltas=[0.3] * 25, interval_width=0.8),
    "rare large changes": model(3, 1, 3, sigma=0.001, changepoints=[0.5], deltas=[5.0]),
    "short span": model(4, 1, 4, ds_min=day("2017-11-01"), seasonality_mode="additive"),
    "wide interval": model(5, 1, 5, deltas=[0.1] * 25, interval_width=0.995),
    "one in a million": model(6, 1, 6, deltas=[0.1] * 25, interval_width=0.999999),
    "rare and far out": model(
        7, 1, 7, sigma=0.01, changepoints=[0.5], deltas=[2.0], interval_width=1 - 1e-10
    ),
}


def simulate_paths(model, n_paths: int = 20_000) -> np.ndarray:
    """Simulate sample paths one changepoint at a time, returning a (path, horizon day) array."""
    rng = np.random.default_rng(7)
    days = model.ds_max + np.arange(1, 91)
    t = (days - model.ds_min) / (model.ds_max - model.ds_min)
    trend_shifts = np.zeros((n_paths, 90))
    changepoint_times = np.ones((n_paths, 1))
    while len(model.deltas) and changepoint_times.min() < t[-1]:
        changepoint_times += rng.exponential(
            1 / len(model.deltas), changepoint_times.shape
        )
        slope_changes = rng.laplace(
            0, np.abs(model.deltas).mean(), changepoint_times.shape
        )
        trend_shifts += slope_changes * np.maximum(0, t - changepoint_times)
    seasonal_factor = 1 + compute_seasonality(model, days) * (
        model.seasonality_mode == "multiplicative"
    )
    noise = rng.normal(0, model.sigma, trend_shifts.shape)
    return predict(model, days) + model.y_scale * (
        seasonal_factor * trend_shifts + noise
    )


def exact_exceedance_probability(
    model, days: np.ndarray, margins: np.ndarray
) -> np.ndarray:
    """Return the probability that each day's deviation exceeds its margin.

    Inverts the characteristic function of the deviation (compound Poisson plus normal).
    """
    lead_time = ((days - model.ds_max) / (model.ds_max - model.ds_min))[:, None]
    seasonal_factor = 1 + compute_seasonality(model, days)[:, None] * (
        model.seasonality_mode == "multiplicative"
    )
    step = 8 / model.sigma / 40_000
    u = (np.arange(40_000) + 0.5) * step
    scaled_u = seasonal_factor * np.abs(model.deltas).mean() * u
    log_trend_cf = len(model.deltas) * (
        np.arctan(scaled_u * lead_time) / scaled_u - lead_time
    )
    deviation_cf = np.exp(log_trend_cf - (model.sigma * u) ** 2 / 2)
    sine_kernel = np.sin(u * margins[:, None] / model.y_scale) / u
    return 0.5 - (sine_kernel * deviation_cf).sum(axis=1) * step / np.pi


@pytest.fixture(params=MODELS_BY_KIND)
def one_model(request, spark):
    return make_dataframe(spark, [MODELS_BY_KIND[request.param]], MODELS)


def test_daily_bounds_match_nominal_tail_probability(one_model):
    model_row = to_pandas(one_model).iloc[0]
    intervals = to_pandas(sampled_intervals(one_model))
    nominal_prob = (1 - model_row.interval_width) / 2
    for margins in (
        intervals.yhat - intervals.yhat_lower,
        intervals.yhat_upper - intervals.yhat,
    ):
        tail_probs = exact_exceedance_probability(
            model_row, intervals.ds.to_numpy(), margins.to_numpy()
        )
        assert (
            (nominal_prob / 1.2 < tail_probs) & (tail_probs < 1.2 * nominal_prob)
        ).all()


def test_horizon_demand_p10_and_p90_match_simulation(one_model):
    (row,) = horizon_demand(one_model).collect()
    totals = simulate_paths(to_pandas(one_model).iloc[0]).sum(axis=1)
    assert np.mean(totals < row.total_p10) == pytest.approx(0.1, abs=0.02)
    assert np.mean(totals < row.total_p90) == pytest.approx(0.9, abs=0.02)


def test_closed_form_bounds_match_simulated_standard_deviation(spark):
    models = make_dataframe(
        spark, [MODELS_BY_KIND["mostly trend"] | {"sigma": 0.02}], MODELS
    )
    forecasts = to_pandas(forecast_horizon(models)).sort_values("ds")
    simulated_std = simulate_paths(to_pandas(models).iloc[0]).std(axis=0)
    np.testing.assert_allclose(
        forecasts.yhat_upper - forecasts.yhat, 1.28155 * simulated_std, rtol=0.04
    )


def test_intervals_have_zero_width_without_noise_or_trend_changes(spark):
    models = make_dataframe(
        spark, [model(1, 1, 1, sigma=0.0, deltas=[0.0] * 25)], MODELS
    )
    assert all(
        r.yhat_lower == r.yhat == r.yhat_upper
        for r in sampled_intervals(models).collect()
    )
    (row,) = horizon_demand(models).collect()
    assert row.total_p10 == row.expected_total == row.total_p90


@pytest.mark.parametrize("sigma", [0.0, 1e-9, 50.0])
@pytest.mark.parametrize("rate, size", [(1e-4, 1.0), (0.1, 1e-12), (25.0, 0.3)])
def test_bounds_are_finite_and_monotonic_as_interval_width_approaches_one(
    sigma, rate, size
):
    uncertainty = Uncertainty(0, rate, size, sigma)
    weights = np.linspace(-1, 2, 91)
    half_widths = [
        uncertainty.daily_half_widths(weights, w)
        for w in (1e-9, 0.5, 0.999, 1 - 1e-9, 1 - 1e-16)
    ]
    assert (
        np.isfinite(half_widths).all()
        and (np.diff(half_widths, axis=0, prepend=0) >= 0).all()
    )


def test_interval_and_quantile_queries_are_centred_on_point_forecasts(spark, any_dir):
    columns = [*SERIES, "ds", "yhat"]
    expected = run_sql(serving_sql.FORECAST_COMPONENTS, any_dir).select(columns)
    daily_intervals = serving.sampled_forecast_intervals(spark, any_dir).toArrow()
    assert_same_rows(daily_intervals.select(columns), expected)
    assert_ordered_bounds(to_pandas(daily_intervals))

    totals = to_pandas(serving.horizon_demand_quantiles(spark, any_dir)).sort_values(
        SERIES
    )
    expected_totals = to_pandas(expected).groupby(SERIES).yhat.sum()
    np.testing.assert_allclose(totals.expected_total, expected_totals)
    assert totals.expected_total.between(totals.total_p10, totals.total_p90).all()


@pytest.mark.parametrize("sample", [sampled_intervals, horizon_demand])
def test_sampling_is_independent_of_partitioning(spark, odd_dir, configure, sample):
    baseline = sample(inputs.serving_models(spark, odd_dir)).toArrow()
    configure({"spark.sql.shuffle.partitions": 23})
    assert_same_rows(sample(inputs.serving_models(spark, odd_dir)), baseline)
