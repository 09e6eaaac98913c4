"""Tests for the numerical solvers on series with known ground truth. Spark is not required."""

from __future__ import annotations

import itertools
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.settings import ADDITIVE, MULTIPLICATIVE, ModelSettings
from shelfcast.solvers.centres import nearest_centres, init_centres
from shelfcast.solvers.lasso import solve_partial_lasso
from shelfcast.solvers.seasonal import fit_seasonal_model
from shelfcast.solvers.weekday import find_outliers, fit_trend_times_weekday
from tests.brute_force import predict, rms

FOUR_YEARS = np.arange(16071, 16071 + 1461)

series_strategy = st.dictionaries(
    st.integers(16000, 16060) | st.integers(-700_000, 2_900_000),
    st.integers(-3, 3) | st.integers(-(2**40), 2**40),
    min_size=2,
    max_size=60,
).map(
    lambda y_by_day: (
        np.array(sorted(y_by_day)),
        np.array([y_by_day[d] for d in sorted(y_by_day)], float),
    )
)


def fit_model(days: np.ndarray, y: np.ndarray, **overrides) -> SimpleNamespace:
    model_settings = ModelSettings(**overrides)
    params = fit_seasonal_model(days, y, model_settings)
    date_range = {"ds_min": days[0], "ds_max": days[-1]}
    return SimpleNamespace(
        **params, **date_range, seasonality_mode=model_settings.seasonality_mode
    )


def make_ground_truth_model(mode: str) -> SimpleNamespace:
    return SimpleNamespace(
        ds_min=FOUR_YEARS[0],
        ds_max=FOUR_YEARS[-1],
        y_scale=100.0,
        m=1.0,
        k=1.0,
        changepoints=[0.48],
        deltas=[-1.5],
        weekly=[0.2, -0.1, 0.0, 0.05, 0.0, 0.0],
        yearly=[0.3, 0.1, -0.1] + [0.0] * 17,
        seasonality_mode=mode,
    )


@pytest.mark.parametrize("mode", [MULTIPLICATIVE, ADDITIVE])
@pytest.mark.parametrize("noise", [0.0, 5.0])
def test_fit_recovers_and_extrapolates_ground_truth_model(mode, noise):
    true_model = make_ground_truth_model(mode)
    y = predict(true_model, FOUR_YEARS) + np.random.default_rng(1).normal(
        0, noise, len(FOUR_YEARS)
    )
    model = fit_model(FOUR_YEARS, y, seasonality_mode=mode)

    horizon = FOUR_YEARS[-1] + np.arange(1, 91)
    assert rms(predict(model, horizon) - predict(true_model, horizon)) < 0.1 + noise / 3
    assert model.sigma * model.y_scale == pytest.approx(noise, abs=0.1, rel=0.05)
    scale_ratio = model.y_scale / true_model.y_scale if mode == ADDITIVE else 1
    np.testing.assert_allclose(model.weekly * scale_ratio, true_model.weekly, atol=0.01)
    np.testing.assert_allclose(model.yearly * scale_ratio, true_model.yearly, atol=0.01)
    assert model.changepoints[np.abs(model.deltas).argmax()] == pytest.approx(
        0.48, abs=0.02
    )


def test_fit_without_changepoints_or_seasonality_matches_least_squares():
    days = np.delete(FOUR_YEARS, np.s_[200:500])
    y = 40 + 0.1 * (days - days[0]) + np.random.default_rng(2).normal(0, 4, len(days))
    model = fit_model(
        days, y, max_changepoints=0, weekly_seasonality=False, yearly_seasonality=False
    )
    np.testing.assert_allclose(
        predict(model, days), np.polyval(np.polyfit(days, y, 1), days), 1e-5
    )


@pytest.mark.parametrize("n_days", [60, 150, 300])
def test_extrapolation_is_stable_with_less_than_one_year_of_history(n_days):
    days = FOUR_YEARS[:n_days]
    model = fit_model(days, np.random.default_rng(3).normal(50, 8, n_days))
    np.testing.assert_allclose(
        predict(model, days[-1] + np.arange(1, 91)), 50, rtol=0.3
    )


@pytest.mark.parametrize("level", [0.0, 7.0, -7.0, 4e9])
@pytest.mark.parametrize("n_days", [2, 3, 800])
def test_constant_series_yields_constant_forecast(level, n_days):
    days = FOUR_YEARS[:n_days]
    model = fit_model(days, np.full(n_days, level))
    np.testing.assert_allclose(
        predict(model, days[-1] + np.arange(1, 91)), level, rtol=1e-3
    )


@settings(deadline=None, max_examples=200, derandomize=True)
@given(series_strategy, st.sampled_from([MULTIPLICATIVE, ADDITIVE]))
def test_forecast_is_finite_and_sigma_equals_scaled_rmse(series, mode):
    days, y = series
    model = fit_model(days, y, seasonality_mode=mode)
    assert np.isfinite(predict(model, days[-1] + np.arange(1, 91))).all()
    assert model.sigma == pytest.approx(
        rms(y - predict(model, days)) / model.y_scale, abs=1e-6
    )


@pytest.mark.parametrize("seed", range(10))
def test_lasso_matches_exhaustive_sign_pattern_search(seed):
    rng = np.random.default_rng(seed)
    features = rng.normal(size=(7, 30)).cumsum(axis=0)
    gram = features @ features.T
    moment = features @ rng.normal(size=30)
    penalty = 2.0

    def objective(x: np.ndarray) -> float:
        return x @ gram @ x / 2 - moment @ x + penalty * np.abs(x[:5]).sum()

    def solve_for_signs(signs: tuple) -> np.ndarray:
        active = np.flatnonzero([*signs, 1, 1])
        x = np.zeros(7)
        rhs = moment - penalty * np.array([*signs, 0, 0])
        x[active] = np.linalg.solve(gram[np.ix_(active, active)], rhs[active])
        return x

    expected = min(
        map(solve_for_signs, itertools.product((-1, 0, 1), repeat=5)), key=objective
    )
    for initial_coefs in (np.zeros(5), rng.normal(size=5)):
        actual = solve_partial_lasso(gram, moment, penalty, initial_coefs)
        np.testing.assert_allclose(actual, expected, atol=1e-8)


@pytest.mark.parametrize(
    "intercept, slope", [(30.0, 0.2), (5.0, 0.0), (80.0, -0.5), (-9.0, 1.0)]
)
def test_trend_times_weekday_fit_recovers_noise_free_parameters(intercept, slope):
    days = FOUR_YEARS[:200]
    factors = np.array([0.7, 0.8, 0.9, 1.0, 1.1, 1.2, 1.3])
    daily_factors = factors[
        [day.weekday() for day in days.astype("datetime64[D]").tolist()]
    ]
    result = fit_trend_times_weekday(
        days, (intercept + slope * (days - days[0])) * daily_factors
    )
    assert (result["intercept"], result["slope"]) == pytest.approx(
        (intercept, slope), abs=1e-8
    )
    np.testing.assert_allclose(result["factors"], factors)
    assert result["rmse"] < 1e-9


def test_outlier_masked_by_larger_spike_is_detected_on_second_pass():
    y = 10.0 + np.arange(280) % 2
    y[[50, 100]] = 1e6, 100
    outliers = find_outliers(FOUR_YEARS[:280], y)
    assert [(outlier["position"], outlier["round_no"]) for outlier in outliers] == [
        (50, 1),
        (100, 2),
    ]
    assert (
        find_outliers(np.delete(FOUR_YEARS[:280], [50, 100]), np.delete(y, [50, 100]))
        == []
    )


def test_trimming_removes_spike_but_preserves_intermittent_demand():
    rng = np.random.default_rng(5)
    days = FOUR_YEARS[:730]
    y = (rng.random(730) < 0.07) * rng.integers(1, 4, 730).astype(float)
    y_with_spike = np.where(np.arange(730) == 700, 400, y)
    model = fit_model(days, y_with_spike, trim_outliers=True)
    assert predict(model, days[-1] + np.arange(1, 91)).mean() == pytest.approx(
        y.mean(), rel=0.4
    )
    assert model.sigma * model.y_scale == pytest.approx(y.std(), rel=0.1)


def test_init_centres_covers_low_weight_cluster():
    points = np.repeat(10 * np.eye(8), 5, axis=0) + np.random.default_rng(4).normal(
        0, 0.1, (40, 8)
    )
    weights = np.repeat([1.0] + [100.0] * 7, 5)
    labels = nearest_centres(points, init_centres(points, weights, 8))[0].reshape(8, 5)
    assert sorted(labels[:, 0]) == list(range(8))
    assert (labels == labels[:, :1]).all()


@pytest.mark.parametrize(
    "changes",
    [
        {"growth": "logistic"},
        {"daily_seasonality": True},
        {"interval_width": 1.0},
        {"seasonality_mode": "both"},
        {"max_changepoints": -1},
    ],
)
def test_unsupported_settings_raise_value_error(changes):
    with pytest.raises(ValueError):
        ModelSettings(**changes)
