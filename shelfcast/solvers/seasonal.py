"""Fit a piecewise-linear trend with Fourier seasonality to one daily series.

The model and its priors follow Taylor and Letham, "Forecasting at Scale" (2017). Time is scaled
to [0, 1] and sales to [-1, 1]. ``days`` holds strictly increasing days since 1970-01-01.
Coefficient vectors are ordered: deltas, k, m, seasonal terms.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from shelfcast.settings import (
    CHANGEPOINT_PERCENT,
    MAX_CHANGEPOINTS,
    MIN_DAYS_TO_FIT,
    MULTIPLICATIVE,
    WEEKLY,
    YEARLY,
    ModelSettings,
    Season,
)
from shelfcast.solvers.lasso import solve_partial_lasso
from shelfcast.solvers.weekday import find_outliers

# Prior scales: Laplace for the slope changes, normal for the others. The prior of k and m is
# centred on the least-squares line, so that a constant or linear series is fitted exactly.
DELTA_PRIOR = 0.05
TREND_PRIOR = 5.0
SEASON_PRIOR = 10.0
PARTIAL_SEASON_PRIOR = 0.1

# The additive fit fixes the scaled noise at this level, which makes its objective convex.
FIXED_NOISE = 0.1

_MIN_NOISE = 1e-3
_STEP_LENGTHS = 0.5 ** np.arange(20)
_CONVERGENCE_TOLERANCE_PER_DAY = 1e-5

_cycle_terms_cache: dict[str, np.ndarray] = {}


def fit_seasonal_model(
    days: np.ndarray, y: np.ndarray, settings: ModelSettings
) -> dict:
    """Return the maximum a posteriori (MAP) fit, or only ``y_scale`` if the series is too short."""
    if len(days) < MIN_DAYS_TO_FIT:
        return {"y_scale": _max_abs_scale(y)}
    t = (days - days[0]) / (days[-1] - days[0])
    if settings.trim_outliers and y.any():
        spike_indices = _detect_spikes(days, y)
        days, t, y = (np.delete(values, spike_indices) for values in (days, t, y))
    y_scale = _max_abs_scale(y)
    changepoints = _changepoints(t, settings.max_changepoints)
    seasons = settings.seasons
    prior_scales = [TREND_PRIOR] * 2
    for season in seasons:
        prior_scales += [_season_prior(days, season)] * season.n_terms
    coefficients, squared_error = _maximise_posterior(
        _trend_terms(t, changepoints),
        _seasonal_terms(days, seasons),
        y / y_scale,
        precision=np.concatenate(
            [np.zeros_like(changepoints), np.power(prior_scales, -2)]
        ),
        multiplicative=settings.seasonality_mode == MULTIPLICATIVE,
    )
    return {
        "y_scale": y_scale,
        "sigma": np.sqrt(squared_error / len(y)),
        "changepoints": changepoints,
        **_coefficients_to_dict(coefficients, len(changepoints), seasons),
    }


def fit_additive_optimum(days: np.ndarray, y: np.ndarray) -> dict:
    """Compute the exact optimum of the additive model, with changepoints evenly spaced in time.

    The objective is the negative log posterior at noise ``FIXED_NOISE``, with k and m unpenalised.
    """
    y = y / _max_abs_scale(y)
    t = (days - days[0]) / (days[-1] - days[0])
    n, seasons = MAX_CHANGEPOINTS, (WEEKLY, YEARLY)
    changepoints = np.arange(1, n + 1) * (CHANGEPOINT_PERCENT / 100 / n)
    terms = np.vstack([_trend_terms(t, changepoints), _seasonal_terms(days, seasons)])
    precision = np.where(np.arange(len(terms)) < n + 2, 0.0, SEASON_PRIOR**-2)
    variance = FIXED_NOISE**2
    gram = terms @ terms.T + np.diag(variance * precision)
    coefficients = solve_partial_lasso(
        gram, terms @ y, variance / DELTA_PRIOR, np.zeros(n)
    )
    residuals = y - coefficients @ terms
    objective = residuals @ residuals / (2 * variance) + _prior_cost(
        coefficients, precision, n
    )
    return {"objective": objective, **_coefficients_to_dict(coefficients, n, seasons)}


class _Estimate(NamedTuple):
    coefficients: np.ndarray
    trend: np.ndarray
    season: np.ndarray
    squared_error: float
    variance: float
    cost: float


def _maximise_posterior(
    trend_terms: np.ndarray,
    seasonal_terms: np.ndarray,
    y: np.ndarray,
    precision: np.ndarray,
    multiplicative: bool,
) -> tuple[np.ndarray, float]:
    """Run damped Gauss-Newton from the least-squares line, re-estimating the noise at each step.

    Stops when the improvement drops below a fixed tolerance. The cost is bounded below, so
    termination is guaranteed.
    """
    n_days, n_trend = len(y), len(trend_terms)
    n_deltas = n_trend - 2
    linear_terms = trend_terms[n_deltas:]
    initial = np.zeros(len(precision))
    initial[n_deltas:n_trend] = np.linalg.solve(
        linear_terms @ linear_terms.T, linear_terms @ y
    )

    def evaluate(coefficients: np.ndarray) -> _Estimate:
        trend = coefficients[:n_trend] @ trend_terms
        season = coefficients[n_trend:] @ seasonal_terms
        residuals = y - (trend * (1 + season) if multiplicative else trend + season)
        squared_error = residuals @ residuals
        variance = max(squared_error / n_days, _MIN_NOISE**2)
        neg_log_likelihood = (n_days * np.log(variance) + squared_error / variance) / 2
        cost = neg_log_likelihood + _prior_cost(
            coefficients - initial, precision, n_deltas
        )
        return _Estimate(coefficients, trend, season, squared_error, variance, cost)

    best = evaluate(initial)
    jacobian = np.vstack([trend_terms, seasonal_terms])
    target = y
    while True:
        if multiplicative:
            np.multiply(trend_terms, 1 + best.season, out=jacobian[:n_trend])
            np.multiply(seasonal_terms, best.trend, out=jacobian[n_trend:])
            target = y + best.trend * best.season
        current, cost, ridge = best.coefficients, best.cost, best.variance * precision
        gram = jacobian @ jacobian.T + np.diag(ridge)
        moment = jacobian @ target + ridge * initial
        optimum = solve_partial_lasso(
            gram, moment, best.variance / DELTA_PRIOR, current[:n_deltas]
        )
        for step_length in _STEP_LENGTHS:
            candidate = evaluate(current + step_length * (optimum - current))
            if candidate.cost <= cost:
                best = candidate
                break
        has_improved = cost - best.cost >= _CONVERGENCE_TOLERANCE_PER_DAY * n_days
        if not has_improved:
            return best.coefficients, best.squared_error


def _detect_spikes(days: np.ndarray, y: np.ndarray) -> list[int]:
    """Return outlier indices, flagging a nonzero day only if it is an outlier among nonzero days too.

    Otherwise, every sale in an intermittent-demand series would be flagged.
    """
    nonzero = np.flatnonzero(y)
    nonzero_outliers = {
        nonzero[outlier["position"]]
        for outlier in find_outliers(days[nonzero], y[nonzero])
    }
    outliers = (outlier["position"] for outlier in find_outliers(days, y))
    return [
        position
        for position in outliers
        if position in nonzero_outliers or y[position] == 0
    ]


def _prior_cost(
    coefficients: np.ndarray, precision: np.ndarray, n_deltas: int
) -> float:
    return (
        precision @ coefficients**2 / 2
        + np.abs(coefficients[:n_deltas]).sum() / DELTA_PRIOR
    )


def _season_prior(days: np.ndarray, season: Season) -> float:
    """Return the prior scale: wide if the data covers the period, narrower as the largest gap grows.

    Fourier terms can oscillate unconstrained over the unobserved part of the period, which is
    exactly where the forecast falls for a series with less than a year of history.
    """
    phases = np.sort(days % season.period_days)
    max_gap = np.diff(phases, append=phases[0] + season.period_days).max()
    if max_gap <= season.period_days / season.n_terms:
        return SEASON_PRIOR
    return PARTIAL_SEASON_PRIOR * (1 - (max_gap - 1) / season.period_days) ** 2


def _max_abs_scale(y: np.ndarray) -> float:
    return float(np.abs(y).max()) or 1.0


def _changepoints(t: np.ndarray, max_changepoints: int) -> np.ndarray:
    last_index = len(t) * CHANGEPOINT_PERCENT // 100 - 1
    n_changepoints = max(min(max_changepoints, last_index), 0)
    return t[np.linspace(0, last_index, n_changepoints + 1)[1:].round().astype(int)]


def _trend_terms(t: np.ndarray, changepoints: np.ndarray) -> np.ndarray:
    return np.vstack([np.maximum(t - changepoints[:, None], 0.0), t, np.ones_like(t)])


def _seasonal_terms(days: np.ndarray, seasons: tuple[Season, ...]) -> np.ndarray:
    """Build the Fourier terms, one row per sine or cosine, caching each season's full cycle."""
    blocks = [np.empty((0, len(days)))]
    for season in seasons:
        if season.name not in _cycle_terms_cache:
            harmonic_days = np.outer(
                np.arange(1, season.harmonics + 1), np.arange(season.cycle_days)
            )
            angles = 2 * np.pi * harmonic_days / season.period_days
            pairs = np.stack([np.sin(angles), np.cos(angles)], axis=1)
            _cycle_terms_cache[season.name] = pairs.reshape(season.n_terms, -1)
        blocks.append(
            _cycle_terms_cache[season.name].take(days % season.cycle_days, axis=1)
        )
    return np.vstack(blocks)


def _coefficients_to_dict(
    coefficients: np.ndarray, n_deltas: int, seasons: tuple[Season, ...]
) -> dict:
    deltas, (k, m), remaining = np.split(coefficients, [n_deltas, n_deltas + 2])
    params = {"deltas": deltas, "k": k, "m": m, WEEKLY.name: [], YEARLY.name: []}
    for season in seasons:
        params[season.name], remaining = np.split(remaining, [season.n_terms])
    return params
