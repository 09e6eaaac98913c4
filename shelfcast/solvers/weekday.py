"""Lightweight day-of-week models for a single series. ``days`` are days since 1970-01-01."""

from __future__ import annotations

import itertools

import numpy as np

MIN_SELLING_DAYS_PER_WEEKDAY = 4
OUTLIER_SDS = 3.0
_OUTLIER_TOLERANCE = 1e-6

_COARSE_GRID_POINTS = 720
_REFINEMENT_GRID = np.linspace(-1, 1, 33)
_REFINEMENT_STEPS = 6
_POLISH_STEPS = 3


def fit_if_every_weekday_sells(days: np.ndarray, y: np.ndarray) -> dict | None:
    """Run ``fit_trend_times_weekday``, or return None if any weekday has too few selling days."""
    selling_days = np.bincount(_weekday(days[y > 0]), minlength=7)
    if selling_days.min() < MIN_SELLING_DAYS_PER_WEEKDAY:
        return None
    return fit_trend_times_weekday(days, y)


def fit_trend_times_weekday(days: np.ndarray, y: np.ndarray) -> dict:
    """Fit ``(intercept + slope * x) * factor[weekday]`` by least squares, with factors averaging 1.

    For a fixed trend line, each factor has a closed-form solution, and the fit is invariant to the
    line's scale. The only unknown is therefore the line's angle. Its full range is searched because
    alternating least squares alone could converge to a local optimum.
    """
    weekday = _weekday(days)
    x = (days - days[0]).astype(float)
    x_mean, x_std = x.mean(), x.std()
    basis = np.vstack([np.ones_like(x), (x - x_mean) / x_std])

    def solve_factors(coefs: np.ndarray) -> np.ndarray:
        trend = coefs @ basis
        return np.bincount(weekday, trend * y, 7) / np.bincount(
            weekday, trend * trend, 7
        )

    coefs = _find_best_direction(weekday, basis[1], y)
    for _ in range(_POLISH_STEPS):
        scaled = basis * solve_factors(coefs)[weekday]
        coefs = (
            np.linalg.solve(scaled @ scaled.T, scaled @ y) if scaled.any() else coefs
        )
    factors = solve_factors(coefs)
    factor_mean = factors.mean()
    coefs, factors = coefs * factor_mean, (
        factors / factor_mean if factor_mean else np.ones(7)
    )
    slope = coefs[1] / x_std
    residuals = y - coefs @ basis * factors[weekday]
    return {
        "intercept": coefs[0] - slope * x_mean,
        "slope": slope,
        "factors": factors,
        "rmse": np.sqrt(np.mean(residuals**2)),
    }


def _find_best_direction(
    weekday: np.ndarray, u: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Find the unit vector (a, b) where ``a + b * u`` best fits y by coarse-to-fine grid search."""
    count, sum_u, sum_uu, sum_y, sum_uy = (
        np.bincount(weekday, weights, 7)[:, None]
        for weights in (None, u, u * u, y, u * y)
    )

    def find_best_angle(angles: np.ndarray) -> float:
        a, b = np.cos(angles), np.sin(angles)
        norm = a * a * count + 2 * a * b * sum_u + b * b * sum_uu
        return angles[((a * sum_y + b * sum_uy) ** 2 / norm).sum(axis=0).argmax()]

    spacing = np.pi / _COARSE_GRID_POINTS
    angle = find_best_angle(np.arange(_COARSE_GRID_POINTS) * spacing)
    for _ in range(_REFINEMENT_STEPS):
        angle = find_best_angle(angle + spacing * _REFINEMENT_GRID)
        spacing *= _REFINEMENT_GRID[1] - _REFINEMENT_GRID[0]
    return np.array([np.cos(angle), np.sin(angle)])


def find_outliers(days: np.ndarray, y: np.ndarray) -> list[dict]:
    """Find outliers by sigma clipping around the weekday means, iterating until none remain.

    Returns each outlier's position, the iteration that removed it and that iteration's statistics.
    """
    weekday = _weekday(days)
    inlier_idx = np.arange(len(y))
    outliers = []
    for round_no in itertools.count(1):
        group, values = weekday[inlier_idx], y[inlier_idx]
        expected = np.bincount(group, values)[group] / np.bincount(group)[group]
        abs_residuals = np.abs(values - expected)
        sd = np.sqrt(np.mean(abs_residuals**2))
        is_outlier = abs_residuals > OUTLIER_SDS * sd + _OUTLIER_TOLERANCE
        if not is_outlier.any():
            break
        outliers += [
            {"position": idx, "round_no": round_no, "expected": mean, "sd": sd}
            for idx, mean in zip(
                inlier_idx[is_outlier].tolist(), expected[is_outlier].tolist()
            )
        ]
        inlier_idx = inlier_idx[~is_outlier]
    return outliers


def _weekday(days: np.ndarray) -> np.ndarray:
    """Return the day of the week, with Monday as 0. The epoch (day 0) was a Thursday."""
    return (days + 3) % 7
