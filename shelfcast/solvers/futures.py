"""Prediction interval half-widths for a single model, in scaled units.

Future trend changes are assumed to occur at the same rate as in training, with Laplace-distributed
slope changes of the same mean magnitude. The error distribution is symmetric, so one half-width
describes both sides of an interval.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

_N_SIMULATIONS = 2000
# Normal quantiles at evenly spaced probabilities approximate the noise better than random samples.
_NORMAL_QUANTILES = np.vectorize(NormalDist().inv_cdf)(
    (np.arange(_N_SIMULATIONS) + 0.5) / _N_SIMULATIONS
)

_GRID_POINTS = 1024
# Minimum noise scale, in grid steps, to prevent ringing in the inverse FFT.
_SMOOTHING_STEPS = 2.5
# The grid extends until the tail probability is exp(-_DECAY_MARGIN) times the target.
_DECAY_MARGIN = 6
_BISECTION_STEPS = 48
_Z_SCORES = np.linspace(0, 12, 601)
_LOG_NORMAL_TAILS = np.log([math.erfc(z / math.sqrt(2)) / 2 for z in _Z_SCORES])


@dataclass(frozen=True)
class Uncertainty:
    """Forecast uncertainty parameters: changepoints per day, mean slope change and daily noise."""

    seed: int
    change_rate: float
    change_size: float
    sigma: float

    def daily_half_widths(
        self, trend_weights: np.ndarray, coverage: float
    ) -> np.ndarray:
        """Return each forecast day's prediction interval half-width at the given ``coverage``.

        ``trend_weights`` holds each day's sensitivity to the trend. The distribution is computed
        numerically rather than sampled, so time and memory don't depend on ``coverage``.
        """
        tail_prob = (1 - coverage) / 2
        lead_days = np.arange(1, len(trend_weights) + 1)
        max_scale = np.abs(trend_weights) * self.change_size * lead_days
        half_widths = np.full(
            len(lead_days), -self.sigma * NormalDist().inv_cdf(tail_prob)
        )
        trend_mask = max_scale > 0
        n_changes = self.change_rate * lead_days[trend_mask]
        half_widths[trend_mask] = _upper_quantiles(
            n_changes, max_scale[trend_mask], self.sigma, tail_prob
        )
        return half_widths

    def total_half_width(self, trend_weights: np.ndarray, coverage: float) -> float:
        """Estimate the interval half-width of the horizon total by Monte Carlo simulation.

        Suitable for ``coverage`` up to about 0.99.
        """
        n_days = len(trend_weights)
        noise = self.sigma * math.sqrt(n_days) * _NORMAL_QUANTILES
        rng = np.random.default_rng(self.seed % 2**64)
        n_changes = rng.poisson(self.change_rate * n_days * _N_SIMULATIONS)
        change_times = rng.uniform(0, n_days, n_changes)
        days = np.arange(n_days + 1)
        effects = np.interp(
            change_times, days, _cumulative_slope_effects(trend_weights)
        )
        effects *= rng.laplace(0, self.change_size, n_changes)
        totals = np.bincount(
            rng.integers(_N_SIMULATIONS, size=n_changes), effects, _N_SIMULATIONS
        )
        return float(np.quantile(np.abs(totals + noise), coverage))


def _cumulative_slope_effects(trend_weights: np.ndarray) -> np.ndarray:
    """Return the effect on the horizon total of a unit slope increase on day 0, 1, ..."""
    return np.append(trend_weights[::-1].cumsum().cumsum()[::-1], 0)


def _upper_quantiles(
    n_changes: np.ndarray, max_scale: np.ndarray, sigma: float, tail_prob: float
) -> np.ndarray:
    """Use bisection to find the deviation exceeded with probability ``tail_prob`` on each day.

    Paths with no trend change are pure noise, handled separately as their scale may be far smaller.
    """
    grid_steps, log_tails = _log_tails_with_changes(
        n_changes, max_scale, sigma, tail_prob
    )
    days = np.arange(len(max_scale))
    low = np.zeros(len(max_scale))
    for iteration in range(1, _BISECTION_STEPS):
        mid = low + (_GRID_POINTS - 1) / 2**iteration
        frac, index = mid % 1, mid.astype(int)
        prob = np.exp(
            (1 - frac) * log_tails[days, index] + frac * log_tails[days, index + 1]
        )
        if sigma:
            z_scores = mid * grid_steps / sigma
            prob += np.exp(
                np.interp(z_scores, _Z_SCORES, _LOG_NORMAL_TAILS) - n_changes
            )
        low = np.where(prob > tail_prob, mid, low)
    return low * grid_steps


def _log_tails_with_changes(
    n_changes: np.ndarray, max_scale: np.ndarray, sigma: float, tail_prob: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each day's grid step and the log tail probability at each grid point.

    Only paths with at least one trend change contribute. The number of changes is Poisson, and each
    is Laplace with a scale uniform up to ``max_scale``. Their sum has a known moment-generating
    function, which is inverted by FFT. Exponential tilting by ``exp(tilt * x)`` keeps small tail
    probabilities well above rounding error.
    """
    n_changes = n_changes[:, None]
    max_scale = max_scale[:, None]
    decay = _DECAY_MARGIN - math.log(tail_prob)
    std_dev = np.hypot(sigma, max_scale * np.sqrt(2 * n_changes / 3))
    tilt = 1 / np.maximum(2 * max_scale, std_dev / math.sqrt(decay / 2))
    grid_steps = 2 * decay / tilt / _GRID_POINTS
    s = tilt * (1 + 1j * np.pi / decay * np.arange(_GRID_POINTS // 2 + 1))
    single_change_mgf = np.arctanh(max_scale * s) / (max_scale * s)
    no_change_log_mgf = (
        np.maximum(sigma, _SMOOTHING_STEPS * grid_steps) * s
    ) ** 2 / 2 - n_changes
    mgf = np.exp(no_change_log_mgf + n_changes * single_change_mgf) - np.exp(
        no_change_log_mgf
    )
    tilted_tails = np.fft.irfft(np.conj(mgf / (s * grid_steps)), _GRID_POINTS)
    tilt_correction = np.arange(_GRID_POINTS) * (2 * decay / _GRID_POINTS)
    return (
        grid_steps[:, 0],
        np.log(np.maximum(tilted_tails, np.finfo(float).tiny)) - tilt_correction,
    )
