"""Exact least squares with an L1 penalty on a subset of the coefficients."""

from __future__ import annotations

import numpy as np

# Keeps the system nonsingular when columns are collinear, e.g. changepoints in the same data gap.
_JITTER = 1e-13


def solve_partial_lasso(
    gram: np.ndarray, moment: np.ndarray, penalty: float, x0: np.ndarray
) -> np.ndarray:
    """Minimise ``x @ gram @ x / 2 - moment @ x + penalty * sum(|x[:len(x0)]|)``.

    ``x0`` is the initial guess for the penalised coefficients. The others are eliminated in
    closed form, which leaves a standard lasso problem with ``len(x0)`` unknowns.
    """
    n = len(x0)
    coupling = gram[n:, :n]
    solution = np.linalg.solve(gram[n:, n:], np.column_stack([coupling, moment[n:]]))
    sensitivity = solution[:, :n]
    unpenalised = solution[:, n]
    if n == 0:
        return unpenalised
    reduced_gram = gram[:n, :n] - coupling.T @ sensitivity
    reduced_gram.flat[:: n + 1] += _JITTER * (1 + gram[:n, :n].trace())
    penalised = _solve_active_set(
        reduced_gram, moment[:n] - coupling.T @ unpenalised, penalty, x0.copy()
    )
    return np.concatenate([penalised, unpenalised - sensitivity @ penalised])


def _solve_active_set(
    gram: np.ndarray, moment: np.ndarray, penalty: float, x: np.ndarray
) -> np.ndarray:
    """Solve the lasso with an active-set method (Osborne, Presnell and Turlach, 2000).

    With the signs fixed, one linear solve gives the optimum. Step towards it, stopping to drop any
    coefficient that reaches zero. At that optimum, activate the zero coefficient with the largest
    absolute gradient. Each such optimum has a lower cost than the last, so a repeated sign pattern
    means the solver has converged to within rounding error.
    """
    signs, seen_signs = np.sign(x), set()
    while True:
        support = signs.nonzero()[0]
        if len(support):
            active_signs = signs[support]
            active_gram = gram[support[:, None], support]
            optimum = np.linalg.solve(
                active_gram, moment[support] - penalty * active_signs
            )
            sign_flips = (optimum * active_signs < 0).nonzero()[0]
            if len(sign_flips):
                current = x[support]
                step_lengths = current[sign_flips] / (
                    current[sign_flips] - optimum[sign_flips]
                )
                first_crossing = step_lengths.argmin()
                x[support] = current + step_lengths[first_crossing] * (
                    optimum - current
                )
                leaving = support[sign_flips[first_crossing]]
                x[leaving] = signs[leaving] = 0.0
                continue
            x[support] = optimum
        neg_gradient = moment - gram @ x
        neg_gradient[support] = 0.0
        entering = np.abs(neg_gradient).argmax()
        if (
            abs(neg_gradient[entering]) <= penalty * (1 + 1e-7)
            or signs.tobytes() in seen_signs
        ):
            return x
        seen_signs.add(signs.tobytes())
        signs[entering] = 1.0 if neg_gradient[entering] > 0 else -1.0
