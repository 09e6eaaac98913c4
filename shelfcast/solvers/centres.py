"""K-means routines for nearest-centre assignment and centre initialisation."""

from __future__ import annotations

import numpy as np

_N_INIT = 24
_ITERATIONS_PER_INIT = 12


def nearest_centres(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre and the squared distance to it."""
    labels = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
    return labels, ((points - centres[labels]) ** 2).sum(axis=1)


def init_centres(
    points: np.ndarray, weights: np.ndarray, n_clusters: int
) -> np.ndarray:
    """Return the best centres from several seeded k-means++ runs on a small weighted data summary."""
    rng = np.random.default_rng(0)
    candidates = [_run_kmeans(points, weights, n_clusters, rng) for _ in range(_N_INIT)]
    best = min(
        candidates, key=lambda centres: weights @ nearest_centres(points, centres)[1]
    )
    return np.unique(best, axis=0)


def _run_kmeans(
    points: np.ndarray, weights: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    seed_indices, sampling_weights = [], weights
    while len(seed_indices) < n_clusters and sampling_weights.any():
        seed_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * nearest_centres(points, points[seed_indices])[1]
    centres = points[seed_indices]
    for _ in range(_ITERATIONS_PER_INIT):
        labels = nearest_centres(points, centres)[0]
        membership = (labels == np.unique(labels)[:, None]) * weights
        centres = membership @ points / membership.sum(axis=1, keepdims=True)
    return centres
