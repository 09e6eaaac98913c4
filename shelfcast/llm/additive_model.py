"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The logit is a sum of lookup tables, one per feature and one per selected feature pair. Cyclic
boosting adds a shallow tree to each table in turn, with a low learning rate so that feature order
does not bias attribution. The trees are accumulated into the tables and never stored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from shelfcast.llm.arrays import sigmoid


@dataclass(frozen=True)
class BoostingSettings:
    """``l2`` regularises leaf values; ``min_leaf`` is the minimum total sample weight per leaf."""

    bins: int = 64
    cycles: int = 50
    pairs: int = 6
    pair_bins: int = 12
    pair_cycles: int = 20
    depth: int = 2
    learning_rate: float = 0.05
    l2: float = 2.0
    min_leaf: float = 2.0


@dataclass(frozen=True)
class Term:
    """A lookup table of logits with one axis per feature; ``edges`` holds each axis's bin edges."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(e, rows[:, f]) for f, e in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        logits = np.full(len(rows), self.intercept)
        for term in self.terms:
            logits += term.table.take(term.cells(rows))
        return sigmoid(logits)


def fit_additive_model(
    rows: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    settings: BoostingSettings,
) -> AdditiveModel:
    """Fit the model to binary (0/1) labels. With no samples, it always predicts 0.5."""
    if not len(rows):
        return AdditiveModel(0.0, ())
    intercept = float(np.log((weights @ labels + 0.5) / (weights @ (1 - labels) + 0.5)))
    booster = _Booster(rows, labels, weights, np.full(len(rows), intercept), settings)
    features = range(rows.shape[1])

    main_edges = [_quantile_bin_edges(column, settings.bins) for column in rows.T]
    main_effects = [_zero_term((feature,), main_edges) for feature in features]
    booster.boost(main_effects, settings.cycles)

    pair_edges = [_quantile_bin_edges(column, settings.pair_bins) for column in rows.T]
    candidates = [_zero_term(pair, pair_edges) for pair in combinations(features, 2)]
    interactions = sorted(candidates, key=booster.gain, reverse=True)[: settings.pairs]
    booster.boost(interactions, settings.pair_cycles)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _quantile_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return bin edges at the midpoint between each quantile and the next distinct value."""
    distinct = np.unique(values)
    quantiles = np.quantile(values, np.arange(1, n_bins) / n_bins, method="lower")
    lower_idx = np.unique(
        np.searchsorted(distinct, quantiles).clip(max=len(distinct) - 2)
    )
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _zero_term(features: tuple[int, ...], edges: Sequence[np.ndarray]) -> Term:
    term_edges = tuple(edges[feature] for feature in features)
    return Term(
        features, term_edges, np.zeros([len(bin_edges) + 1 for bin_edges in term_edges])
    )


@dataclass
class _Booster:
    rows: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    logits: np.ndarray
    settings: BoostingSettings

    def boost(self, terms: Sequence[Term], cycles: int) -> None:
        term_cells = [(term, term.cells(self.rows)) for term in terms]
        for _ in range(cycles):
            for term, cells in term_cells:
                tree = self._tree(self._histogram(term, cells), self.settings.depth)
                step = self.settings.learning_rate * tree
                term.table[...] += step
                self.logits += step.take(cells)

    def gain(self, term: Term) -> float:
        """Estimate the loss reduction from fitting one tree on this term."""
        histogram = self._histogram(term, term.cells(self.rows))
        return float((histogram[0] * self._tree(histogram, self.settings.depth)).sum())

    def _histogram(self, term: Term, cells: np.ndarray) -> np.ndarray:
        """Sum the residuals, Hessians and sample weights per cell."""
        probs = 1 / (1 + np.exp(-self.logits))
        stats = (self.labels - probs, probs * (1 - probs), 1)
        sums = [
            np.bincount(cells, self.weights * stat, term.table.size) for stat in stats
        ]
        return np.reshape(sums, (len(stats), *term.table.shape))

    def _tree(self, histogram: np.ndarray, depth: int) -> np.ndarray:
        """Fit a tree of at most ``depth`` levels and return each cell's Newton step."""
        split = self._best_split(histogram, look_ahead=depth > 1) if depth else None
        if split is None:
            step = histogram[0].sum() / (histogram[1].sum() + self.settings.l2)
            return np.full(histogram.shape[1:], step)
        axis, split_bin = split
        children = np.split(histogram, [split_bin], axis + 1)
        return np.concatenate(
            [self._tree(child, depth - 1) for child in children], axis
        )

    def _best_split(
        self, histogram: np.ndarray, look_ahead: bool
    ) -> tuple[int, int] | None:
        """Return the best (axis, bin) split, if any. ``look_ahead`` also scores each child's best
        split on the other axis, because a pure interaction has no gain from the first split alone.
        """
        best_split = None
        best_score = self._worth(histogram.reshape(3, -1).sum(axis=1))
        for axis in range(histogram.ndim - 1):
            axis_hist = np.moveaxis(histogram, axis + 1, 1).reshape(
                3, histogram.shape[axis + 1], -1
            )
            prefix_sums = axis_hist.cumsum(axis=1).cumsum(axis=2)
            children = (prefix_sums[:, :-1], prefix_sums[:, -1:] - prefix_sums[:, :-1])
            scores = sum(self._half_worth(child, look_ahead) for child in children)
            if scores.max(initial=-np.inf) > best_score:
                best_split = (axis, int(scores.argmax()) + 1)
                best_score = scores.max()
        return best_split

    def _half_worth(self, prefix_sums: np.ndarray, look_ahead: bool) -> np.ndarray:
        total = prefix_sums[..., -1:]
        left = prefix_sums[..., :-1]
        scores = self._worth(total)
        if look_ahead:
            scores = np.hstack([scores, self._worth(left) + self._worth(total - left)])
        return scores.max(axis=-1)

    def _worth(self, sums: np.ndarray) -> np.ndarray:
        residual, hessian, weight = sums
        score = residual**2 / (hessian + self.settings.l2)
        return np.where(weight >= self.settings.min_leaf, score, -np.inf)
