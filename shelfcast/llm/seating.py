"""Blocked Gibbs sampling of table counts in a Pitman-Yor Chinese restaurant process.

Prediction only needs the table count of each dish. The weighted number of ways to seat ``c``
customers at ``t`` tables is the generalised Stirling number ``S(c, t)`` (Teh, 2006). Conditional on
one auxiliary Gamma variable per restaurant, dishes are independent and the probability of ``t`` is
proportional to ``S(c, t) * rate**t``. All dishes of all restaurants can therefore be resampled in
parallel, regardless of partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shelfcast.llm.arrays import run_starts

# Maximum customer count for exact Stirling numbers. Larger counts use a saddle-point approximation.
TABULATED = 512


@dataclass(frozen=True)
class PitmanYorParams:
    """Hyperparameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def new_table_chance(
        self, customers: np.ndarray | int, tables: np.ndarray | int
    ) -> np.ndarray:
        """Return the probability that the next customer opens a table (backs off to the parent)."""
        return (self.strength + self.discount * tables) / (self.strength + customers)

    def draw_rates(
        self, tables: np.ndarray | int, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample the auxiliary variable. A dish's rate is this times its parent probability."""
        return self.discount * rng.gamma(self.strength / self.discount + tables)

    def draw_tables(
        self, customers: np.ndarray, log_rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample a table count for each dish, between 1 and its customer count."""
        tables = np.ones(len(customers), np.int64)
        large = np.flatnonzero(customers > TABULATED)
        tables[large] = self._draw_for_busy(
            customers[large], np.exp(log_rates[large]), rng
        )
        dishes = np.flatnonzero((customers > 1) & (customers <= TABULATED))
        dishes = dishes[np.argsort(customers[dishes].astype(np.uint16), kind="stable")]
        log_stirling = np.zeros(1)
        for group in np.split(dishes, run_starts(customers[dishes]))[1:]:
            while len(log_stirling) < customers[group[0]]:
                log_stirling = self._add_customer(log_stirling)
            extra_tables = np.arange(len(log_stirling))
            log_weights = log_stirling[:, None] + np.outer(
                extra_tables, log_rates[group]
            )
            cum_weights = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
            tables[group] += (
                cum_weights < rng.random(len(group)) * cum_weights[-1]
            ).sum(axis=0)
        return tables

    def _add_customer(self, row: np.ndarray) -> np.ndarray:
        """Compute log S(c + 1, 1..c + 1) from log S(c, 1..c) using the Stirling recurrence.

        The two terms correspond to joining an existing table and opening a new one.
        """
        existing_table_term = row + np.log(
            len(row) - self.discount * np.arange(1, len(row) + 1)
        )
        return np.logaddexp(
            np.append(existing_table_term, -np.inf), np.append(-np.inf, row)
        )

    def _draw_for_busy(
        self, customers: np.ndarray, rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample table counts for high-count dishes using a moment-matched binomial.

        The binomial matches the mean and variance of the number of tables beyond the first
        customer's. That number is Poisson with independent table sizes, conditioned on all sizes
        summing to the customer count. Sizes are exponentially tilted by ``z**size``, with ``z``
        found by bisection so that the expected sum equals that count.
        """
        d = self.discount
        low = np.full(len(rates), -60.0)
        high = np.full(len(rates), 60.0)
        for _ in range(50):
            odds = np.exp((low + high) / 2)
            z, one_minus_z = odds / (1 + odds), 1 / (1 + odds)
            extra_customers = rates * z * one_minus_z ** (d - 1)
            is_over = extra_customers + (1 - d) * odds > customers - 1
            low = np.where(is_over, low, np.log(odds))
            high = np.where(is_over, np.log(odds), high)
        mean = -rates / d * np.expm1(-d * np.log1p(odds))
        variance_of_sum = (
            extra_customers * (1 + (1 - d) * odds) + (1 - d) * odds / one_minus_z
        )
        trials = np.round((mean / extra_customers) ** 2 * variance_of_sum).clip(
            1, 2**53
        )
        extra_tables = rng.binomial(
            trials.astype(np.int64), np.minimum(mean / trials, 1)
        )
        return np.minimum(1 + extra_tables, customers)
