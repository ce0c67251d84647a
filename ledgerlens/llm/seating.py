"""Gibbs sampling of table counts in the Pitman-Yor Chinese restaurant process (CRP).

Predictions depend on a seating arrangement only through the table count of each dish. With discount
d and strength s, a restaurant with T tables gets an auxiliary variable g ~ Gamma(s / d + T). Given
g, its dishes are conditionally independent: the c customers of a dish with parent probability p
occupy t tables with weight S(c, t) (d g p) ** t, where the generalized Stirling number S sums over
all such arrangements. Dishes can therefore be resampled in parallel across executors.

See Teh, "A Bayesian interpretation of interpolated Kneser-Ney" (2006), and Gasthaus and Teh,
"Improvements to the sequence memoizer" (NIPS 2010).
"""

from dataclasses import dataclass
from functools import cache

import numpy as np

from ledgerlens.llm.arrays import sigmoid
from ledgerlens.llm.parcels import iter_address_slices

# Above this customer count, the first two moments approximate the table count distribution well.
TABULATED_CUSTOMERS = 255


@dataclass(frozen=True)
class Restaurants:
    """The ``discount`` and ``strength`` hyperparameters shared by all restaurants at one level."""

    discount: float
    strength: float

    def __post_init__(self):
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "The discount must lie between 0 and 1, and the strength be positive"
            )

    def draw_openness(
        self, table_counts: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample d g, the weight of a new table, given each restaurant's table count."""
        return self.discount * rng.gamma(self.strength / self.discount + table_counts)

    def draw_tables(
        self,
        customer_counts: np.ndarray,
        table_weights: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Sample each dish's table count. ``table_weights`` is d g times the parent probability."""
        table_counts = np.minimum(customer_counts, 1)
        resample_indices = np.flatnonzero(customer_counts > 1)
        capped_counts = np.minimum(
            customer_counts[resample_indices], TABULATED_CUSTOMERS + 1
        ).astype(np.int16)
        order = np.argsort(capped_counts, kind="stable")
        for n_customers, group_slice in iter_address_slices(capped_counts[order]):
            dish_indices = resample_indices[order[group_slice]]
            weights = np.maximum(table_weights[dish_indices].astype(float), 1e-30)
            if n_customers > TABULATED_CUSTOMERS:
                table_counts[dish_indices] = self._draw_crowded(
                    customer_counts[dish_indices], weights, rng
                )
            else:
                table_counts[dish_indices] = self._draw_exactly(
                    n_customers, weights, rng
                )
        return table_counts

    def predict(
        self,
        customer_counts: np.ndarray,
        table_counts: np.ndarray,
        total_customers: np.ndarray,
        total_tables: np.ndarray,
        parent_probs: np.ndarray,
    ) -> np.ndarray:
        """Return each dish's predictive probability from its counts and its restaurant's totals."""
        backoff_mass = self.strength + self.discount * total_tables
        discounted_counts = customer_counts - self.discount * table_counts
        return (discounted_counts + backoff_mass * parent_probs) / (
            self.strength + total_customers
        )

    def _draw_exactly(
        self, n_customers: int, table_weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        weights = np.arange(1, n_customers + 1)[:, None] * np.log(table_weights)
        weights += log_stirling(self.discount)[n_customers, 1 : n_customers + 1, None]
        weights -= weights.max(axis=0)
        np.cumsum(np.exp(weights, out=weights), axis=0, out=weights)
        return 1 + (weights < rng.random(len(table_weights)) * weights[-1]).sum(axis=0)

    def _draw_crowded(
        self,
        customer_counts: np.ndarray,
        table_weights: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Sample in constant time from a binomial matched to the saddle-point mean and variance.

        The number of tables after the first is Poisson, with table sizes exponentially tilted by a
        factor z, conditioned on the total customer count.
        """
        d = self.discount
        low = np.full(len(table_weights), -30.0)
        high = np.full(len(table_weights), 40.0)
        for _ in range(40):
            mid = (low + high) / 2
            odds, z = np.exp(mid), sigmoid(mid)
            expected_customers = table_weights * z * (1 + odds) ** (1 - d)
            below_target = (1 - d) * odds + expected_customers < customer_counts - 1
            low = np.where(below_target, mid, low)
            high = np.where(below_target, high, mid)
        mean = -table_weights / d * np.expm1(-d * np.log1p(odds))
        customer_variance = (1 - d) * odds * (
            1 + odds + expected_customers
        ) + expected_customers
        trials = np.clip(
            np.round(mean**2 * customer_variance / expected_customers**2),
            np.ceil(mean),
            1e12,
        )
        return np.minimum(
            1 + rng.binomial(trials.astype(np.int64), mean / trials), customer_counts
        )


@cache
def log_stirling(discount: float, most: int = TABULATED_CUSTOMERS) -> np.ndarray:
    """Tabulate the log generalized Stirling numbers, log S(c, t), for c and t up to ``most``.

    In the recurrence, the last customer either opens a new table or joins an existing one.
    """
    log_s = np.full((most + 1, most + 1), -np.inf)
    log_s[0, 0] = 0
    for c in range(most):
        t_range = slice(1, c + 1)
        log_join_weights = log_s[c, t_range] + np.log(
            c - discount * np.arange(1, c + 1)
        )
        log_s[c + 1, 1:] = log_s[c, :-1]
        log_s[c + 1, t_range] = np.logaddexp(log_s[c + 1, t_range], log_join_weights)
    return log_s
