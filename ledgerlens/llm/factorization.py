"""A factorization machine for binary classification of sparse rows.

See Rendle, "Factorization machines" (ICDM 2010). Two features interact through the inner product
of their latent factors. The sum over all pairs is computed as (square of sum - sum of squares) / 2,
so scoring a row takes time linear in its number of features.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from ledgerlens.llm.arrays import row_sums, sigmoid

_BATCH_SIZE = 64

# Small training sets run extra epochs to reach at least this many gradient steps.
_MIN_STEPS = 300


class SparseRows(NamedTuple):
    """Sparse feature rows in CSR layout. ``numbers`` holds the feature indices."""

    numbers: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def between(self, start: int, end: int) -> "SparseRows":
        """Return the rows from ``start`` (inclusive) to ``end`` (exclusive)."""
        offsets = self.offsets[start : end + 1]
        span = slice(offsets[0], offsets[-1])
        return SparseRows(self.numbers[span], self.values[span], offsets - offsets[0])


@dataclass(frozen=True)
class FactorizationMachine:
    """A binary classifier. ``parameters`` holds linear weights in row 0, then latent factors."""

    parameters: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        feature_count: int,
        rank: int = 8,
        epochs: int = 4,
        learning_rate: float = 0.1,
        l2_penalty: float = 1e-2,
        seed: int = 0,
    ) -> "FactorizationMachine":
        """Minimize the log loss with AdaGrad. The rows must already be shuffled.

        With no training rows, the model always predicts a probability of 0.5.
        """
        model = cls(np.zeros((rank + 1, feature_count), np.float32))
        if not len(labels):
            return model
        rng = np.random.default_rng(seed)
        seen = np.bincount(rows.numbers, minlength=feature_count) > 0
        model.parameters[1:, seen] = rng.normal(0, 0.01, (rank, seen.sum()))
        grad_sq_sum = np.ones_like(model.parameters)
        batch_starts = np.arange(0, len(labels), _BATCH_SIZE)
        for _ in range(max(epochs, -(-_MIN_STEPS // len(batch_starts)))):
            for start in rng.permutation(batch_starts):
                end = start + _BATCH_SIZE
                active_ids, gradient = model.gradient(
                    rows.between(start, end), labels[start:end]
                )
                gradient += l2_penalty * model.parameters[:, active_ids]
                grad_sq_sum[:, active_ids] = sq_sum = (
                    grad_sq_sum[:, active_ids] + gradient**2
                )
                model.parameters[:, active_ids] -= (
                    learning_rate * gradient / np.sqrt(sq_sum)
                )
        return model

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return each row's probability of class 1."""
        return sigmoid(self._forward(rows)[0])

    def gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the active feature indices and the gradient of the summed log loss for them."""
        log_odds, factor_sums = self._forward(rows)
        active_ids, inverse = np.unique(rows.numbers, return_inverse=True)
        row_lengths = np.diff(rows.offsets)
        linear_grad = np.repeat(sigmoid(log_odds) - labels, row_lengths) * rows.values
        terms = [
            linear_grad,
            *(linear_grad * np.repeat(total, row_lengths) for total in factor_sums),
        ]
        gradient = np.array([np.bincount(inverse, weights) for weights in terms])
        gradient[1:] -= self.parameters[1:, active_ids] * np.bincount(
            inverse, linear_grad * rows.values
        )
        return active_ids, gradient

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, list[np.ndarray]]:
        feature_ids = rows.numbers.astype(np.intp)
        log_odds = row_sums(self.parameters[0][feature_ids] * rows.values, rows.offsets)
        factor_sums = []
        for factor in self.parameters[1:]:
            terms = factor[feature_ids] * rows.values
            factor_sums.append(row_sums(terms, rows.offsets))
            log_odds += (factor_sums[-1] ** 2 - row_sums(terms**2, rows.offsets)) / 2
        return log_odds, factor_sums
