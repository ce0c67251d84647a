"""A linear-chain conditional random field with binary labels.

See Lafferty, McCallum and Pereira, "Conditional random fields" (ICML 2001).
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from ledgerlens.llm.arrays import offsets_to_row_indices

UNKNOWN = -1

# Training splits chains at this length, so vectorized forward-backward needs few iterations.
_TRAINING_CHAIN_LENGTH = 32

_MASKED_SCORE = -1e4


@dataclass(frozen=True)
class ChainModel:
    """A CRF that scores label 1 as ``features @ weights``, and a -> b as ``transitions[a, b]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely labels of each chain using Viterbi. Ties resolve to label 0."""
        emissions = (features @ self.weights).tolist()
        (t_00, t_01), (t_10, t_11) = self.transitions.tolist()
        labels = [False] * len(emissions)
        for start, end in pairwise(offsets.tolist()):
            if start == end:
                continue
            best_0 = 0.0
            best_1 = emissions[start]
            backpointers = []
            for emission in emissions[start + 1 : end]:
                to_0 = (best_0 + t_00, best_1 + t_10)
                to_1 = (best_0 + t_01, best_1 + t_11)
                backpointers.append((to_0[1] > to_0[0], to_1[1] > to_1[0]))
                best_0, best_1 = max(to_0), max(to_1) + emission
            labels[end - 1] = best_1 > best_0
            for position in range(end - 2, start - 1, -1):
                labels[position] = backpointers[position - start][labels[position + 1]]
        return np.array(labels, bool)

    def refit(
        self,
        features: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        prior_strength: float = 5.0,
        steps: int = 100,
    ) -> "ChainModel":
        """Maximize the likelihood with AdaGrad, marginalizing over UNKNOWN labels.

        A Gaussian prior centred on this model keeps the result close to it when labels are scarce.
        """
        if (labels == UNKNOWN).all():
            return self
        timesteps = (
            np.arange(len(labels)) - offsets[offsets_to_row_indices(offsets)]
        ) % _TRAINING_CHAIN_LENGTH
        step_indices = [
            np.flatnonzero(timesteps == t) for t in range(1, timesteps.max() + 1)
        ]
        label_mask = _MASKED_SCORE * (labels[:, None] == [1, 0])
        prior = np.concatenate([self.weights, self.transitions.ravel()])
        params, grad_sq_sum = prior.copy(), np.ones(len(prior))
        for _ in range(steps):
            scores = np.column_stack([np.zeros(len(labels)), features @ params[:-4]])
            observed, expected = (
                _expected_counts(
                    features, emissions, params[-4:].reshape(2, 2), step_indices
                )
                for emissions in (scores + label_mask, scores)
            )
            gradient = observed - expected - prior_strength * (params - prior)
            grad_sq_sum += gradient**2
            params += 0.5 * gradient / np.sqrt(grad_sq_sum)
        return ChainModel(params[:-4], params[-4:].reshape(2, 2))


def _expected_counts(
    features: np.ndarray,
    emissions: np.ndarray,
    transitions: np.ndarray,
    step_indices: list[np.ndarray],
) -> np.ndarray:
    """Compute expected feature and transition counts with the forward-backward algorithm.

    ``step_indices`` holds the indices of all chains' second items, third items, and so on.
    """
    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    for indices in step_indices:
        previous = forward[indices - 1]
        from_0 = previous[:, :1] + transitions[0]
        from_1 = previous[:, 1:] + transitions[1]
        forward[indices] += np.logaddexp(from_0, from_1)
    pair_counts = np.zeros((2, 2))
    for indices in reversed(step_indices):
        suffix = transitions + (emissions[indices] + backward[indices])[:, None, :]
        backward[indices - 1] = np.logaddexp(suffix[:, :, 0], suffix[:, :, 1])
        log_z = np.logaddexp(*(forward[indices] + backward[indices]).T)
        pair_counts += np.exp(
            (forward[indices - 1] - log_z[:, None])[:, :, None] + suffix
        ).sum(axis=0)
    score_0, score_1 = (forward + backward).T
    return np.concatenate(
        [
            np.exp(score_1 - np.logaddexp(score_0, score_1)) @ features,
            pair_counts.ravel(),
        ]
    )
