"""The configuration linear program (LP) for bin packing with few distinct item sizes.

A configuration specifies how many items of each size share a bin, and the LP determines how many
bins use each configuration. It is solved by column generation (Gilmore and Gomory, 1961): a simplex
method whose knapsack subproblem finds the most valuable configuration at the current dual prices.
"""

from collections.abc import Sequence

import numpy as np

_TOLERANCE = 1e-9

# Every iteration yields a feasible packing, so this limit only guards against cycling.
_STEPS_PER_SIZE = 50


def solve_configuration_lp(
    sizes: Sequence[int], demands: Sequence[int], capacity: int
) -> list[tuple[list[int], float]]:
    """Solve the LP and return each configuration as (item sizes, fractional bin count)."""
    if not sizes:
        return []
    demand = np.array(demands, float)
    max_counts = np.minimum(capacity // np.array(sizes), demands)
    basis = np.diag(max_counts).astype(float)
    for _ in range(_STEPS_PER_SIZE * len(sizes)):
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        entering = _solve_knapsack(sizes, max_counts, prices, capacity)
        if prices @ entering <= 1 + 1e3 * _TOLERANCE:
            break
        bins, direction = np.linalg.solve(basis, np.column_stack([demand, entering])).T
        candidates = np.flatnonzero(direction > 1e3 * _TOLERANCE)
        basis[:, candidates[np.argmin(bins[candidates] / direction[candidates])]] = (
            entering
        )
    return [
        (np.repeat(sizes, column.astype(int)).tolist(), bins)
        for column, bins in zip(basis.T, np.linalg.solve(basis, demand))
        if bins > _TOLERANCE
    ]


def _solve_knapsack(
    sizes: Sequence[int], max_counts: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    items = [
        k
        for k, price in enumerate(prices)
        if price > _TOLERANCE
        for _ in range(max_counts[k])
    ]
    best_value = np.zeros(capacity + 1)
    selected = np.zeros((len(items), capacity + 1), bool)
    for row, k in enumerate(items):
        with_item = best_value[: -sizes[k]] + prices[k]
        selected[row, sizes[k] :] = with_item > best_value[sizes[k] :]
        np.maximum(best_value[sizes[k] :], with_item, out=best_value[sizes[k] :])

    counts = np.zeros(len(sizes))
    remaining_capacity = capacity
    for row, k in reversed(list(enumerate(items))):
        if selected[row, remaining_capacity]:
            counts[k] += 1
            remaining_capacity -= sizes[k]
    return counts
