"""Bin packing plans computed from a histogram of chunk lengths, using linear grouping.

See Fernandez de la Vega and Lueker, "Bin packing can be solved within 1 + epsilon in linear time"
(1981). Sequences with the same layout are handled together as a run, so plan size and planning
time depend on the capacity rather than the number of chunks.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

from ledgerlens.llm.configurations import solve_configuration_lp

GROUPS = 64

# The best threshold for "large" depends on the length distribution, so each of these fractions of
# the capacity is tried. With 1/2, the algorithm uses no more sequences than best-fit decreasing.
LARGE_CHUNK_FRACTIONS = (1 / 5, 1 / 3, 1 / 2)


class Placement(NamedTuple):
    """Consecutive sequences that each hold ``per_sequence`` equal-length chunks from ``offset``."""

    length: int
    first_sequence: int
    sequences: int
    per_sequence: int
    offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first_sequence: int
    sequences: int


def plan_packing(
    counts: Mapping[int, int],
    capacity: int,
    groups: int = GROUPS,
    large_fractions: Sequence[float] = LARGE_CHUNK_FRACTIONS,
) -> list[Placement]:
    """Plan placements for all chunks, given a count for each length from 1 to ``capacity``."""
    plans = (_plan(counts, capacity, groups, fraction) for fraction in large_fractions)
    return min(plans, key=sequences_in)


def sequences_in(plan: Sequence[Placement]) -> int:
    """Return the number of sequences a plan uses."""
    return max(
        (placement.first_sequence + placement.sequences for placement in plan),
        default=0,
    )


def _plan(
    counts: Mapping[int, int], capacity: int, groups: int, large_fraction: float
) -> list[Placement]:
    large_counts = {
        n: count
        for n, count in counts.items()
        if large_fraction * capacity < n < capacity
    }
    rounded_counts = round_up_in_groups(large_counts, groups)
    configurations = solve_configuration_lp(
        list(rounded_counts), list(rounded_counts.values()), capacity
    )

    packer = _Packer(capacity)
    unplaced = Counter(large_counts)
    for slot_sizes, num_sequences in sorted(configurations, reverse=True):
        packer.substitute(slot_sizes, int(num_sequences + 1e-6), unplaced)
    unplaced.update({n: count for n, count in counts.items() if n not in large_counts})
    for length in sorted(unplaced, reverse=True):
        packer.best_fit(length, unplaced[length])
    return packer.placements


def round_up_in_groups(counts: Mapping[int, int], groups: int) -> Counter:
    """Split chunks, longest first, into equal-sized groups and round up to each group's maximum."""
    lengths = sorted(counts, reverse=True)
    cumulative_counts = np.cumsum([counts[length] for length in lengths])
    total = sum(counts.values())
    group_size = max(1, -(-total // groups))
    rounded_counts = Counter()
    for start in range(0, total, group_size):
        rounded_counts[lengths[cumulative_counts.searchsorted(start, "right")]] += min(
            group_size, total - start
        )
    return rounded_counts


class _Packer:
    def __init__(self, capacity: int):
        self.placements: list[Placement] = []
        self._capacity = capacity
        self._runs: list[_SequenceRun] = []
        self._opened = 0

    def substitute(
        self, slot_sizes: list[int], num_sequences: int, unplaced: Counter
    ) -> None:
        """Fill sequences of one configuration with actual chunks, removing them from ``unplaced``.

        Each slot gets the longest chunk that fits its size plus the slack that rounding left in
        earlier slots. This reclaims the slack and leaves only shorter chunks for later slots.
        """
        lengths = sorted(+unplaced)
        while num_sequences:
            layout, free_space = Counter(), 0
            for slot_size in slot_sizes:
                free_space += slot_size
                index = bisect_right(lengths, free_space) - 1
                while index >= 0 and layout[lengths[index]] == unplaced[lengths[index]]:
                    index -= 1
                if index >= 0:
                    layout[lengths[index]] += 1
                    free_space -= lengths[index]
            if not layout:
                return
            run_size = min(
                num_sequences, *(unplaced[n] // count for n, count in layout.items())
            )
            run = self._open(run_size)
            for length, count in layout.items():
                run = self._put(run, length, count)
                unplaced[length] -= count * run_size
                if not unplaced[length]:
                    lengths.remove(length)
            insort(self._runs, run)
            num_sequences -= run_size

    def best_fit(self, length: int, count: int) -> None:
        """Place each of ``count`` chunks in the fullest sequence that still has space for it."""
        while count:
            index = bisect_left(self._runs, (length,))
            if index < len(self._runs):
                free_space, first_sequence, num_sequences = self._runs.pop(index)
            else:
                free_space, first_sequence, num_sequences = self._open(
                    -(-count // (self._capacity // length))
                )
            per_sequence = min(count, free_space // length)
            num_used = min(num_sequences, count // per_sequence)
            insort(
                self._runs,
                self._put(
                    _SequenceRun(free_space, first_sequence, num_used),
                    length,
                    per_sequence,
                ),
            )
            if num_used < num_sequences:
                insort(
                    self._runs,
                    _SequenceRun(
                        free_space, first_sequence + num_used, num_sequences - num_used
                    ),
                )
            count -= num_used * per_sequence

    def _open(self, num_sequences: int) -> _SequenceRun:
        self._opened += num_sequences
        return _SequenceRun(self._capacity, self._opened - num_sequences, num_sequences)

    def _put(self, run: _SequenceRun, length: int, per_sequence: int) -> _SequenceRun:
        offset = self._capacity - run.room
        self.placements.append(
            Placement(length, run.first_sequence, run.sequences, per_sequence, offset)
        )
        return run._replace(room=run.room - per_sequence * length)
