"""Vectorized byte-pair encoding (BPE) merges over batches of text fragments."""

from collections.abc import Mapping, Sequence

import numpy as np

from ledgerlens.llm.arrays import sizes_to_offsets

_NO_MERGE = np.iinfo(np.int32).max
_SLOTS_PER_MERGE = 8


def byte_alphabet() -> str:
    """Return the character that represents each byte in a byte-level vocabulary.

    Visible Latin-1 characters map to themselves; the other bytes map to U+0100 onwards.
    """
    fallback_chars = map(chr, range(256, 512))
    characters = map(chr, range(256))
    return "".join(
        c if c.isprintable() and c != " " else next(fallback_chars) for c in characters
    )


class MergeTable:
    """A vocabulary's ranked BPE merges, in a linear-probing hash table with vectorized lookups."""

    def __init__(
        self, vocabulary: Mapping[str, int], merges: Sequence[Sequence[str] | str]
    ):
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        ids = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        left, right, self._merged = np.array(ids, np.int32).reshape(-1, 3).T

        # All occurrences of a pair are merged in one step, which is only correct if doing so
        # cannot enable a higher-priority merge.
        creation_ranks = np.full(max(vocabulary.values()) + 1, -1)
        creation_ranks[self._merged] = np.arange(len(pairs))
        if (
            np.maximum(creation_ranks[left], creation_ranks[right])
            >= np.arange(len(pairs))
        ).any():
            raise ValueError(
                "A merge must be ranked after the merges that make its parts"
            )

        self._bits = (_SLOTS_PER_MERGE * len(pairs) + 1).bit_length()
        self._keys = np.full(2**self._bits + len(pairs), -1, np.int64)
        self._ranks = np.full(len(self._keys), _NO_MERGE, np.int32)
        for rank, (key, slot) in enumerate(zip(*self._locate(left, right))):
            while self._keys[slot] not in (-1, key):
                slot += 1
            self._keys[slot], self._ranks[slot] = key, rank

    def apply(
        self, symbols: np.ndarray, is_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges within each fragment. ``is_start`` marks the first symbol of a fragment.

        In each step, every unfinished fragment merges its highest-priority pair from left to right.
        Returns the tokens and, for each input position including the end, the number of tokens
        that start before it.
        """
        tokens = np.full(len(symbols), -1, np.int32)
        symbols, positions = symbols.astype(np.int32), np.arange(
            len(symbols), dtype=np.int32
        )
        ranks = self._ranks_at(positions, symbols, is_start)
        while len(symbols):
            starts = np.flatnonzero(is_start)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts),
                np.diff(starts, append=len(is_start)),
            )
            is_active = min_ranks != _NO_MERGE
            finished = np.flatnonzero(~is_active)
            tokens[positions[finished]] = symbols[finished]

            pair_starts = _drop_overlapping_pairs(
                np.flatnonzero((ranks == min_ranks) & is_active)
            )
            symbols[pair_starts] = self._merged[ranks[pair_starts]]
            ranks[pair_starts], is_active[pair_starts + 1] = -1, False
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            positions = positions[active]
            is_start = is_start[active]
            ranks = ranks[active]

            merged = np.flatnonzero(ranks < 0)
            stale = np.concatenate([merged, merged - 1])
            ranks[stale] = self._ranks_at(stale, symbols, is_start)
        return tokens[tokens >= 0], sizes_to_offsets(tokens >= 0)

    def _ranks_at(
        self, positions: np.ndarray, symbols: np.ndarray, is_start: np.ndarray
    ) -> np.ndarray:
        """Look up the ranks of pairs starting at ``positions``. Cross-fragment pairs never merge."""
        keys, slots = self._locate(
            symbols[positions], symbols.take(positions + 1, mode="wrap")
        )
        stored_keys = self._keys[slots]
        collisions = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while len(collisions):
            slots[collisions] += 1
            stored_keys = self._keys[slots[collisions]]
            collisions = collisions[
                (stored_keys != keys[collisions]) & (stored_keys >= 0)
            ]
        return np.where(
            is_start.take(positions + 1, mode="wrap"), _NO_MERGE, self._ranks[slots]
        )

    def _locate(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        hashes = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return keys, (hashes >> np.uint64(64 - self._bits)).view(np.int64)


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other pair where pairs start at consecutive positions, as in "aaaa"."""
    run_starts = np.where(np.diff(pair_starts, prepend=-2) > 1, pair_starts, 0)
    return pair_starts[(pair_starts - np.maximum.accumulate(run_starts)) & 1 == 0]
