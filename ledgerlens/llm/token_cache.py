"""A span-level token cache that avoids retokenizing frequent spans of text."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from ledgerlens.llm.arrays import (
    to_binary_array,
    to_ragged_bytes,
    splitmix64,
    sizes_to_offsets,
)

# The cache uses 72 MB. Spans that exceed the byte or token limit are never cached.
_SLOT_BITS = 20
_SPAN_BYTES = 24
_SPAN_TOKENS = 12

_INVALID_UTF8_BYTE = 0xFF

# Returns each span's token ids as 32-bit integers packed into one binary value.
Encoder = Callable[[list[str]], pa.Array]

# The last two UTF-8 bytes of each non-ASCII whitespace character. The highest is U+3000.
_WIDE_SPACE_ENDINGS = [
    int.from_bytes(c.encode()[-2:], "big")
    for c in map(chr, range(0x80, 0x3001))
    if c.isspace()
]


def mark_whitespace_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes that follow a non-whitespace character."""
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    positions = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    preceding_bytes = data[positions - 2].astype(np.uint16) << 8 | data[positions - 1]
    is_start = np.zeros(len(data), bool)
    is_start[positions] = ~np.isin(preceding_bytes, _WIDE_SPACE_ENDINGS)
    return is_start


class TokenCache:
    """A fixed-size, direct-mapped cache of token ids by span. Collisions evict the old entry."""

    def __init__(self):
        self._spans = np.full(
            (2**_SLOT_BITS, _SPAN_BYTES), _INVALID_UTF8_BYTE, np.uint8
        ).view("u8")
        self._ids = np.zeros((2**_SLOT_BITS, _SPAN_TOKENS), np.int32)

    def ids(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        boundary_mask: np.ndarray,
        encode: Encoder,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize a ragged array of UTF-8 texts, returning the token ids and their offsets.

        ``boundary_mask`` marks the bytes that start a new span. No token may cross a span boundary.
        """
        is_start = np.append(boundary_mask, True)
        is_start[offsets] = True
        span_offsets = np.flatnonzero(is_start)
        spans = to_binary_array(data, span_offsets).dictionary_encode()
        id_bytes, byte_offsets = to_ragged_bytes(
            self._look_up(spans.dictionary, encode).take(spans.indices)
        )
        return (
            id_bytes.view(np.int32),
            byte_offsets[span_offsets.searchsorted(offsets)] // 4,
        )

    def _look_up(self, spans: pa.Array, encode: Encoder) -> pa.Array:
        padded, key_fits = _pad_rows(
            *to_ragged_bytes(spans), _SPAN_BYTES, _INVALID_UTF8_BYTE
        )
        keys = padded.view("u8")
        slots = np.zeros(len(keys), np.uint64)
        for key_part in keys.T:
            slots = splitmix64(slots ^ key_part)
        slots = (slots >> np.uint64(64 - _SLOT_BITS)).view(np.int64)
        is_hit = key_fits & (self._spans.take(slots, axis=0) == keys).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        hit_ids = self._ids.take(slots[hits], axis=0)
        cached = to_binary_array(
            hit_ids[hit_ids >= 0], sizes_to_offsets((hit_ids >= 0).sum(axis=1))
        )

        encoded = encode(
            spans.take(misses).cast(pa.large_string()).to_numpy(False).tolist()
        )
        id_bytes, byte_offsets = to_ragged_bytes(encoded)
        ids, ids_fit = _pad_rows(
            id_bytes.view(np.int32), byte_offsets // 4, _SPAN_TOKENS, -1
        )
        cacheable = np.flatnonzero(ids_fit & key_fits[misses])
        target_slots, first_indices = np.unique(
            slots[misses[cacheable]], return_index=True
        )
        self._spans[target_slots], self._ids[target_slots] = (
            keys[misses[cacheable[first_indices]]],
            ids[cacheable[first_indices]],
        )

        order = np.empty(len(spans), np.int64)
        order[np.concatenate([hits, misses])] = np.arange(len(spans))
        return pa.concat_arrays([cached, encoded]).take(order)


def _pad_rows(
    values: np.ndarray, offsets: np.ndarray, width: int, fill_value: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pad or truncate ragged rows to ``width``, and return them with a mask of the rows that fit."""
    sizes = np.diff(offsets)
    rows = sliding_window_view(np.pad(values, (0, width)), width)[offsets[:-1]]
    np.copyto(rows, fill_value, where=np.arange(width) >= sizes[:, None])
    return rows, sizes <= width
