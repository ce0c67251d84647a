"""Utilities for ragged NumPy arrays, stored as a flat values array plus row offsets."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_KEYS_PER_MERGE = 2**21


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row's values using a 64-bit type. Empty rows sum to zero."""
    non_empty = offsets[:-1] < offsets[1:]
    sums = np.zeros(
        (len(non_empty), *values.shape[1:]), np.result_type(values, np.int64)
    )
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def to_ragged_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    offsets = sizes_to_offsets(pc.binary_length(strings).to_numpy())
    if not offsets[-1]:
        return np.zeros(0, np.uint8), offsets
    binary_array = strings.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary_array.buffers()
    start_offset = np.frombuffer(offsets_buffer, np.int64)[binary_array.offset]
    return np.frombuffer(data_buffer, np.uint8, offsets[-1], start_offset), offsets


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """View each row of a ragged array as one binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def merge_counts(
    parts: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts by key, in key order. Memory scales with the distinct keys, not the part count."""

    def merge(buffer: list) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = map(np.concatenate, zip(*buffer))
        keys, inverse = np.unique(keys, return_inverse=True)
        return keys, np.bincount(inverse, counts).astype(np.int64)

    buffer, num_pending = [], 0
    for keys, counts in parts:
        buffer.append((keys, counts))
        num_pending += len(keys)
        if num_pending > max(_KEYS_PER_MERGE, len(buffer[0][0])):
            buffer, num_pending = [merge(buffer)], 0
    return merge(buffer)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)
