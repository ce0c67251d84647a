"""Message passing over Spark shuffles, batching many small numbers into few rows.

A corpus has about one bigram per word. One row per bigram would take many times the space of the
text, so everything a sender has for one address is batched into a single row of compressed arrays.
Spark groups these rows by address, just as it would the individual bigrams.
"""

import struct
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerlens.functions.frames import union_all

SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "address": pa.int64(),
        "sender": pa.int64(),
        "arrays": pa.list_(pa.binary()),
        "totals": pa.list_(pa.float64()),
    }
)

# Each serialized array is prefixed with its dtype code and length.
_HEADER = struct.Struct("<3sq")


class Message(NamedTuple):
    """Arrays to deliver to an address, or ``totals`` to sum across all senders."""

    kind: str
    address: int
    sender: int
    arrays: Sequence[np.ndarray] = ()
    totals: Sequence[float] = ()


Inbox = dict[str, list[Message]]


def run_superstep(
    step: Callable[[int, Inbox], Iterable[Message]], *message_dfs: DataFrame
) -> DataFrame:
    """Call ``step`` with each address and its incoming messages, and return the outgoing messages."""

    def process_group(rows: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [
                serialize_messages(
                    step(rows["address"][0].as_py(), deserialize_messages(rows))
                )
            ]
        )

    return (
        union_all(message_dfs)
        .groupBy("address")
        .applyInArrow(process_group, from_arrow_schema(SCHEMA))
    )


def deserialize_messages(rows: pa.Table) -> Inbox:
    """Deserialize rows into messages, grouped by kind and sorted by sender."""
    inbox: Inbox = defaultdict(list)
    for row in rows.sort_by("sender").to_pylist():
        inbox[row["kind"]].append(
            Message(**row | {"arrays": _CompressedArrays(row["arrays"])})
        )
    return inbox


def serialize_messages(messages: Iterable[Message]) -> pa.RecordBatch:
    """Serialize messages into a record batch, compressing their arrays."""
    rows = [
        m._replace(arrays=list(map(_compress_array, m.arrays)))._asdict()
        for m in messages
    ]
    return pa.RecordBatch.from_pylist(rows, SCHEMA)


def filter_by_kind(df: DataFrame, kind: str) -> DataFrame:
    """Return the messages of the given kind."""
    return df.where(F.col("kind") == kind)


def sum_totals(df: DataFrame, count: int) -> list[float]:
    """Sum each of the first ``count`` totals across all messages."""
    sums = [
        F.zeroifnull(F.sum(F.get("totals", F.lit(index)))) for index in range(count)
    ]
    return list(df.agg(*sums).first())


def concat_message_arrays(messages: Sequence[Message]) -> list[np.ndarray]:
    """Concatenate corresponding arrays across messages."""
    return [
        np.concatenate(arrays)
        for arrays in zip(*(message.arrays for message in messages))
    ]


def iter_address_slices(addresses: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield each distinct address in a sorted array with the slice it occupies."""
    starts = np.flatnonzero(np.diff(addresses, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(addresses)]):
        yield int(addresses[start]), slice(start, end)


class _CompressedArrays(Sequence):
    """Arrays that are decompressed on each access, to keep an inbox's memory usage low."""

    def __init__(self, compressed: list[bytes]):
        self._packed = compressed

    def __len__(self) -> int:
        return len(self._packed)

    def __getitem__(self, index: int) -> np.ndarray:
        return _decompress_array(self._packed[index])


def _compress_array(values: np.ndarray) -> bytes:
    if (
        values.dtype.kind == "i"
        and values.min(initial=0) >= 0
        and values.max(initial=0) < 2**32
    ):
        values = values.astype(np.min_scalar_type(values.max(initial=0)))
    # Byte planes (all first bytes, then all second bytes, and so on) compress far better.
    byte_planes = (
        np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    )
    header = _HEADER.pack(values.dtype.str.encode(), len(values))
    return header + zstandard.compress(byte_planes.tobytes(), 1)


def _decompress_array(compressed: bytes) -> np.ndarray:
    dtype_code, length = _HEADER.unpack_from(compressed)
    dtype = np.dtype(dtype_code.decode())
    byte_planes = np.frombuffer(
        zstandard.decompress(compressed[_HEADER.size :]), np.uint8
    )
    values = (
        np.column_stack(byte_planes.reshape(dtype.itemsize, length)).view(dtype).ravel()
    )
    return (
        values.astype(np.int64) if dtype.kind == "u" and dtype.itemsize < 8 else values
    )
