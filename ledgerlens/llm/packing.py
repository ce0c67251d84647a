"""Best-fit bin packing of token chunks into as few training sequences as possible.

Large lengths are rounded up within groups of equal cardinality, and bin configurations are
optimized over those few sizes. Actual chunks then fill the rounded slots, and small chunks are
placed by best fit. Planning needs only a histogram of lengths. Each chunk's placement is looked up
from its rank by length, so no step has to collect chunks, however skewed the lengths are.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.arrays import sizes_to_offsets
from ledgerlens.llm.packing_plan import (
    GROUPS,
    LARGE_CHUNK_FRACTIONS,
    Placement,
    plan_packing,
)
from ledgerlens.llm.tables import with_global_row_number, store
from ledgerlens.llm.workers import broadcast_arrow_udf, columns_except, struct_array


def pack(
    chunks: DataFrame,
    capacity: int,
    groups: int = GROUPS,
    large_fractions: Sequence[float] = LARGE_CHUNK_FRACTIONS,
    tie_breakers: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, both zero-based and gapless.

    A chunk is large if its ``length`` exceeds a fraction of the capacity: whichever of
    ``large_fractions`` yields the fewest sequences. Chunks of equal length are placed in
    ``tie_breakers`` order, nulls first; duplicate rows are each placed. Chunks whose length is null
    or outside 1 to ``capacity`` get a null sequence id and offset.
    """
    length = F.col("length")
    stored_chunks = store(
        chunks.select(
            F.struct(*columns_except(chunks, "sequence_id", "offset")).alias("row"),
            F.when(length.between(1, capacity), length).alias("size"),
            F.monotonically_increasing_id().alias("row_id"),
        )
    )
    histogram = dict(
        stored_chunks.dropna(subset="size").groupBy("size").count().collect()
    )
    placement_index = _PlacementIndex(
        plan_packing(histogram, capacity, groups, large_fractions)
    )
    placement_udf = broadcast_arrow_udf(
        chunks.sparkSession, placement_index, "sequence_id bigint, offset bigint"
    )
    sort_keys = [
        F.asc_nulls_last("size"),
        *(F.col("row")[name] for name in tie_breakers),
        "row_id",
    ]
    return with_global_row_number(stored_chunks, "rank", *sort_keys).select(
        "row.*", F.inline(F.array(placement_udf("rank")))
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Join packed pieces into training rows: ``ids``, with ``doc_ids`` and their ``offsets``."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_chunks.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
        )
    )


class _PlacementIndex:
    """Maps each chunk's rank by ascending length to its planned sequence id and offset."""

    def __init__(self, placements: list[Placement]):
        table = np.array(sorted(placements), np.int64).reshape(
            -1, len(Placement._fields)
        )
        self._plan = Placement(*table.T)
        self._first_ranks = sizes_to_offsets(
            self._plan.sequences * self._plan.per_sequence
        )

    def __call__(self, ranks: pa.Array) -> pa.StructArray:
        is_unplaced = ranks.to_numpy() >= self._first_ranks[-1]
        valid_ranks = ranks.to_numpy()[~is_unplaced]
        plan_indices = self._first_ranks.searchsorted(valid_ranks, "right") - 1
        plan = Placement(*(values[plan_indices] for values in self._plan))
        sequence_index, slot = np.divmod(
            valid_ranks - self._first_ranks[plan_indices], plan.per_sequence
        )
        sequence_id, offset = np.zeros((2, len(ranks)), np.int64)
        sequence_id[~is_unplaced] = plan.first_sequence + sequence_index
        offset[~is_unplaced] = plan.offset + slot * plan.length
        return struct_array(
            sequence_id=pa.array(sequence_id, mask=is_unplaced),
            offset=pa.array(offset, mask=is_unplaced),
        )
