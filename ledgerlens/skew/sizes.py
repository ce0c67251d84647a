"""Size checks that decide whether to broadcast a table and whether it needs skew handling."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 512 * 1024**2

# The size that the optimizer reports for a source without statistics.
_UNKNOWN_BYTES = 2**63 - 1


def is_auto_broadcastable(table: DataFrame) -> bool:
    """Return whether a table's estimated size is within Spark's auto-broadcast threshold."""
    return _under_broadcast_threshold(table, [_plan(table)])


def has_small_input(table: DataFrame) -> bool:
    """Return whether the total size of a table's sources is within the auto-broadcast threshold."""
    return _under_broadcast_threshold(table, _source_plans(table))


def input_bytes(table: DataFrame) -> int:
    """Return the total stored size of a table's sources, ignoring those of unknown size."""
    return sum(
        size
        for size in map(_estimated_bytes, _source_plans(table))
        if size < _UNKNOWN_BYTES
    )


def broadcast_if_small(
    materialized_df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a materialized table if its measured, uncompressed size allows it."""
    if is_auto_broadcastable(materialized_df):
        return materialized_df
    row_bytes = F.octet_length(F.to_json(F.struct("*")))
    total_bytes = materialized_df.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(materialized_df) if total_bytes <= max_bytes else materialized_df


def _plan(table: DataFrame):
    return table._jdf.queryExecution().optimizedPlan()


def _source_plans(table: DataFrame) -> Iterable:
    leaf_nodes = _plan(table).collectLeaves()
    return map(leaf_nodes.apply, range(leaf_nodes.size()))


def _estimated_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _under_broadcast_threshold(table: DataFrame, plans: Iterable) -> bool:
    total_bytes = sum(map(_estimated_bytes, plans))
    return total_bytes <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
