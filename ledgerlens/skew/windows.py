"""Ordered window functions per key that avoid sorting a hot key in a single task.

A standard window shuffles all rows of a key to one task. Here each hot key is range-partitioned
into slices of similar size. The window is evaluated within each slice, and any state carried over
from other slices, such as the sum of all preceding ones, comes from a materialized table with one
row per slice. All other keys use a standard window and need no join.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerlens.schemas import SOURCE_ROW
from ledgerlens.skew.hot_keys import (
    find_hot_keys,
    get_hot_key_threshold,
    get_shuffle_partitions,
)
from ledgerlens.skew.tasks import spread, estimate_task_count
from ledgerlens.sources.scratch import materialize

# Approximate cap on slice boundaries across all hot keys. Bounds the size of both broadcast tables.
MAX_SLICE_BOUNDARIES = 32_768

_SLICES_PER_TASK = 4
_SAMPLED_ROWS_PER_SLICE = 20
_SLICE = "_slice"
_BOUNDARIES = "_cuts"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into steps that can be evaluated per slice."""

    # Computes the slice-local value, given the window over the row's slice.
    within: Callable[[WindowSpec], Column]
    # Aggregates a slice into the summary that other slices need, given the sort key.
    summary: Callable[[Column], Column]
    # Computes a slice's carry-over value from the summaries, given the window over its key's slices.
    across: Callable[[Column, WindowSpec], Column]
    # Merges the slice-local and carry-over values into the final result.
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> SlicedWindowFunction:
    """Return the cumulative sum through the current row. Tied rows are added one at a time."""
    return _running_aggregate(
        F.sum, value, lambda local, carry: F.coalesce(local + carry, local, carry)
    )


def running_max(value: Column) -> SlicedWindowFunction:
    """Return the cumulative maximum through the current row, ignoring nulls."""
    return _running_aggregate(F.max, value, F.greatest)


def partition_aggregate(
    agg_func: Callable[[Column], Column], value: Column
) -> SlicedWindowFunction:
    """Apply ``F.sum``, ``F.min`` or ``F.max`` to a value over all rows of the key."""
    frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return SlicedWindowFunction(
        lambda window: agg_func(value).over(window.rowsBetween(*frame)),
        lambda sort_key: agg_func(value),
        lambda summary, window: agg_func(summary).over(window.rowsBetween(*frame)),
        lambda local, overall: F.coalesce(overall, local),
    )


def previous_row(*columns: str) -> SlicedWindowFunction:
    """Return columns of the previous row as a struct, or null for a key's first row."""
    return _adjacent_row(F.struct(*columns), F.lag, F.max_by)


def next_row(*columns: str) -> SlicedWindowFunction:
    """Return columns of the next row as a struct, or null for a key's last row."""
    return _adjacent_row(F.struct(*columns), F.lead, F.min_by)


def _running_aggregate(
    agg_func: Callable, value: Column, combine: Callable
) -> SlicedWindowFunction:
    start = Window.unboundedPreceding
    return SlicedWindowFunction(
        lambda window: agg_func(value).over(window.rowsBetween(start, 0)),
        lambda sort_key: agg_func(value),
        lambda summary, window: agg_func(summary).over(window.rowsBetween(start, -1)),
        combine,
    )


def _adjacent_row(
    row: Column, offset_func: Callable, boundary_agg: Callable
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        lambda window: offset_func(row).over(window),
        lambda sort_key: boundary_agg(row, sort_key),
        lambda boundary_row, window: offset_func(boundary_row).over(window),
        F.coalesce,
    )


@dataclass(frozen=True)
class SlicedWindow:
    """A skew-aware builder for adding window columns to rows ordered within each key."""

    whole: DataFrame
    sliced: DataFrame | None
    key: str
    order: Sequence[str]
    # Task count for the pending repartition, if the input is large.
    tasks: int | None = None

    @classmethod
    def over(
        cls,
        df: DataFrame,
        key: str,
        order_by: Sequence[str],
        hot_keys: Mapping | None = None,
    ) -> "SlicedWindow":
        """Define a window over each non-null key, ordered ascending with nulls first.

        Pass ``hot_keys`` (key to row count) to skip hot key sampling. If there are hot keys, the
        input is scanned several times, so materialize it first if it is expensive to compute. If
        it includes source order columns, even exact duplicates can be split across slices.
        """
        df = df.where(F.col(key).isNotNull())
        candidates = find_hot_keys(df, key) if hot_keys is None else hot_keys
        key_counts = {
            value: count for value, count in candidates.items() if value is not None
        }
        num_tasks = estimate_task_count(df)
        if not key_counts:
            return cls(df, None, key, order_by, num_tasks)
        is_hot = F.col(key).isin(list(key_counts))
        tie_breaker = [SOURCE_ROW] if SOURCE_ROW in df.columns else []
        sort_key = F.struct(*dict.fromkeys([*order_by, *tie_breaker]))
        sliced_df = _with_slices(df.where(is_hot), key, sort_key, key_counts, num_tasks)
        return cls(df.where(~is_hot), sliced_df, key, order_by, num_tasks)

    def with_columns(self, **window_funcs: SlicedWindowFunction) -> "SlicedWindow":
        """Add window columns, shuffling the rows once regardless of how many are added."""

        def apply_window(df: DataFrame, *partition_cols: str) -> DataFrame:
            window = Window.partitionBy(*partition_cols).orderBy(*self.order)
            df = spread(df, self.tasks, *partition_cols)
            return df.withColumns(
                {name: fn.within(window) for name, fn in window_funcs.items()}
            )

        unsliced_df = apply_window(self.whole, self.key)
        if self.sliced is None:
            return replace(self, whole=unsliced_df, tasks=None)

        carry_funcs = {f"_carried_{name}": fn for name, fn in window_funcs.items()}
        sort_key = F.struct(*self.order)
        key_window = Window.partitionBy(self.key).orderBy(_SLICE)
        carry_df = materialize(
            self.sliced.groupBy(self.key, _SLICE)
            .agg(
                *[fn.summary(sort_key).alias(name) for name, fn in carry_funcs.items()]
            )
            .withColumns(
                {
                    name: fn.across(F.col(name), key_window)
                    for name, fn in carry_funcs.items()
                }
            )
        )
        combined_cols = {
            name: fn.combine(F.col(name), F.col(carry_col)).cast(
                unsliced_df.schema[name].dataType
            )
            for (name, fn), carry_col in zip(window_funcs.items(), carry_funcs)
        }
        local_df = apply_window(self.sliced, self.key, _SLICE)
        joined_df = local_df.join(F.broadcast(carry_df), [self.key, _SLICE], "left")
        sliced_df = joined_df.withColumns(combined_cols).drop(*carry_funcs)
        return replace(self, whole=unsliced_df, sliced=sliced_df, tasks=None)

    def where(self, condition: Column) -> "SlicedWindow":
        """Filter the rows. Window columns added afterwards see only the matching rows."""
        sliced_df = self.sliced and self.sliced.where(condition)
        return replace(self, whole=self.whole.where(condition), sliced=sliced_df)

    def select(self, *columns: Column | str) -> DataFrame:
        """Return the selected columns for all keys as a single DataFrame."""
        return self._from_both(lambda df: df.select(*columns))

    def select_distinct(self, *columns: Column | str) -> DataFrame:
        """Return each key with its distinct values, reshuffling only the hot keys' rows."""
        return self._from_both(lambda df: df.select(self.key, *columns).distinct())

    def _from_both(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        unsliced_df = transform(self.whole)
        return (
            unsliced_df
            if self.sliced is None
            else unsliced_df.union(transform(self.sliced))
        )


def _with_slices(
    df: DataFrame, key: str, sort_key: Column, key_counts: dict, num_tasks: int | None
) -> DataFrame:
    """Add each row's slice index: the number of its key's boundaries at or below its sort key."""
    spark = df.sparkSession
    num_boundaries = min(
        MAX_SLICE_BOUNDARIES,
        _SLICES_PER_TASK * max(num_tasks or 0, get_shuffle_partitions(spark)),
    )
    rows_per_slice = max(
        get_hot_key_threshold(spark) // 2, sum(key_counts.values()) // num_boundaries, 1
    )
    stride = min(rows_per_slice, _SAMPLED_ROWS_PER_SLICE)
    # Materialize the sampled boundaries so they stay consistent across scans and retries.
    boundaries_df = materialize(
        df.sample(stride / rows_per_slice, seed=0)
        .select(key, sort_key.alias("_cut"))
        .withColumn(
            "_rank", F.row_number().over(Window.partitionBy(key).orderBy("_cut"))
        )
        .where(F.col("_rank") % stride == 0)
        .groupBy(key)
        .agg(F.sort_array(F.collect_list("_cut")).alias(_BOUNDARIES))
    )

    # Binary search, unrolled into one projection per step to stay within whole-stage codegen.
    sliced_df = df.join(F.broadcast(boundaries_df), key, "left").withColumn(
        _SLICE, F.lit(0)
    )
    for bit in reversed(
        range((2 * max(key_counts.values()) // rows_per_slice).bit_length())
    ):
        candidate = F.col(_SLICE) + 2**bit
        can_advance = F.get(_BOUNDARIES, candidate - 1) <= sort_key
        sliced_df = sliced_df.withColumn(
            _SLICE, F.when(can_advance, candidate).otherwise(F.col(_SLICE))
        )
    return sliced_df.drop(_BOUNDARIES)
