"""Skew-aware joins between a large DataFrame and a lookup table."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.frames import column
from ledgerlens.skew.hot_keys import find_hot_keys, get_shuffle_partitions
from ledgerlens.skew.sizes import has_small_input, is_auto_broadcastable
from ledgerlens.skew.tasks import spread

# Use more salts than tasks to balance the load when several hash to the same partition.
_SALTS_PER_TASK = 8
_SALT = "_salt"
_MATCHED = "_matched"


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: Literal["inner", "left", "left_semi", "left_anti"] = "inner",
    *,
    hot_in: Literal["rows", "lookup", "either"] = "rows",
    hot_rows: Mapping | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Return the equivalent of ``rows.join(lookup, key, how)``, salting hot keys to avoid skew.

    A lookup under Spark's broadcast threshold needs no shuffle, so it is not salted. Otherwise a
    hot key's rows are distributed across partitions, and only that key's rows on the other side
    are replicated. AQE alone does not do this when one side is aggregated by the join key.

    ``hot_in`` names the sides on which a key's row count is unbounded; only those are sampled.
    ``hot_rows`` maps the hot keys of ``rows`` to their row counts, and skips sampling that side.
    ``tasks`` is the minimum number of tasks for a shuffle join; by default Spark decides.
    """

    def repartition_and_join(
        left_df: DataFrame, right_df: DataFrame, *on: str
    ) -> DataFrame:
        return spread(left_df, tasks, *on).join(
            spread(right_df, tasks, *on), list(on), how
        )

    is_saltable_filter_join = how in ("left_semi", "left_anti") and hot_in == "rows"
    if how not in ("inner", "left") and not is_saltable_filter_join:
        raise ValueError(
            f"A {how} join cannot be salted for keys that are hot in {hot_in}"
        )
    if is_auto_broadcastable(lookup):
        return rows.join(lookup, key, how)
    left_hot_keys = hot_rows
    if left_hot_keys is None:
        left_hot_keys = (
            {}
            if hot_in == "lookup" or has_small_input(rows)
            else find_hot_keys(rows, key)
        )
    right_hot_keys = (
        {}
        if hot_in == "rows" or has_small_input(lookup)
        else find_hot_keys(lookup, key)
    )
    if not left_hot_keys and not right_hot_keys:
        return repartition_and_join(rows, lookup, key)

    # A key that is hot on both sides is salted on the side where it has more rows. Null keys never
    # match, so they are dropped from the lookup rather than salted or replicated.
    right_hot_keys = {
        k: count
        for k, count in right_hot_keys.items()
        if count > left_hot_keys.get(k, 0)
    }
    right_hot_keys.pop(None, None)
    left_hot_keys = {
        k: count for k, count in left_hot_keys.items() if k not in right_hot_keys
    }
    total_salts = _SALTS_PER_TASK * max(
        tasks or 0, get_shuffle_partitions(rows.sparkSession)
    )
    left_salts, right_salts = (
        _salt_count(key, counts, total_salts)
        for counts in (left_hot_keys, right_hot_keys)
    )
    left_df = _with_salt(rows, spread_over=left_salts, copy_to=right_salts)
    right_df = _with_salt(
        lookup.dropna(subset=key), spread_over=right_salts, copy_to=left_salts
    )
    if not right_hot_keys:
        return repartition_and_join(left_df, right_df, key, _SALT).drop(_SALT)

    # Drop unmatched replicas: their key exists in the lookup, just not with that salt.
    joined_df = repartition_and_join(
        left_df, right_df.withColumn(_MATCHED, F.lit(True)), key, _SALT
    )
    return joined_df.where(F.col(_MATCHED) | (right_salts == 1)).drop(_SALT, _MATCHED)


def with_keys_in(rows: DataFrame, other: DataFrame, *key: str) -> DataFrame:
    """Semi join: keep rows whose key exists in ``other``. A small ``other`` avoids a shuffle."""
    return _filter_by_keys(
        rows.where(key_range_predicate(rows, other, key[0])), other, key, "left_semi"
    )


def with_keys_not_in(rows: DataFrame, other: DataFrame, *key: str) -> DataFrame:
    """Anti join: keep rows whose key is null or does not exist in ``other``."""
    if is_auto_broadcastable(other.select(*key)):
        return _filter_by_keys(rows, other, key, "left_anti")
    in_key_range = key_range_predicate(rows, other, key[0])
    unmatched_df = _filter_by_keys(rows.where(in_key_range), other, key, "left_anti")
    return rows.where(~in_key_range | F.isnull(key[0])).unionByName(unmatched_df)


def key_range_predicate(rows: DataFrame, other: DataFrame, key: str) -> Column:
    """Return a predicate on the min/max key range of ``other`` that all matching rows satisfy.

    IDs increase in posting order and a batch holds recent ones, so predicate pushdown can skip most
    of a long history and keep those rows out of the shuffle.
    """
    if has_small_input(rows):
        return F.lit(True)
    min_key, max_key = other.agg(F.min(key), F.max(key)).first()
    return F.lit(False) if min_key is None else F.col(key).between(min_key, max_key)


def _filter_by_keys(
    rows: DataFrame, other: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    keys_df = other.select(*key).distinct()
    filtered_df = (
        salted_join(rows, keys_df, *key, how)
        if len(key) == 1
        else rows.join(keys_df, list(key), how)
    )
    return filtered_df.select(*map(column, rows.columns))


def _salt_count(key: str, row_counts: Mapping, total_salts: int) -> Column:
    """Allocate salts to hot keys by row count, rounded up to powers of two. Other keys get one."""
    total_rows = sum(row_counts.values())
    keys_by_salt_count = defaultdict(list)
    for value, count in row_counts.items():
        keys_by_salt_count[
            2 ** ((total_salts * count - 1) // total_rows).bit_length()
        ].append(value)
    salt_count_expr = F.lit(1)
    for num_salts, values in keys_by_salt_count.items():
        key_matches = F.col(key).isin(values) | (F.isnull(key) & F.lit(None in values))
        salt_count_expr = F.when(key_matches, num_salts).otherwise(salt_count_expr)
    return salt_count_expr


def _with_salt(df: DataFrame, spread_over: Column, copy_to: Column) -> DataFrame:
    """Assign each row one of ``spread_over`` salts, or replicate it across ``copy_to`` salts."""
    # Hashing the partition ID distributes exact duplicates. Unlike a random number, it is
    # deterministic across task retries.
    hash_salt = F.pmod(
        F.hash(F.spark_partition_id(), *map(column, df.columns)), spread_over
    )
    return df.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), copy_to - 1))
    ).withColumn(_SALT, F.when(spread_over > 1, hash_salt).otherwise(F.col(_SALT)))
