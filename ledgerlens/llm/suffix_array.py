"""Distributed suffix array construction and repeated substring detection over many sequences.

The sequences are concatenated. Each row holds one symbol: its position ``pos``, the exclusive
``end`` of its sequence, and the ``size`` of that sequence. Suffixes stop at sequence boundaries.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.frames import union_all
from ledgerlens.llm.tables import with_global_row_number, salted_join_on, store
from ledgerlens.llm.workers import prepare_workers

_ROWS_PER_BATCH = 10_000


def assign_sparse_ranks(df: DataFrame) -> DataFrame:
    """Add an increasing, non-consecutive ``rank`` to distinct rows, ordered by all columns."""
    return df.orderBy(*df.columns).withColumn("rank", F.monotonically_increasing_id())


def build_suffix_array(symbols: DataFrame) -> DataFrame:
    """Sort the suffixes of sequences of non-negative ``symbol`` values by prefix doubling.

    Adds ``index``, the position in the suffix array, and ``ranks``, the ranks of the prefixes of
    length 1, 2, 4, ... A sequence leaves the loop once the prefix length covers it, so a few long
    sequences add little cost.
    """
    active = symbols.select("pos", "end", "size", F.array("symbol").alias("ranks"))
    max_size = symbols.agg(F.max("size")).first()[0] or 0
    sequence_window = Window.partitionBy("end").orderBy("pos")
    rank = F.element_at("ranks", -1)

    def with_rank_pairs(df: DataFrame, width: int) -> DataFrame:
        return df.withColumns(
            {"head": rank, "tail": F.lead(rank, width, -1).over(sequence_window)}
        )

    finished, width = [], 1
    while width < max_size:
        rank_pairs = store(with_rank_pairs(active, width))
        finished.append(rank_pairs.where(F.col("size") <= width).drop("head", "tail"))
        rank_pairs = rank_pairs.where(F.col("size") > width)
        rank_lookup = assign_sparse_ranks(rank_pairs.select("head", "tail").distinct())
        active = salted_join_on(rank_pairs, rank_lookup, "head", "tail").select(
            "pos", "end", "size", F.array_append("ranks", F.col("rank")).alias("ranks")
        )
        width *= 2
    suffixes = union_all([*finished, store(active)]).withColumn(
        "symbol", F.col("ranks")[0]
    )
    return with_global_row_number(
        suffixes.drop("size"), "index", "symbol", "ranks", "pos"
    )


def build_lcp_array(suffixes: DataFrame, symbols: DataFrame) -> DataFrame:
    """Compute the longest common prefix (LCP) length of each suffix and its predecessor.

    Returns ``index``, ``pos``, ``symbol`` and ``lcp``. Matching prefix ranks bound the LCP to within
    a factor of two, and the symbols between the bounds are compared directly. Most values are
    reducible and need neither step: if the two suffixes starting one position earlier are also
    adjacent, the LCP is theirs minus one. That leaves O(n log n) comparisons (Kärkkäinen, Manzini
    and Puglisi, CPM 2009).
    """
    predecessors = suffixes.select(
        F.col("index") + 1, "symbol", "pos", "end", "ranks"
    ).toDF("index", "symbol", "other", "other_end", "other_ranks")
    n_equal_ranks = F.size(
        F.filter(F.zip_with("ranks", "other_ranks", lambda a, b: a == b), lambda x: x)
    )
    lcp_bound = F.call_function("shiftleft", F.lit(1).cast("bigint"), n_equal_ranks)
    min_suffix_length = F.least(
        F.col("end") - F.col("pos"), F.zeroifnull(F.col("other_end") - F.col("other"))
    )
    sequence_window = Window.partitionBy("end").orderBy("pos")
    is_reducible = (
        F.lag(F.struct(F.col("other") + 1, "other_end"))
        .over(sequence_window)
        .eqNullSafe(F.struct("other", "other_end"))
    )
    adjacent_pairs = store(
        suffixes.join(predecessors, ["index", "symbol"], "left")
        .select(
            *("index", "symbol", "pos", "end", "other", "other_end"),
            F.least(F.shiftright(lcp_bound, 1), min_suffix_length).alias("least"),
            F.least(lcp_bound - 1, min_suffix_length).alias("most"),
        )
        .withColumn("follows", F.col("other").isNotNull() & is_reducible)
    )

    symbol_lookup = symbols.select("pos", "symbol")
    mismatches = (
        adjacent_pairs.where(~F.col("follows") & (F.col("least") < F.col("most")))
        .select(
            "pos",
            "other",
            F.explode(F.sequence("least", F.col("most") - 1)).alias("step"),
        )
        .selectExpr("pos", "step", "pos + step AS here", "other + step AS there")
        .join(symbol_lookup.toDF("here", "mine"), "here")
        .join(symbol_lookup.toDF("there", "theirs"), "there")
        .where(F.col("mine") != F.col("theirs"))
        .groupBy("pos")
        .agg(F.min("step").alias("mismatch"))
    )
    match_end = F.when(~F.col("follows"), F.col("pos") + F.coalesce("mismatch", "most"))
    lcp = F.last(match_end, ignorenulls=True).over(sequence_window) - F.col("pos")
    compared_pairs = adjacent_pairs.join(mismatches, "pos", "left")
    return compared_pairs.select("index", "pos", "symbol", lcp.alias("lcp"))


def find_longest_previous_matches(symbols: DataFrame) -> DataFrame:
    """Return the longest substring at each ``pos`` that also starts at an earlier ``source``.

    Each LCP interval of the suffix array is a repeated substring, and all occurrences but the
    earliest are duplicates. Intervals are first closed within each range partition. Only the few
    that cross a partition boundary are then repartitioned by first symbol, so frequent symbols do
    not cause skew.
    """
    prepare_workers(symbols.sparkSession)
    schema = ", ".join(f"{name} bigint" for name in _Suffix._fields)
    lcp_array = store(build_lcp_array(build_suffix_array(symbols), symbols))
    within_partitions = store(
        lcp_array.orderBy("index").mapInArrow(
            partial(_close_interval_batches, False), schema
        )
    )
    across_partitions = (
        within_partitions.where(F.isnull("source"))
        .repartition("symbol")
        .sortWithinPartitions("index")
        .mapInArrow(partial(_close_interval_batches, True), schema)
    )
    matches = within_partitions.unionByName(across_partitions).dropna(subset="source")
    return matches.select("pos", F.col("lcp").alias("length"), "source")


class _Suffix(NamedTuple):
    """A match of ``lcp`` symbols if ``source`` is set, else an open interval's earliest suffix."""

    index: int
    pos: int
    symbol: int
    lcp: int
    source: int | None = None


def _close_intervals(suffixes: Iterable[_Suffix]) -> Iterator[_Suffix]:
    """Close LCP intervals bottom-up, yielding the matches and then the intervals that remain open.

    Adjacent suffixes are merged when their LCP is a local maximum. The later occurrence is emitted
    as a match, and the earlier one represents the merged interval.
    """
    stack: list[_Suffix] = []
    for suffix in suffixes:
        while len(stack) > 1 and suffix.lcp <= stack[-1].lcp >= stack[-2].lcp:
            right, left = stack.pop(), stack.pop()
            earlier_pos, later_pos = sorted((left.pos, right.pos))
            if right.lcp:
                yield _Suffix(
                    right.index, later_pos, right.symbol, right.lcp, earlier_pos
                )
            stack.append(_Suffix(left.index, earlier_pos, left.symbol, left.lcp))
        stack.append(suffix)
    yield from stack


def _close_interval_batches(
    whole: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Close the LCP intervals in a partition's Arrow batches.

    Set ``whole`` if the partition holds complete groups by first symbol. No interval can then extend
    past the last suffix, so a sentinel is appended to close the remaining ones.
    """
    input_cols = _Suffix._fields[:-1]
    batch_columns = (
        [batch[name].to_numpy().tolist() for name in input_cols] for batch in batches
    )
    suffixes = chain.from_iterable(map(_Suffix, *values) for values in batch_columns)
    results = _close_intervals(chain(suffixes, [_Suffix(-1, -1, -1, 0)] * whole))
    while rows := list(islice(results, _ROWS_PER_BATCH)):
        arrays = [pa.array(values, pa.int64()) for values in zip(*rows)]
        yield pa.record_batch(arrays, names=list(_Suffix._fields))
