"""Exact top-k search by inner product, with a ball tree for each shard of the vectors.

Query blocks search the shards in rounds, each covering more shards than the last. After each round,
a query's matches are merged, and its k-th score is passed to the next round as a lower bound for
pruning. The id of that match is passed too, so that tied duplicates of a very frequent vector are
not returned by every shard.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ledgerlens.llm.ball_tree import BallTree
from ledgerlens.llm.tables import store, stores_result
from ledgerlens.llm.workers import prepare_workers
from ledgerlens.skew.hot_keys import get_shuffle_partitions

_WAVE_GROWTH = 8


@stores_result
def top_k_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    vectors_per_shard: int = 8192,
    queries_per_block: int = 2048,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` best matches.

    Both tables have an integer ``vec_id`` and an ``embedding``; other columns are ignored. A query
    never matches its own id, and ties go to the smaller id. Scores are exact integers for integer
    vectors, and doubles otherwise. Rows with a null id, a null vector, or a null or non-finite
    component are dropped. Shorter vectors are zero-padded. Duplicate queries are deduplicated, but
    duplicate candidates are not. Different query vectors with the same id are ranked separately.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    prepare_workers(spark)
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    ]
    numeric_type = (
        "bigint"
        if all(isinstance(t, IntegralType) for t in element_types)
        else "double"
    )
    candidates_df, queries_df = (
        store(_distinct_valid_embeddings(df, numeric_type)) for df in (vectors, queries)
    )
    shard_count = -(-candidates_df.count() // vectors_per_shard) or 1
    block_count = -(-queries_df.count() // queries_per_block) or 1
    shards = store(
        _bucket_vectors(candidates_df, shard_count).toDF("shard", "candidates")
    )

    match_schema = (
        f"row_id bigint, query_id bigint, vec_id bigint, score {numeric_type}"
    )
    top_k = spark.createDataFrame([], f"{match_schema}, rank int").limit(0)
    rank_window = Window.partitionBy("row_id").orderBy(F.desc("score"), "vec_id")
    round_start = 0
    while round_start < shard_count:
        round_end = min(shard_count, max(1, round_start * _WAVE_GROWTH))
        lower_bounds = top_k.where(F.col("rank") == k).select(
            "row_id", "score", "vec_id"
        )
        bounded_queries = queries_df.join(
            lower_bounds.toDF("row_id", "floor", "floor_id"), "row_id", "left"
        )
        blocks = _bucket_vectors(bounded_queries, block_count).toDF("block", "queries")
        # Offset each block's starting shard so that even a small round is spread over many tasks.
        probes = blocks.withColumn(
            "step", F.explode(F.sequence(F.lit(round_start), F.lit(round_end - 1)))
        )
        matches = (
            probes.selectExpr(f"(block + step) % {shard_count} AS shard", "queries")
            .repartition(get_shuffle_partitions(spark), "shard")
            .join(shards.hint("merge"), "shard")
            .mapInArrow(partial(_search_shards, k), match_schema)
        )
        ranked = (
            top_k.drop("rank")
            .union(matches)
            .withColumn("rank", F.row_number().over(rank_window))
        )
        top_k = store(ranked.where(F.col("rank") <= k))
        round_start = round_end
    return top_k.select("query_id", "rank", "vec_id", "score")


def _distinct_valid_embeddings(df: DataFrame, numeric_type: str) -> DataFrame:
    def is_finite(component: Column) -> Column:
        return F.abs(component.cast("double")) < float("inf")

    return (
        df.select(
            F.col("vec_id").cast("bigint"),
            F.col("embedding").cast(f"array<{numeric_type}>"),
        )
        .where(F.col("vec_id").isNotNull() & F.forall("embedding", is_finite))
        .groupBy("vec_id", "embedding")
        .agg(F.count("*").alias("copies"))
        .withColumn("row_id", F.monotonically_increasing_id())
    )


def _bucket_vectors(df: DataFrame, bucket_count: int) -> DataFrame:
    """Hash rows evenly into buckets and collect each bucket into a single row."""
    bucket = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(bucket_count))
    return df.groupBy(bucket).agg(F.collect_list(F.struct("*")))


def _search_shards(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search shards with query blocks. A shard's rows are adjacent, so its tree is built once."""
    current_shard = None
    for batch in batches:
        for shard, queries, candidates in zip(*batch.columns):
            if shard.as_py() != current_shard:
                shard_rows = candidates.values.sort(by="vec_id")
                copies = np.minimum(shard_rows.field("copies").to_numpy(), k)
                ids = np.repeat(shard_rows.field("vec_id").to_numpy(), copies)
                vectors = np.repeat(
                    _to_matrix(shard_rows.field("embedding")), copies, axis=0
                )
                current_shard = shard.as_py()
                tree = BallTree(vectors)

            block = queries.values
            query_ids = block.field("vec_id").to_numpy()
            lower_bounds = (
                block.field("floor").cast(pa.float64(), safe=False).fill_null(-np.inf)
            )
            self_match_ranges = np.column_stack(
                [ids.searchsorted(query_ids, s) for s in ("left", "right")]
            )
            query_vectors = _to_matrix(block.field("embedding"), vectors.shape[1])[
                :, : vectors.shape[1]
            ]
            query_idx, vector_idx, scores = tree.search(
                query_vectors, k, lower_bounds.to_numpy(), self_match_ranges
            )
            matches = pa.record_batch(
                [
                    block.field("row_id").take(query_idx),
                    query_ids[query_idx],
                    ids[vector_idx],
                    scores,
                ],
                names=["row_id", "query_id", "vec_id", "score"],
            )
            kth_match = (
                block.field(name).take(query_idx) for name in ("floor", "floor_id")
            )
            yield _drop_losing_ties(matches, *kth_match)


def _drop_losing_ties(
    matches: pa.RecordBatch, kth_scores: pa.Array, kth_ids: pa.Array
) -> pa.RecordBatch:
    """Drop matches that tie with their query's k-th match, unless they have a smaller id."""
    loses_tie = pc.and_(
        pc.equal(matches["score"], kth_scores),
        pc.less_equal(kth_ids, matches["vec_id"]),
    )
    return matches.filter(pc.invert(loses_tie.fill_null(False)))


def _to_matrix(vectors: pa.ListArray, min_width: int = 1) -> np.ndarray:
    sizes = vectors.value_lengths().to_numpy()
    components = vectors.flatten().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=min_width)), components.dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = components
    return matrix
