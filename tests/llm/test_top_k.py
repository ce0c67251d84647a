"""Tests that top-k inner product search exactly matches brute-force scoring."""

import numpy as np
import pyarrow as pa

from ledgerlens.llm import jobs, jobs_sql
from ledgerlens.llm.ball_tree import BallTree, inner_products
from ledgerlens.llm.top_k import _search_shards, top_k_inner_products
from ledgerlens.sources import scratch
from tests.support import assert_matches_sql, assert_rows, create_df

INTEGER_EMBEDDING_SCHEMA = "vec_id bigint, embedding array<bigint>"


def brute_force_top_k(queries, vectors, k):
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, v)), n)
            for n, v in vectors
            if n != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -neg_score


def test_job_matches_reference_sql(spark, sample_dir):
    result_df = jobs.nearest_embeddings(spark, sample_dir)
    assert_matches_sql(result_df, jobs_sql.NEAREST_EMBEDDINGS, sample_dir)


def test_ties_and_heavily_duplicated_vector_across_shards_and_search_rounds(spark):
    values = np.random.default_rng(0).integers(-2, 3, (400, 3))
    values[::3] = 2
    vectors = list(enumerate(values.tolist()))
    queries = vectors[::7]
    input_dfs = create_df(spark, INTEGER_EMBEDDING_SCHEMA, *queries), create_df(
        spark, INTEGER_EMBEDDING_SCHEMA, *vectors
    )
    result_df = top_k_inner_products(
        *input_dfs, 4, vectors_per_shard=30, queries_per_block=20
    )
    assert_rows(result_df, *brute_force_top_k(queries, vectors, 4))


def test_shard_returns_only_ties_that_can_enter_top_k():
    tied_candidates = [
        {"vec_id": n, "embedding": [2], "copies": 1} for n in range(10, 20)
    ]
    kth_matches = [(None, None), (2, 5), (2, 12), (1, 5)]
    queries = [
        {
            "row_id": n,
            "vec_id": n,
            "embedding": [1],
            "floor": kth_score,
            "floor_id": kth_id,
        }
        for n, (kth_score, kth_id) in enumerate(kth_matches)
    ]
    batch = pa.record_batch(
        {"shard": [0], "queries": [queries], "candidates": [tied_candidates]}
    )
    (matches,) = _search_shards(3, iter([batch]))
    by_query = [
        [m["vec_id"] for m in matches.to_pylist() if m["query_id"] == n]
        for n in range(4)
    ]
    assert by_query == [[10, 11, 12], [], [10, 11], [10, 11, 12]]


def test_intermediate_data_is_removed_from_scratch_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    vectors_df = create_df(
        spark, INTEGER_EMBEDDING_SCHEMA, *((n, [n]) for n in range(6))
    )
    result_df = top_k_inner_products(vectors_df, vectors_df, 1, vectors_per_shard=3)
    assert len(list(tmp_path.iterdir())) == 1
    assert result_df.count() == 6


def test_edge_case_vectors(spark):
    valid = [(1, [1.0, 2.0]), (2, [3.0]), (2, [3.0]), (3, []), (4, [-1.0, 0.5, 9.0])]
    invalid = [
        (None, [9.0]),
        (5, None),
        (6, [None]),
        (7, [np.nan]),
        (8, [1.0, -np.inf]),
    ]
    rows = [(*row, "extra", "extra") for row in valid + invalid]
    vectors_df = create_df(
        spark, "vec_id int, embedding array<float>, score string, shard string", *rows
    )
    queries = [valid[0], *valid[2:]]
    assert_rows(
        top_k_inner_products(vectors_df, vectors_df, 9),
        *brute_force_top_k(queries, valid, 9)
    )


def test_empty_tables(spark):
    empty_df = create_df(spark, INTEGER_EMBEDDING_SCHEMA)
    single_row_df = create_df(spark, INTEGER_EMBEDDING_SCHEMA, (1, [1]))
    assert_rows(top_k_inner_products(empty_df, single_row_df, 5))
    assert_rows(top_k_inner_products(single_row_df, empty_df, 5))


def test_bounds_prune_clusters_and_initial_threshold_prunes_more():
    rng = np.random.default_rng(1)
    vectors = rng.normal(np.repeat(rng.normal(size=(40, 8)), 100, axis=0), 0.02)
    queries = rng.normal(size=(10, 8))
    exclusions = np.zeros((10, 2), int)
    scores = queries @ vectors.T
    baseline_tree = BallTree(vectors, leaf_size=16)
    threshold_tree = BallTree(vectors, leaf_size=16)
    for tree, thresholds in (
        (baseline_tree, np.full(10, -np.inf)),
        (threshold_tree, np.sort(scores)[:, -4]),
    ):
        _, rows, _ = tree.search(queries, 3, thresholds, exclusions)
        assert (rows.reshape(10, 3) == np.argsort(-scores)[:, :3]).all()
    assert threshold_tree.scored_pairs < baseline_tree.scored_pairs < scores.size / 2


def test_integer_scores_are_exact_beyond_double_precision():
    large = np.array([[2**31 + 1, 1]])
    assert inner_products(large, large).item() == (2**31 + 1) ** 2 + 1
