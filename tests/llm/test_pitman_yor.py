"""Pitman-Yor tests: posterior sampling, normalized predictions and held-out scoring."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import arrays, jobs
from ledgerlens.llm.pitman_yor import PitmanYorSettings, score_documents
from ledgerlens.llm.seating import Restaurants, log_stirling
from ledgerlens.llm.workers import BATCH_BYTES_SETTING
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support import assert_rows

FAST_SETTINGS = PitmanYorSettings(burn_in=1, samples=2)
LEVEL = Restaurants(discount=0.75, strength=2.0)


def reference_base_scores(rows, is_held_out):
    docs = [(n, [*(text or "").encode().lower().split(), None]) for n, text in rows]
    counts = Counter(
        token for n, tokens in docs if not is_held_out(n) for token in tokens
    )
    total = sum(counts.values())
    for n, tokens in docs:
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        known_count = sum(token in counts for token in tokens)
        yield n, is_held_out(n), len(tokens), known_count, total, round(base_score, 3)


def select_base_columns(scores_df):
    return scores_df.select(*scores_df.columns[:5], F.round("base_score", 3))


def test_gibbs_sampler_converges_to_chinese_restaurant_process_posterior():
    discount = LEVEL.discount
    strength = LEVEL.strength
    parent_prob = 0.3
    customers = 6
    weights = {0: 1.0}
    for seated in range(customers):
        next_weights = Counter()
        for tables, weight in weights.items():
            next_weights[tables] += weight * (seated - discount * tables)
            next_weights[tables + 1] += (
                weight * (strength + discount * tables) * parent_prob
            )
        weights = next_weights
    expected = np.array([weights[tables] for tables in range(customers + 1)])

    rng, tables = np.random.default_rng(0), np.ones(40_000, int)
    for _ in range(15):
        new_table_weight = LEVEL.draw_openness(tables, rng) * parent_prob
        tables = LEVEL.draw_tables(
            np.full(len(tables), customers), new_table_weight, rng
        )
    assert np.bincount(tables) / len(tables) == pytest.approx(
        expected / expected.sum(), abs=0.01
    )


@pytest.mark.parametrize("pull", [1e-6, 0.5, 20.0, 400.0, 1e5])
def test_sampled_table_counts_match_exact_mean_and_std_for_large_customer_counts(pull):
    counts = np.arange(301)
    log_weights = log_stirling(LEVEL.discount, 300)[300] + counts * np.log(pull)
    probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = probs @ counts
    samples = LEVEL.draw_tables(
        np.full(40_000, 300), np.full(40_000, pull), np.random.default_rng(0)
    )
    assert samples.mean() == pytest.approx(mean, rel=0.02)
    assert samples.std() == pytest.approx(
        np.sqrt(probs @ (counts - mean) ** 2), rel=0.1, abs=0.05
    )


def test_counts_are_merged_incrementally(monkeypatch):
    monkeypatch.setattr(arrays, "_KEYS_PER_MERGE", 5)
    batches = np.random.default_rng(0).integers(0, 20, (30, 4))
    keys, counts = arrays.merge_counts((batch, np.ones(4)) for batch in batches)
    assert list(zip(keys, counts)) == sorted(Counter(batches.ravel()).items())


def test_predictions_sum_to_one():
    customers = np.array([5, 1, 0])
    tables = np.array([2, 1, 0])
    parent_probs = np.array([0.2, 0.3, 0.5])
    assert LEVEL.predict(customers, tables, 6, 3, parent_probs).sum() == pytest.approx(
        1
    )


def test_scores_match_closed_form_when_seating_is_deterministic(spark):
    def smoothed_prob(count, customers, parent_prob):
        return (count * (1 - 0.75) + (2 + 0.75 * customers) * parent_prob) / (
            2 + customers
        )

    known_prob = smoothed_prob(1, 3, 1 / 4)
    unknown_prob = smoothed_prob(0, 3, 1 / 4)
    train_prob = smoothed_prob(1, 1, known_prob) ** 3
    held_out_prob = (
        smoothed_prob(0, 1, known_prob) * smoothed_prob(0, 1, unknown_prob) * known_prob
    )
    docs_df = create_documents_df(spark, (1, "A b"), (2, "b new"))
    settings = PitmanYorSettings(LEVEL, LEVEL, burn_in=0, samples=2)
    scores = (
        score_documents(docs_df, F.col("doc_id") == 2, settings)
        .orderBy("doc_id")
        .collect()
    )
    assert [10**row.score for row in scores] == pytest.approx(
        [train_prob, held_out_prob], rel=1e-5
    )


def test_scores_are_independent_of_partitioning_and_batch_size(spark, configure):
    rows = edge_case_rows() + [(10 + n, generate_text(n % 20)) for n in range(60)]
    docs_df = create_documents_df(spark, *rows)
    is_held_out = F.col("doc_id") % 3 == 0
    baseline_df = score_documents(docs_df, is_held_out, FAST_SETTINGS)
    assert_rows(
        select_base_columns(baseline_df),
        *reference_base_scores(rows, lambda n: n is not None and n % 3 == 0),
    )
    configure(BATCH_BYTES_SETTING, 2000)
    assert_rows(
        score_documents(docs_df.repartition(3), is_held_out, FAST_SETTINGS),
        *baseline_df.collect(),
    )


def test_job_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    scores_df = jobs.language_model_scores(spark, sample_dir)
    held_out = {row.doc_id: row for row in scores_df.where("held_out").collect()}
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    assert_rows(
        select_base_columns(scores_df),
        *reference_base_scores(rows, held_out.__contains__),
    )
    assert np.mean([row.base_score < row.score < 0 for row in held_out.values()]) > 0.9


def test_empty_training_set(spark):
    settings = PitmanYorSettings(burn_in=0, samples=2)
    assert_rows(score_documents(create_documents_df(spark), F.lit(False), settings))
    scores_df = score_documents(
        create_documents_df(spark, (1, "two words")), F.lit(True), settings
    )
    assert_rows(scores_df, (1, True, 3, 0, 0, 0.0, 0.0, 1.0))
