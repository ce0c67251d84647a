"""Quality classifier tests: factorization machine correctness and held-out accuracy."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import jobs
from ledgerlens.llm.factorization import FactorizationMachine, SparseRows
from ledgerlens.llm.quality_classifier import (
    DocumentFeatures,
    QualityClassifier,
    score_quality,
)
from ledgerlens.llm.tables import sample_labelled_documents
from tests.llm.corpus import create_documents_df, edge_case_rows, generate_text
from tests.support import assert_rows, create_df

LABELS_SCHEMA = "doc_id bigint, quality int"
ROW = SparseRows(
    np.array([0, 2, 3, 5]), np.array([1.0, -0.5, 2.0, 0.3]), np.array([0, 4])
)
PARAMETERS = np.random.default_rng(0).normal(0, 0.5, (4, 6))


def test_sum_of_squares_form_matches_pairwise_interactions():
    terms = list(zip(ROW.numbers, ROW.values))
    log_odds = sum(PARAMETERS[0, n] * x for n, x in terms) + sum(
        PARAMETERS[1:, m] @ PARAMETERS[1:, n] * x * y
        for (m, x), (n, y) in combinations(terms, 2)
    )
    actual = FactorizationMachine(PARAMETERS).probabilities(ROW)
    assert actual == pytest.approx([1 / (1 + np.exp(-log_odds))])


def test_gradient_matches_finite_differences():
    def loss(parameters):
        return -np.log(FactorizationMachine(parameters).probabilities(ROW)[0])

    active_features, gradient = FactorizationMachine(PARAMETERS).gradient(
        ROW, np.ones(1)
    )
    for row, col in np.ndindex(gradient.shape):
        perturbed = PARAMETERS.copy()
        perturbed[row, active_features[col]] += 1e-6
        slope = (loss(perturbed) - loss(PARAMETERS)) / 1e-6
        assert gradient[row, col] == pytest.approx(slope, abs=1e-4)


def test_feature_interactions_learn_xor():
    a, b = np.random.default_rng(0).integers(0, 2, (2, 400))
    rows = SparseRows(
        np.column_stack([a, 2 + b]).ravel(), np.ones(800), np.arange(0, 801, 2)
    )
    model = FactorizationMachine.fit(rows, a ^ b, feature_count=4)
    assert ((model.probabilities(rows) > 0.5) == (a ^ b)).all()


def test_held_out_accuracy(spark, sample_dir):
    labels_df = jobs.read_table(spark, sample_dir, "labels")
    held_out_df = (
        jobs.quality_scores(spark, sample_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate = dict(
        held_out_df.groupBy("quality").agg(F.avg("predicted")).collect()
    )
    assert positive_rate[1] > 0.97 and positive_rate[0] < 0.1


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = create_documents_df(
        spark, *((n % 30, generate_text(n)) for n in range(60))
    )
    labels_df = create_df(spark, LABELS_SCHEMA, *((n, 1) for n in range(10, 500)))
    first_df, second_df = (
        sample_labelled_documents(df, labels_df, 8)
        for df in (docs_df, docs_df.repartition(5))
    )
    assert len(sampled_rows := first_df.collect()) == 8
    assert_rows(second_df, *sampled_rows)


def test_edge_case_rows_and_metadata_features(spark):
    rows = edge_case_rows() + [(100 + n, generate_text(50)) for n in range(40)]
    docs_df = create_documents_df(spark, *rows).withColumns(
        {"site": F.when(F.col("doc_id") % 2 == 0, "even"), "size": F.length("text")}
    )
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        (None, 1),
        (1, None),
        *((100 + n, n % 2) for n in range(30)),
    )
    model = QualityClassifier.fit(
        docs_df, labels_df, DocumentFeatures(metadata=["site", "size"])
    )
    scored = (
        score_quality(docs_df, model)
        .select("doc_id", "score", "predicted", "quality")
        .collect()
    )
    assert len(scored) == len(rows)
    assert all(0 <= row.score <= 1 and row.quality == "extra" for row in scored)
    assert all(
        row.predicted == row.doc_id % 2
        for row in scored
        if row.doc_id in range(100, 140)
    )


def test_empty_tables(spark):
    model = QualityClassifier.fit(
        create_documents_df(spark), create_df(spark, LABELS_SCHEMA)
    )
    assert_rows(score_quality(create_documents_df(spark), model))
    untrained_scores_df = score_quality(create_documents_df(spark, (1, None)), model)
    assert_rows(untrained_scores_df.select("score", "predicted"), (0.5, 1))
