"""Quality rule tests: exact text statistics, CRF decoding and low-quality document filtering."""

import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.llm import jobs
from ledgerlens.llm.crf import UNKNOWN, ChainModel
from ledgerlens.llm.quality_rules import (
    RULE_MODEL,
    QualityRules,
    apply_quality_rules,
    filter_by_quality,
)
from tests.llm.corpus import create_documents_df, edge_case_rows, generate_text
from tests.support import assert_rows, create_df

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
TEXT_FRAGMENTS = [*"a#é😀 \n\r\xa0", "a b a b a "]
WORD_PATTERN = re.compile(r"[^ \t-\r]+")


def plain_statistics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = len(
        {n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)}
    )
    symbols = len(re.findall("[#*$%&|<>]", text))
    failed = len(words) < 20 or 100 * repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def judged(*texts):
    return QualityRules().judge(pa.array(texts, pa.string())).to_pylist()


@settings(deadline=None, max_examples=200)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1))
def test_base_statistics(texts):
    actual = [tuple(result[name] for name in BASE_COLUMNS) for result in judged(*texts)]
    assert actual == list(map(plain_statistics, texts))


def test_viterbi_matches_brute_force_decoding():
    rng = np.random.default_rng(0)
    for _ in range(30):
        model = ChainModel(rng.normal(size=3), rng.normal(size=(2, 2)))
        features = rng.normal(size=(8, 3))

        def brute_force_decode(sequence):
            def score(labels):
                transition_score = sum(
                    model.transitions[pair] for pair in pairwise(labels)
                )
                return transition_score + sequence @ model.weights @ labels

            return max(product((0, 1), repeat=len(sequence)), key=score)

        labels = model.decode(features, np.array([0, 1, 1, 8]))
        assert tuple(labels) == brute_force_decode(features[:1]) + brute_force_decode(
            features[1:]
        )


def test_trained_crf_beats_per_line_baseline_on_correlated_labels():
    rng = np.random.default_rng(1)
    true_labels = np.repeat(rng.integers(0, 2, 200), 10)
    features = (2 * true_labels - 1 + rng.normal(0, 1.5, len(true_labels)))[:, None]
    offsets = np.arange(0, len(true_labels) + 1, 50)
    partial_labels = np.where(rng.random(len(true_labels)) < 0.3, UNKNOWN, true_labels)
    model = ChainModel(np.zeros(1), np.zeros((2, 2))).refit(
        features, offsets, partial_labels
    )
    baseline_accuracy = ((features[:, 0] > 0) == true_labels).mean()
    assert (
        model.decode(features, offsets) == true_labels
    ).mean() > baseline_accuracy + 0.1


def test_short_line_gets_label_of_adjacent_lines():
    menus = ["Home | News | Shop | Help", "Terms | Privacy | Jobs | Press"]
    lines = [
        generate_text(1),
        "See also",
        generate_text(2),
        "",
        menus[0],
        "See more",
        menus[1],
    ]
    (result,) = judged("\n".join(lines))
    assert result["content_lines"] == [True, True, True, False, False, False, False]
    assert result["kept"]


def test_content_ratio_determines_whether_document_is_kept():
    menu = generate_text(3, 60).replace(" ", " | ")
    low_content, high_content = judged(
        f"{generate_text(1, 20)}\n{menu}", f"{generate_text(1, 200)}\n{menu}"
    )
    assert (
        not low_content["base_failed"]
        and not low_content["kept"]
        and high_content["kept"]
    )


def test_job_keeps_high_quality_and_drops_low_quality_documents(spark, sample_dir):
    labels_df = jobs.read_table(spark, sample_dir, "labels")
    results_df = jobs.quality_verdicts(spark, sample_dir).join(labels_df, "doc_id")
    results_df = results_df.where("NOT base_failed")
    keep_rate = dict(
        results_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rate[1] > 0.99 and keep_rate[0] < 0.1


def test_edge_case_rows(spark):
    docs_df = create_documents_df(spark, *edge_case_rows())
    labels_df = create_df(
        spark, "doc_id int, quality int", (1, 1), (1, None), (2, 0), (-5, 1), (None, 0)
    )
    rules = QualityRules().fit(docs_df, labels_df)
    expected = [(n, *plain_statistics(text or "")) for n, text in edge_case_rows()]
    assert_rows(
        apply_quality_rules(docs_df, rules).select("doc_id", *BASE_COLUMNS, "kept"),
        *((*row, not row[-1]) for row in expected),
    )
    filtered_df = filter_by_quality(docs_df, rules).select("doc_id", "kept")
    assert_rows(filtered_df, *((row[0], "extra") for row in expected if not row[-1]))


def test_empty_tables(spark):
    rules = QualityRules().fit(
        create_documents_df(spark), create_df(spark, "doc_id bigint, quality int")
    )
    assert rules.labeller is RULE_MODEL
    assert_rows(apply_quality_rules(create_documents_df(spark), rules))
