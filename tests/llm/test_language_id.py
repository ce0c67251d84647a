"""Test language identification on held-out texts, including with nearly saturated Bloom filters."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import jobs
from ledgerlens.llm.language_id import (
    LanguageFilters,
    identify_languages,
    filter_by_language,
)
from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_rows, create_df

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (generate_text(seed, 60, lang), lang)
        for lang in SYLLABLES
        for seed in range(100, 130)
    ]
    mislabelled_row = (generate_text(7, 60, "bb"), "aa")
    return create_df(
        spark,
        LABELLED_SCHEMA,
        *rows,
        mislabelled_row,
        (None, "aa"),
        ("xyz", None),
        ("123", "dd"),
    )


@pytest.fixture(scope="module")
def model(training):
    return LanguageFilters.fit(training)


def test_held_out_accuracy(spark, sample_dir):
    labelled_df = jobs.read_table(spark, sample_dir, "documents")
    held_out_df = (
        jobs.document_languages(spark, sample_dir)
        .where("held_out")
        .join(labelled_df, "doc_id")
    )
    count, accuracy = held_out_df.agg(
        F.count("*"), F.avg(F.expr("int(lang = lang_pred)"))
    ).first()
    assert count > labelled_df.count() / 4 and accuracy > 0.98


def test_handles_edge_case_rows(spark, model):
    rows = edge_case_rows()[:-1] + [
        (6, "12 + 3 = \u0301"),
        (7, generate_text(5, 3, "cc").upper()),
    ]
    result_df = identify_languages(create_documents_df(spark, *rows), model)
    expected = ["aa", "aa", "aa", "und", "und", "und", "aa", "und", "aa", "und", "cc"]
    assert_rows(
        result_df.select("doc_id", "lang_pred", F.col("score") > 0.7, "kept"),
        *(
            (doc_id, lang, lang != "und", "extra")
            for (doc_id, _), lang in zip(rows, expected)
        ),
    )


def test_filter_drops_unknown_and_unselected_languages(spark, model):
    docs_df = create_documents_df(
        spark,
        (1, generate_text(1)),
        (2, generate_text(1, lang="bb")),
        (3, "未知の言語"),
        (4, None),
    )
    assert_rows(
        filter_by_language(docs_df, model).select("doc_id", "Score"),
        (1, "extra"),
        (2, "extra"),
    )
    assert_rows(filter_by_language(docs_df, model, ["bb"]).select("doc_id"), (2,))


def test_estimates_and_corrects_for_false_positive_rate(model):
    rng = np.random.default_rng(0)
    saturated_model = replace(
        model, cells=model.cells | (rng.random(model.cells.shape) < 0.75)
    )
    hits = saturated_model.masks(rng.integers(-(2**63), 2**63, 50_000))[:, 0] & 1
    assert hits.mean() == pytest.approx(
        saturated_model.false_positive_rates[0], abs=0.02
    )
    assert hits.mean() > 0.3
    unknown_text = "".join(map(chr, rng.integers(0x4E00, 0x9000, 20_000)))
    known, unknown = saturated_model.identify(
        pa.array([generate_text(1, 300), unknown_text])
    ).to_pylist()
    assert (
        known["lang_pred"] == "aa" and known["score"] > 0.8 and unknown["score"] < 0.1
    )


def test_many_rare_ngrams_do_not_saturate_filter(spark, training):
    noise = "".join(map(chr, np.random.default_rng(0).integers(0x4E00, 0x9000, 20_000)))
    noisy_df = training.union(create_df(spark, LABELLED_SCHEMA, (noise, "aa")))
    assert LanguageFilters.fit(noisy_df, cell_bits=12).false_positive_rates.max() < 0.1


def test_learns_word_seen_once_in_large_corpus(spark):
    rows = [("kalo " * 100_000, "aa")] * 10 + [("zürsch", "aa"), ("дано", "cc")]
    model = LanguageFilters.fit(create_df(spark, LABELLED_SCHEMA, *rows))
    assert model.identify(pa.array(["zürsch"])).to_pylist() == [
        {"lang_pred": "aa", "score": 1.0}
    ]


def test_filters_resize_to_fit_all_ngrams(spark):
    # Use random characters so that nearly every n-gram is unique.
    text = "".join(map(chr, np.random.default_rng(0).integers(0x4E00, 0x9000, 20_000)))
    model = LanguageFilters.fit(
        create_df(spark, LABELLED_SCHEMA, (text, "aa")), cell_bits=12
    )
    assert model.identify(pa.array([text])).to_pylist() == [
        {"lang_pred": "aa", "score": 1.0}
    ]
    assert model.false_positive_rates.max() < 0.04


def test_supports_multibyte_language_bitmasks(spark):
    texts = {f"l{n}": chr(0x4E00 + n) * 6 for n in range(20)}
    model = LanguageFilters.fit(
        create_df(spark, LABELLED_SCHEMA, *zip(texts.values(), texts)), cell_bits=12
    )
    assert model.identify(pa.array(texts.values())).field(
        "lang_pred"
    ).to_pylist() == list(texts)


def test_handles_empty_inputs(spark, model):
    assert_rows(identify_languages(create_documents_df(spark), model))
    untrained_model = LanguageFilters.fit(create_df(spark, LABELLED_SCHEMA))
    result_df = identify_languages(
        create_documents_df(spark, (1, generate_text(1))), untrained_model
    )
    assert_rows(result_df.select("lang_pred", "score"), ("und", 0.0))
    assert model.identify(pa.array([""])).to_pylist() == [
        {"lang_pred": "und", "score": 0.0}
    ]
