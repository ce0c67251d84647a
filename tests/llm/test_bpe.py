"""Test that BPE encoding and decoding match the reference tokenizers library."""

import json
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerlens.llm import bpe, jobs
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    read_table_rows,
    read_tokenizer_json,
)
from tests.support import assert_rows, get_data_dir

TOKENIZER_JSON = read_tokenizer_json(jobs.BYTE_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_str(TOKENIZER_JSON)
CODEC = bpe.BytePairCodec(TOKENIZER_JSON)

EDGE_CASE_CHARS = [*"aeth'sl10.=- \n\r\t\x1c\x85\xa0\u2003\u3000é\u0558あ😀"]
EDGE_CASE_CHARS += ["<|endoftext|>", "<|end"]


def library_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_CHARS) | st.text(max_size=3)).map("".join),
        max_size=4,
    )
)
def test_encode_matches_reference_and_round_trips(texts):
    tokens = CODEC.encode(pa.array(texts, pa.string()))
    assert tokens.to_pylist() == list(map(library_ids, texts))
    assert CODEC.decode(tokens).to_pylist() == texts


@pytest.mark.parametrize(
    "unit", ["a", "ab", "=", " ", "\n", "0", "theinformation", "あ"]
)
def test_encodes_long_runs_without_word_boundaries(unit):
    text = unit * 20_001
    assert CODEC.encode(pa.array([text]))[0].as_py() == library_ids(text)


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_200, 50_300)))
def test_decode_matches_reference(ids):
    decoded = CODEC.decode(pa.array([ids, None], pa.list_(pa.int32()))).to_pylist()
    assert decoded == [REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False), ""]


def test_most_byte_pairs_are_not_mergeable():
    assert CODEC.joinable[ord("t"), ord("h")] and not CODEC.joinable[ord("t"), ord(" ")]
    assert CODEC.joinable.mean() < 0.1


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairCodec(
            json.dumps(json.loads(TOKENIZER_JSON) | {"normalizer": {"type": "NFC"}})
        )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_every_row_is_encoded_and_decoded(spark, rows):
    result_df = bpe.decode(bpe.encode(create_documents_df(spark, *rows), CODEC), CODEC)
    assert_rows(
        result_df.selectExpr("doc_id", "string(token_ids)", "decoded", "kept"),
        *(
            (doc_id, str(library_ids(text)), text or "", "extra")
            for doc_id, text in rows
        ),
    )


def test_token_digests_job_hashes_ids_and_texts(spark):
    def build_expected_row(doc_id, text):
        ids = library_ids(text)
        joined_ids = ",".join(map(str, ids))
        return (
            doc_id,
            len(ids),
            *(sha256(value.encode()).hexdigest() for value in (joined_ids, text)),
        )

    data_dir = get_data_dir("sf0.001")
    expected = [
        build_expected_row(*row)
        for row in read_table_rows(data_dir, "documents", "doc_id", "text")
    ]
    assert_rows(jobs.token_digests(spark, data_dir), *expected)
