"""Test that packing preserves all tokens, leaves no gaps and uses a near-minimal sequence count."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerlens.llm import jobs
from ledgerlens.llm.packing import assemble_sequences, pack
from ledgerlens.llm.packing_plan import plan_packing, round_up_in_groups
from ledgerlens.llm.token_pieces import DocumentTokenizer, split_into_token_chunks
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    read_table_rows,
    read_tokenizer_json,
)
from tests.support import assert_rows, get_data_dir, create_df

TOKENIZER_JSON = read_tokenizer_json(jobs.PACKING_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_str(TOKENIZER_JSON)
BY_WORD_TOKENIZER = DocumentTokenizer(TOKENIZER_JSON, 1, by_word=True)

EDGE_CASE_FRAGMENTS = [*"aZé.,'s1 \n\t\xa0\u0301Σİ\x1c", "<|endoftext|>"]


def expected_chunks(rows, capacity):
    for doc_id, text in rows:
        ids = np.array(
            [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1],
            "<u4",
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def count_gapless_sequences(placements, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def get_planned_placements(counts, capacity, groups=64):
    return [
        (p.first_sequence + sequence_index, p.offset + slot * p.length, p.length)
        for p in plan_packing(counts, capacity, groups, [0.2])
        for sequence_index in range(p.sequences)
        for slot in range(p.per_sequence)
    ]


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 50), st.integers(1, 40)), st.integers(1, 12))
def test_plan_places_each_chunk_exactly_once(counts, groups):
    placements = get_planned_placements(counts, 50, groups)
    count_gapless_sequences(placements, 50)
    assert Counter(length for _, _, length in placements) == counts


def test_plan_beats_best_fit_decreasing_on_its_worst_case():
    # Best fit decreasing needs 110 sequences here.
    placements = get_planned_placements(
        {51: 60, 27: 60, 26: 60, 23: 120}, 100, groups=5
    )
    assert count_gapless_sequences(placements, 100) == 90


def test_equal_size_groups_round_up_to_max_length():
    assert round_up_in_groups({9: 1, 8: 3, 7: 1, 6: 3}, groups=3) == {9: 3, 8: 3, 6: 2}


def test_plan_for_trillion_chunks_is_compact_and_near_optimal():
    counts = {length: int(1e9 * np.exp(-length / 900)) for length in range(1, 4097)}
    plan = plan_packing(counts, 4096)
    num_sequences = max(p.first_sequence + p.sequences for p in plan)
    assert len(plan) < 100_000
    assert (
        num_sequences
        < 1.001 * sum(length * count for length, count in counts.items()) / 4096
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text()))
def test_tokenizing_by_word_matches_reference(fragments):
    text = "".join(fragments)
    ids, _ = BY_WORD_TOKENIZER.tokenize(pa.array([text, "", text]))
    reference_ids = REFERENCE_TOKENIZER.encode(text, add_special_tokens=False).ids
    assert ids.tolist() == [*reference_ids, 1, 1, *reference_ids, 1]


def test_job_packs_all_tokens_near_optimally(spark):
    data_dir = get_data_dir("sf0.001")
    layout_df = jobs.packing_layout(spark, data_dir)
    chunks = list(
        expected_chunks(read_table_rows(data_dir, "documents", "doc_id", "text"), 4096)
    )
    assert_rows(
        layout_df.drop("sequence_id", "offset"),
        *((*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks),
    )
    num_sequences = count_gapless_sequences(
        layout_df.select("sequence_id", "offset", "length").collect(), 4096
    )
    assert num_sequences < sum(chunk[3] for chunk in chunks) / 4096 + 2


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_sequences_contain_all_input_tokens(spark, rows):
    packed_df = pack(
        split_into_token_chunks(
            create_documents_df(spark, *rows), DocumentTokenizer(TOKENIZER_JSON, 1), 200
        ),
        200,
    )
    assert_rows(packed_df.drop("sequence_id", "offset"), *expected_chunks(rows, 200))
    count_gapless_sequences(
        packed_df.select("sequence_id", "offset", "length").collect(), 200
    )
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    for chunk in packed_df.collect():
        assert sequences[chunk.sequence_id][4 * chunk.offset :].startswith(chunk.ids)


def test_invalid_lengths_get_null_placement(spark):
    rows = [
        (1, 0, 4, "x"),
        (1, 0, 4, "x"),
        (2, 0, None, "x"),
        (3, 0, 0, "x"),
        (4, 0, 9, "x"),
    ]
    packed_df = pack(
        create_df(spark, "doc_id int, piece int, length int, Offset string", *rows), 8
    )
    placements = [(0, 0), (0, 4), *[(None, None)] * 3]
    assert_rows(
        packed_df, *((*row[:3], *placement) for row, placement in zip(rows, placements))
    )
