"""Tests for SimHash near-duplicate detection against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from ledgerlens.llm import jobs
from ledgerlens.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    compute_simhash,
    group_near_duplicates,
)
from ledgerlens.llm.tables import store
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support import (
    assert_rows,
    get_data_dir,
    create_df,
    get_physical_plan,
    written_plans,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        2**bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_connected_components(fingerprints):
    components = {doc_id: doc_id for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2:
            min_id, max_id = sorted((components[a], components[b]))
            components = {
                n: min_id if c == max_id else c for n, c in components.items()
            }
    return components


@pytest.mark.parametrize(
    "text",
    ["", " ", "One", "ÉA b", "a\xa0b c\x0bd e", "a b c " * 9, generate_text(1, 33_000)],
    ids=lambda text: repr(text[:9]),
)
def test_fingerprint_matches_reference(text):
    assert compute_simhash(text.encode()) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize(
    "max_distance, max_holders", [(1, 999), (2, 999), (2, 3), (4, 999)]
)
def test_finds_all_near_duplicate_pairs_with_skewed_segments(
    spark, max_distance, max_holders
):
    rng = random.Random(0)
    fingerprints = {
        (base ^ sum(2**bit for bit in rng.sample(range(64), rng.randint(0, 3)))) - 2**63
        for base in (0, 2**63, rng.getrandbits(64))
        for _ in range(90)
    }
    fingerprints_df = create_df(spark, "fingerprint bigint", *zip(fingerprints))
    expected = [
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert_rows(
        find_near_duplicate_pairs(fingerprints_df, max_distance, max_holders), *expected
    )


def test_near_duplicates_are_grouped_transitively(spark, as_if_large):
    words = generate_text(0, 1500).split()
    rows = [(99 - n, " ".join(words[n : n + 1400])) for n in range(24)]
    rows += [(100 + n, generate_text(1)) for n in range(40)]
    fingerprints = {doc_id: compute_simhash(text.encode()) for doc_id, text in rows}
    expected = reference_connected_components(fingerprints)
    assert any(
        hamming_distance(fingerprints[n], fingerprints[root_id]) > 2
        for n, root_id in expected.items()
    )
    groups_df = group_near_duplicates(create_documents_df(spark, *rows))
    assert_rows(groups_df.select("doc_id", "component_id"), *expected.items())


def test_job_matches_reference_on_full_table(spark):
    data_dir = get_data_dir("sf0.001")
    fingerprints = {
        n: reference_fingerprint(t)
        for n, t in read_table_rows(data_dir, "documents", "doc_id", "text")
    }
    expected = [
        (n, f"{fingerprints[n]:016x}", root_id)
        for n, root_id in reference_connected_components(fingerprints).items()
    ]
    assert_rows(jobs.near_duplicates(spark, data_dir), *expected)


def test_deduplicates_edge_case_rows_to_one_per_group(spark):
    rows = [*edge_case_rows(), (None, generate_text(2))]
    docs_df = create_documents_df(spark, *rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(
        deduped_df.select("doc_id", "text"), *(rows[n] for n in (0, 2, 3, 6, 8, 9))
    )


def test_empty_table(spark):
    assert_rows(drop_near_duplicates(create_documents_df(spark)))


def test_wildcard_variants_are_never_broadcast(spark):
    with written_plans() as plans:
        deduped_df = drop_near_duplicates(
            create_documents_df(
                spark,
                (1, generate_text(1)),
                (2, generate_text(1)),
                (3, generate_text(2)),
            )
        )
    plan_nodes = re.split(r"\n\(\d+\) ", "".join(plans))
    joins = [
        node.split()[0] for node in plan_nodes if re.search("Left keys.*wildcard", node)
    ]
    assert joins == ["SortMergeJoin"]
    assert_rows(deduped_df.select("doc_id"), (1,), (3,))


def test_segments_of_small_materialized_table_are_never_broadcast(spark):
    pairs_df = find_near_duplicate_pairs(
        store(create_df(spark, "fingerprint bigint", (0,), (3,), (-1,))), 2
    )
    assert "Broadcast" not in get_physical_plan(pairs_df)
    assert_rows(pairs_df, (0, 3))
