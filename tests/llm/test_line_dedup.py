"""Test suffix-array line deduplication against a brute-force reference."""

import random
from itertools import pairwise
from os.path import commonprefix

from pyspark.sql import functions as F

from ledgerlens.llm import jobs
from ledgerlens.llm.line_dedup import remove_repeated_lines, repeated_runs
from ledgerlens.llm.suffix_array import (
    build_lcp_array,
    find_longest_previous_matches,
    build_suffix_array,
)
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support import assert_rows, get_data_dir, create_df, written_plans


def generate_random_sequences(spark):
    rng = random.Random(3)
    sequences = [rng.choices([0, 0, 0, 1, 2], k=rng.randint(1, 14)) for _ in range(40)]
    sequences += [[0] * 16, sequences[0], sequences[0], [0, 1] * 6, [5]]
    rows, suffixes = [], {}
    for sequence in sequences:
        end = len(rows) + len(sequence)
        for start, symbol in enumerate(sequence):
            suffixes[len(rows)] = sequence[start:]
            rows.append((len(rows), end, len(sequence), symbol))
    return (
        create_df(spark, "pos bigint, end bigint, size bigint, symbol bigint", *rows),
        suffixes,
    )


def reference_dedup(rows):
    seen = set()
    for doc_id, text in sorted(rows):
        lines, duplicate_indices = text.split("\n"), set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:end])
                if run in seen:
                    duplicate_indices.update(range(start, end))
                seen.add(run)
        yield doc_id, "\n".join(
            line for i, line in enumerate(lines) if i not in duplicate_indices
        )


def test_suffix_array_is_sorted_and_lcp_is_exact(spark):
    symbols_df, suffixes = generate_random_sequences(spark)
    rows = sorted(build_lcp_array(build_suffix_array(symbols_df), symbols_df).collect())
    assert [row["index"] for row in rows] == list(range(len(suffixes)))
    ordered_suffixes = [suffixes[row.pos] for row in rows]
    assert ordered_suffixes == sorted(suffixes.values())
    assert [row.lcp for row in rows] == [
        len(commonprefix(pair)) for pair in pairwise([[], *ordered_suffixes])
    ]


def test_finds_longest_previous_matches_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    symbols_df, suffixes = generate_random_sequences(spark)

    def compute_lcp(a, b):
        return len(commonprefix([suffixes[a], suffixes[b]]))

    matches = find_longest_previous_matches(symbols_df).collect()
    expected = [
        (pos, max((compute_lcp(pos, n) for n in range(pos)), default=0))
        for pos in suffixes
    ]
    assert sorted(row[:2] for row in matches) == [pair for pair in expected if pair[1]]
    assert all(
        source < pos and compute_lcp(pos, source) == length
        for pos, length, source in matches
    )


def test_deduplication_job_matches_reference(spark):
    data_dir = get_data_dir("sf0.001")
    originals = dict(read_table_rows(data_dir, "documents", "doc_id", "text"))
    expected = [
        (doc_id, text, len(text), len(originals[doc_id]) - len(text))
        for doc_id, text in reference_dedup(originals.items())
    ]
    assert any(row[3] for row in expected)
    assert_rows(jobs.deduplicated_lines(spark, data_dir), *expected)


def test_frequent_passage_triggers_salting(spark, as_if_large):
    passage = f"{generate_text(900)}\n{generate_text(901)}"
    rows = [
        (n, f"{generate_text(n)}\n{passage if n % 4 else generate_text(n + 1)}")
        for n in range(60)
    ]
    with written_plans() as plans:
        result_df = remove_repeated_lines(create_documents_df(spark, *rows))
    assert sum("_salt" in plan for plan in plans) >= 2
    assert_rows(result_df.select("doc_id", "text"), *reference_dedup(rows))


def test_keeps_only_first_occurrence_of_short_duplicate_line(spark):
    rows = [
        (n, f"{generate_text(n)}\nShare this.\n{generate_text(100 + n)}")
        for n in range(30)
    ]
    expected = [
        rows[0],
        *((n, f"{generate_text(n)}\n{generate_text(100 + n)}") for n in range(1, 30)),
    ]
    assert_rows(
        remove_repeated_lines(create_documents_df(spark, *rows)).select(
            "doc_id", "text"
        ),
        *expected,
    )


def test_preserves_runs_below_min_run_chars(spark):
    first_text = f"Yes.\n{generate_text(1)}"
    docs_df = create_documents_df(
        spark, (1, first_text), (2, f"{generate_text(1)}\nOwn\nYes.")
    )
    result_df = remove_repeated_lines(docs_df, min_run_chars=20)
    assert_rows(result_df.select("doc_id", "text"), (1, first_text), (2, "Own\nYes."))


def test_runs_are_maximal_and_include_source_position(spark):
    docs_df = create_documents_df(spark, (7, "a\nb\nc"), (8, "x\na\n\nb\ny\nc"))
    assert_rows(
        repeated_runs(docs_df).drop("text_hash"), (8, 1, 2, 7, 0), (8, 4, 1, 7, 2)
    )


def test_handles_edge_case_rows_short_runs_and_blank_lines(spark):
    line = generate_text(9)
    expected_by_row = {
        (10, f"Yes.\n{line}\n\nEnd\n{line}"): f"Yes.\n{line}\n\nEnd",
        (11, f"New\n\n{line}\n \nEnd\n\nYes."): "New\n\n",
        (12, f"\n{line}\n"): "",
        (None, f"{generate_text(1)}\nOwn"): "Own",
    }
    docs_df = create_documents_df(
        spark, *edge_case_rows(), *expected_by_row
    ).withColumn("n_chars", F.lit(-1).cast("bigint"))
    result_df = remove_repeated_lines(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    assert_rows(
        result_df.select("doc_id", "text", "n_chars", "runs"),
        *((*row, -1, "extra") for row in edge_case_rows()),
        *(
            (doc_id, text, len(text), "extra")
            for (doc_id, _), text in expected_by_row.items()
        ),
    )


def test_drops_only_documents_emptied_by_deduplication(spark):
    docs_df = create_documents_df(
        spark, (1, generate_text(1)), (2, generate_text(1)), (3, ""), (4, None)
    )
    assert_rows(
        remove_repeated_lines(docs_df, drop_emptied=True).select("doc_id"),
        (1,),
        (3,),
        (4,),
    )


def test_handles_empty_table(spark):
    assert_rows(remove_repeated_lines(create_documents_df(spark)))
