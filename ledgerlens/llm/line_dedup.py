"""Corpus-wide deduplication of repeated runs of lines, keeping the first occurrence.

Each document is encoded as a sequence of line ids. A suffix array over those sequences finds every
maximal run of lines that occurred earlier. Only 128-bit hashes and positions are sorted and joined;
the texts are shuffled once, to be rewritten.
"""

from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.suffix_array import (
    find_longest_previous_matches,
    assign_sparse_ranks,
)
from ledgerlens.llm.tables import (
    document_key,
    join_by_document,
    with_global_row_number,
    salted_join_on,
    store,
    stores_result,
)
from ledgerlens.llm.workers import broadcast_arrow_udf, sanitized_text

_WHITE_SPACE = " \t\n\x0b\x0c\r"


@stores_result
def repeated_runs(docs: DataFrame) -> DataFrame:
    """Return the maximal runs of lines that also start earlier in the same or another document.

    Each run has ``doc_id``, ``text_hash``, ``first_line`` and ``n_lines``, plus the
    ``source_doc_id`` and ``source_line`` of an earlier occurrence. Runs may overlap. Lines are
    split on line feeds and must match exactly; blank lines are skipped and not numbered.
    Documents are ordered by id, nulls last, with ties broken by a hash of the text.
    Rows with the same id and text are treated as one document.
    """
    lines = _find_repeated_lines(docs)
    sources = lines.select("pos", "doc_id", "line").toDF(
        "source", "source_doc_id", "source_line"
    )
    return _filter_maximal_runs(lines).join(sources, "source").drop("source")


def remove_repeated_lines(
    docs: DataFrame, min_run_chars: int = 0, drop_emptied: bool = False
) -> DataFrame:
    """Remove every run of lines that occurred earlier in the corpus, by default of any length.

    The first occurrence of each line is kept. Blank lines are removed only inside a deleted run. A
    text left with no words becomes empty, or its row is dropped if ``drop_emptied`` is set. Null
    and blank texts are unchanged. ``n_chars``, if present, is recomputed for modified texts; all
    other columns are preserved. Rows with the same id and text get the same result, long texts are
    never truncated, and empty input produces empty output.

    Set ``min_run_chars`` to keep runs with fewer characters than that, such as closing braces in
    source code.
    """
    delete_runs_udf = broadcast_arrow_udf(
        docs.sparkSession, partial(_delete_runs_batch, min_run_chars), "string"
    )
    affected_text = F.when(F.col("runs").isNotNull(), F.make_valid_utf8("row.text"))
    rows = join_by_document(docs, _group_runs_by_document(docs), "left").select(
        "row",
        F.explode(F.array(delete_runs_udf(affected_text, "runs"))).alias("shortened"),
    )
    if drop_emptied:
        rows = rows.where(~F.col("shortened").eqNullSafe(""))

    updates = {"text": F.col("shortened"), "n_chars": F.length("shortened")}
    row = F.col("row")
    for field in docs.schema:
        if field.name in updates:
            new_value = updates[field.name].cast(field.dataType)
            row = row.withField(
                field.name, F.coalesce(new_value, F.col("row")[field.name])
            )
    return rows.select(row.alias("row")).select("row.*")


@stores_result
def _group_runs_by_document(docs: DataFrame) -> DataFrame:
    """Collect sorted ``runs`` per affected document, omitting sources, which deletion never uses."""
    runs = F.sort_array(F.collect_list(F.struct("first_line", "n_lines"))).alias("runs")
    return (
        _filter_maximal_runs(_find_repeated_lines(docs))
        .groupBy("doc_id", "text_hash")
        .agg(runs)
    )


def _filter_maximal_runs(lines: DataFrame) -> DataFrame:
    """Keep only the matches that end later than the match starting on the previous line."""
    sequence_window = Window.partitionBy("end").orderBy("pos")
    match_end = F.col("pos") + F.col("length")
    return (
        find_longest_previous_matches(lines)
        .join(lines, "pos")
        .withColumn(
            "is_maximal", match_end > F.lag(match_end, 1, 0).over(sequence_window)
        )
        .where("is_maximal")
        .selectExpr(
            "doc_id", "text_hash", "line AS first_line", "length AS n_lines", "source"
        )
    )


@stores_result
def _find_repeated_lines(docs: DataFrame) -> DataFrame:
    """Find contiguous sequences of duplicated lines and assign positions in corpus order.

    A unique line terminates any match, just like the end of a document, so it needs no suffix.
    """
    lines = store(
        docs.select(*document_key(), F.split(sanitized_text(), "\n").alias("parts"))
        .select(
            "doc_id",
            "text_hash",
            F.posexplode(F.filter("parts", lambda line: line.rlike(r"\S"))).alias(
                "line", "part"
            ),
        )
        .select(
            *("doc_id", "text_hash", "line"),
            F.xxhash64("part").alias("high"),
            F.xxhash64(F.lit(1), "part").alias("low"),
        )
    )
    duplicate_hashes = (
        lines.groupBy("high", "low").count().where("count > 1").drop("count")
    )
    doc_key_cols = "doc_id", "text_hash"
    gaps = F.col("line") - F.row_number().over(
        Window.partitionBy(*doc_key_cols).orderBy("line")
    )
    sequence_window = Window.partitionBy(*doc_key_cols, "gaps")
    sequences = (
        salted_join_on(lines, assign_sparse_ranks(duplicate_hashes), "high", "low")
        .select(*doc_key_cols, "line", F.col("rank").alias("symbol"))
        .distinct()
        .withColumn("gaps", gaps)
        .withColumn("size", F.count("*").over(sequence_window))
        .withColumn("left", F.max("line").over(sequence_window) - F.col("line") + 1)
    )
    numbered_lines = with_global_row_number(
        store(sequences), "pos", F.asc_nulls_last("doc_id"), "text_hash", "line"
    )
    return numbered_lines.withColumn("end", F.col("pos") + F.col("left")).drop(
        "gaps", "left"
    )


def _delete_runs_batch(min_chars: int, texts: pa.Array, runs: pa.ListArray) -> pa.Array:
    """Return each text with its runs deleted, or null if it is unchanged."""
    pairs = zip(texts.to_pylist(), runs.to_pylist())
    deduplicated = [
        _delete_runs_from_text(text, doc_runs, min_chars) if doc_runs else None
        for text, doc_runs in pairs
    ]
    return pa.array(deduplicated, pa.string())


def _delete_runs_from_text(text: str, runs: list[dict], min_chars: int) -> str | None:
    lines = text.split("\n")
    nonblank_indices = [i for i, line in enumerate(lines) if line.strip(_WHITE_SPACE)]
    char_offsets = list(
        accumulate((len(lines[i]) for i in nonblank_indices), initial=0)
    )
    output_lines, cursor = [], 0
    for run in runs:
        start = run["first_line"]
        end = run["first_line"] + run["n_lines"]
        if char_offsets[end] - char_offsets[start] >= min_chars:
            output_lines += lines[cursor : nonblank_indices[start]]
            cursor = nonblank_indices[end - 1] + 1
    if not cursor:
        return None
    remaining_text = "\n".join(output_lines + lines[cursor:])
    return remaining_text if remaining_text.strip(_WHITE_SPACE) else ""
