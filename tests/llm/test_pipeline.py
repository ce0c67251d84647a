"""Test the corpus pipeline end to end, with each stage consuming the previous stage's output."""

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlens.llm.tables import store
from tests.llm.corpus import create_documents_df, edge_case_rows, generate_text
from tests.support import assert_rows, write_tables


def test_each_stage_removes_expected_document(spark, tmp_path):
    footer = generate_text(500, 60)
    long_line = generate_text(501, 4000)
    valid_docs = {n: f"{generate_text(n)}\n{footer}" for n in range(10)} | {
        10: long_line
    }
    # Synthetic low-quality and duplicate documents, ordered by the stage that removes them.
    rejected_docs = {
        20: "1 2 3 " * 20,
        21: generate_text(21, 60).replace(" ", " | "),
        22: valid_docs[3],
        23: long_line + " Ka.",
    }
    docs_df = create_documents_df(
        spark, *valid_docs.items(), *rejected_docs.items()
    ).withColumn("lang", F.lit("aa"))
    expected_dtypes = docs_df.dtypes
    remaining_ids = [*valid_docs, *rejected_docs]
    for (_, stage), removed_id in zip(corpus_pipeline.STAGES, rejected_docs):
        docs_df = store(stage(spark, docs_df, str(tmp_path)))
        remaining_ids.remove(removed_id)
        assert docs_df.dtypes == expected_dtypes
        assert_rows(docs_df.select("doc_id"), *zip(remaining_ids))
    assert_rows(docs_df.where(F.col("text").contains(footer)).select("doc_id"), (0,))


def test_handles_edge_case_rows_end_to_end(spark, tmp_path):
    ids, texts = zip(*edge_case_rows())
    table = pa.table(
        {"doc_id": ids, "text": texts, "lang": pa.nulls(len(ids), pa.string())}
    )
    layout_df = corpus_pipeline.run(spark, write_tables(tmp_path, {"documents": table}))
    assert_rows(
        layout_df.where("piece = 0").select("doc_id"), (1,), (1,), (None,), (-5,)
    )


def test_handles_empty_corpus(spark, tmp_path):
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    layout_df = corpus_pipeline.run(
        spark, write_tables(tmp_path, {"documents": schema.empty_table()})
    )
    assert "sequence_id" in layout_df.columns
    assert_rows(layout_df)
