"""Five-stage pipeline that transforms raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
except the last preserve the input columns, regardless of their names. Every stage accepts an empty
DataFrame, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.inputs import read_table
from ledgerlens.llm.jobs import build_packing_layout, build_quality_rules
from ledgerlens.llm.language_id import LanguageFilters, filter_by_language
from ledgerlens.llm.line_dedup import remove_repeated_lines
from ledgerlens.llm.quality_rules import filter_by_quality
from ledgerlens.llm.simhash import drop_near_duplicates
from ledgerlens.llm.tables import stores_result


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language filters on rows with a ``lang`` label and drop texts that match no language.

    Null texts and texts without letters are dropped. Rows with a null ``lang`` are filtered like
    any other. If no row is labeled, there is no training data, so all texts with a letter are kept.
    """
    model = LanguageFilters.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return filter_by_language(docs, model)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, too short, repetitive or mostly boilerplate.

    The line classifier is trained on the data directory's ``labels``, if present. Duplicate rows
    are either all kept or all dropped.
    """
    return filter_by_quality(docs, build_quality_rules(docs, sf_dir))


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents left empty.

    Null ids sort last. Null and blank texts pass through, and duplicate rows count as one document.
    """
    return remove_repeated_lines(docs, drop_emptied=True)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group of near duplicates.

    Duplicate rows are grouped together, as are all texts without words.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the sequence and offset of each document segment. A null text is one end token."""
    return build_packing_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage."""
    return _run_stages(STAGES, spark, sf_dir)


@stores_result
def _run_stages(stages: list, spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the last stage on the materialized upstream result, which is deleted after use."""
    *upstream, (_, stage) = stages
    docs = (
        _run_stages(upstream, spark, sf_dir)
        if upstream
        else read_table(spark, sf_dir, "documents")
    )
    return stage(spark, docs, sf_dir)
