"""DataFrame utilities shared by several operators."""

from collections.abc import Callable
from contextvars import copy_context
from functools import wraps
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.skew.joins import salted_join
from ledgerlens.sources.scratch import materialize, scratch_scope

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# monotonically_increasing_id() uses this many low bits for the row and the rest for the partition.
_ROW_BITS = 33


def store(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage and clean up its shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def stores_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a step to materialize its result and delete its intermediate tables."""

    @wraps(step)
    def wrapper(*args, **kwargs) -> DataFrame:
        caller_context = copy_context()
        with scratch_scope():
            return caller_context.run(store, step(*args, **kwargs))

    return wrapper


def with_global_row_number(
    rows: DataFrame, output_col: str, *order_by: Column | str
) -> DataFrame:
    """Add a zero-based row number in the given order, without shuffling to a single partition.

    Each range partition numbers its own rows; only the partition sizes are collected to the driver.
    """
    sorted_rows = store(
        rows.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    with_partition_id = sorted_rows.withColumn(
        "_range", F.shiftright(output_col, _ROW_BITS)
    )
    partition_sizes = dict(
        sorted(with_partition_id.groupBy("_range").count().collect())
    )
    starts = list(accumulate(partition_sizes.values(), initial=0))[:-1]
    offsets = pa.table(
        {
            "_range": pa.array(list(partition_sizes), pa.int64()),
            "_start": pa.array(starts, pa.int64()),
        }
    )
    return (
        with_partition_id.join(
            F.broadcast(rows.sparkSession.createDataFrame(offsets)), "_range"
        )
        .withColumn(output_col, F.col("_start") + F.col(output_col) % 2**_ROW_BITS)
        .drop("_range", "_start")
    )


def salted_join_on(rows: DataFrame, lookup: DataFrame, *join_keys: str) -> DataFrame:
    """Inner-join on several non-null columns, salting skewed keys to spread them across tasks."""
    aliases = {name: f"_lookup_{name}" for name in join_keys}
    left, right = (
        df.withColumn("_key_hash", F.hash(*join_keys)) for df in (rows, lookup)
    )
    joined = salted_join(left, right.withColumnsRenamed(aliases), "_key_hash")
    for name, alias in aliases.items():
        joined = joined.where(F.col(name) == F.col(alias))
    return joined.drop("_key_hash", *aliases.values())


def document_key() -> list[Column]:
    """Return the key columns: ``doc_id``, plus ``text_hash`` to distinguish null or duplicate ids."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def join_by_document(docs: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Join documents, each packed in the struct ``row``, to at most one lookup row per document key.

    The lookup is the build side of a shuffle hash join, so the texts are shuffled at most once and
    never sorted.
    """
    doc_id, text_hash = document_key()
    keyed_docs = docs.select(
        F.struct("*").alias("row"), doc_id.alias("_id"), text_hash.alias("_hash")
    )
    join_condition = F.col("_id").eqNullSafe(F.col("doc_id")) & (
        F.col("_hash") == F.col("text_hash")
    )
    return keyed_docs.join(lookup.hint("shuffle_hash"), join_condition, how)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` documents with a ``quality`` label, deterministically by id hash.

    The result has the document as the struct ``row`` and the mean of its non-null labels as
    ``quality``. Null ids are treated as unlabelled. If several texts share an id, only one is used.
    """
    mean_labels = (
        labels.groupBy("doc_id").agg(F.avg("quality").alias("quality")).dropna()
    )
    doc_ids = docs.select("doc_id").distinct()
    sampled_labels = (
        mean_labels.join(doc_ids, "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", F.struct("*").alias("row"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.min_by("row", F.xxhash64("row.text")).alias("row"))
    )
