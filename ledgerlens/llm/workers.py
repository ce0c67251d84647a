"""Helpers for running NumPy code on Arrow batches inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.frames import column
from ledgerlens.sources import filesystem
from ledgerlens.sources.scratch import shared_folder

# Intermediate arrays can be up to 40x the size of a text batch, so keep batches small.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 * 1024**2

_PACKAGE = Path(__file__).parents[1]
_prepared_contexts: WeakSet = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors, and cap the Arrow batch size if not already set."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    if spark.sparkContext in _prepared_contexts or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in _PACKAGE.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
            )
    temp_dir = filesystem.TemporaryFolder(spark, shared_folder(spark))
    path = filesystem.join(temp_dir.path, "ledgerlens-workers.zip")
    filesystem.create_file(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _prepared_contexts.add(spark.sparkContext)


def broadcast_arrow_udf(
    spark: SparkSession, function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a function or model method that takes Arrow arrays as an Arrow UDF.

    The callable is broadcast, so each worker deserializes a model once and reuses its caches across
    tasks. The size of every model here is bounded by its parameters or its vocabulary.
    """
    prepare_workers(spark)
    broadcast_fn = spark.sparkContext.broadcast(function)
    return F.arrow_udf(lambda *arrays: broadcast_fn.value(*arrays), return_type)


def sanitized_text(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column(name)), F.lit(""))


def struct_array(**fields) -> pa.StructArray:
    """Combine equal-length arrays into a struct array to return from an Arrow UDF."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into columns, replacing any of the same name. It is evaluated only once."""
    fields = F.inline(F.array(struct))
    return df.select(*columns_except(df, *df.select(fields).columns), fields)


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    """Return all columns except the named ones, matched case-insensitively."""
    excluded = {name.lower() for name in names}
    return [column(name) for name in df.columns if name.lower() not in excluded]
