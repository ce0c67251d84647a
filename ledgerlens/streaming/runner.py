"""Helpers for reading file streams and writing each micro-batch to a zone exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ledgerlens.errors import MissingInputError
from ledgerlens.sources import filesystem
from ledgerlens.sources.ledger import read_parquet
from ledgerlens.sources.scratch import materialize
from ledgerlens.sources.zone import Update, Zone

# By default, a file stream silently skips files over a week older than the newest it has seen.
UNBOUNDED_DURATION = "36500d"


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory or single file as a stream, processing the oldest files first."""
    reader = spark.readStream.schema(read_parquet(spark, path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxFileAge", UNBOUNDED_DURATION).parquet(
        stream_source_path(spark, path)
    )


def stream_source_path(spark: SparkSession, path: str) -> str:
    """Escape a path for a file stream source, which accepts a single file only as a glob."""
    if not filesystem.is_file(spark, path):
        return filesystem.escape_glob(path)
    parent_dir, separator, filename = filesystem.escape_glob(path).rpartition("/")
    return f"{parent_dir}{separator}{{{filename}}}"


def build_zone_writer(
    stream_df: DataFrame,
    zone: Zone,
    name: str,
    apply_batch: Callable[[Update, DataFrame], None],
    *,
    aggregated: bool = False,
) -> DataStreamWriter:
    """Return a writer that applies each micro-batch as one atomic zone update.

    On restart, Spark replays any batch it had not checkpointed as complete. To keep writes
    idempotent, the batch ID is committed with them, and batches already committed are skipped.
    An ``aggregated`` stream uses update mode, emitting only the groups changed by each batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with zone.update() as update:
            if aggregated:
                # Evaluating the batch updates Spark's state store, so do it once, even on a replay.
                batch_df = materialize(batch_df, zone.spark)
            if batch_id > zone.last_batch(name):
                apply_batch(update, batch_df)
                update.record_batch(name, batch_id)

    checkpoint = filesystem.join(zone.path, "_checkpoints", name)
    if zone.last_batch(name) >= 0 and not filesystem.exists(zone.spark, checkpoint):
        raise MissingInputError(
            f"{checkpoint} is gone, so {name} cannot tell what it has applied"
        )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode("update" if aggregated else "append")
        .option("checkpointLocation", checkpoint)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop. A later call resumes from the checkpoint."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
