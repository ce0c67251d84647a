"""Incrementally read the nightly feed files that have not yet been applied to a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.cleaning import cast_id_columns
from ledgerlens.schemas import TableSpec
from ledgerlens.sources.filesystem import escape_glob, is_file
from ledgerlens.sources.ledger import table_path
from ledgerlens.sources.zone import Update


def consume_new_arrivals(
    update: Update, table_name: str, feed_dir: str, spec: TableSpec
) -> DataFrame | None:
    """Return the rows from a table's unprocessed feed files, or None if there are no new files.

    Files are recorded in ``<table_name>_feed_files`` by the same update that applies their rows, so
    an interrupted run skips none. A rewritten file counts as new; reapplying it is idempotent.
    """
    spark = update.zone.spark
    tracking_table = f"{table_name}_feed_files"
    feed_path = table_path(spark, feed_dir, f"incoming_{spec.name}")
    files_df = spark.read.load(
        escape_glob(feed_path), "binaryFile", recursiveFileLookup=True
    ).select("path", "length", F.unix_micros("modificationTime").alias("modified"))
    if update.zone.has(tracking_table):
        files_df = files_df.join(
            update.zone.read(tracking_table), files_df.columns, "left_anti"
        )
    new_paths = [escape_glob(row.path) for row in files_df.collect()]
    if not new_paths:
        return None
    update.append(tracking_table, files_df, fold=True)
    reader = (
        spark.read
        if is_file(spark, feed_path)
        else spark.read.option("basePath", feed_path)
    )
    return cast_id_columns(reader.parquet(*new_paths, mergeSchema=True), spec)
