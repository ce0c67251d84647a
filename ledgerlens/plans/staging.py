"""Load CSV files from a landing folder into Parquet tables in a staging zone."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.errors import MissingInputError, ReconciliationError
from ledgerlens.functions.frames import column, create_literal_df, union_all
from ledgerlens.operators.audits import Fingerprint
from ledgerlens.operators.column_types import infer_types, narrow_types
from ledgerlens.operators.records import PROVENANCE_COLUMNS, get_header_mapping
from ledgerlens.plans.loading import (
    Loader,
    read_staged_file_log,
    stage_deliveries,
    stage_unprocessed_files,
)
from ledgerlens.schemas import LEDGER_TABLES, get_table_spec
from ledgerlens.session import map_concurrently
from ledgerlens.sources.landing import Deliveries, LandingTable, require_files
from ledgerlens.sources.zone import Update, Zone

log = logging.getLogger(__name__)

TABLE_NAMES = tuple(spec.name for spec in LEDGER_TABLES)
FILES_PER_COMMIT = 5000


def stage_table(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    staging_dir: str | None = None,
    *,
    trim_values: bool = True,
) -> DataFrame:
    """Stage the CSV files for customers, accounts or transactions, and return the typed table.

    If ``trim_values`` is false, string columns keep their leading and trailing whitespace.
    """
    spec = get_table_spec(table)
    source = LandingTable(spark, landing_dir, table)
    zone = Zone(spark, staging_dir)
    with zone.update() as update:
        stage_deliveries(update, source.read(), spec, trim_values=trim_values)
    return zone.read(table)


def landing_to_staging(
    spark: SparkSession, landing_dir: str, staging_dir: str | None = None
) -> DataFrame:
    """Stage all three tables atomically, and reconcile row and column counts with the source files.

    A table is not ``consistent`` if lines were quarantined or a column is missing from every file.
    """

    def stage(table: LandingTable) -> tuple:
        load = stage_deliveries(update, table.read(), get_table_spec(table.name))
        counts = (
            load.file_count,
            load.source.rows,
            load.quarantined_rows,
            load.staged.rows,
        )
        return (
            table.name,
            *counts,
            load.source.columns,
            load.staged.columns,
            load.consistent,
        )

    sources = [LandingTable(spark, landing_dir, name) for name in TABLE_NAMES]
    zone = Zone(spark, staging_dir)
    with zone.update() as update:
        summary = create_literal_df(
            spark,
            map_concurrently(spark, stage, sources),
            "table_name string, file_count bigint, source_rows bigint, quarantined_rows bigint, "
            "staged_rows bigint, source_columns int, staged_columns int, consistent boolean",
        )
        update.replace("staging_summary", summary)
    return zone.read("staging_summary")


def stage_new_files(
    spark: SparkSession,
    landing_dir: str,
    staging_dir: str,
    *,
    files_per_commit: int = FILES_PER_COMMIT,
) -> DataFrame:
    """Incrementally append unprocessed files, and return the log of all staged files.

    A file's rows and its log entry are committed atomically, so each file is loaded exactly once
    even if a run is interrupted or repeated. An interrupted run keeps its committed batches.
    """

    def stage_in_batches(table: LandingTable) -> DataFrame:
        all_files = remaining_files = table.list_files()
        while True:
            with zone.update() as update:
                names = stage_unprocessed_files(
                    update, table, remaining_files, files_per_commit
                )
            if len(names) < files_per_commit:
                break
            remaining_files = all_files.where(F.col("file_name") > names[-1])
        return read_staged_file_log(zone, table.name).select(
            F.lit(table.name).alias("table_name"),
            "file_name",
            "staged_rows",
            "quarantined_rows",
        )

    zone = Zone(spark, staging_dir)
    sources = [LandingTable(spark, landing_dir, name) for name in TABLE_NAMES]
    return union_all(map_concurrently(spark, stage_in_batches, sources))


def convert_available_tables(
    spark: SparkSession,
    landing_dir: str,
    staging_dir: str | None = None,
    *,
    tables: Sequence[str] = TABLE_NAMES,
    lossless: bool = False,
) -> DataFrame:
    """Convert CSV tables to Parquet using schema inference, reporting and skipping missing tables.

    Columns containing only numbers are cast to a numeric type, unless ``lossless`` is set and a
    double would lose precision. String values are not trimmed.
    """

    def convert(table: str) -> tuple:
        deliveries = _read_if_present(spark, landing_dir, table)
        if deliveries is None:
            log.warning(
                "Table %s has no files in %s and is skipped", table, landing_dir
            )
            return table, "missing", None, None, None
        loader = Loader.begin(update, deliveries, table, keep_padding=True)
        load = loader.finish(
            infer_types(loader.rows, leave=PROVENANCE_COLUMNS, lossless=lossless)
        )
        if not load.consistent:
            log.warning(
                "Table %s was %s and is now %s", table, load.source, load.staged
            )
        return table, "converted", *load.staged, ",".join(sorted(loader.headers))

    zone = Zone(spark, staging_dir)
    with zone.update() as update:
        summary = create_literal_df(
            spark,
            map_concurrently(spark, convert, dict.fromkeys(tables)),
            "table_name string, status string, row_count bigint, column_count int, "
            "column_names string",
        )
        update.replace("conversion_summary", summary)
    return zone.read("conversion_summary")


def _read_if_present(
    spark: SparkSession, landing_dir: str, table: str
) -> Deliveries | None:
    try:
        deliveries = LandingTable(spark, landing_dir, table).read()
    except MissingInputError:
        return None
    return None if deliveries.files.isEmpty() else deliveries


def stage_narrowed_tables(
    spark: SparkSession,
    landing_dir: str,
    staging_dir: str | None = None,
    *,
    tables: Sequence[str] = TABLE_NAMES,
    required_files: Sequence[str] = (),
) -> DataFrame:
    """Stage CSV tables with the narrowest lossless numeric types, and return a per-column summary.

    Nothing is written if a table or any of ``required_files`` is missing from the landing folder.
    Nothing is published unless the values read back match the values before narrowing.
    """
    require_files(spark, landing_dir, required_files)
    sources = [LandingTable(spark, landing_dir, name) for name in dict.fromkeys(tables)]
    zone = Zone(spark, staging_dir)
    with zone.update() as update:
        table_stats = map_concurrently(
            spark, lambda table: _stage_narrowed(update, table), sources
        )
        summary = create_literal_df(
            spark,
            [row for column_stats in table_stats for row in column_stats],
            "table_name string, column_name string, value_count bigint, inferred_type string, "
            "stored_type string",
        )
        update.replace("narrowing_summary", summary)
    return zone.read("narrowing_summary")


def _stage_narrowed(update: Update, table: LandingTable) -> list[tuple]:
    loader = Loader.begin(update, table.read(), table.name)
    inferred = infer_types(loader.rows, leave=PROVENANCE_COLUMNS)
    stored = loader.finish(narrow_types(inferred, leave=PROVENANCE_COLUMNS)).rows

    wide_types = dict(inferred.dtypes)
    narrowed_types = dict(stored.dtypes)
    widened = stored.withColumns(
        {name: column(name).cast(wide_types[name]) for name in wide_types}
    )
    expected, actual = map_concurrently(
        table.spark, Fingerprint.of, (inferred, widened)
    )
    if expected != actual:
        raise ReconciliationError(f"Narrowing changed values of {table.name}")
    return [
        (
            table.name,
            header,
            actual.value_counts[name],
            wide_types[name],
            narrowed_types[name],
        )
        for header, name in get_header_mapping(loader.rows).items()
        if actual.value_counts[name]
    ]
