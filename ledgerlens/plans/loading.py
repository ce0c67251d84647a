"""Shared ingestion step for staging jobs: load one table's landing files into a zone.

Loading a table ``t`` writes three tables, and fails unless every data line ends up in exactly one
of the first two:

- ``t``: the valid rows, with their source ``file_name`` and ``line_no``;
- ``t_quarantine``: the raw malformed lines, with the rejection reason;
- ``t_files``: the processed files, with their headers and row counts.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.errors import ReconciliationError
from ledgerlens.functions.frames import column
from ledgerlens.operators import records
from ledgerlens.operators.audits import Shape
from ledgerlens.schemas import TableSpec, get_table_spec
from ledgerlens.sources import filesystem
from ledgerlens.sources.landing import Deliveries, LandingTable
from ledgerlens.sources.zone import Update, WrittenRows, Zone

log = logging.getLogger(__name__)

_FILES_SCHEMA = (
    "file_name string, header array<string>, data_lines bigint, "
    "quarantined_rows bigint, staged_rows bigint"
)


@dataclass(frozen=True)
class LoadResult:
    """The rows written by a load, with counts for source-to-target reconciliation."""

    rows: DataFrame
    file_count: int
    quarantined_rows: int
    source: Shape
    staged: Shape

    @property
    def consistent(self) -> bool:
        """Whether source and staged row and column counts match, excluding provenance columns."""
        return self.source == self.staged


@dataclass(frozen=True)
class Loader:
    """An in-progress load that has parsed its input and quarantined the malformed lines.

    ``rows`` holds the valid rows: known columns first, then extra columns from files with valid
    data. If the Parquet files written during parsing already have exactly those columns,
    ``written`` references them so that they can be committed without a rewrite.
    """

    update: Update
    table: str
    append: bool
    files: DataFrame
    headers: Sequence[str]
    rows: DataFrame
    written: WrittenRows | None

    @classmethod
    def begin(
        cls,
        update: Update,
        deliveries: Deliveries,
        table: str,
        *,
        known_columns: Mapping[str, str] | None = None,
        to_types: Callable[[DataFrame], DataFrame] = lambda df: df,
        keep_padding: bool = False,
        append: bool = False,
    ) -> "Loader":
        """Parse the lines and write the quarantine table. ``append`` affects all three tables."""
        known_mapping = known_columns or {}
        source_headers = records.list_header_names(
            deliveries.files.where("data_lines > 0")
        )
        parsed_mapping = records.resolve_column_names(source_headers, known_mapping)
        parsed_df = records.parse_lines(
            deliveries.lines, parsed_mapping, keep_padding=keep_padding
        )
        (valid_df, valid_dir), (malformed_df, _) = _write_valid_and_malformed(
            update, to_types(parsed_df)
        )

        errors_df = malformed_df.select(
            *records.PROVENANCE_COLUMNS, f"{records.MALFORMED}.*"
        )
        quarantined_df = _get_metadata_writer(update, append)(
            f"{table}_quarantine", errors_df
        )
        files = _with_row_counts(deliveries.files, quarantined_df, "quarantined_rows")
        headers = records.list_header_names(
            files.where("data_lines > quarantined_rows")
        )
        output_mapping = records.resolve_column_names(headers, known_mapping)
        output_columns = [
            column(parsed_mapping[header]).alias(name)
            for header, name in output_mapping.items()
        ]
        output_df = valid_df.select(*output_columns, *records.PROVENANCE_COLUMNS)
        written = (
            WrittenRows(valid_dir, output_df.schema)
            if valid_dir and output_mapping == parsed_mapping
            else None
        )
        return cls(update, table, append, files, headers, output_df, written)

    def finish(self, transformed_df: DataFrame | None = None) -> LoadResult:
        """Write the parsed rows, or ``transformed_df`` if given, and reconcile counts per file."""
        write_table = self.update.append if self.append else self.update.replace
        staged_df = write_table(self.table, transformed_df or self.written or self.rows)
        file_stats = _with_row_counts(self.files, staged_df, "staged_rows")
        file_log = _get_metadata_writer(self.update, self.append)(
            f"{self.table}_files", file_stats
        )
        has_count_mismatch = F.col("staged_rows") + F.col("quarantined_rows") != F.col(
            "data_lines"
        )
        totals = file_log.agg(
            F.count("*").alias("files"),
            F.min(F.when(has_count_mismatch, F.col("file_name"))).alias("unbalanced"),
            *[
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("data_lines", "quarantined_rows", "staged_rows")
            ],
        ).first()
        if totals.unbalanced is not None:
            raise ReconciliationError(
                f"Lines of {totals.unbalanced} were lost or doubled"
            )

        source_shape = Shape(totals.data_lines, len(self.headers))
        staged_shape = Shape(
            totals.staged_rows, len(staged_df.columns) - len(records.PROVENANCE_COLUMNS)
        )
        log.info(
            "Loaded %s: %s in the files, %s in the table",
            self.table,
            source_shape,
            staged_shape,
        )
        return LoadResult(
            staged_df, totals.files, totals.quarantined_rows, source_shape, staged_shape
        )


def stage_deliveries(
    update: Update,
    deliveries: Deliveries,
    spec: TableSpec,
    *,
    append: bool = False,
    trim_values: bool = True,
) -> LoadResult:
    """Load landing files, casting to the declared types. Undeclared columns remain strings."""
    known_columns = {name: name for name in spec.columns}
    if append and update.zone.has(spec.name):
        known_columns |= records.get_header_mapping(update.zone.read(spec.name))
    return Loader.begin(
        update,
        deliveries,
        spec.name,
        known_columns=known_columns,
        to_types=partial(records.typed_columns, spec=spec),
        keep_padding=not trim_values,
        append=append,
    ).finish()


def read_staged_file_log(zone: Zone, table: str) -> DataFrame:
    """Return the log of files loaded into a staged table."""
    return zone.read(f"{table}_files", or_empty=_FILES_SCHEMA)


def stage_unprocessed_files(
    update: Update,
    table: LandingTable,
    listing: DataFrame,
    max_files: int | None = None,
) -> list[str]:
    """Append the listed files that are not yet staged, up to ``max_files``, and return their names.

    Files are selected within the update, so this run fails if a concurrent run stages them first.
    """
    pending = listing.join(
        read_staged_file_log(update.zone, table.name), "file_name", "left_anti"
    )
    pending = pending.orderBy("file_name")
    file_names = [
        row.file_name
        for row in (pending.take(max_files) if max_files else pending.collect())
    ]
    if file_names:
        result = stage_deliveries(
            update, table.read(file_names), get_table_spec(table.name), append=True
        )
        if result.file_count != len(file_names):
            raise ReconciliationError(
                f"{result.file_count} of {len(file_names)} listed files were read"
            )
    return file_names


def _write_valid_and_malformed(
    update: Update, parsed_df: DataFrame
) -> list[tuple[DataFrame, str | None]]:
    """Write valid and malformed rows in one pass. Return each with its path, or None if empty."""
    spark = update.zone.spark
    workspace_dir = update.workspace()
    flag_column = f"malformed_{uuid4().hex}"
    flagged_df = parsed_df.withColumn(flag_column, F.isnotnull(records.MALFORMED))
    flagged_df.write.mode("append").parquet(workspace_dir, partitionBy=flag_column)
    partitions = []
    for value in ("false", "true"):
        partition_dir = filesystem.join(workspace_dir, f"{flag_column}={value}")
        if filesystem.exists(spark, partition_dir):
            df = spark.read.schema(parsed_df.schema).parquet(
                filesystem.escape_glob(partition_dir)
            )
            partitions.append((df, partition_dir))
        else:
            partitions.append((parsed_df.limit(0), None))
    return partitions


def _get_metadata_writer(
    update: Update, append: bool
) -> Callable[[str, DataFrame], DataFrame]:
    return partial(update.append, fold=True) if append else update.replace


def _with_row_counts(
    files: DataFrame, written_df: DataFrame, count_column: str
) -> DataFrame:
    counts = written_df.groupBy("file_name").agg(F.count("*").alias(count_column))
    return files.join(counts, "file_name", "left").fillna({count_column: 0})
