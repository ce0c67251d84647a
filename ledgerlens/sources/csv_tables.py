"""Read arbitrary CSV files directly into DataFrames, for jobs that need no staging."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.errors import MalformedInputError, MissingInputError
from ledgerlens.operators import records
from ledgerlens.operators.column_types import infer_types
from ledgerlens.session import map_concurrently
from ledgerlens.sources.landing import LandingTable

log = logging.getLogger(__name__)


def read_csv(spark: SparkSession, path: str, *, trim_values: bool = True) -> DataFrame:
    """Read a CSV file or directory, trimming header names and inferring column types.

    Raises an error if the path is missing or any line is malformed.
    """
    parent_dir, separator, name = str(path).rstrip("/").rpartition("/")
    files_df, lines_df = LandingTable(spark, parent_dir + separator or ".", name).read()
    bad_row = records.get_malformed_lines(lines_df).first()
    if bad_row:
        raise MalformedInputError(
            f"Line {bad_row.line_no} of {bad_row.file_name}: {bad_row.reason}"
        )
    column_names = records.resolve_column_names(records.list_header_names(files_df), {})
    parsed_df = records.parse_text_columns(
        lines_df, column_names, keep_padding=not trim_values
    )
    return infer_types(parsed_df.drop(*records.PROVENANCE_COLUMNS))


def read_csv_tables(
    spark: SparkSession,
    paths: Iterable[str],
    *,
    skip_missing: bool = False,
    trim_values: bool = True,
) -> dict[str, DataFrame]:
    """Read CSV tables concurrently and return them keyed by path.

    A missing table raises an error, or is logged and skipped if ``skip_missing`` is set.
    """

    def read_table(path: str) -> tuple[str, DataFrame | None]:
        try:
            return path, read_csv(spark, path, trim_values=trim_values)
        except MissingInputError as error:
            if not skip_missing:
                raise
            log.warning("%s; it is skipped", error)
            return path, None

    tables = map_concurrently(spark, read_table, paths)
    return {path: df for path, df in tables if df is not None}
