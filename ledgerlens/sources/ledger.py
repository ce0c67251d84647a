"""Readers for the input tables in a data directory.

For each of customers, accounts and transactions, a data directory may contain:

- the staged history: a table of that name written by staging, or ``ledger_<name>.parquet``, in
  which text and dates may still be raw;
- ``incoming_<name>.parquet``: the nightly feed of new, corrected and resent rows, each with a
  unique ``arrival_id`` that defines their order and a ``received_at`` timestamp;
- ``landing_<name>.parquet``: the delivered CSV files, as ``file_name``, ``line_no`` and ``line``.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.errors import MissingInputError
from ledgerlens.operators.cleaning import cast_id_columns
from ledgerlens.schemas import (
    ACCOUNTS,
    CUSTOMERS,
    SOURCE_FILE,
    SOURCE_ROW,
    TRANSACTIONS,
    TableSpec,
)
from ledgerlens.session import map_concurrently
from ledgerlens.sources import filesystem
from ledgerlens.sources.landing import Deliveries, LandingTable, deliveries_from_lines
from ledgerlens.sources.zone import Zone


class Ledger(NamedTuple):
    """The three staged tables."""

    transactions: DataFrame
    accounts: DataFrame
    customers: DataFrame


def read_ledger(
    spark: SparkSession, data_dir: str, *, source_order: bool = False
) -> Ledger:
    """Read all three staged tables. ``source_order`` applies only to transactions."""

    def read_table(spec: TableSpec) -> DataFrame:
        include_source_order = source_order and spec is TRANSACTIONS
        return read_staged(spark, data_dir, spec, source_order=include_source_order)

    return Ledger(
        *map_concurrently(spark, read_table, (TRANSACTIONS, ACCOUNTS, CUSTOMERS))
    )


def read_transactions(
    spark: SparkSession, data_dir: str, *, source_order: bool = False
) -> DataFrame:
    """Read the staged transactions."""
    return read_staged(spark, data_dir, TRANSACTIONS, source_order=source_order)


def read_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged accounts."""
    return read_staged(spark, data_dir, ACCOUNTS)


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged customers."""
    return read_staged(spark, data_dir, CUSTOMERS)


def read_staged(
    spark: SparkSession, data_dir: str, spec: TableSpec, *, source_order: bool = False
) -> DataFrame:
    """Read one staged table, casting its ID columns to 64-bit integers.

    ``source_order`` adds each row's source file and row index. These columns are omitted for
    upserted tables, which have no source order.
    """
    zone = Zone(spark, data_dir)
    if zone.has(spec.name):
        df = zone.read(spec.name)
        source_order = source_order and not zone.was_upserted(spec.name)
    else:
        df = read_parquet(spark, table_path(spark, data_dir, f"ledger_{spec.name}"))
    return cast_id_columns(with_source_order(df) if source_order else df, spec)


def read_incoming(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read all rows of a table's incoming feed."""
    path = table_path(spark, data_dir, f"incoming_{spec.name}")
    return cast_id_columns(read_parquet(spark, path), spec)


def read_landing_lines(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    """Read the lines of a table's delivered CSV files."""
    return read_parquet(spark, table_path(spark, data_dir, f"landing_{spec.name}"))


def read_deliveries(spark: SparkSession, data_dir: str, spec: TableSpec) -> Deliveries:
    """Read a table's deliveries from lines stored in Parquet, falling back to landing CSV files."""
    if filesystem.exists(
        spark, filesystem.join(data_dir, f"landing_{spec.name}.parquet")
    ):
        return deliveries_from_lines(read_landing_lines(spark, data_dir, spec))
    return LandingTable(spark, data_dir, spec.name).read()


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of a plain Parquet table, which must exist."""
    path = filesystem.join(data_dir, f"{name}.parquet")
    if not filesystem.exists(spark, path):
        raise MissingInputError(f"There is no table {name} in {data_dir}")
    return path


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory."""
    return spark.read.parquet(filesystem.escape_glob(path))


def with_source_order(scan_df: DataFrame) -> DataFrame:
    """Add source file and row index columns to a Parquet scan, since DataFrames are unordered."""
    return scan_df.withColumns(
        {
            SOURCE_FILE: F.col("_metadata.file_path"),
            SOURCE_ROW: F.col("_metadata.row_index"),
        }
    )
