"""Nightly batch jobs on a stored ledger: ledger close, churn label updates and compaction."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.errors import ReconciliationError
from ledgerlens.functions.frames import create_literal_df, union_all
from ledgerlens.functions.money import total
from ledgerlens.operators import changes
from ledgerlens.operators.daily_churn import daily_labels
from ledgerlens.operators.reports import TOTALS_KEY
from ledgerlens.plans.publishing import publish_reports
from ledgerlens.plans.upkeep import APPENDED_TRANSACTIONS, get_arrivals_to_append
from ledgerlens.policy import CHURN_DAYS, REPORTING_DATE, RESCORING_DATE
from ledgerlens.schemas import LEDGER_TABLES, TRANSACTIONS, TableSpec
from ledgerlens.session import map_concurrently
from ledgerlens.sources import filesystem
from ledgerlens.sources.feeds import consume_new_arrivals
from ledgerlens.sources.ledger import (
    read_incoming,
    read_parquet,
    read_staged,
    read_transactions,
)
from ledgerlens.sources.scratch import materialize
from ledgerlens.sources.zone import Update, WrittenRows, Zone

# Default compaction targets: the number of output files, subject to a cap on rows per file.
COMPACTED_FILES = 8
MAX_ROWS_PER_FILE = 5_000_000

_LABELS_SCHEMA = "as_of date, account_id bigint, last_transaction_date date, churn int"
_FILE_SORT_COLUMNS = ("account_id", "transaction_id")
_RANGE_BOUNDS = ("first", "last")


def close_books(
    spark: SparkSession,
    staging_dir: str,
    feed_dir: str,
    output_dir: str,
    *,
    as_of: date | None = None,
    apply_feeds: bool = True,
) -> DataFrame:
    """Upsert the three nightly feeds into the ledger, publish all reports and return their totals.

    Missing staging tables are first initialized from the ledger in ``feed_dir``. The latest record
    for each key replaces all existing rows with that key. The three tables are updated atomically,
    and left unchanged if there are no new records. The report date ``as_of`` defaults to today.
    """

    def initialize_table(spec: TableSpec) -> None:
        staging.publish_if_absent(spec.name, lambda: read_staged(spark, feed_dir, spec))

    staging = Zone(spark, staging_dir)
    map_concurrently(spark, initialize_table, LEDGER_TABLES)
    if apply_feeds:
        with staging.update() as update:
            map_concurrently(
                spark, lambda spec: _apply_feed(update, feed_dir, spec), LEDGER_TABLES
            )
    return publish_reports(spark, staging_dir, output_dir, as_of=as_of or date.today())


def _apply_feed(update: Update, feed_dir: str, spec: TableSpec) -> None:
    arrivals = consume_new_arrivals(update, spec.name, feed_dir, spec)
    if arrivals is None:
        return
    existing_df = update.zone.look_up(spec.name, arrivals, spec.key)
    arrivals = changes.align_types_with_history(arrivals, existing_df, spec).drop(
        "received_at"
    )
    existing_df = union_all([existing_df, arrivals.limit(0)])
    upserts = materialize(changes.filter_newer_changes(arrivals, existing_df, spec.key))
    if not upserts.isEmpty():
        update.upsert(spec.name, upserts, [spec.key])


def nightly_close(
    spark: SparkSession,
    data_dir: str,
    staging_dir: str | None = None,
    output_dir: str | None = None,
    *,
    previous_as_of: date = REPORTING_DATE,
    as_of: date = RESCORING_DATE,
) -> DataFrame:
    """Publish reports before and after applying the pending feeds, and compare customer totals."""
    staging = Zone(spark, staging_dir)
    output = Zone(spark, output_dir)

    def close_and_read_totals(report_date: date, apply_feeds: bool) -> DataFrame:
        close_books(
            spark,
            staging.path,
            data_dir,
            output.path,
            as_of=report_date,
            apply_feeds=apply_feeds,
        )
        return read_parquet(spark, output.location("customer_type_totals"))

    previous_totals = materialize(
        close_and_read_totals(previous_as_of, False).toDF(
            *TOTALS_KEY, "previous_amount"
        )
    )
    return previous_totals.join(
        close_and_read_totals(as_of, True), list(TOTALS_KEY), "full"
    )


def update_churn_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date | None = None,
    first_day: date | None = None,
    threshold_days: int = CHURN_DAYS,
) -> DataFrame:
    """Compute daily churn labels incrementally and return the full change history.

    Each day since the last run, through ``as_of`` (default: today), is labelled using only the
    transactions received by that day. ``churn_labels`` holds each account's current label, and
    ``churn_changes`` the accounts that churned or reactivated each day. The first run starts at
    ``first_day`` (default: ``as_of``) and records all already churned accounts as changes.
    """
    zone = Zone(spark, output_dir)
    as_of = as_of or date.today()
    with zone.update() as update:
        watermark = zone.read("churn_labelled_until", or_empty="as_of date").first()
        start_date = watermark.as_of + timedelta(1) if watermark else first_day or as_of
        if start_date <= as_of:
            source_dfs = read_transactions(spark, data_dir), read_incoming(
                spark, data_dir, TRANSACTIONS
            )
            previous_labels = zone.read("churn_labels", or_empty=_LABELS_SCHEMA)
            labels = daily_labels(
                *source_dfs, previous_labels, start_date, as_of, threshold_days
            )
            is_current = F.col("as_of") == as_of
            output_df = materialize(labels.where(F.col("changed") | is_current))
            update.append(
                "churn_changes", output_df.where("changed").drop("changed"), fold=True
            )
            update.replace("churn_labels", output_df.where(is_current).drop("changed"))
            update.replace(
                "churn_labelled_until",
                create_literal_df(spark, [[as_of]], "as_of date"),
            )
    return zone.read("churn_changes", or_empty=_LABELS_SCHEMA)


def nightly_churn_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_day: date = REPORTING_DATE,
    as_of: date = RESCORING_DATE,
) -> DataFrame:
    """Return daily churn and reactivation events for the month after the reporting period."""
    return update_churn_labels(
        spark, data_dir, output_dir, as_of=as_of, first_day=first_day
    )


def compact_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rows_per_file: int | None = None,
) -> DataFrame:
    """Append new nightly batches, then compact the transactions into sorted, evenly sized files.

    Files are range-partitioned by account and transaction ID, so reads of one account can skip
    unrelated files; a high-volume account spans several. The rewrite is committed only if the row
    count and total amount are unchanged. Returns per-file statistics read back from the table.
    """
    zone = Zone(spark, output_dir)
    table = APPENDED_TRANSACTIONS
    zone.publish_if_absent(table, lambda: read_transactions(spark, data_dir))
    with zone.update() as update:
        if arrivals := get_arrivals_to_append(update, table, data_dir):
            _append_nightly_batches(update, table, arrivals)

    with zone.update() as update:
        stats_before = zone.read(table).agg(*_file_stats_aggs()).first()
        row_count = max(stats_before.row_count, 1)
        target_rows = rows_per_file or min(
            -(-row_count // COMPACTED_FILES), MAX_ROWS_PER_FILE
        )

        def repartition_and_sort(df: DataFrame) -> DataFrame:
            partitioned_df = df.repartitionByRange(
                -(-row_count // target_rows), *_FILE_SORT_COLUMNS
            )
            return partitioned_df.sortWithinPartitions(*_FILE_SORT_COLUMNS)

        stats_after = (
            update.compact(table, repartition_and_sort).agg(*_file_stats_aggs()).first()
        )
        if stats_after != stats_before:
            raise ReconciliationError(
                f"Compaction turned {stats_before} into {stats_after}"
            )
    return describe_files(zone.read(table))


def describe_files(transactions: DataFrame) -> DataFrame:
    """Return each file's min and max (account ID, transaction ID), row count and total amount.

    Nulls sort first. Spark computes the minimum of a struct by sorting all rows that a task reads.
    To avoid that sort, one pass finds each file's min and max account IDs and a second finds their
    boundary transaction IDs. Both aggregations hold only one row per file.
    """
    df = transactions.select(
        F.col("_metadata.file_path").alias("file"), *_FILE_SORT_COLUMNS, "amount"
    )
    account_id, transaction_id = map(F.col, _FILE_SORT_COLUMNS)
    file_stats = df.groupBy("file").agg(
        F.when(F.bool_and(account_id.isNotNull()), F.min(account_id)).alias(
            "first_account_id"
        ),
        F.max(account_id).alias("last_account_id"),
        *_file_stats_aggs(),
    )
    is_first_account, is_last_account = (
        account_id.eqNullSafe(F.col(f"{bound}_account_id")) for bound in _RANGE_BOUNDS
    )
    first_id_not_null = F.bool_and(~is_first_account | transaction_id.isNotNull())
    min_transaction_id = F.min(F.when(is_first_account, transaction_id))
    bound_columns = [
        f"{bound}_{name}" for bound in _RANGE_BOUNDS for name in _FILE_SORT_COLUMNS
    ]
    # This window is unpartitioned, but holds only one row per file.
    file_no = F.row_number().over(Window.orderBy(*bound_columns)).alias("file_no")
    return (
        df.join(F.broadcast(file_stats), "file")
        .where(is_first_account | is_last_account)
        .groupBy(*file_stats.columns)
        .agg(
            F.when(first_id_not_null, min_transaction_id).alias("first_transaction_id"),
            F.max(F.when(is_last_account, transaction_id)).alias("last_transaction_id"),
        )
        .select(file_no, *bound_columns, "row_count", "total_amount")
    )


def _file_stats_aggs() -> list[Column]:
    return [F.count("*").alias("row_count"), total("amount").alias("total_amount")]


def _append_nightly_batches(update: Update, table: str, arrivals: DataFrame) -> None:
    """Partition arrivals by received date in one write, then append each partition as a batch."""
    workspace_dir = update.workspace()
    dated_arrivals = arrivals.withColumn(
        "received_night", F.col("received_at").cast("date")
    )
    dated_arrivals.write.mode("append").parquet(
        workspace_dir, partitionBy="received_night"
    )
    for name in filesystem.list_names(update.zone.spark, workspace_dir):
        if name.startswith("received_night="):
            update.append(
                table,
                WrittenRows(filesystem.join(workspace_dir, name), arrivals.schema),
            )
