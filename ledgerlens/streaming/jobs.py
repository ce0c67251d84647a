"""Streaming jobs that process all available input and return the live table.

Rerunning a job with the same arguments resumes from its checkpoint and processes any new files.
Changing a threshold or date requires a new ``output_dir``.

``files_per_batch`` limits the micro-batch size, so a large backlog is committed incrementally. The
two jobs that depend on arrival order process all pending files in one batch by default, because
files written together have no guaranteed order.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.errors import LedgerError
from ledgerlens.functions.frames import create_literal_df
from ledgerlens.operators.churn import account_tenures
from ledgerlens.operators.records import staged_schema
from ledgerlens.plans.staging import FILES_PER_COMMIT
from ledgerlens.plans.training import load_or_train_model
from ledgerlens.policy import HIGH_RISK_AMOUNT, REPORTING_DATE, SESSION_GAP_DAYS
from ledgerlens.schemas import TRANSACTIONS, get_table_spec
from ledgerlens.sources.landing import LandingTable
from ledgerlens.sources.ledger import (
    Ledger,
    read_accounts,
    read_customers,
    read_ledger,
    read_transactions,
    table_path,
)
from ledgerlens.sources.scratch import materialize
from ledgerlens.sources.zone import Zone
from ledgerlens.streaming import tables, writers
from ledgerlens.streaming.runner import run_available_now, read_feed

FILES_PER_BATCH = 1000


def stream_stage_table(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    staging_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_COMMIT,
) -> DataFrame:
    """Stage a table's CSV files as they arrive in the landing directory."""
    zone = Zone(spark, staging_dir)
    schema = staged_schema(get_table_spec(table))
    run_available_now(
        writers.stage_csv_files(
            LandingTable(spark, landing_dir, table), zone, files_per_batch
        )
    )
    return zone.read(table, or_empty=schema)


def stream_monthly_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update the monthly transaction total, average and count."""
    zone = Zone(spark, output_dir)
    transactions = _read_ledger_stream(zone, data_dir, files_per_batch)
    run_available_now(writers.update_monthly_summary(transactions, zone))
    return tables.MONTHLY_SUMMARY.read(zone)


def stream_customer_type_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update totals by customer, account type and transaction type."""
    zone = Zone(spark, output_dir)
    transactions = _read_ledger_stream(zone, data_dir, files_per_batch)
    accounts = read_accounts(spark, data_dir)
    customers = read_customers(spark, data_dir)
    run_available_now(
        writers.update_customer_type_totals(transactions, accounts, customers, zone)
    )
    return tables.CUSTOMER_TYPE_TOTALS.read(zone)


def stream_high_risk_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: Decimal = HIGH_RISK_AMOUNT,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Emit an alert per account holder for each incoming transaction above the threshold."""
    zone = Zone(spark, output_dir)
    incoming_df = _read_table_feed(
        spark, data_dir, "incoming_transactions", files_per_batch
    )
    accounts = read_accounts(spark, data_dir)
    run_available_now(
        writers.append_high_risk_alerts(incoming_df, accounts, zone, threshold)
    )
    return tables.ALERTS.read(zone)


def stream_high_risk_exposure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: Decimal = HIGH_RISK_AMOUNT,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update each account's high-risk exposure, retracting amounts superseded by corrections."""
    zone = Zone(spark, output_dir)
    incoming_df = _read_table_feed(
        spark, data_dir, "incoming_transactions", files_per_batch
    )
    run_available_now(writers.update_high_risk_exposure(incoming_df, zone, threshold))
    return tables.EXPOSURE.read(zone).where(F.col("transaction_count") > 0)


def stream_running_balances(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Compute running balances over the feed, starting from each account's closing balance."""
    zone = Zone(spark, output_dir)
    incoming_df = _read_table_feed(
        spark, data_dir, "incoming_transactions", files_per_batch
    )
    run_available_now(
        writers.append_running_balances(
            incoming_df, read_transactions(spark, data_dir), zone
        )
    )
    return tables.RUNNING_BALANCES.read(zone)


def stream_new_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate an at-least-once feed, emitting each new transaction only once."""
    zone = Zone(spark, output_dir)
    incoming_df = _read_table_feed(
        spark, data_dir, "incoming_transactions", files_per_batch
    )
    run_available_now(
        writers.append_new_transactions(
            incoming_df, read_transactions(spark, data_dir), zone
        )
    )
    return tables.NEW_TRANSACTIONS.read(zone)


def stream_held_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Hold transactions until the matching account and customer records have arrived."""
    zone = Zone(spark, output_dir)
    feeds = (
        _read_table_feed(spark, data_dir, f"incoming_{name}", files_per_batch)
        for name in Ledger._fields
    )
    accounts = read_accounts(spark, data_dir)
    customers = read_customers(spark, data_dir)
    run_available_now(
        writers.gate_transactions(Ledger(*feeds), accounts, customers, zone)
    )
    return tables.GATED_TRANSACTIONS.read(zone).drop("received_at")


def stream_upsert_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert records from the change feed into the customer table."""
    zone = Zone(spark, output_dir)
    incoming_df = _read_table_feed(
        spark, data_dir, "incoming_customers", files_per_batch
    )
    run_available_now(
        writers.upsert_customers(incoming_df, read_customers(spark, data_dir), zone)
    )
    return tables.CUSTOMERS.read(zone)


def stream_activity_spells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_gap_days: int = SESSION_GAP_DAYS,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Sessionize each account's transactions, splitting on gaps longer than ``max_gap_days``."""
    zone = Zone(spark, output_dir)
    transactions = _read_ledger_stream(zone, data_dir, files_per_batch)
    run_available_now(
        writers.update_activity_sessions(transactions, zone, max_gap_days)
    )
    return tables.ACTIVITY_SESSIONS.read(zone)


def stream_churn_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = REPORTING_DATE,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each account's churn score using the saved model."""
    zone = Zone(spark, output_dir)
    ledger = read_ledger(spark, data_dir)
    model = load_or_train_model(zone, ledger, as_of)
    tenures = materialize(account_tenures(ledger.accounts, ledger.customers, as_of))
    transactions = _read_ledger_stream(zone, data_dir, files_per_batch)
    run_available_now(
        writers.update_churn_scores(transactions, tenures, model, zone, as_of)
    )
    return tables.CHURN_SCORES.read(zone)


def _read_table_feed(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None
) -> DataFrame:
    return read_feed(spark, table_path(spark, data_dir, table), files_per_batch)


def _read_ledger_stream(
    zone: Zone, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    """Stream the transactions appended to a staging zone or a plain Parquet table."""
    spark = zone.spark
    staging = Zone(zone.spark, data_dir)
    name = TRANSACTIONS.name
    if not staging.has(name):
        return _read_table_feed(spark, data_dir, f"ledger_{name}", files_per_batch)
    source_dir = staging.location(name)
    base_version = staging.edition(name)
    zone.publish_if_absent(
        "followed", lambda: create_literal_df(spark, [[base_version]], "edition string")
    )
    if zone.read("followed").first().edition != base_version:
        raise LedgerError(
            f"{source_dir} was rewritten, and would be counted twice in {zone.path}"
        )
    return read_feed(spark, source_dir, files_per_batch)
