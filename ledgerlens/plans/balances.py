"""Reports on running totals and balances."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import balances
from ledgerlens.operators.cleaning import clean
from ledgerlens.operators.records import PROVENANCE_COLUMNS, parse_text_columns
from ledgerlens.policy import PERIOD_END
from ledgerlens.schemas import SOURCE_FILE, SOURCE_ROW, TRANSACTIONS
from ledgerlens.sources.ledger import (
    read_accounts,
    read_deliveries,
    read_transactions,
    with_source_order,
)
from ledgerlens.sources.scratch import materialize
from ledgerlens.sources.zone import Zone


def running_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its account's running total, computed in posting order."""
    totals = balances.running_totals(
        read_transactions(spark, data_dir, source_order=True)
    )
    return totals.select("transaction_id", "account_id", "amount", "cumulative_balance")


def cumulative_balances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the distinct running totals for each account."""
    totals = balances.distinct_running_totals(
        read_transactions(spark, data_dir, source_order=True)
    )
    return Zone(spark, output_dir).publish("cumulative_balances", totals)


def closing_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's final running total."""
    return balances.closing_totals(read_transactions(spark, data_dir))


def running_balances_file_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals ordered by landing file name and line number."""
    deliveries = read_deliveries(spark, data_dir, TRANSACTIONS)
    raw_df = parse_text_columns(
        deliveries.lines, {"account_id": "account_id", "amount": "amount"}
    )
    cleaned_df = materialize(
        clean(raw_df, TRANSACTIONS, *PROVENANCE_COLUMNS, "account_id", "amount")
    )
    return balances.running_totals(cleaned_df, PROVENANCE_COLUMNS)


def running_balances_stored_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals in storage order: by file, then by row index.

    This matches the cumulative sum from a single-process tool that reads the table sequentially.
    """
    transactions = with_source_order(read_transactions(spark, data_dir))
    totals = balances.running_totals(transactions, (SOURCE_FILE, SOURCE_ROW))
    return totals.select("transaction_id", "account_id", "amount", "cumulative_balance")


def running_balances_signed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running balances in date order from opening balances and signed amounts."""
    return balances.signed_running_balances(
        read_transactions(spark, data_dir, source_order=True),
        read_accounts(spark, data_dir),
    )


def account_monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's monthly opening balance, inflows, outflows and closing balance."""
    return balances.monthly_statements(
        read_transactions(spark, data_dir), read_accounts(spark, data_dir)
    )


def average_daily_balances(
    spark: SparkSession, data_dir: str, *, until: date = PERIOD_END
) -> DataFrame:
    """Return each account's average, minimum and maximum end-of-day balance per year."""
    return balances.average_daily_balances(
        read_transactions(spark, data_dir), read_accounts(spark, data_dir), until
    )


def overdraft_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive days in which an account's balance was negative."""
    return balances.overdraft_episodes(
        read_transactions(spark, data_dir), read_accounts(spark, data_dir)
    )
