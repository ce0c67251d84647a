"""Churn status and labels."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import activity, churn
from ledgerlens.policy import (
    CHURN_DAYS,
    EARLY_WARNING_DAYS,
    PERIOD_END,
    PERIOD_START,
    REPORTING_DATE,
    SEED,
    TEST_FRACTION,
)
from ledgerlens.sources.ledger import read_accounts, read_ledger, read_transactions
from ledgerlens.sources.zone import Zone


def publish_churn_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date | None = None,
    threshold_days: int = CHURN_DAYS,
) -> DataFrame:
    """Publish every transaction with its account, customer, recency, tenure and churn label.

    Recency and tenure are measured relative to ``as_of``, which defaults to today.
    """
    labelled_df = churn.label_transactions(
        *read_ledger(spark, data_dir), as_of, threshold_days
    )
    return Zone(spark, output_dir).publish(
        "customer_churn_results", labelled_df, compression="snappy"
    )


def customer_churn_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Publish the churn table as of a fixed reporting date, so that labels are reproducible."""
    return publish_churn_table(spark, data_dir, output_dir, as_of=as_of)


def account_last_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORTING_DATE,
    threshold_days: int = CHURN_DAYS,
) -> DataFrame:
    """Return each account's last transaction date and status (active, churned or unused)."""
    return activity.account_status(
        read_transactions(spark, data_dir),
        read_accounts(spark, data_dir),
        as_of,
        threshold_days,
    )


def churn_labels_by_threshold(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORTING_DATE,
    thresholds: Sequence[int] = EARLY_WARNING_DAYS,
) -> DataFrame:
    """Return churn labels for several inactivity thresholds in one long-format table."""
    return churn.labels_by_threshold(*read_ledger(spark, data_dir), as_of, thresholds)


def churn_class_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORTING_DATE,
    thresholds: Sequence[int] = (*EARLY_WARNING_DAYS, CHURN_DAYS),
) -> DataFrame:
    """Count rows per churn class and threshold to check class balance before training."""
    return churn.class_counts(*read_ledger(spark, data_dir), as_of, thresholds)


def churn_split(
    spark: SparkSession,
    data_dir: str,
    *,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Split the transactions deterministically into training and test sets."""
    ids = read_transactions(spark, data_dir).select("transaction_id", "account_id")
    return churn.split_transactions(ids, test_share, seed)


def monthly_churn_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: date = PERIOD_START,
    last_month: date = PERIOD_END,
    threshold_days: int = CHURN_DAYS,
) -> DataFrame:
    """Compute historical month-end churn snapshots across all accounts."""
    transactions = read_transactions(spark, data_dir)
    return activity.monthly_churn_snapshots(
        transactions, first_month, last_month, threshold_days
    )
