"""Customer-level and monthly reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.models.segments import segment_customers
from ledgerlens.operators import customers, holders, reports, sketches
from ledgerlens.policy import REPORTING_DATE
from ledgerlens.sources.ledger import (
    read_accounts,
    read_customers,
    read_ledger,
    read_transactions,
)
from ledgerlens.sources.zone import Zone


def customer_type_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    ordered: bool = False,
) -> DataFrame:
    """Publish the transaction totals by customer, account type and transaction type."""
    totals = reports.customer_type_totals(*read_ledger(spark, data_dir))
    published = Zone(spark, output_dir).publish("customer_type_totals", totals)
    return published.orderBy(*reports.TOTALS_KEY) if ordered else published


def customer_averages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    headings: bool = False,
) -> DataFrame:
    """Publish each customer's average transaction amount across all their accounts."""
    averages = reports.customer_averages(*read_ledger(spark, data_dir))
    published = Zone(spark, output_dir).publish("customer_averages", averages)
    return reports.with_display_names(published) if headings else published


def customer_averages_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy customer averages, which join ``account_id`` to ``customer_id``."""
    return reports.customer_averages_direct(
        read_transactions(spark, data_dir), read_customers(spark, data_dir)
    )


def customer_average_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customers whose average was added, dropped or changed relative to the legacy report."""
    return reports.customer_average_changes(*read_ledger(spark, data_dir))


def monthly_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    ordered: bool = False,
    headings: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Publish the total, average and count of transaction amounts per calendar month.

    With ``strict``, an unparseable date fails the job and the previous report is kept.
    """
    summary = reports.monthly_summary(
        read_transactions(spark, data_dir), strict_dates=strict
    )
    published = Zone(spark, output_dir).publish("monthly_summary", summary)
    if ordered:
        published = published.orderBy("month")
    return reports.with_display_names(published) if headings else published


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly totals with month-over-month and year-over-year changes."""
    return reports.monthly_trends(read_transactions(spark, data_dir))


def monthly_type_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly metrics by account and transaction type, with subtotals and a grand total."""
    return reports.monthly_type_rollup(
        read_transactions(spark, data_dir), read_accounts(spark, data_dir)
    )


def approx_monthly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and the 90th and 99th percentiles of each month's amounts."""
    return sketches.estimate_monthly_quantiles(read_transactions(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active customers per month and over the trailing 12 months."""
    return sketches.estimate_active_customers(
        read_transactions(spark, data_dir), read_accounts(spark, data_dir)
    )


def approx_busiest_accounts(
    spark: SparkSession, data_dir: str, *, share: float = 0.001
) -> DataFrame:
    """Find heavy-hitter accounts by share of all transactions, with estimated counts."""
    return sketches.find_heavy_hitter_accounts(
        read_transactions(spark, data_dir), share
    )


def enriched_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich transactions with account and customer attributes, keeping unmatched transactions."""
    return holders.enrich_transactions(*read_ledger(spark, data_dir))


def customer_overview(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return one row per customer with account count, totals, exposure, last activity and churn."""
    return customers.customer_overview(*read_ledger(spark, data_dir), as_of)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active customers in each monthly signup cohort by months since joining."""
    return customers.cohort_retention(*read_ledger(spark, data_dir))


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORTING_DATE,
    segments: int = 5,
) -> DataFrame:
    """Segment customers by recency, frequency and monetary value (RFM)."""
    rfm_features = customers.compute_rfm(
        read_transactions(spark, data_dir), read_accounts(spark, data_dir), as_of
    )
    return segment_customers(rfm_features, segments)
