"""Reports on large and unusual transactions."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import customers, reversals, risk, sketches
from ledgerlens.policy import HIGH_RISK_AMOUNT
from ledgerlens.sources.ledger import read_accounts, read_ledger, read_transactions
from ledgerlens.sources.zone import Zone


def high_risk_exposure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: Decimal = HIGH_RISK_AMOUNT,
) -> DataFrame:
    """Publish each account's sum of transactions above the high-risk threshold."""
    exposure = risk.high_risk_exposure(read_transactions(spark, data_dir), threshold)
    return Zone(spark, output_dir).publish("high_risk_exposure", exposure)


def high_risk_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: Decimal = HIGH_RISK_AMOUNT,
) -> DataFrame:
    """Publish the individual transactions above the high-risk threshold."""
    high_risk_df = risk.high_risk_transactions(
        read_transactions(spark, data_dir), threshold
    )
    return Zone(spark, output_dir).publish("high_risk_transactions", high_risk_df)


def approx_percentile_exposure(
    spark: SparkSession, data_dir: str, *, quantile: float = 0.99
) -> DataFrame:
    """Return each account's exposure, using an approximate amount quantile as the threshold."""
    return sketches.percentile_exposure(read_transactions(spark, data_dir), quantile)


def top_risk_customers_monthly(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: Decimal = HIGH_RISK_AMOUNT,
    top: int = 10,
) -> DataFrame:
    """Rank the top customers by high-risk exposure in each month."""
    return risk.top_risk_customers_monthly(
        read_transactions(spark, data_dir),
        read_accounts(spark, data_dir),
        threshold,
        top,
    )


def rolling_risk_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: Decimal = HIGH_RISK_AMOUNT,
    days: int = 7,
) -> DataFrame:
    """Flag accounts whose rolling sum of amounts at or below the threshold exceeds it."""
    return risk.rolling_risk_alerts(read_transactions(spark, data_dir), threshold, days)


def unusual_transactions(
    spark: SparkSession, data_dir: str, *, factor: int = 10, min_rows: int = 10
) -> DataFrame:
    """Flag outlier transactions that exceed ``factor`` times their account's median amount."""
    transactions = read_transactions(spark, data_dir, source_order=True)
    return risk.unusual_transactions(transactions, factor, min_rows)


def match_reversals(
    spark: SparkSession, data_dir: str, *, threshold: Decimal = HIGH_RISK_AMOUNT
) -> DataFrame:
    """Match each reversal to its original transaction, and flag it if the original is high-risk."""
    return reversals.match_reversals(read_transactions(spark, data_dir), threshold)


def linked_customers(
    spark: SparkSession, data_dir: str, *, threshold: Decimal = HIGH_RISK_AMOUNT
) -> DataFrame:
    """Group customers linked by joint accounts or shared emails, with each group's exposure."""
    return customers.group_linked_customers(*read_ledger(spark, data_dir), threshold)
