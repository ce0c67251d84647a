"""Detection of high-risk and outlier transactions, and risk exposure aggregations."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_label, month_start
from ledgerlens.functions.money import TOTAL, total
from ledgerlens.operators.cleaning import clean, select_dated_transactions
from ledgerlens.operators.holders import (
    select_declared_columns,
    join_account_holders,
    account_holder_pairs,
)
from ledgerlens.policy import HIGH_RISK_AMOUNT
from ledgerlens.schemas import TRANSACTIONS
from ledgerlens.skew.joins import salted_join
from ledgerlens.skew.windows import SlicedWindow, partition_aggregate, running_sum


def filter_above_threshold(transactions: DataFrame, threshold: Decimal) -> DataFrame:
    """Return the cleaned transactions whose amount is strictly above the threshold."""
    return clean(transactions, TRANSACTIONS).where(
        F.col("amount") > Decimal(str(threshold))
    )


def high_risk_transactions(
    transactions: DataFrame, threshold: Decimal = HIGH_RISK_AMOUNT
) -> DataFrame:
    """Return individual transactions above the threshold, regardless of transaction type."""
    return filter_above_threshold(
        select_declared_columns(transactions, TRANSACTIONS), threshold
    )


def exposure_by_account(
    transactions: DataFrame, threshold: Decimal = HIGH_RISK_AMOUNT
) -> DataFrame:
    """Sum and count each account's transactions above the threshold.

    The threshold applies to individual transactions, not to the account total.
    """
    return (
        filter_above_threshold(transactions.select("account_id", "amount"), threshold)
        .where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(total("amount").alias("amount"), F.count("*").alias("transaction_count"))
    )


def high_risk_exposure(
    transactions: DataFrame, threshold: Decimal = HIGH_RISK_AMOUNT
) -> DataFrame:
    """Return the total ``amount`` of above-threshold transactions per ``account_id``."""
    return exposure_by_account(transactions, threshold).select("account_id", "amount")


def build_holder_alerts(
    high_risk_arrivals: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Build one alert per arrival and account holder, with a null ``customer_id`` if unmatched."""
    alerts = salted_join(
        high_risk_arrivals,
        account_holder_pairs(accounts),
        "account_id",
        "left",
        hot_in="either",
    )
    return alerts.select(
        "arrival_id", "customer_id", "transaction_id", "account_id", "date", "amount"
    )


def top_risk_customers_monthly(
    transactions: DataFrame,
    accounts: DataFrame,
    threshold: Decimal = HIGH_RISK_AMOUNT,
    top_n: int = 10,
) -> DataFrame:
    """Return each month's top customers by high-risk exposure, breaking ties by lowest ID."""
    account_exposure = (
        filter_above_threshold(
            select_dated_transactions(transactions, "account_id", "amount"), threshold
        )
        .groupBy("account_id", month_start("date").alias("month"))
        .agg(F.sum("amount").alias("amount"), F.count("*").alias("rows"))
    )
    # The rank filter lets Spark keep only each task's top N rows per month before this shuffle.
    rank_window = Window.partitionBy("month").orderBy(F.desc("exposure"), "customer_id")
    return (
        join_account_holders(account_exposure, accounts)
        .groupBy("month", "customer_id")
        .agg(
            total("amount").alias("exposure"), F.sum("rows").alias("transaction_count")
        )
        .withColumn("risk_rank", F.row_number().over(rank_window))
        .where(F.col("risk_rank") <= top_n)
        .withColumn("month", month_label("month"))
        .select("month", "risk_rank", "customer_id", "exposure", "transaction_count")
    )


def rolling_risk_alerts(
    transactions: DataFrame, threshold: Decimal = HIGH_RISK_AMOUNT, days: int = 7
) -> DataFrame:
    """Find the dates on which an account's rolling total over ``days`` days exceeds the threshold.

    Only positive amounts at or below the threshold are included. They are pre-aggregated by day,
    so the window holds at most one row per calendar day.
    """
    threshold_amount = Decimal(str(threshold))
    daily_totals = (
        select_dated_transactions(transactions, "account_id", "amount")
        .where(
            F.col("account_id").isNotNull()
            & (F.col("amount") > 0)
            & (F.col("amount") <= threshold_amount)
        )
        .groupBy("account_id", "date")
        .agg(F.sum("amount").alias("amount"), F.count("*").alias("rows"))
    )
    rolling_window = (
        Window.partitionBy("account_id")
        .orderBy(F.unix_date("date"))
        .rangeBetween(1 - days, 0)
    )
    return daily_totals.select(
        "account_id",
        "date",
        F.sum("amount").over(rolling_window).cast(TOTAL).alias("week_amount"),
        F.sum("rows").over(rolling_window).alias("week_count"),
    ).where(F.col("week_amount") > threshold_amount)


def unusual_transactions(
    transactions: DataFrame, factor: int = 10, min_rows: int = 10
) -> DataFrame:
    """Return transactions above ``factor`` times their account's exact lower median amount.

    Only positive amounts are considered, and only for accounts with at least ``min_rows`` of them.
    """
    # The median is the minimum of the upper half, and only that half can contain outliers.
    return (
        SlicedWindow.over(
            filter_above_threshold(transactions, Decimal(0)), "account_id", ["amount"]
        )
        .with_columns(
            rank=running_sum(F.lit(1)), rows=partition_aggregate(F.sum, F.lit(1))
        )
        .where((F.col("rows") >= min_rows) & (F.col("rank") * 2 >= F.col("rows")))
        .with_columns(median_amount=partition_aggregate(F.min, F.col("amount")))
        .where(F.col("amount") > F.col("median_amount") * factor)
        .select("transaction_id", "account_id", "amount", "median_amount")
    )
