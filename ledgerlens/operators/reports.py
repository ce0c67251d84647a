"""Totals and averages by customer and by month.

Transactions are pre-aggregated by account before any join. Only one row per account is then
shuffled regardless of skew, and duplicate keys weight the sums instead of fanning out transactions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_label, month_start
from ledgerlens.functions.money import TOTAL, cast_to_total, mean_to_cents, total
from ledgerlens.operators.cleaning import clean, select_dated_transactions
from ledgerlens.schemas import ACCOUNTS, TRANSACTIONS
from ledgerlens.skew.joins import salted_join

TOTALS_KEY = ("customer_id", "account_type", "transaction_type")
MONTHLY_METRICS = ("total_amount", "average_amount", "transaction_count")

# Column display names for the monthly summary and customer averages reports.
DISPLAY_NAMES = {
    "month": "Month",
    "total_amount": "Total Amount",
    "average_amount": "Average Amount",
    "transaction_count": "Transaction Count",
    "customer_id": "Customer ID",
    "average_transaction_amount": "Average Transaction Amount",
}


def sum_and_count_aggs() -> list[Column]:
    """Return ``total_amount`` and ``transaction_count`` aggregates over non-null amounts."""
    return [
        total("amount").alias("total_amount"),
        F.count("amount").alias("transaction_count"),
    ]


def merge_sum_and_count_aggs() -> list[Column]:
    """Return aggregates that merge partial ``total_amount`` and ``transaction_count`` values."""
    count = F.coalesce(F.sum("transaction_count"), F.lit(0))
    return [
        total("total_amount").alias("total_amount"),
        count.alias("transaction_count"),
    ]


def average_amount() -> Column:
    """Return ``total_amount / transaction_count``, rounded half to even to cents."""
    return mean_to_cents(F.col("total_amount"), F.col("transaction_count")).alias(
        "average_amount"
    )


def with_display_names(report: DataFrame) -> DataFrame:
    """Rename a report's columns for display."""
    return report.withColumnsRenamed(DISPLAY_NAMES)


def customer_type_totals(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Sum amounts by known customer, account type and transaction type.

    Rows where either type is null are excluded. Duplicate account and customer rows inflate the
    totals, as in a join fan-out; ``audits.reconcile_totals`` reports the difference.
    """
    return compute_weighted_totals(
        transactions, compute_account_weights(accounts, customers)
    )


def compute_account_weights(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Add a ``weight`` to each account row: the number of matching customer rows.

    Rows with a null id, a null account type or no matching customer are dropped.
    """
    valid_accounts = clean(
        accounts, ACCOUNTS, "account_id", "customer_id", "account_type"
    ).dropna()
    customer_counts = customers.groupBy("customer_id").agg(F.count("*").alias("weight"))
    return salted_join(valid_accounts, customer_counts, "customer_id")


def compute_weighted_totals(transactions: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute customer type totals from transactions and precomputed account weights."""
    account_totals = (
        clean(transactions, TRANSACTIONS, "account_id", "transaction_type", "amount")
        .groupBy("account_id", "transaction_type")
        .agg(F.sum("amount").alias("total_amount"))
    )
    return totals_from_sums(account_totals, weights)


def totals_from_sums(account_totals: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute customer type totals from ``total_amount`` per account and transaction type."""
    return (
        salted_join(
            weights, account_totals.dropna(subset="transaction_type"), "account_id"
        )
        .groupBy(*TOTALS_KEY)
        .agg(total(F.col("total_amount") * F.col("weight")).alias("amount"))
    )


def customer_averages(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Average each known customer's amounts across all their accounts, weighting rows equally."""
    return averages_from_sums(_aggregate_by_account(transactions), accounts, customers)


def averages_from_sums(
    account_metrics: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute customer averages from per-account sums and counts."""
    customer_metrics = (
        salted_join(
            accounts.select("account_id", "customer_id"), account_metrics, "account_id"
        )
        .groupBy("customer_id")
        .agg(*merge_sum_and_count_aggs())
    )
    return _averages_for_known_customers(customer_metrics, customers)


def customer_averages_direct(
    transactions: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute customer averages by joining ``account_id`` directly to ``customer_id``.

    Matching ids do not imply account ownership. This exists only for comparison with legacy reports
    that used this join key.
    """
    customer_metrics = _aggregate_by_account(transactions).withColumnRenamed(
        "account_id", "customer_id"
    )
    return _averages_for_known_customers(customer_metrics, customers)


def customer_average_changes(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return customer averages that were added, dropped or changed relative to the legacy join."""

    def tag_report(report: DataFrame, label: str) -> DataFrame:
        return report.toDF("customer_id", f"{label}_average").withColumn(
            label, F.lit(True)
        )

    legacy = tag_report(customer_averages_direct(transactions, customers), "earlier")
    current = tag_report(
        customer_averages(transactions, accounts, customers), "current"
    )
    change_type = (
        F.when(F.col("earlier").isNull(), "added")
        .when(F.col("current").isNull(), "dropped")
        .when(~F.col("earlier_average").eqNullSafe(F.col("current_average")), "changed")
    )
    return (
        legacy.join(current, "customer_id", "full")
        .select(
            "customer_id",
            "earlier_average",
            "current_average",
            change_type.alias("change"),
        )
        .where(F.col("change").isNotNull())
    )


def _aggregate_by_account(transactions: DataFrame) -> DataFrame:
    amounts = clean(transactions, TRANSACTIONS, "account_id", "amount")
    return amounts.groupBy("account_id").agg(*sum_and_count_aggs())


def _averages_for_known_customers(
    customer_metrics: DataFrame, customers: DataFrame
) -> DataFrame:
    # Duplicate customer rows would scale the sum and count equally, so deduplicating is safe.
    customer_ids = customers.select("customer_id").distinct()
    return customer_metrics.join(customer_ids, "customer_id").select(
        "customer_id", average_amount().alias("average_transaction_amount")
    )


def monthly_summary(
    transactions: DataFrame, *, strict_dates: bool = False
) -> DataFrame:
    """Return the total, average and count of amounts for each month with transactions.

    Rows without a date are excluded; with ``strict_dates``, an unparseable date fails the job. The
    input may be a streaming DataFrame.
    """
    return _aggregate_by_month(transactions, strict_dates).select(
        month_label("month").alias("month"),
        "total_amount",
        average_amount(),
        "transaction_count",
    )


def monthly_trends(transactions: DataFrame) -> DataFrame:
    """Return gap-filled monthly totals with MoM and YoY changes and a trailing 12-month total."""
    # These windows are unpartitioned, but hold only one row per month.
    month_window = Window.orderBy("month")
    gap_end = F.coalesce(F.add_months(F.lead("month").over(month_window), -1), "month")
    monthly_totals = (
        _aggregate_by_month(transactions)
        .withColumn("months", F.sequence("month", gap_end, F.expr("INTERVAL 1 MONTH")))
        .select("total_amount", F.posexplode("months").alias("months_on", "month"))
        .withColumn(
            "amount",
            cast_to_total(F.when(F.col("months_on") == 0, F.col("total_amount"))),
        )
    )
    amount = F.col("amount")
    metrics = {
        "total_amount": amount,
        "month_change": amount - F.lag(amount, 1).over(month_window),
        "year_change": amount - F.lag(amount, 12).over(month_window),
        "trailing_total": F.sum(amount).over(month_window.rowsBetween(-11, 0)),
    }
    return monthly_totals.select(
        "month", *[expr.cast(TOTAL).alias(name) for name, expr in metrics.items()]
    ).withColumn("month", month_label("month"))


def _aggregate_by_month(
    transactions: DataFrame, strict_dates: bool = False
) -> DataFrame:
    dated_transactions = select_dated_transactions(
        transactions, "amount", strict_dates=strict_dates
    )
    return dated_transactions.groupBy(month_start("date").alias("month")).agg(
        *sum_and_count_aggs()
    )


def monthly_type_rollup(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Roll up metrics by month, account type and transaction type, with subtotals.

    ``depth`` is the number of grouping columns for a row; depth 0 is the grand total.
    """
    group_cols = ["month", "account_type", "transaction_type"]
    account_metrics = (
        select_dated_transactions(
            transactions, "account_id", "transaction_type", "amount"
        )
        .groupBy("account_id", month_start("date").alias("month"), "transaction_type")
        .agg(*sum_and_count_aggs())
    )
    account_counts = (
        clean(accounts, ACCOUNTS, "account_id", "account_type")
        .groupBy("account_id", "account_type")
        .count()
    )
    base_aggregates = (
        account_metrics.join(account_counts, "account_id")
        .withColumn("total_amount", F.col("total_amount") * F.col("count"))
        .withColumn("transaction_count", F.col("transaction_count") * F.col("count"))
        .groupBy(*group_cols)
        .agg(*merge_sum_and_count_aggs())
        .dropna(subset=group_cols)
        .withColumn("month", month_label("month"))
    )
    depth = len(group_cols) - F.bit_count(F.grouping_id())
    return (
        base_aggregates.rollup(*group_cols)
        .agg(depth.alias("depth"), *merge_sum_and_count_aggs())
        .select(
            "depth", *group_cols, "transaction_count", "total_amount", average_amount()
        )
    )
