"""Account activity, churn status and sessionization."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import days_ago
from ledgerlens.functions.money import total
from ledgerlens.operators.cleaning import clean, select_dated_transactions
from ledgerlens.policy import CHURN_DAYS
from ledgerlens.schemas import TRANSACTIONS


def churn_label(days_idle: Column, threshold_days: Column | int) -> Column:
    """Return 1 if ``days_idle`` is strictly above the threshold, else 0 (including when null)."""
    return F.when(days_idle > threshold_days, 1).otherwise(0)


def account_activity(
    transactions: DataFrame, as_of: date | None, *extra_aggs: Column
) -> DataFrame:
    """Return each account's row count, latest date, days since that date and any extra aggregates.

    Rows with a null ``account_id`` form one group, whose latest date is null.
    """
    last_date = F.when(F.col("account_id").isNotNull(), F.max("date"))
    return (
        clean(transactions, TRANSACTIONS)
        .groupBy("account_id")
        .agg(
            F.count("*").alias("transaction_count"),
            last_date.alias("last_transaction_date"),
            days_ago(last_date, as_of).alias("last_transaction_days_ago"),
            *extra_aggs,
        )
    )


def account_status(
    transactions: DataFrame,
    accounts: DataFrame,
    as_of: date | None = None,
    threshold_days: int = CHURN_DAYS,
) -> DataFrame:
    """Classify every account in either table as unused, churned or active, as of a date."""
    known_accounts = accounts.select(
        "account_id", F.lit(True).alias("known")
    ).distinct()
    status = (
        F.when(F.col("transaction_count") == 0, "unused")
        .when(F.col("last_transaction_days_ago") > threshold_days, "churned")
        .otherwise("active")
    )
    return (
        known_accounts.join(account_activity(transactions, as_of), "account_id", "full")
        .where(F.col("account_id").isNotNull())
        .fillna({"known": False, "transaction_count": 0})
        .withColumn("status", status)
    )


def monthly_churn_snapshots(
    transactions: DataFrame,
    first_month: date,
    last_month: date,
    threshold_days: int = CHURN_DAYS,
) -> DataFrame:
    """Count the accounts seen, churned, newly churned and reactivated at each past month end.

    An account's status changes at only a few month ends, so this takes a running total of those
    changes instead of evaluating every account at every month end.
    """
    account_window = Window.partitionBy("account_id").orderBy("month_end")
    active_months = (
        select_dated_transactions(transactions, "account_id")
        .where(F.col("account_id").isNotNull())
        .groupBy("account_id", F.last_day("date").alias("month_end"))
        .agg(F.last_day(F.date_add(F.max("date"), threshold_days + 1)).alias("lost_at"))
        .withColumn("is_first", F.lag("month_end").over(account_window).isNull())
        .withColumn("back_at", F.lead("month_end").over(account_window))
    )

    def build_change(as_of: Column, seen_delta: int, churn_delta: int) -> Column:
        return F.struct(
            as_of.alias("as_of"),
            F.lit(seen_delta).alias("seen"),
            F.lit(churn_delta).alias("step"),
        )

    has_churned = F.col("back_at").isNull() | (F.col("lost_at") < F.col("back_at"))
    changes = F.array(
        build_change(F.when(F.col("is_first"), F.col("month_end")), 1, 0),
        build_change(F.when(has_churned, F.col("lost_at")), 0, 1),
        build_change(F.when(has_churned, F.col("back_at")), 0, -1),
    )
    # With a threshold under a month, an account can reactivate and churn again in the same month.
    net_changes = (
        active_months.select("account_id", F.inline(changes))
        .where(F.col("as_of").isNotNull())
        .groupBy("account_id", "as_of")
        .agg(F.sum("seen").alias("seen"), F.sum("step").alias("step"))
    )
    start, end = (F.trunc(F.lit(day), "month") for day in (first_month, last_month))
    months = F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))
    date_spine = transactions.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.transform(months, lambda month: F.last_day(month))).alias("as_of")
    )

    # This window is unpartitioned, but holds only one row per month.
    cumulative_window = Window.orderBy("as_of").rowsBetween(
        Window.unboundedPreceding, 0
    )
    net_churn = F.col("newly_churned") - F.col("reactivated")
    return (
        net_changes.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("as_of")
        .agg(
            F.count_if(F.col("seen") > 0).alias("newly_seen"),
            F.count_if(F.col("step") > 0).alias("newly_churned"),
            F.count_if(F.col("step") < 0).alias("reactivated"),
        )
        .select(
            "as_of",
            F.sum("newly_seen").over(cumulative_window).alias("accounts_seen"),
            F.sum(net_churn).over(cumulative_window).alias("churned_accounts"),
            "newly_churned",
            "reactivated",
        )
        .where(F.col("as_of").between(start, F.last_day(end)))
    )


def daily_sessions(transactions: DataFrame) -> DataFrame:
    """Aggregate transactions into one single-day session per account and active date."""
    return (
        select_dated_transactions(transactions, "account_id", "amount")
        .where(F.col("account_id").isNotNull())
        .groupBy(
            "account_id",
            F.col("date").alias("first_date"),
            F.col("date").alias("last_date"),
        )
        .agg(F.count("*").alias("row_count"), total("amount").alias("total_amount"))
    )


def merge_sessions(sessions: DataFrame, max_gap_days: int) -> DataFrame:
    """Merge an account's sessions that overlap or are at most ``max_gap_days`` apart.

    Merging is associative, so stored sessions can be merged with a later batch's daily sessions.
    """
    account_window = Window.partitionBy("account_id").orderBy("first_date", "last_date")
    previous_end = F.max("last_date").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "starts_anew", F.datediff("first_date", previous_end) > max_gap_days
        )
        .withColumn("spell", F.count_if("starts_anew").over(account_window))
        .groupBy("account_id", "spell")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("row_count").alias("row_count"),
            total("total_amount").alias("total_amount"),
        )
        .drop("spell")
    )
