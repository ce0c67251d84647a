"""Account running totals and balances.

A *running total* sums amounts as stored, starting from zero, in posting order. A *balance* starts
from the account's opening balance, subtracts debits and is ordered by date.

Row-level series use sliced windows. The others pre-aggregate by day or month, so their window size
is bounded by the number of periods rather than by an account's transaction volume.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_label, month_start
from ledgerlens.functions.frames import union_all
from ledgerlens.functions.money import (
    AMOUNT,
    TOTAL,
    cast_to_total,
    is_debit,
    mean_to_cents,
    signed_amount,
    total,
)
from ledgerlens.operators.cleaning import clean, select_dated_transactions
from ledgerlens.schemas import ACCOUNTS, TRANSACTIONS
from ledgerlens.skew.tasks import spread, sum_by_keys, estimate_task_count
from ledgerlens.skew.windows import SlicedWindow, running_sum

POSTING_ORDER = ("transaction_id", "amount")


def running_totals(
    transactions: DataFrame, order: Sequence[str] = POSTING_ORDER
) -> DataFrame:
    """Add ``cumulative_balance``, the account's running total, to each row that has an account.

    A null amount produces a null total for that row only: 10, null, 5 yields 10, null, 15.
    """
    return _with_running_sum(transactions, order).select(
        *transactions.columns, _cumulative_balance()
    )


def distinct_running_totals(
    transactions: DataFrame,
    order: Sequence[str] = POSTING_ORDER,
    hot_accounts: Mapping | None = None,
) -> DataFrame:
    """Return the distinct running totals for each account."""
    return _with_running_sum(transactions, order, hot_accounts).select_distinct(
        _cumulative_balance()
    )


def _with_running_sum(
    transactions: DataFrame, order: Sequence[str], hot_accounts: Mapping | None = None
) -> SlicedWindow:
    window = SlicedWindow.over(
        clean(transactions, TRANSACTIONS), "account_id", order, hot_accounts
    )
    return window.with_columns(_sum=running_sum(F.col("amount")))


def _cumulative_balance() -> Column:
    return (
        F.when(F.isnotnull("amount"), F.col("_sum"))
        .cast(TOTAL)
        .alias("cumulative_balance")
    )


def closing_totals(transactions: DataFrame) -> DataFrame:
    """Return each account's final running total, or null if all its amounts are null.

    This equals the sum of its amounts, so no sort is needed.
    """
    return (
        clean(transactions, TRANSACTIONS, "account_id", "amount")
        .where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.sum("amount").alias("closing_balance"))
    )


def opening_balances(accounts: DataFrame) -> DataFrame:
    """Return each account's ``opening`` balance, the maximum ``balance`` across its rows."""
    balances = clean(accounts, ACCOUNTS, "account_id", "balance")
    return balances.groupBy("account_id").agg(F.max("balance").alias("opening"))


def signed_running_balances(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute the account balance after each dated transaction, in date order."""
    net_amount = signed_amount(F.col("amount"), F.col("transaction_type"))
    movements = clean(transactions, TRANSACTIONS).withColumn(
        "signed_amount", F.when(F.col("date").isNotNull(), net_amount).cast(AMOUNT)
    )
    # Union the opening balance in as a row with a null date. It sorts first, so no join is needed.
    openings = opening_balances(accounts).withColumnRenamed("opening", "signed_amount")
    combined = union_all([movements, openings])
    balance = F.when(F.col("signed_amount").isNotNull(), F.col("_sum")).alias(
        "running_balance"
    )
    return (
        SlicedWindow.over(
            combined, "account_id", ["date", "transaction_id", "signed_amount"]
        )
        .with_columns(_sum=running_sum(F.col("signed_amount")))
        .where(F.col("date").isNotNull())
        .select("transaction_id", "account_id", "date", "signed_amount", balance)
    )


def continue_running_totals(
    incoming: DataFrame, previous_totals: DataFrame
) -> DataFrame:
    """Compute running totals for incoming rows in arrival order, seeded with the closing totals."""
    # Union each account's closing total in as a row with a null arrival id, which sorts first.
    seed_rows = previous_totals.select(
        "account_id", F.col("closing_balance").alias("_added")
    )
    combined = union_all([incoming.withColumn("_added", F.col("amount")), seed_rows])
    return (
        SlicedWindow.over(combined, "account_id", ["arrival_id"])
        .with_columns(_sum=running_sum(F.col("_added")))
        .where(F.col("arrival_id").isNotNull())
        .select(*incoming.columns, _cumulative_balance())
    )


def monthly_statements(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute opening balance, inflow, outflow and closing balance per account and active month."""
    debit_flag = F.coalesce(is_debit(F.col("transaction_type")), F.lit(False))
    monthly_totals = (
        _movements(transactions)
        .groupBy("account_id", month_start("date").alias("month"))
        .agg(
            F.count("*").alias("transaction_count"),
            total(F.when(~debit_flag, F.col("amount"))).alias("money_in"),
            total(F.when(debit_flag, F.col("amount"))).alias("money_out"),
        )
    )
    net_amount = F.col("money_in") - F.col("money_out")
    num_tasks = estimate_task_count(transactions, accounts)
    return _with_balance(
        monthly_totals, accounts, "month", net_amount, num_tasks
    ).select(
        "account_id",
        month_label("month").alias("month"),
        "transaction_count",
        (F.col("balance") - net_amount).cast(TOTAL).alias("opening_balance"),
        "money_in",
        "money_out",
        F.col("balance").alias("closing_balance"),
    )


def end_of_day_balances(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the closing ``balance`` and ``next_date`` for each account and active ``date``."""
    net_amount = signed_amount(F.col("amount"), F.col("transaction_type"))
    movements = _movements(transactions).select(
        "account_id", "date", net_amount.alias("net")
    )
    num_tasks = estimate_task_count(transactions, accounts)
    account_ids = clean(transactions, TRANSACTIONS, "account_id")
    daily_totals = sum_by_keys(
        movements, num_tasks, "account_id", "date", keys=account_ids
    )
    return _with_balance(daily_totals, accounts, "date", F.col("net"), num_tasks).drop(
        "net"
    )


def average_daily_balances(
    transactions: DataFrame, accounts: DataFrame, end_date: date
) -> DataFrame:
    """Compute each account's mean, min and max end-of-day balance per year, through ``end_date``.

    Days without activity carry the previous balance forward. Each balance is weighted by the number
    of days it was held, which avoids generating a row per day.
    """
    year_start = F.make_date("year", F.lit(1), F.lit(1))
    year_end = F.make_date("year", F.lit(12), F.lit(31))
    days_held = (
        F.datediff(F.least("held_until", year_end), F.greatest("date", year_start)) + 1
    )
    weighted_sum = F.sum(F.col("balance") * F.col("days"))
    return (
        end_of_day_balances(transactions, accounts)
        .where(F.col("date") <= end_date)
        .withColumn("held_until", F.least(F.date_sub("next_date", 1), F.lit(end_date)))
        .withColumn("year", F.explode(F.sequence(F.year("date"), F.year("held_until"))))
        .withColumn("days", days_held)
        .groupBy("account_id", "year")
        .agg(
            F.sum("days").cast("int").alias("day_count"),
            mean_to_cents(weighted_sum, F.sum("days"), TOTAL).alias("average_balance"),
            F.min("balance").alias("lowest_balance"),
            F.max("balance").alias("highest_balance"),
        )
    )


def overdraft_episodes(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find each account's periods of consecutive days with a negative end-of-day balance.

    Days are grouped into episodes by ``recovery_date``, which is null for an ongoing overdraft.
    """
    latest_first = Window.partitionBy("account_id").orderBy(F.desc("date"))
    non_negative_date = F.when(F.col("balance") >= 0, F.col("date"))
    recovery_date = F.min(non_negative_date).over(
        latest_first.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        end_of_day_balances(transactions, accounts)
        .withColumn("recovery_date", recovery_date)
        .where(F.col("balance") < 0)
        .groupBy("account_id", "recovery_date")
        .agg(
            F.min("date").alias("start_date"), F.min("balance").alias("lowest_balance")
        )
        .select("account_id", "start_date", "recovery_date", "lowest_balance")
    )


def _movements(transactions: DataFrame) -> DataFrame:
    df = select_dated_transactions(
        transactions, "account_id", "amount", "transaction_type"
    )
    return df.where(F.col("account_id").isNotNull() & F.col("amount").isNotNull())


def _with_balance(
    period_totals: DataFrame,
    accounts: DataFrame,
    period_col: str,
    net_amount: Column,
    num_tasks: int | None,
) -> DataFrame:
    window = Window.partitionBy("account_id").orderBy(period_col)
    cumulative_net = F.sum(net_amount).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    openings = spread(opening_balances(accounts), num_tasks, "account_id")
    if num_tasks:
        # Each partition has few accounts, so use a shuffle hash join to avoid sorting the periods.
        openings = openings.hint("shuffle_hash")
    joined = spread(period_totals, num_tasks, "account_id").join(
        openings, "account_id", "left"
    )
    return joined.select(
        *period_totals.columns,
        (cast_to_total("opening") + cumulative_net).cast(TOTAL).alias("balance"),
        F.lead(period_col).over(window).alias(f"next_{period_col}"),
    )
