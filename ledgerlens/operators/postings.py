"""Model corrections as signed postings: post each arrival and reverse the version it supersedes.

Sums and counts can then be updated incrementally from the postings alone, without re-aggregating
or rewriting the ledger.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_label, month_start
from ledgerlens.functions.frames import union_all
from ledgerlens.functions.money import TOTAL, cast_to_total, total
from ledgerlens.operators.changes import get_latest_changes
from ledgerlens.operators.cleaning import clean, select_dated_transactions
from ledgerlens.operators.risk import filter_above_threshold
from ledgerlens.schemas import TRANSACTIONS
from ledgerlens.skew.joins import key_range_predicate, salted_join

ENTRY_COLUMNS = ("account_id", "date", "amount")
VERSION_COLUMNS = ("transaction_id", "arrival_id", *ENTRY_COLUMNS)


def to_transaction_versions(arrivals: DataFrame) -> DataFrame:
    """Clean arrivals and select the ids, entry columns and ``received_day`` used for postings."""
    cleaned = clean(arrivals, TRANSACTIONS, *VERSION_COLUMNS, "received_at")
    return cleaned.select(
        *VERSION_COLUMNS, F.col("received_at").cast("date").alias("received_day")
    )


def get_end_of_day_versions(
    versions: DataFrame, applied_versions: DataFrame | None = None
) -> DataFrame:
    """Return each transaction's effective end-of-day versions, each with the one it ``replaces``.

    ``applied_versions`` holds the current versions from previous runs, if any. ``replaces`` is null
    for a transaction's first arrival. Each window partition has at most one row per day.
    """
    version = F.struct("arrival_id", *ENTRY_COLUMNS)
    applied_versions = applied_versions or versions.limit(0)
    current_versions = applied_versions.select(
        "transaction_id", version.alias("standing")
    )
    prior_days_window = (
        Window.partitionBy("transaction_id")
        .orderBy("received_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        get_latest_changes(versions, "transaction_id", "received_day")
        .join(current_versions, "transaction_id", "left")
        .withColumn(
            "replaces", F.greatest("standing", F.max(version).over(prior_days_window))
        )
        .where(
            F.col("replaces").isNull()
            | (F.col("arrival_id") > F.col("replaces.arrival_id"))
        )
        .drop("standing")
    )


def get_latest_versions(effective_versions: DataFrame) -> DataFrame:
    """Return the latest effective version of each transaction."""
    return get_latest_changes(
        effective_versions.select(*VERSION_COLUMNS), "transaction_id"
    )


def build_postings(
    effective_versions: DataFrame,
    ledger: DataFrame | None = None,
    retracted_versions: DataFrame | None = None,
) -> DataFrame:
    """Return postings with ``received_day``, entry columns and ``sign`` (1 posts, -1 reverses).

    A transaction's first arrival reverses all ledger rows with its id. ``retracted_versions`` were
    treated as effective by a previous run; their postings are reversed on their original days.
    """
    versions = effective_versions.withColumn("sign", F.lit(1))
    if retracted_versions is not None:
        versions = versions.unionByName(
            retracted_versions.withColumn("sign", F.lit(-1))
        )
    negated = versions.withColumn("sign", -F.col("sign"))
    corrections = negated.where(F.col("replaces").isNotNull())
    posting_dfs = [
        versions.select("received_day", *ENTRY_COLUMNS, "sign"),
        corrections.select(
            "received_day", *[f"replaces.{name}" for name in ENTRY_COLUMNS], "sign"
        ),
    ]
    if ledger is not None:
        first_arrivals = negated.where(F.isnull("replaces"))
        first_arrivals = first_arrivals.select("transaction_id", "received_day", "sign")
        candidates = ledger.where(
            key_range_predicate(ledger, first_arrivals, "transaction_id")
        )
        superseded = salted_join(
            candidates.select("transaction_id", *ENTRY_COLUMNS),
            first_arrivals,
            "transaction_id",
        )
        posting_dfs.append(
            clean(superseded, TRANSACTIONS).select(
                "received_day", *ENTRY_COLUMNS, "sign"
            )
        )
    return union_all(posting_dfs)


def compute_monthly_deltas(postings: DataFrame) -> DataFrame:
    """Aggregate dated postings into monthly deltas of amount, transaction count and row count."""
    sign = F.col("sign")
    return (
        select_dated_transactions(postings, "amount", "sign")
        .groupBy(month_start("date").alias("month"))
        .agg(
            total(_signed_amount()).alias("total_amount"),
            F.sum(F.when(F.col("amount").isNull(), 0).otherwise(sign)).alias(
                "transaction_count"
            ),
            F.sum(sign).alias("row_count"),
        )
        .withColumn("month", month_label("month"))
    )


def compute_exposure_deltas(postings: DataFrame, threshold: Decimal) -> DataFrame:
    """Return the signed sum and count of each account's postings above the threshold."""
    return (
        filter_above_threshold(postings, threshold)
        .where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            total(_signed_amount()).alias("amount"),
            F.sum("sign").alias("transaction_count"),
        )
    )


def compute_daily_balance_changes(
    postings: DataFrame, opening_balances: DataFrame, existing_changes: DataFrame
) -> DataFrame:
    """Return each account's previous and closing balance per day with postings or existing changes.

    ``opening_balances`` holds the ``closing_balance`` from before the earliest of those days.
    """
    running_window = Window.partitionBy("account_id").orderBy("received_day")
    running_balance = cast_to_total("closing_balance") + F.sum("net").over(
        running_window
    )
    existing_deltas = existing_changes.withColumn(
        "net", F.col("closing_balance") - F.col("previous_balance")
    )
    new_deltas = postings.dropna(subset="account_id").withColumn(
        "net", _signed_amount()
    )
    return (
        union_all([existing_deltas, new_deltas])
        .groupBy("received_day", "account_id")
        .agg(total("net").alias("net"))
        .join(opening_balances, "account_id", "left")
        .withColumn("after", running_balance)
        .select(
            "received_day",
            "account_id",
            (F.col("after") - F.col("net")).cast(TOTAL).alias("previous_balance"),
            F.col("after").cast(TOTAL).alias("closing_balance"),
        )
    )


def summarize_late_arrivals(arrivals: DataFrame) -> DataFrame:
    """Return the row count, total and maximum lateness by received day and transaction month."""
    return (
        to_transaction_versions(arrivals)
        .groupBy("received_day", month_start("date").alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            total("amount").alias("total_amount"),
            F.datediff("received_day", F.min("date")).alias("max_days_late"),
        )
        .withColumn("month", month_label("month"))
    )


def _signed_amount() -> Column:
    return F.when(F.col("sign") < 0, -F.col("amount")).otherwise(F.col("amount"))
