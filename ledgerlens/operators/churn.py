"""Churn features and labels.

The labelled rows are transactions left joined to their accounts and customers. *Recency* is the
number of days since the account's latest transaction, and *tenure* the number since the customer
joined. Both are constant across an account's transactions, so results that do not need
transaction-level rows are computed from one weighted row per account and tenure.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import days_ago
from ledgerlens.functions.holdout import split_label
from ledgerlens.operators.activity import account_activity, churn_label
from ledgerlens.operators.cleaning import clean
from ledgerlens.operators.holders import (
    account_join_dates,
    join_transactions_with_accounts,
    with_account_details,
)
from ledgerlens.policy import CHURN_DAYS, EARLY_WARNING_DAYS, SEED, TEST_FRACTION
from ledgerlens.schemas import CUSTOMERS
from ledgerlens.skew.joins import salted_join
from ledgerlens.sources.scratch import materialize

RECENCY = "last_transaction_days_ago"
TENURE = "join_days_ago"


def label_transactions(
    transactions: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    as_of: date | None = None,
    threshold_days: int = CHURN_DAYS,
    *,
    activity: DataFrame | None = None,
    hot_accounts: Mapping | None = None,
) -> DataFrame:
    """Enrich each transaction with its account, customer, recency, tenure and churn label.

    ``as_of`` defaults to today. Null tenures are imputed with the mean over all non-null rows.
    Precomputed ``activity`` and ``hot_accounts`` each save one pass over the data.
    """
    as_of = as_of or date.today()
    activity = activity or account_activity(transactions, as_of)
    enriched = with_account_details(activity, accounts, customers)
    account_rows = materialize(
        enriched.withColumn(TENURE, days_ago("join_date", as_of))
    )
    mean = mean_tenure(account_rows, F.col("transaction_count"))
    account_features = account_rows.drop("transaction_count")
    joined = join_transactions_with_accounts(
        transactions, account_features, hot_accounts
    )
    return joined.withColumns(
        {
            TENURE: impute_tenure(mean),
            "churn": churn_label(F.col(RECENCY), threshold_days),
        }
    )


def labels_by_threshold(
    transactions: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    as_of: date | None = None,
    thresholds: Sequence[int] = EARLY_WARNING_DAYS,
) -> DataFrame:
    """Label every row once per threshold and return the results in long format."""
    account_rows = with_account_details(
        account_activity(transactions, as_of).select("account_id", RECENCY),
        accounts.select("account_id", "customer_id"),
        customers.select("customer_id"),
    )
    ids = transactions.select("transaction_id", "account_id")
    return _label_per_threshold(
        join_transactions_with_accounts(ids, materialize(account_rows)), thresholds
    )


def class_counts(
    transactions: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    as_of: date | None = None,
    thresholds: Sequence[int] = (*EARLY_WARNING_DAYS, CHURN_DAYS),
) -> DataFrame:
    """Count rows per threshold and class, and flag whether both classes are present."""
    threshold_window = Window.partitionBy("threshold_days")
    rank_window = threshold_window.orderBy(F.desc("row_count"), "churn")
    return (
        _label_per_threshold(
            account_profiles(transactions, accounts, customers, as_of), thresholds
        )
        .groupBy("threshold_days", "churn")
        .agg(F.sum("rows").alias("row_count"))
        .withColumn("frequency_rank", F.row_number().over(rank_window))
        .withColumn("trainable", F.count("*").over(threshold_window) == 2)
    )


def _label_per_threshold(df: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    exploded_thresholds = F.explode(F.lit(sorted(set(thresholds))))
    label = churn_label(F.col(RECENCY), F.col("threshold_days"))
    return df.withColumn("threshold_days", exploded_thresholds).withColumn(
        "churn", label
    )


def split_transactions(
    transactions: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Assign each transaction to ``train`` or ``test``. Rows with the same id share a split."""
    return transactions.withColumn(
        "split", split_label("transaction_id", test_fraction, seed)
    )


def account_profiles(
    transactions: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    as_of: date | None = None,
    is_test: Column | None = None,
) -> DataFrame:
    """Aggregate the labelled rows to one per account and tenure, preserving all model inputs.

    ``rows`` is the number of labelled rows a profile represents, and ``test_rows`` is how many of
    them satisfy ``is_test``.
    """
    as_of = as_of or date.today()
    is_test = F.lit(False) if is_test is None else is_test
    account_holders = accounts.select("account_id", "customer_id")
    customer_counts = (
        clean(customers, CUSTOMERS, "customer_id", "join_date")
        .groupBy("customer_id", days_ago("join_date", as_of).alias(TENURE))
        .count()
    )
    tenures = (
        salted_join(account_holders, customer_counts, "customer_id", "left")
        .groupBy("account_id", TENURE)
        .agg(F.sum(F.coalesce("count", F.lit(1))).alias("matches"))
    )
    fanout = F.coalesce("matches", F.lit(1))
    return (
        account_activity(transactions, as_of, F.count_if(is_test).alias("held_out"))
        .join(tenures, "account_id", "left")
        .select(
            "account_id",
            RECENCY,
            TENURE,
            (F.col("transaction_count") * fanout).alias("rows"),
            (F.col("held_out") * fanout).alias("test_rows"),
        )
    )


def mean_tenure(profiles: DataFrame, weight: Column) -> float | None:
    """Return the weighted mean of the non-null tenures, or None if there are none."""
    weight = weight.cast("decimal(20,0)")
    with_tenure = profiles.where(F.col(TENURE).isNotNull())
    weighted_sum, total_weight = with_tenure.agg(
        F.sum(weight * F.col(TENURE)), F.sum(weight)
    ).first()
    return int(weighted_sum) / int(total_weight) if total_weight else None


def impute_tenure(mean: float | None) -> Column:
    """Return the tenure as a double, replacing nulls with ``mean``."""
    return F.coalesce(F.col(TENURE).cast("double"), F.lit(mean).cast("double"))


def account_tenures(
    accounts: DataFrame, customers: DataFrame, as_of: date | None
) -> DataFrame:
    """Compute each account's tenure from the earliest join date among its holders, if any."""
    join_dates = account_join_dates(accounts, customers)
    return join_dates.select("account_id", days_ago("join_date", as_of).alias(TENURE))


def account_recency(transactions: DataFrame, as_of: date | None) -> DataFrame:
    """Return the recency of each account with a dated transaction. Supports streaming input."""
    recency = account_activity(transactions, as_of).select("account_id", RECENCY)
    return recency.where(F.col(RECENCY).isNotNull())
