"""Daily point-in-time churn labels, each based on the data available on that day."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.frames import union_all
from ledgerlens.operators.activity import churn_label
from ledgerlens.operators.cleaning import clean
from ledgerlens.operators.postings import (
    to_transaction_versions,
    get_end_of_day_versions,
)
from ledgerlens.schemas import TRANSACTIONS
from ledgerlens.skew.joins import key_range_predicate, salted_join, with_keys_not_in
from ledgerlens.sources.scratch import materialize


def daily_labels(
    transactions: DataFrame,
    arrivals: DataFrame,
    previous_labels: DataFrame,
    first_day: date,
    last_day: date,
    threshold_days: int,
) -> DataFrame:
    """Return a churn label per account and day, and whether it ``changed`` from the previous day.

    ``previous_labels`` holds each account's ``churn`` on the day before ``first_day`` (default 0).
    Transactions are aggregated to the latest date per account and validity interval before
    exploding to one row per day.
    """
    initial_labels = previous_labels.select(
        "account_id", F.col("churn").alias("churn_before")
    )
    intervals = (
        union_all(
            [_transaction_validity_intervals(transactions, arrivals), initial_labels]
        )
        .where(F.col("account_id").isNotNull())
        .groupBy(
            "account_id",
            F.greatest("entered", F.lit(first_day)).alias("start"),
            F.least(F.date_sub("replaced", 1), F.lit(last_day)).alias("end"),
        )
        .agg(F.max("date").alias("date"), F.max("churn_before").alias("churn_before"))
        .where(F.col("start") <= F.col("end"))
    )
    as_of = F.col("as_of")
    dates = F.transform(
        "spans", lambda span: F.when(as_of.between(span.start, span.end), span.date)
    )
    prev_churn = F.lag("churn").over(Window.partitionBy("account_id").orderBy(as_of))
    return (
        intervals.groupBy("account_id")
        .agg(
            F.collect_list(F.struct("start", "end", "date")).alias("spans"),
            F.max("churn_before").alias("churn_before"),
        )
        .withColumn("as_of", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))))
        .withColumn("last_transaction_date", F.array_max(dates))
        .withColumn(
            "churn",
            churn_label(F.datediff(as_of, "last_transaction_date"), threshold_days),
        )
        .withColumn(
            "changed",
            F.col("churn") != F.coalesce(prev_churn, "churn_before", F.lit(0)),
        )
        .select("as_of", "account_id", "last_transaction_date", "churn", "changed")
    )


def _transaction_validity_intervals(
    transactions: DataFrame, arrivals: DataFrame
) -> DataFrame:
    """Return each transaction version's account, date and validity interval.

    The interval runs from ``entered`` to ``replaced`` (exclusive). A null bound is open-ended.
    """
    next_received_day = F.lead("received_day").over(
        Window.partitionBy("transaction_id").orderBy("received_day")
    )
    versions = materialize(
        get_end_of_day_versions(to_transaction_versions(arrivals))
        .withColumn("replaced", next_received_day)
        .withColumnRenamed("received_day", "entered")
    )
    first_arrivals = versions.where(F.isnull("replaces")).selectExpr(
        "transaction_id", "entered AS replaced"
    )
    ledger = clean(transactions, TRANSACTIONS, "transaction_id", "account_id", "date")
    candidates = ledger.where(
        key_range_predicate(ledger, first_arrivals, "transaction_id")
    )
    superseded = salted_join(candidates, first_arrivals, "transaction_id")
    return union_all(
        [
            versions,
            superseded,
            with_keys_not_in(ledger, first_arrivals, "transaction_id"),
        ]
    )
