"""Late-arriving dimensions: hold transactions until both their account and customer arrive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.skew.joins import salted_join


def known_from_the_start(rows: DataFrame) -> DataFrame:
    """Set ``received_at`` on staged rows to a sentinel timestamp that precedes every arrival."""
    return rows.withColumn("received_at", F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'"))


def get_first_received_times(rows: DataFrame, *key_cols: str) -> DataFrame:
    """Return the earliest ``received_at`` for each non-null key."""
    first_received_at = F.min("received_at").alias("received_at")
    return rows.dropna(subset=list(key_cols)).groupBy(*key_cols).agg(first_received_at)


def get_account_ready_times(
    account_holders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return ``ready_at``: the earliest time an account row and its customer had both arrived."""
    customer_times = get_first_received_times(
        customers, "customer_id"
    ).withColumnRenamed("received_at", "customer_at")
    return (
        salted_join(account_holders, customer_times, "customer_id")
        .groupBy("account_id")
        .agg(F.min(F.greatest("received_at", "customer_at")).alias("ready_at"))
    )


def with_release_status(transactions: DataFrame, ready_times: DataFrame) -> DataFrame:
    """Add ``released_at`` and ``status``: direct (no delay), released (delayed) or held."""
    released_at = F.when(F.isnotnull("ready_at"), F.greatest("received_at", "ready_at"))
    return salted_join(transactions, ready_times, "account_id", "left").select(
        *transactions.columns,
        released_at.alias("released_at"),
        _release_status(released_at)
    )


def _release_status(released_at: Column) -> Column:
    return (
        F.when(released_at.isNull(), "held")
        .when(released_at == F.col("received_at"), "direct")
        .otherwise("released")
        .alias("status")
    )
