"""Per-account aggregates, computed in one pass over the transactions and shared across reports."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import days_ago
from ledgerlens.functions.money import total
from ledgerlens.operators.cleaning import clean
from ledgerlens.operators.reports import merge_sum_and_count_aggs, sum_and_count_aggs
from ledgerlens.schemas import TRANSACTIONS
from ledgerlens.skew.hot_keys import find_hot_keys_from_counts
from ledgerlens.sources.scratch import materialize


@dataclass(frozen=True)
class AccountSummary:
    """Materialized sums, counts and latest dates, with one row per account and transaction type."""

    by_type: DataFrame

    @classmethod
    def of(cls, transactions: DataFrame, threshold: Decimal) -> "AccountSummary":
        """Aggregate transactions, counting amounts above the threshold as exposure."""
        exposure_amount = F.when(
            F.col("amount") > Decimal(str(threshold)), F.col("amount")
        )
        by_type = (
            clean(transactions, TRANSACTIONS)
            .groupBy("account_id", "transaction_type")
            .agg(
                *sum_and_count_aggs(),
                F.count("*").alias("row_count"),
                F.sum(exposure_amount).alias("exposure"),
                F.max("date").alias("last_date"),
            )
        )
        return cls(materialize(by_type))

    def amounts(self) -> DataFrame:
        """Return the sum and count of amounts per account."""
        return self.by_type.groupBy("account_id").agg(*merge_sum_and_count_aggs())

    def exposure(self) -> DataFrame:
        """Return the total exposure per account, equivalent to ``risk.high_risk_exposure``."""
        exposure_df = self.by_type.dropna(subset=["account_id", "exposure"])
        return exposure_df.groupBy("account_id").agg(total("exposure").alias("amount"))

    def activity(self, as_of: date) -> DataFrame:
        """Return row count and recency per account, equivalent to ``activity.account_activity``."""
        last_date = F.when(F.col("account_id").isNotNull(), F.max("last_date"))
        return self.by_type.groupBy("account_id").agg(
            F.sum("row_count").alias("transaction_count"),
            last_date.alias("last_transaction_date"),
            days_ago(last_date, as_of).alias("last_transaction_days_ago"),
        )

    def hot_accounts(self) -> dict:
        """Return exact row counts for hot keys: accounts with too many rows for one task."""
        return find_hot_keys_from_counts(self.by_type, "account_id", F.sum("row_count"))
