"""Estimates from mergeable sketches, which scan every row but shuffle only fixed-size summaries."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_label, month_number, month_start
from ledgerlens.functions.money import AMOUNT
from ledgerlens.operators.cleaning import clean, select_dated_transactions
from ledgerlens.operators.customers import active_months
from ledgerlens.operators.risk import exposure_by_account
from ledgerlens.schemas import TRANSACTIONS

MONTHLY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# This size keeps the normalized rank error below 0.04% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 8192

# With 2 ** 14 buckets a distinct count has a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14

# A large scan produces hundreds of thousands of partial sketches, too many for one task to merge.
# They are pre-aggregated into this many shards first.
_NUM_SHARDS = 256


def estimate_monthly_quantiles(
    transactions: DataFrame, quantiles: Mapping[str, float] = MONTHLY_QUANTILES
) -> DataFrame:
    """Estimate amount quantiles per month. Estimates are observed values, never interpolated."""
    amounts = select_dated_transactions(transactions, "amount").withColumn(
        "month", month_start("date")
    )
    return _sketch_amounts(amounts, "month").select(
        month_label("month").alias("month"),
        "transaction_count",
        *[
            _quantile(probability).alias(name)
            for name, probability in quantiles.items()
        ],
    )


def percentile_exposure(transactions: DataFrame, quantile: float = 0.99) -> DataFrame:
    """Compute exact exposure per account, using an approximate global quantile as the threshold."""
    sketch = _sketch_amounts(clean(transactions, TRANSACTIONS, "amount"))
    quantile_row = (
        sketch.where(F.col("transaction_count") > 0).select(_quantile(quantile)).first()
    )
    # As a literal, the threshold is the same in every task and allows predicate pushdown.
    threshold = quantile_row[0] if quantile_row else Decimal(0)
    return exposure_by_account(transactions, threshold).select(
        "account_id",
        F.lit(threshold).cast(AMOUNT).alias("threshold"),
        "amount",
        "transaction_count",
    )


def _sketch_amounts(df: DataFrame, *group_keys: str) -> DataFrame:
    # Integer cents fit a long exactly, whereas a double loses precision on the largest amounts.
    cents = (F.col("amount") * 100).cast("bigint")
    return (
        _with_shard(df.where(F.col("amount").isNotNull()))
        .groupBy("shard", *group_keys)
        .agg(
            F.kll_sketch_agg_bigint(cents, _QUANTILE_SKETCH_SIZE).alias("sketch"),
            F.count("*").alias("rows"),
        )
        .groupBy(*group_keys)
        .agg(
            F.kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
            F.sum("rows").alias("transaction_count"),
        )
    )


def _quantile(probability: float) -> Column:
    cents = F.kll_sketch_get_quantile_bigint("sketch", F.lit(float(probability)))
    return (cents.cast("decimal(20,0)") / 100).cast(AMOUNT)


def estimate_active_customers(
    transactions: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Estimate distinct active customers per month and over the trailing 12 months."""
    # This window is unpartitioned, but holds only one sketch per month.
    trailing_year = Window.orderBy(month_number("month")).rangeBetween(-11, 0)
    return (
        active_months(transactions, accounts)
        .groupBy("month")
        .agg(F.hll_sketch_agg("customer_id", _DISTINCT_SKETCH_BITS).alias("in_month"))
        .withColumn("in_year", F.hll_union_agg("in_month").over(trailing_year))
        .select(
            month_label("month").alias("month"),
            F.hll_sketch_estimate("in_month").alias("active_customers"),
            F.hll_sketch_estimate("in_year").alias("active_customers_12m"),
        )
    )


def find_heavy_hitter_accounts(
    transactions: DataFrame, share: float = 0.001
) -> DataFrame:
    """Find every account with more than ``share`` of the rows, and none below ``share / 2``.

    A frequent-items sketch that tracks m accounts has a maximum error of 3.5 / m of all rows.
    It is sized to keep the error below ``share / 4``, and the cutoff is ``0.75 * share``.
    """
    max_items_tracked = F.lit(round(16 / share))
    top_k = F.lit(round(2 / share))
    shard_sketch = F.call_function(
        "approx_top_k_accumulate", F.col("account_id"), max_items_tracked
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    top_accounts = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    return (
        _with_shard(transactions.where(F.col("account_id").isNotNull()))
        .groupBy("shard")
        .agg(shard_sketch.alias("sketch"), F.count("*").alias("rows"))
        # Without a grouping key, a task with no input emits a sketch that cannot be merged.
        .groupBy(F.lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("total_rows"))
        .select(
            F.inline(top_accounts).alias("account_id", "estimated_rows"), "total_rows"
        )
        .where(F.col("estimated_rows") > F.col("total_rows") * (0.75 * share))
    )


def _with_shard(df: DataFrame) -> DataFrame:
    return df.withColumn("shard", F.spark_partition_id() % _NUM_SHARDS)
