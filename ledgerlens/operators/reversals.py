"""Match reversals to their original transactions."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.cleaning import clean
from ledgerlens.policy import HIGH_RISK_AMOUNT
from ledgerlens.schemas import TRANSACTIONS
from ledgerlens.skew.joins import salted_join
from ledgerlens.skew.windows import SlicedWindow, previous_row, running_sum
from ledgerlens.sources.scratch import materialize


def match_reversals(
    transactions: DataFrame, threshold: Decimal = HIGH_RISK_AMOUNT
) -> DataFrame:
    """Return each reversal (negative amount) with its ``original_id``, or null if unmatched.

    The original is the account's latest preceding transaction of the opposite amount that has not
    already been reversed. Duplicate rows count once. ``high_risk`` flags reversals whose original
    exceeds the threshold.

    For a given account and absolute amount, matching is LIFO, like balanced parentheses. A running
    sum assigns each row a nesting depth, and a reversal matches the previous row at the same depth,
    so no stack is needed.
    """
    columns = ("account_id", "transaction_id", "amount")
    amount = F.col("amount")
    cleaned = (
        clean(transactions, TRANSACTIONS, *columns)
        .where(F.col("account_id").isNotNull() & (amount != 0))
        .withColumn("series", F.concat_ws(" ", "account_id", F.abs(amount)))
    )
    reversal_keys = materialize(cleaned.where(amount < 0).select("series").distinct())
    candidates = materialize(
        salted_join(cleaned, reversal_keys, "series", "left_semi").distinct()
    )

    # On a transaction_id tie the reversal sorts first, so it cannot match a row with its own id.
    order_cols = ["transaction_id", "amount"]
    depth = F.col("open") + (amount < 0).cast("int")
    with_depth = materialize(
        SlicedWindow.over(candidates, "series", order_cols)
        .with_columns(open=running_sum(F.signum(amount).cast("int")))
        .select(*columns, F.concat_ws(" ", "series", depth).alias("level"))
    )
    original_id = F.col("before.transaction_id").alias("original_id")
    is_high_risk = F.col("before").isNotNull() & (-amount > Decimal(str(threshold)))
    return (
        SlicedWindow.over(with_depth, "level", order_cols)
        .with_columns(before=previous_row("transaction_id"))
        .where(amount < 0)
        .select(*columns, original_id, is_high_risk.alias("high_risk"))
    )
