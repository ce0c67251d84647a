"""Exact monetary arithmetic. Decimals keep every result independent of partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.text import PADDING

AMOUNT = "decimal(18,2)"
TOTAL = "decimal(28,2)"
_CENTS = "decimal(38,0)"


def cast_to_total(value: Column | str) -> Column:
    """Cast a sum to the ``TOTAL`` decimal type, replacing null with 0."""
    return F.coalesce(value, F.lit(0)).cast(TOTAL)


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return cast_to_total(F.sum(amount))


def mean_to_cents(
    amount_sum: Column, count: Column, result_type: str = AMOUNT
) -> Column:
    """Divide a sum by a count, with half-even rounding to cents. Return null if the count is 0.

    Decimal division rounds its own result first, which turns a near tie into a tie once counts
    reach the billions. Rounding based on the remainder is exact for any count.
    """
    cents = (amount_sum * 100).cast(_CENTS)
    divisor = F.when(count != 0, count)
    remainder = F.pmod(cents, divisor)
    floor = ((cents - remainder) / divisor).cast(_CENTS)
    round_up = remainder * 2 + F.pmod(floor, 2) > divisor
    return ((floor + round_up.cast("int")) / 100).cast(result_type)


def is_debit(transaction_type: Column) -> Column:
    """Check for type ``debit``, ignoring case and surrounding whitespace. Nulls propagate."""
    return transaction_type.rlike(rf"\A{PADDING}(?i:debit){PADDING}\z")


def signed_amount(amount: Column, transaction_type: Column) -> Column:
    """Negate debit amounts. Amounts with any other type, including null, are unchanged."""
    return F.when(is_debit(transaction_type), -amount).otherwise(amount)
