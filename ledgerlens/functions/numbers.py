"""Strict numeric parsing of trimmed strings.

Spark's casts also accept exponents and non-ASCII digits, and round off extra decimal places. Ledger
data must reject these, so every cast is guarded by a regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.money import AMOUNT

_INTEGER = r"\A[+-]?[0-9]++\z"
_PLAIN_DECIMAL = r"\A[+-]?[0-9]++(?:\.[0-9]++)?\z"
_WHOLE_CENTS = r"\A[+-]?[0-9]++(?:\.[0-9]{1,2}+0*+)?\z"


def parse_integer(text: Column) -> Column:
    """Parse optionally signed digits as a 64-bit integer. Return null for anything else."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_money(text: Column) -> Column:
    """Parse a plain decimal that fits ``AMOUNT`` without rounding. Return null otherwise."""
    return F.when(text.rlike(_WHOLE_CENTS), text.try_cast(AMOUNT))


def is_plain_decimal(text: Column) -> Column:
    """Check whether text consists of digits with an optional sign and fractional part."""
    return text.rlike(_PLAIN_DECIMAL)
