"""Select one row per group with an aggregate, allowing partial aggregation before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_row(columns: Sequence[str]) -> Column:
    """Return ``columns`` from a group's first row, ordered by them ascending with nulls last."""
    sort_key = [expr for name in columns for expr in (F.isnull(name), F.col(name))]
    return F.min_by(F.struct(*columns), F.struct(*sort_key))
