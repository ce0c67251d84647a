"""Whitespace-tolerant date parsing and date arithmetic."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.text import PADDING, clean_text

# The calendar has no year 0000.
_YEAR_FIRST = rf"\A{PADDING}((?!0000)[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}){PADDING}\z"
_DAY_FIRST = rf"\A{PADDING}([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}}){PADDING}\z"

UNDATED = "undated"


def parse_date(
    text: Column, *, day_first: bool = False, strict: bool = False
) -> Column:
    """Parse ``yyyy-M-d``, plus ``d/M/yyyy`` if ``day_first``, ignoring surrounding whitespace.

    Unparseable values become null. With ``strict``, they fail the job unless null or blank.
    """
    year_first = F.regexp_replace(text, _DAY_FIRST, "$3-$2-$1") if day_first else text
    trimmed = F.trim(text)
    matched = F.regexp_extract(year_first, _YEAR_FIRST, 1)
    date_text = F.when(_has_iso_date_layout(trimmed), trimmed).otherwise(matched)
    # A failed cast throws internally, so null out malformed text before casting.
    parsed = F.nullif(date_text, F.lit("")).try_cast("date")
    if not strict:
        return parsed
    parse_error = F.raise_error(F.format_string("Unreadable date: '%s'", text))
    return F.coalesce(parsed, F.when(clean_text(text).isNotNull(), parse_error))


def month_start(day: Column | str) -> Column:
    """Return the first day of the month, which is a cheaper grouping key than the month label."""
    return F.trunc(day, "month")


def month_label(day: Column | str) -> Column:
    """Return the month as ``yyyy-MM``, or ``undated`` for a null date."""
    return F.coalesce(F.substring(_to_column(day).cast("string"), 1, 7), F.lit(UNDATED))


def month_number(day: Column | str) -> Column:
    """Return a sequential month index for month differences and window range frames."""
    return F.year(day) * 12 + F.month(day)


def days_ago(day: Column | str, as_of: date | None) -> Column:
    """Count the days from ``day`` to ``as_of`` (default: today). Negative if ``day`` is later."""
    return F.datediff(F.lit(as_of or date.today()), day)


def _has_iso_date_layout(text: Column) -> Column:
    """Check for the ``yyyy-MM-dd`` layout, as a fast path that avoids the much slower regex.

    The cast can then validate the digits, since the layout excludes signs, times and year 0000.
    """
    # Bytes can be indexed directly, whereas characters require a scan from the start.
    fifth, eighth, last = (
        F.substring(text.cast("binary"), pos, 1) for pos in (5, 8, 10)
    )
    has_dashes = (fifth == F.lit(b"-")) & (eighth == F.lit(b"-"))
    in_range = (text > "0001") & last.between(F.lit(b"0"), F.lit(b"9"))
    return (F.octet_length(text) == 10) & has_dashes & in_range


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
