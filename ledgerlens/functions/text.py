"""Text cleaning expressions."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property, and a regex matching zero or more of them.
WHITE_SPACE = (
    "\t\n\v\f\r \N{NEXT LINE}\N{NO-BREAK SPACE}\N{OGHAM SPACE MARK}"
    + "".join(map(chr, range(ord("\N{EN QUAD}"), ord("\N{HAIR SPACE}") + 1)))
    + "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    + "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)
PADDING = r"\p{IsWhite_Space}*+"

# Strings that represent a missing value in CSV exports.
NULL_MARKERS = ("", "NA", "N/A", "NULL", "null", "NaN")


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace.

    Trimming a set of characters is several times slower than trimming spaces, so it is only used
    for values that are not ASCII or that still start or end with a control character.
    """
    trimmed = F.trim(text)
    is_ascii = F.length(trimmed) == F.octet_length(trimmed)
    is_fully_trimmed = (trimmed > " ") & is_ascii & (F.substring(trimmed, -1, 1) > " ")
    return F.when(is_fully_trimmed, trimmed).otherwise(
        F.btrim(text, F.lit(WHITE_SPACE))
    )


def clean_text(text: Column) -> Column:
    """Trim whitespace and convert blank values to null, preserving case."""
    return F.nullif(strip(text), F.lit(""))


def is_null_marker(stripped: Column) -> Column:
    """Check whether a stripped CSV value represents null."""
    return stripped.isin(*NULL_MARKERS)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
