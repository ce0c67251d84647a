"""Strict RFC 4180 parsing of single CSV lines.

Spark's CSV reader is lenient: it closes unterminated quotes on truncated lines and applies the
first file's column order to every file. Staging must detect both cases, so it reads lines as text
and parses them with these expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.text import strip

# Matches a field and its trailing comma, anchored at the end of the previous match.
_NEXT_FIELD = r'\G((?:"[^"]*+")++|[^",]*+),'


def extract_leading_fields(line: Column) -> Column:
    """Return a line's fields with quotes intact, stopping before the first malformed field."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_NEXT_FIELD), 1)


def is_fully_parsed(fields: Column, line: Column) -> Column:
    """Check whether the parsed fields cover the entire line, meaning it is a valid record."""
    return F.octet_length(F.array_join(fields, ",")) == F.octet_length(line)


def unquote(field: Column) -> Column:
    """Remove a field's enclosing quotes and unescape embedded quotes."""
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def split_record(line: Column) -> Column:
    """Return a line's unquoted values, or null if it is not a valid record."""
    fields = extract_leading_fields(line)
    return F.when(is_fully_parsed(fields, line), F.transform(fields, unquote))


def normalize_header(header: Column) -> Column:
    """Trim the column names. Return null if any are then duplicated, since they are ambiguous."""
    names = F.transform(header, strip)
    return F.when(F.size(F.array_distinct(names)) == F.size(header), names)
