"""Tests for column expressions against plain Python. All corrupted values are synthetic."""

import csv
import io
import sys
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.functions.csv import split_record
from ledgerlens.functions.dates import days_ago, month_label, parse_date
from ledgerlens.functions.frames import create_literal_df, union_all
from ledgerlens.functions.money import mean_to_cents, signed_amount
from ledgerlens.functions.numbers import parse_integer, parse_money
from ledgerlens.functions.text import ascii_lower, clean_text, strip
from tests.support import assert_rows, create_df

# Python also treats the four separators U+001C to U+001F as whitespace; Unicode does not.
WHITESPACE_CHARS = "".join(
    chr(code)
    for code in range(sys.maxunicode)
    if chr(code).isspace() and not 0x1C <= code <= 0x1F
)
NON_WHITESPACE_CHARS = "ab\x00\x1c\N{ZERO WIDTH SPACE}\xe9\N{GOTHIC LETTER AHSA}"

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def apply_column_function(spark, function, values, sql_type="string"):
    df = create_df(spark, f"value {sql_type}", *[(value,) for value in values])
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def assert_maps(spark, function, expected):
    assert (
        dict(zip(expected, apply_column_function(spark, function, expected)))
        == expected
    )


@few_examples
@given(
    st.lists(
        st.text(WHITESPACE_CHARS + NON_WHITESPACE_CHARS, max_size=6),
        min_size=50,
        max_size=100,
    )
)
def test_strip_removes_exactly_unicode_whitespace(spark, texts):
    assert apply_column_function(spark, strip, texts) == [
        text.strip(WHITESPACE_CHARS) for text in texts
    ]


def test_clean_text_converts_blanks_to_null_and_preserves_case(spark):
    assert_maps(
        spark,
        clean_text,
        {" De bit\t": "De bit", WHITESPACE_CHARS: None, "": None, None: None},
    )


def test_only_ascii_letters_are_lowercased(spark):
    assert_maps(spark, ascii_lower, {"ÉvA@X": "Éva@x"})


def test_parses_year_first_dates(spark):
    valid = {"\xa0 2020-2-29\t": date(2020, 2, 29), "0001-01-01": date(1, 1, 1)}
    invalid = [
        "2021-02-29",
        "0000-01-01",
        "21-1-1",
        "2021-01",
        "2021-01-01 x",
        "1/2/2021",
        None,
    ]
    assert_maps(spark, parse_date, valid | dict.fromkeys(invalid))


def test_zero_padded_dates_are_parsed_without_regex(spark, monkeypatch):
    monkeypatch.setattr("ledgerlens.functions.dates._YEAR_FIRST", "(never)")
    assert_maps(
        spark, parse_date, {"  2020-02-29 ": date(2020, 2, 29), "2020-2-29": None}
    )


def test_iso_length_strings_use_same_date_validation(spark):
    valid = dict.fromkeys(
        ["2020-01-1\t", "\t2020-1-01", "2020-1-1\xa0"], date(2020, 1, 1)
    )
    timestamp_like = [
        "2020-01-1T",
        "2020-01-T1",
        "2020-01- 1",
        "2020-1-1 1",
        "2020-1--01",
        "2020-1T-01",
    ]
    invalid = [
        "+020-01-01",
        "-020-01-01",
        "0000-12-31",
        "2O20-01-01",
        "2020-13-01",
        "2020-01-٣",
    ]
    assert_maps(spark, parse_date, valid | dict.fromkeys(timestamp_like + invalid))


def test_day_first_dates_are_never_parsed_as_month_first(spark):
    expected = {
        " 3/04/2021 ": date(2021, 4, 3),
        "2021-4-3": date(2021, 4, 3),
        "04/13/2021": None,
    }
    assert_maps(spark, lambda text: parse_date(text, day_first=True), expected)


def test_strict_date_parsing_raises_on_invalid_but_not_missing_values(spark):
    def parse_strict(text):
        return parse_date(text, strict=True)

    assert_maps(
        spark, parse_strict, {None: None, " ": None, "2020-1-2": date(2020, 1, 2)}
    )
    with pytest.raises(Exception, match="Unreadable date: '2023-02-31'"):
        apply_column_function(spark, parse_strict, ["2023-02-31"])


def test_month_label_and_days_ago(spark):
    dates = [date(987, 6, 5), date.today(), None]
    assert apply_column_function(spark, month_label, dates, "date")[::2] == [
        "0987-06",
        "undated",
    ]
    assert apply_column_function(spark, lambda col: days_ago(col, None), dates, "date")[
        1:
    ] == [0, None]


def test_parses_integers(spark):
    valid = {"+007": 7, "-9223372036854775808": -(2**63)}
    invalid = ["9223372036854775808", "1.0", "1e3", "1L", "", "٣", "1\n"]
    assert_maps(spark, parse_integer, valid | dict.fromkeys(invalid))


def test_parse_money_never_rounds(spark):
    valid = {
        text: Decimal(text)
        for text in ("-1.5", "1.500", "0" * 30 + "7", "9" * 16 + ".99")
    }
    invalid = ["1.505", "1.", ".5", "1,204.50", "1e2", "1" + "0" * 16]
    assert_maps(spark, parse_money, valid | dict.fromkeys(invalid))


@few_examples
@given(
    st.lists(st.tuples(st.integers(-(10**15), 10**15), st.integers(1, 40)), min_size=50)
)
def test_means_are_rounded_half_to_even(spark, cases):
    large_count = 10**14
    cases = [
        *cases,
        (25, 2),
        (203, 2),
        (-25, 2),
        (large_count // 2 + 1, large_count),
        (large_count // 2, large_count),
    ]
    df = create_df(
        spark, "s decimal(28,2), n bigint", *[(Decimal(s) / 100, n) for s, n in cases]
    )
    means = [
        row[0] for row in df.select(mean_to_cents(F.col("s"), F.col("n"))).collect()
    ]
    assert means == [Decimal(round(Fraction(s, n))) / 100 for s, n in cases]


def test_only_debits_are_negated(spark):
    expected = {"debit": -5, " DEBIT\xa0": -5, "credit": 5, "debits": 5, None: 5}
    assert_maps(
        spark,
        lambda transaction_type: signed_amount(F.lit(5), transaction_type),
        expected,
    )


@few_examples
@given(
    st.lists(
        st.lists(st.text('a," é\\', max_size=5), min_size=1, max_size=4), min_size=30
    ),
    st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
)
def test_csv_records_round_trip(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    assert (
        apply_column_function(spark, split_record, buffer.getvalue().splitlines())
        == records
    )


def test_malformed_csv_records_parse_to_null(spark):
    malformed = ['"a","b', '"a"b,c', 'a"b', ' "a"', '"a" ,b', '"']
    assert_maps(spark, split_record, dict.fromkeys(malformed))


def test_long_field_with_escaped_quotes_is_fully_parsed(spark):
    assert apply_column_function(
        spark, split_record, ['"' + 'x""' * 200_000 + '"']
    ) == [['x"' * 200_000]]


def test_union_aligns_by_name_and_keeps_duplicates(spark):
    first_df = create_literal_df(spark, [(1, "a"), (1, "a")], "id int, name string")
    second_df = create_literal_df(spark, [(True, 2)], "flag boolean, id int")
    assert_rows(
        union_all([first_df, second_df]),
        (1, "a", None),
        (1, "a", None),
        (2, None, True),
    )
