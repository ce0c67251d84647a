"""Tests that compare operator output with hand-calculated results for a small ledger."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import (
    audits,
    balances,
    changes,
    customers,
    postings,
    profiling,
    reports,
    reversals,
    risk,
)
from ledgerlens.schemas import TRANSACTIONS
from ledgerlens.sources.ledger import Ledger
from tests.support import create_df

TRANSACTIONS_SCHEMA = (
    "transaction_id long, account_id long, date string, amount decimal(18,2), "
    "transaction_type string"
)
ACCOUNTS_SCHEMA = (
    "account_id long, customer_id long, account_type string, balance decimal(18,2), "
    "created_date string"
)
ARRIVAL_SCHEMA = "arrival_id long, received_at timestamp_ntz"


@pytest.fixture(scope="module")
def ledger(spark) -> Ledger:
    transactions = [
        (1, 1, "2023-1-5", 6000, "credit"),
        (2, 1, "2023-1-11", 5000, "debit"),
        (3, 1, "2023-3-1", 12000, "credit"),
        (4, 2, "2023-3-2", 20000, "debit"),
        (4, 9, "30.2.2023", 1, " debit"),
    ]
    return Ledger(
        create_df(spark, TRANSACTIONS_SCHEMA, *transactions),
        create_df(
            spark,
            ACCOUNTS_SCHEMA,
            (1, 2, "savings", 100, None),
            (2, 7, "checking", None, None),
        ),
        create_df(
            spark,
            "customer_id long, join_date string",
            (2, "2022-12-31"),
            (3, "2022-12-1"),
        ),
    )


@pytest.fixture(scope="module")
def arrivals(spark):
    rows = [
        (1, "2024-01-02", 5, 1, "2023-12-30", 10, "debit"),
        (2, "2024-01-05", 6, 1, "2024-1-5", 20, "debit"),
        (3, "2024-01-05", 7, None, "2024-1-1", None, "debit"),
    ]
    return create_df(spark, f"{ARRIVAL_SCHEMA}, {TRANSACTIONS_SCHEMA}", *rows)


def assert_rows_match_text(df, *expected: str) -> None:
    """Assert that rows match in any order, formatted as space-separated values with "-" for null."""
    values = [F.coalesce(F.col(name).cast("string"), F.lit("-")) for name in df.columns]
    lines = df.select(F.concat_ws(" ", *values)).collect()
    actual = [line.replace(" 00:00:00", "") for (line,) in lines]
    assert sorted(actual) == sorted(expected)


def test_monthly_statements(ledger):
    assert_rows_match_text(
        balances.monthly_statements(ledger.transactions, ledger.accounts),
        "1 2023-01 2 100.00 6000.00 5000.00 1100.00",
        "1 2023-03 1 1100.00 12000.00 0.00 13100.00",
        "2 2023-03 1 0.00 0.00 20000.00 -20000.00",
    )


def test_monthly_trends_fill_missing_months(ledger):
    assert_rows_match_text(
        reports.monthly_trends(ledger.transactions),
        "2023-01 11000.00 - - 11000.00",
        "2023-02 0.00 -11000.00 - 11000.00",
        "2023-03 32000.00 32000.00 - 43000.00",
    )


def test_monthly_type_rollup(ledger):
    assert_rows_match_text(
        reports.monthly_type_rollup(
            ledger.transactions.where("amount < 9000"), ledger.accounts
        ),
        "0 - - - 2 11000.00 5500.00",
        "1 2023-01 - - 2 11000.00 5500.00",
        "2 2023-01 savings - 2 11000.00 5500.00",
        "3 2023-01 savings credit 1 6000.00 6000.00",
        "3 2023-01 savings debit 1 5000.00 5000.00",
    )


def test_customer_overview_and_cohort_retention(ledger):
    assert_rows_match_text(
        customers.customer_overview(*ledger),
        "2 1 3 23000.00 12000.00 7666.67 2023-03-01 1",
        "3 0 0 0.00 0.00 - - 0",
    )
    assert_rows_match_text(
        customers.cohort_retention(*ledger), "2022-12 1 2 1", "2022-12 3 2 1"
    )


def test_customer_average_changes(ledger):
    assert_rows_match_text(
        reports.customer_average_changes(*ledger), "2 20000.00 7666.67 changed"
    )


def test_risk_reports(ledger):
    assert_rows_match_text(
        risk.rolling_risk_alerts(ledger.transactions), "1 2023-01-11 11000.00 2"
    )
    assert_rows_match_text(risk.rolling_risk_alerts(ledger.transactions, days=6))
    outliers_df = risk.unusual_transactions(ledger.transactions, factor=1, min_rows=3)
    assert_rows_match_text(outliers_df, "3 1 12000.00 6000.00")
    assert_rows_match_text(
        risk.top_risk_customers_monthly(ledger.transactions, ledger.accounts),
        "2023-03 1 7 20000.00 1",
        "2023-03 2 2 12000.00 1",
    )


def test_reversals_match_in_lifo_order(spark):
    amounts = [
        *enumerate([50, 50, -50, -50, -50], 1),
        (6, 20000),
        (6, -20000),
        (7, -20000),
    ]
    rows = [
        (transaction_id, 1, None, amount, None)
        for transaction_id, amount in amounts * 2
    ]
    assert_rows_match_text(
        reversals.match_reversals(create_df(spark, TRANSACTIONS_SCHEMA, *rows)),
        "1 3 -50.00 2 false",
        "1 4 -50.00 1 false",
        "1 5 -50.00 - false",
        "1 6 -20000.00 - false",
        "1 7 -20000.00 6 true",
    )


def test_audits(ledger):
    assert_rows_match_text(
        audits.reconcile_totals(*ledger),
        "counted_once 3 23000.00 23000.00",
        "unknown_customer 1 20000.00 0.00",
        "unknown_account 1 1.00 0.00",
    )
    assert_rows_match_text(
        audits.find_key_violations(*ledger),
        "repeated_transaction 4 2",
        "unknown_account 9 1",
        "unknown_customer 7 1",
    )
    unparseable_df = audits.count_unparseable_dates(ledger.transactions, TRANSACTIONS)
    assert_rows_match_text(unparseable_df, "date 99.9.9999 1 30.2.2023")
    assert_rows_match_text(
        profiling.profile_columns(
            {"t": ledger.transactions["account_id", "transaction_type"]}
        ),
        "t account_id 5 0 3 - - - -",
        "t transaction_type 5 0 3 1 0 2 6",
    )


def test_account_scd2_and_as_of_join(spark, ledger, arrivals):
    updates_df = create_df(
        spark,
        f"{ARRIVAL_SCHEMA}, {ACCOUNTS_SCHEMA}",
        (1, "2024-01-03", 1, 2, "savings ", 5, None),
        (2, "2024-01-05", 1, 3, "savings", 5, None),
    )
    history_df = changes.build_account_scd2(ledger.accounts, updates_df)
    assert_rows_match_text(
        history_df,
        "1 1 2 savings - 2024-01-05",
        "1 2 3 savings 2024-01-05 -",
        "2 1 7 checking - -",
    )
    joined_df = changes.join_account_as_of_arrival(arrivals, history_df).select(
        "arrival_id", "customer_id"
    )
    assert_rows_match_text(joined_df, "1 2", "2 3", "3 -")


def test_late_arrivals(arrivals):
    summary_df = postings.summarize_late_arrivals(arrivals)
    assert_rows_match_text(
        summary_df, "2024-01-02 2023-12 1 10.00 3", "2024-01-05 2024-01 2 20.00 4"
    )
