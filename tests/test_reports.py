"""Test reports on small ledgers against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.errors import SingleClassError
from ledgerlens.models.recency import TrainingSet
from ledgerlens.operators import activity, audits, balances, churn, reports, risk
from ledgerlens.operators.cleaning import clean, dedupe_transactions
from ledgerlens.schemas import SOURCE_FILE, SOURCE_ROW, TRANSACTIONS
from ledgerlens.sources.ledger import Ledger, read_transactions, with_source_order
from tests.support import assert_rows, create_df

AS_OF = date(2024, 3, 1)
AMOUNTS_SCHEMA = "transaction_id long, account_id long, amount decimal(18,2)"
TRANSACTIONS_SCHEMA = "transaction_id long, account_id long, date string, amount int, transaction_type string"
ACCOUNTS_SCHEMA = "account_id long, customer_id long, account_type string, balance long"
CUSTOMERS_SCHEMA = "customer_id long, join_date string"


@pytest.fixture(scope="module")
def ledger(spark) -> Ledger:
    """Build a ledger of four customers, each with one account that has a debit then a credit."""
    months = {1: "2024-01", 2: "2024-02", 3: "2023-12", 4: "2021-01"}
    rows = []
    for account, debit in {1: 100, 2: 150, 3: 300, 4: 500}.items():
        rows.append((2 * account, account, f"{months[account]}-01", debit, " debit"))
        rows.append(
            (2 * account + 1, account, f" {months[account]}-5", debit + 100, "credit  ")
        )
    accounts = [(n, 100 + n, ["savings", "checking"][n % 2], 500 * n) for n in months]
    return Ledger(
        create_df(spark, TRANSACTIONS_SCHEMA, *rows),
        create_df(spark, ACCOUNTS_SCHEMA, *accounts),
        create_df(spark, CUSTOMERS_SCHEMA, *[(100 + n, f"2020-{n}-1") for n in months]),
    )


def test_totals_by_customer_and_type(ledger):
    totals = reports.customer_type_totals(*ledger)
    assert totals.count() == 8
    assert_rows(
        totals.where("customer_id = 102"),
        (102, "savings", "debit", 150),
        (102, "savings", "credit", 250),
    )


def test_high_risk_exposure_with_custom_threshold(ledger):
    assert_rows(
        risk.high_risk_exposure(ledger.transactions, 200), (2, 250), (3, 700), (4, 1100)
    )


def test_risk_threshold_is_exclusive_and_applies_per_transaction(spark):
    amounts = [(1, 10000.0), (1, 10000.01), (2, 6000.0), (2, 6000.0), (3, float("nan"))]
    transactions = create_df(spark, "account_id long, amount double", *amounts)
    assert_rows(risk.high_risk_exposure(transactions), (1, Decimal("10000.01")))


def test_closing_totals(ledger):
    totals = balances.closing_totals(ledger.transactions)
    assert_rows(totals, (1, 300), (2, 400), (3, 700), (4, 1100))


def test_repeated_running_total_is_deduplicated_and_remains_closing_total(spark):
    transactions = create_df(
        spark, AMOUNTS_SCHEMA, (1, 9, 100), (2, 9, 50), (3, 9, -50)
    )
    assert_rows(balances.distinct_running_totals(transactions), (9, 100), (9, 150))
    assert_rows(balances.closing_totals(transactions), (9, 100))


def test_running_total_is_null_only_for_null_amount_and_includes_duplicates(spark):
    rows = [(1, 9, 10), (2, 9, None), (3, 9, 5), (3, 9, 5), (4, None, 1)]
    transactions = create_df(spark, AMOUNTS_SCHEMA, *rows)
    totals = balances.running_totals(transactions).select(
        "transaction_id", "cumulative_balance"
    )
    assert_rows(totals, (1, 10), (2, None), (3, 15), (3, 20))


def test_running_totals_support_source_file_order(spark, tmp_path):
    for name, rows in {"b": [(1, 9, 1)], "a": [(3, 9, 100), (2, 9, 10)]}.items():
        create_df(spark, AMOUNTS_SCHEMA, *rows).coalesce(1).write.parquet(
            str(tmp_path / name)
        )
    transactions = with_source_order(spark.read.parquet(str(tmp_path / "*")))
    totals = balances.running_totals(transactions, [SOURCE_FILE, SOURCE_ROW])
    assert_rows(
        totals.select("transaction_id", "cumulative_balance"),
        (3, 100),
        (2, 110),
        (1, 111),
    )


def test_running_balances_start_from_account_balance_and_order_late_rows_by_date(
    spark, ledger
):
    late_df = create_df(spark, TRANSACTIONS_SCHEMA, (99, 1, "2023-01-01", 30, "debit"))
    result = balances.signed_running_balances(
        ledger.transactions.union(late_df), ledger.accounts
    )
    first_account = result.where("account_id = 1").select(
        "transaction_id", "running_balance"
    )
    assert_rows(first_account, (99, 470), (2, 370), (3, 570))


def test_daily_balances_include_inactive_days_and_ignore_intraday_overdrafts(
    spark, ledger
):
    transactions = create_df(
        spark,
        TRANSACTIONS_SCHEMA,
        (1, 1, "2022-12-30", 900, "debit"),
        (2, 1, "2022-12-30", 400, "credit"),
        (3, 1, "2022-12-31", 10, "debit"),
        (4, 1, "2023-01-04", 40, "credit"),
    )
    averages = balances.average_daily_balances(
        transactions, ledger.accounts, date(2023, 1, 5)
    )
    assert_rows(averages, (1, 2022, 2, -5, -10, 0), (1, 2023, 5, 6, -10, 30))
    episodes = balances.overdraft_episodes(transactions, ledger.accounts)
    assert_rows(episodes, (1, date(2022, 12, 31), date(2023, 1, 4), -10))


def test_monthly_summary_with_display_names(ledger):
    summary = reports.with_display_names(reports.monthly_summary(ledger.transactions))
    assert summary.columns == [
        "Month",
        "Total Amount",
        "Average Amount",
        "Transaction Count",
    ]
    monthly_totals = {"2021-01": 1100, "2023-12": 700, "2024-01": 300, "2024-02": 400}
    assert_rows(
        summary,
        *[(month, total, total // 2, 2) for month, total in monthly_totals.items()],
    )


def test_month_with_only_null_amounts_has_zero_total_and_null_average(spark):
    transactions = create_df(
        spark, "date date, amount long", ("2020-01-01", None), (None, 5)
    )
    assert_rows(reports.monthly_summary(transactions), ("2020-01", 0, None, 0))


def test_customer_averages_join_via_accounts_unless_direct(ledger):
    assert_rows(
        reports.customer_averages(*ledger),
        (101, 150),
        (102, 200),
        (103, 350),
        (104, 550),
    )
    assert_rows(reports.customer_averages_direct(ledger.transactions, ledger.customers))


def test_recency_tenure_and_labels(ledger):
    labelled = churn.label_transactions(*ledger, AS_OF)
    features = labelled.select("account_id", churn.RECENCY, churn.TENURE, "churn")
    expected = [
        (1, 56, 1521, 0),
        (2, 25, 1490, 0),
        (3, 87, 1461, 0),
        (4, 1151, 1430, 1),
    ]
    assert_rows(features, *expected * 2)

    labels = churn.labels_by_threshold(*ledger, AS_OF)
    assert_rows(
        labels.groupBy("threshold_days").agg(F.sum("churn")), (30, 6), (60, 4), (90, 2)
    )


def test_recency_is_measured_from_today_by_default(ledger):
    min_recency = churn.label_transactions(*ledger).agg(F.min(churn.RECENCY))
    assert_rows(min_recency, ((date.today() - date(2024, 2, 5)).days,))


def test_null_tenure_is_imputed_with_unrounded_mean_over_transactions(spark, ledger):
    transactions = ledger.transactions.where("transaction_id IN (2, 3, 4, 6)")
    customers = create_df(
        spark, CUSTOMERS_SCHEMA, (101, "2024-02-20"), (102, "2024-01-20")
    )
    labelled = churn.label_transactions(transactions, ledger.accounts, customers, AS_OF)
    assert_rows(labelled.select(churn.TENURE), (10,), (10,), (41,), (61 / 3,))


def test_training_raises_once_all_accounts_have_churned(ledger):
    model = TrainingSet.of(ledger, date(2025, 3, 11), test_share=0).fit()
    assert model.weights[0] > 0
    with pytest.raises(SingleClassError):
        TrainingSet.of(ledger, date(2025, 3, 12), test_share=0).fit()


def test_account_that_churns_again_within_month_is_not_reactivated(spark):
    dates = ["2020-01-02", "2020-02-03", "2020-03-30"]
    transactions = create_df(
        spark, "account_id long, date date", *[(1, day) for day in dates]
    )
    period = (date(2020, 1, 1), date(2020, 3, 1))
    snapshots = activity.monthly_churn_snapshots(
        transactions, *period, threshold_days=10
    )
    assert_rows(snapshots.drop("as_of"), (1, 1, 1, 0), (1, 1, 0, 0), (1, 0, 0, 1))


def test_dedupe_distinguishes_duplicates_from_conflicts_and_keeps_null_id_rows(spark):
    duplicates = [(1, 9, "2020-1-2", 5, "debit"), (1, 9, " 2020-01-02", 5, "debit\t")]
    null_id_rows = [(None, 9, None, 7, None)] * 2
    transactions = create_df(
        spark, TRANSACTIONS_SCHEMA, *duplicates, (1, 9, None, 6, "debit"), *null_id_rows
    )
    assert_rows(
        dedupe_transactions(transactions),
        (1, 9, date(2020, 1, 2), 5, "debit", 3, 2),
        *[(*row, 1, 1) for row in null_id_rows],
    )


def test_has_same_shape_compares_only_row_and_column_counts(ledger):
    df = ledger.transactions
    assert audits.has_same_shape(df, df.withColumn("amount", F.lit("other")))
    assert not audits.has_same_shape(df, df.limit(7))
    assert not audits.has_same_shape(df, df.drop("amount"))


def test_clean_is_idempotent(spark, odd_dir):
    cleaned = clean(read_transactions(spark, odd_dir), TRANSACTIONS)
    assert_rows(clean(cleaned, TRANSACTIONS), *cleaned.collect())
