"""Check the core reports' physical plans for scalability: pushdown, shuffles and scan counts."""

import re
from datetime import date

import pytest

from ledgerlens.operators import balances, reports, risk
from ledgerlens.plans.publishing import publish_reports
from ledgerlens.skew.hot_keys import HOT_KEY_ROWS_CONF
from ledgerlens.skew.joins import with_keys_in
from ledgerlens.sources.ledger import Ledger, read_ledger
from tests.support import get_physical_plan, written_plans


@pytest.fixture
def ledger(spark, sample_dir, configure) -> Ledger:
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    return read_ledger(spark, sample_dir)


def get_shuffled_columns(df) -> list[set[str]]:
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", get_physical_plan(df)
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def test_high_risk_exposure_pushes_down_filter_and_prunes_columns(ledger):
    plan = get_physical_plan(risk.high_risk_exposure(ledger.transactions))
    assert "GreaterThan(amount,10000.00)" in plan
    assert "ReadSchema: struct<account_id:bigint,amount:decimal(18,2)>" in plan


def test_dates_are_parsed_once_per_row(ledger):
    plan = get_physical_plan(reports.monthly_summary(ledger.transactions))
    assert plan.count("regexp_extract") == 1


def test_transactions_are_partially_aggregated_before_shuffle(ledger):
    for report in (reports.customer_type_totals, reports.customer_averages):
        nodes = re.split(r"\n\(\d+\) ", get_physical_plan(report(*ledger)))
        scan_idx = next(
            i for i, node in enumerate(nodes) if "ledger_transactions" in node
        )
        shuffle_idx = next(
            i for i in range(scan_idx, len(nodes)) if nodes[i].startswith("Exchange")
        )
        assert "partial_sum(amount" in nodes[shuffle_idx - 1]


def test_distinct_running_totals_shuffle_three_columns_once(ledger):
    shuffles = get_shuffled_columns(
        balances.distinct_running_totals(ledger.transactions)
    )
    assert shuffles == [{"transaction_id", "account_id", "amount"}]


def test_exact_median_uses_one_shuffle(ledger):
    assert (
        len(get_shuffled_columns(risk.unusual_transactions(ledger.transactions))) == 1
    )


def test_daily_balances_reuse_account_partitioning(ledger):
    result = balances.average_daily_balances(
        ledger.transactions, ledger.accounts, date(2024, 1, 1)
    )
    assert len(get_shuffled_columns(result)) == 3


def test_top_n_applies_partial_window_group_limit_before_shuffle(ledger):
    plan = get_physical_plan(
        risk.top_risk_customers_monthly(ledger.transactions, ledger.accounts)
    )
    assert "row_number(), 10, Partial" in plan
    assert "GreaterThan(amount,10000.00)" in plan


def test_batch_id_range_is_pushed_down_to_history_scan(spark, ledger):
    batch = spark.range(70, 100).withColumnRenamed("id", "transaction_id")
    plan = get_physical_plan(with_keys_in(ledger.transactions, batch, "transaction_id"))
    assert (
        "GreaterThanOrEqual(transaction_id,70), LessThanOrEqual(transaction_id,99)"
        in plan
    )


@pytest.mark.parametrize(
    "report", [balances.distinct_running_totals, risk.unusual_transactions]
)
def test_hot_key_splitting_adds_one_scan(ledger, configure, report):
    configure(HOT_KEY_ROWS_CONF, 1000)
    plan = get_physical_plan(report(ledger.transactions))
    assert "_slice" in plan and plan.count("ledger_transactions") == 2


def test_four_published_reports_share_one_scan(spark, sample_dir):
    with written_plans() as plans:
        publish_reports(spark, sample_dir)
    # One shared scan, plus one each for the monthly summary, running totals and churn table rows.
    assert "".join(plans).count("ledger_transactions") == 4
