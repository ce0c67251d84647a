"""Tests that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import sketches
from ledgerlens.plans import reports, reports_sql, risk
from ledgerlens.plans.shared_sql import MONTH_EXPR, TRANSACTIONS_CTE
from tests.support import assert_rows, get_data_dir, run_sql


@pytest.fixture(params=["sf0.1", "odd rows"])
def data_dir(request, odd_dir) -> str:
    return odd_dir if request.param == "odd rows" else get_data_dir(request.param)


def assert_is_quantile(estimate, sorted_values, quantile) -> None:
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    tolerance = 0.001 * len(sorted_values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def assert_heavy_hitters(estimates, counts: dict) -> None:
    total = sum(counts.values())
    assert {key for key, count in counts.items() if count > 0.001 * total} <= {
        r[0] for r in estimates
    }
    for account_id, estimated_rows, total_rows in estimates:
        assert total_rows == total and counts[account_id] >= 0.0005 * total
        assert abs(estimated_rows - counts[account_id]) <= 0.0005 * total


def test_monthly_quantiles(spark, data_dir):
    sql = f"""WITH {TRANSACTIONS_CTE} SELECT {MONTH_EXPR}, list(amount ORDER BY amount) FROM transactions
        WHERE date IS NOT NULL AND amount IS NOT NULL GROUP BY 1"""
    amounts = dict(run_sql(sql, data_dir).fetchall())
    estimates = reports.approx_monthly_quantiles(spark, data_dir).collect()
    assert sorted(row.month for row in estimates) == sorted(amounts)
    for row in estimates:
        assert (
            row.transaction_count == len(amounts[row.month])
            and row.p50 <= row.p90 <= row.p99
        )
        for name, quantile in sketches.MONTHLY_QUANTILES.items():
            assert_is_quantile(row[name], amounts[row.month], quantile)


def test_exposure_is_exact_for_estimated_threshold(spark, data_dir):
    result_df = risk.approx_percentile_exposure(spark, data_dir)
    sql = "SELECT list(amount ORDER BY amount) FROM ledger_transactions WHERE amount IS NOT NULL"
    [(amounts,)] = run_sql(sql, data_dir).fetchall()
    # An empty result implies that the threshold is the maximum amount.
    (threshold,) = {row.threshold for row in result_df.collect()} or {amounts[-1]}
    assert_is_quantile(threshold, amounts, 0.99)
    exact_sql = f"""SELECT account_id, sum(amount), count(*) FROM ledger_transactions
        WHERE amount > {threshold} AND account_id IS NOT NULL GROUP BY account_id"""
    assert_rows(result_df.drop("threshold"), *run_sql(exact_sql, data_dir).fetchall())


def test_active_customers(spark, data_dir):
    exact_rows = sorted(
        run_sql(reports_sql.EXACT_ACTIVE_CUSTOMERS, data_dir).fetchall()
    )
    estimates = sorted(reports.approx_active_customers(spark, data_dir).collect())
    for (month, *approx_counts), (exact_month, *exact_counts) in zip(
        estimates, exact_rows, strict=True
    ):
        assert month == exact_month and approx_counts == pytest.approx(
            exact_counts, rel=0.05, abs=3
        )


def test_busiest_accounts(spark, data_dir):
    sql = """SELECT account_id, count(*) FROM ledger_transactions
        WHERE account_id IS NOT NULL GROUP BY account_id"""
    estimates = reports.approx_busiest_accounts(spark, data_dir).collect()
    assert_heavy_hitters(estimates, dict(run_sql(sql, data_dir).fetchall()))


def test_busiest_accounts_when_cardinality_exceeds_sketch_capacity(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    row_counts = {-1: 200_000, -2: 650, -3: 290}
    df = spark.range(400_000).select(F.col("id").alias("account_id"))
    for account_id, row_count in row_counts.items():
        df = df.union(spark.range(row_count).select(F.lit(account_id)))
    estimates = sketches.find_heavy_hitter_accounts(df.repartition(5)).collect()
    assert_heavy_hitters(estimates, dict.fromkeys(range(400_000), 1) | row_counts)


@pytest.mark.parametrize(
    "job",
    [
        reports.approx_monthly_quantiles,
        reports.approx_active_customers,
        reports.approx_busiest_accounts,
        risk.approx_percentile_exposure,
    ],
)
def test_empty_input_returns_no_estimates(spark, empty_dir, job):
    assert_rows(job(spark, empty_dir))
