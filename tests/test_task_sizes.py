"""Tests that large inputs are partitioned into many small tasks without changing the results."""

import re

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import (
    balances,
    balances_sql,
    publishing_sql,
    quality,
    quality_sql,
)
from ledgerlens.plans.publishing import publish_reports
from ledgerlens.skew.hot_keys import HOT_KEY_ROWS_CONF
from ledgerlens.skew.sizes import input_bytes
from ledgerlens.skew.tasks import (
    TASK_INPUT_BYTES_CONF,
    sum_by_keys,
    estimate_task_count,
)
from ledgerlens.sources.ledger import read_transactions
from tests.support import assert_matches_sql, assert_rows, get_physical_plan


@pytest.fixture
def tasks(spark, sample_dir, configure) -> int:
    """Configure three tasks per core and a hot account for the sample ledger; return the task count."""
    task_count = 3 * spark.sparkContext.defaultParallelism
    configure(
        TASK_INPUT_BYTES_CONF,
        input_bytes(read_transactions(spark, sample_dir)) // task_count + 1,
    )
    configure(HOT_KEY_ROWS_CONF, 1000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    return task_count


def count_non_empty_partitions(df) -> int:
    return len(df.withColumn("task", F.spark_partition_id()).toArrow()["task"].unique())


def test_task_count_scales_with_input_size(spark, sample_dir, tasks):
    df = read_transactions(spark, sample_dir)
    assert (estimate_task_count(df), estimate_task_count(df.union(df))) == (
        tasks,
        2 * tasks,
    )


def test_task_count_is_none_for_small_or_unknown_input_size(spark, sample_dir):
    assert estimate_task_count(read_transactions(spark, sample_dir)) is None
    assert estimate_task_count(spark.createDataFrame([(1,)], "id long")) is None


def test_overdraft_episodes_are_partitioned_by_input_size(spark, sample_dir, tasks):
    episodes_df = balances.overdraft_episodes(spark, sample_dir)
    assert tasks / 2 < count_non_empty_partitions(episodes_df) <= tasks
    assert_matches_sql(episodes_df, balances_sql.OVERDRAFT_EPISODES, sample_dir)


def test_statements_are_partitioned_by_input_size(spark, sample_dir, tasks):
    statements_df = balances.account_monthly_statements(spark, sample_dir)
    assert count_non_empty_partitions(statements_df) >= tasks
    assert_matches_sql(
        statements_df, balances_sql.ACCOUNT_MONTHLY_STATEMENTS, sample_dir
    )


def get_operators_before_first_shuffle(df) -> list[str]:
    operators = re.findall(r"\n\(\d+\) (\w+)", get_physical_plan(df))
    return operators[: operators.index("Exchange")]


@pytest.mark.parametrize("hot_key_rows, early_sums", [(10**6, 0), (1000, 1)])
def test_only_hot_accounts_are_pre_aggregated_before_shuffle(
    spark, sample_dir, tasks, configure, hot_key_rows, early_sums
):
    configure(HOT_KEY_ROWS_CONF, hot_key_rows)
    averages_df = balances.average_daily_balances(spark, sample_dir)
    operators = get_operators_before_first_shuffle(averages_df)
    assert (operators.count("Scan"), operators.count("HashAggregate")) == (
        1 + early_sums,
        early_sums,
    )
    assert count_non_empty_partitions(averages_df) == tasks
    assert_matches_sql(averages_df, balances_sql.AVERAGE_DAILY_BALANCES, sample_dir)


@pytest.mark.parametrize("hot_key", [0, None])
def test_sum_by_keys_matches_group_by_sum(spark, configure, hot_key):
    configure(HOT_KEY_ROWS_CONF, 50)
    key = F.when(F.col("id") < 500, hot_key).when(F.col("id") > 502, F.col("id") % 300)
    value = F.when(F.col("id") % 7 > 0, F.col("id")).alias("value")
    df = spark.range(1000).select(
        key.alias("key"), (F.col("id") % 4).alias("day"), value
    )
    expected = df.groupBy("key", "day").sum("value").collect()
    assert_rows(sum_by_keys(df, 5, "key", "day"), *expected)


def test_key_integrity_audit_is_partitioned_by_input_size(spark, sample_dir, tasks):
    violations_df = quality.key_integrity_audit(spark, sample_dir)
    duplicates_df = violations_df.where(F.col("problem") == "repeated_transaction")
    assert "HashAggregate" not in get_operators_before_first_shuffle(duplicates_df)
    assert tasks / 2 < count_non_empty_partitions(duplicates_df) <= tasks
    assert_matches_sql(violations_df, quality_sql.KEY_INTEGRITY_AUDIT, sample_dir)


def test_running_totals_file_count_scales_with_input_size(spark, sample_dir, tasks):
    totals_df = balances.cumulative_balances(spark, sample_dir)
    assert len(totals_df.inputFiles()) >= tasks
    assert_matches_sql(totals_df, balances_sql.CUMULATIVE_BALANCES, sample_dir)


def test_consecutive_windows_share_one_shuffle(spark, sample_dir, tasks):
    deduplicated_df = quality.dedupe_transactions(spark, sample_dir)
    assert get_physical_plan(deduplicated_df).count(") Exchange") == 1
    assert count_non_empty_partitions(deduplicated_df) == tasks
    assert_matches_sql(deduplicated_df, quality_sql.DEDUPE_TRANSACTIONS, sample_dir)


def test_churn_table_file_count_scales_with_input_size(
    spark, sample_dir, tmp_path, tasks
):
    totals_df = publish_reports(spark, sample_dir, str(tmp_path))
    assert len(list((tmp_path / "customer_churn_results").glob("*.parquet"))) >= tasks
    assert_matches_sql(totals_df, publishing_sql.PUBLISH_REPORTS, sample_dir)
