"""Incremental jobs give the same results across batch splits, replays, reordering and failures."""

from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from ledgerlens.errors import MissingInputError
from ledgerlens.plans import reports_sql, upkeep, upkeep_sql
from ledgerlens.sources.zone import Zone
from ledgerlens.streaming import jobs, jobs_sql, writers
from ledgerlens.streaming.runner import read_feed
from ledgerlens.streaming.tables import MONTHLY_SUMMARY
from tests.odd_ledger import generate_edge_case_tables
from tests.stops import stopped_at_commit
from tests.support import assert_matches_sql, assert_rows, split_table, write_tables

TRANSACTION_FEED = "incoming_transactions"
READ_PARQUET = DataFrameReader.parquet

BATCH_JOBS = [
    (upkeep.append_batches, TRANSACTION_FEED, upkeep_sql.APPEND_BATCHES),
    (upkeep.merge_transactions, TRANSACTION_FEED, upkeep_sql.MERGE_TRANSACTIONS),
    (
        upkeep.refresh_monthly_summary,
        TRANSACTION_FEED,
        upkeep_sql.REFRESH_MONTHLY_SUMMARY,
    ),
    (upkeep.roll_forward_balances, TRANSACTION_FEED, upkeep_sql.ROLL_FORWARD_BALANCES),
    (upkeep.upsert_accounts, "incoming_accounts", upkeep_sql.UPSERT_ACCOUNTS),
]
ORDER_INDEPENDENT_STREAMS = [
    (jobs.stream_monthly_summary, "ledger_transactions", reports_sql.MONTHLY_SUMMARY),
    (
        jobs.stream_customer_type_totals,
        "ledger_transactions",
        reports_sql.CUSTOMER_TYPE_TOTALS,
    ),
    (jobs.stream_activity_spells, "ledger_transactions", jobs_sql.ACTIVITY_SPELLS),
    (jobs.stream_high_risk_alerts, TRANSACTION_FEED, jobs_sql.HIGH_RISK_ALERTS),
    (jobs.stream_high_risk_exposure, TRANSACTION_FEED, jobs_sql.HIGH_RISK_EXPOSURE),
    (jobs.stream_held_transactions, "incoming_customers", jobs_sql.HELD_TRANSACTIONS),
    (jobs.stream_upsert_customers, "incoming_customers", jobs_sql.UPSERT_CUSTOMERS),
]
ORDER_DEPENDENT_STREAMS = [
    (jobs.stream_running_balances, TRANSACTION_FEED, jobs_sql.RUNNING_BALANCES),
    (jobs.stream_new_transactions, TRANSACTION_FEED, jobs_sql.NEW_TRANSACTIONS),
]


def parametrize_jobs(cases):
    job_names = [job.__name__ for job, _, _ in cases]
    return pytest.mark.parametrize(("job", "feed", "sql"), cases, ids=job_names)


@parametrize_jobs(BATCH_JOBS)
def test_batch_job_handles_out_of_order_batches_failure_and_reruns(
    spark, tmp_path, job, feed, sql
):
    tables = generate_edge_case_tables()
    output_dir = str(tmp_path / "output")
    oldest, middle, newest = split_table(tables[feed], 3)
    data_dir = write_tables(tmp_path, tables | {feed: middle})
    job(spark, data_dir, output_dir)

    write_tables(tmp_path, {feed: newest})
    with stopped_at_commit(1):
        job(spark, data_dir, output_dir)
    write_tables(tmp_path, {feed: oldest})
    with patch.object(
        DataFrameReader, "parquet", autospec=True, side_effect=READ_PARQUET
    ) as read_spy:
        assert_matches_sql(job(spark, data_dir, output_dir), sql, data_dir)
    paths = [
        path
        for call in read_spy.call_args_list
        for path in call.args[1:]
        if feed in path
    ]
    assert sorted(Path(path).name for path in paths) == [
        "part-001.parquet",
        "part-002.parquet",
    ]

    output_files = set(Path(output_dir).rglob("*"))
    assert_matches_sql(job(spark, data_dir, output_dir), sql, data_dir)
    assert set(Path(output_dir).rglob("*")) == output_files

    Path(data_dir, f"{feed}.parquet/part-000.parquet").touch()
    assert_matches_sql(job(spark, data_dir, output_dir), sql, data_dir)


def test_incremental_balances_match_merged_ledger_totals(spark, tmp_path):
    tables = generate_edge_case_tables()
    zone = Zone(spark, tmp_path / "output")
    feed = tables.pop(TRANSACTION_FEED)
    data_dir = write_tables(tmp_path, tables)
    batch_ids = [ts.day // 5 for ts in feed["received_at"].to_pylist()]
    for batch_id in sorted(set(batch_ids)):
        write_tables(
            tmp_path,
            {TRANSACTION_FEED: feed.filter([b == batch_id for b in batch_ids])},
        )
        movements = upkeep.roll_forward_balances(spark, data_dir, zone.path)
    assert_matches_sql(movements, upkeep_sql.ROLL_FORWARD_BALANCES, data_dir)

    merged = upkeep.merge_transactions(spark, data_dir).dropna(subset="account_id")
    expected = (
        merged.groupBy("account_id")
        .agg(F.sum("amount").alias("total"))
        .where("total != 0")
    )
    assert_rows(
        zone.read("closing_totals").where("closing_balance != 0"), *expected.collect()
    )


@parametrize_jobs(ORDER_INDEPENDENT_STREAMS + ORDER_DEPENDENT_STREAMS)
@pytest.mark.parametrize("folder", ["sample_dir", "empty_dir"])
def test_stream_matches_sql_on_full_table(spark, request, folder, job, feed, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


@parametrize_jobs(ORDER_INDEPENDENT_STREAMS + ORDER_DEPENDENT_STREAMS)
def test_stream_recovers_from_failure_before_and_after_commit(
    spark, tmp_path, as_if_large, job, feed, sql
):
    tables = generate_edge_case_tables()
    output_dir = str(tmp_path / "output")
    batches = split_table(tables.pop(feed), 3)
    if (job, feed, sql) in ORDER_INDEPENDENT_STREAMS:
        batches = batches[1:] + batches[:1]
    data_dir = write_tables(tmp_path, tables | {feed: batches[0]})
    write_tables(tmp_path, {feed: batches[1]})

    with stopped_at_commit(2, after=True):
        job(spark, data_dir, output_dir, files_per_batch=1)
    write_tables(tmp_path, {feed: batches[2]})
    with stopped_at_commit(1):
        job(spark, data_dir, output_dir, files_per_batch=1)
    assert_matches_sql(
        job(spark, data_dir, output_dir, files_per_batch=1), sql, data_dir
    )


@parametrize_jobs(ORDER_DEPENDENT_STREAMS)
def test_append_stream_rejects_out_of_order_batches(spark, tmp_path, job, feed, sql):
    tables = generate_edge_case_tables()
    older, newer = split_table(tables[TRANSACTION_FEED], 2)
    write_tables(tmp_path, tables | {TRANSACTION_FEED: newer})
    data_dir = write_tables(tmp_path, {TRANSACTION_FEED: older})
    with pytest.raises(Exception, match="came after arrival"):
        job(spark, data_dir, files_per_batch=1)


def test_active_stream_publishes_after_each_micro_batch(spark, tmp_path):
    zone = Zone(spark, tmp_path / "output")
    feed = "ledger_transactions"
    first_batch, *remaining_batches = split_table(generate_edge_case_tables()[feed], 3)
    data_dir = write_tables(tmp_path, {feed: first_batch})
    writer = writers.update_monthly_summary(
        read_feed(spark, f"{data_dir}/{feed}.parquet"), zone
    )
    query = writer.start()
    try:
        for batch in remaining_batches:
            write_tables(tmp_path, {feed: batch})
            query.processAllAvailable()
            assert_matches_sql(
                MONTHLY_SUMMARY.read(zone), reports_sql.MONTHLY_SUMMARY, data_dir
            )
    finally:
        query.stop()


def test_stream_fails_to_resume_without_checkpoint(spark, odd_dir, tmp_path):
    zone = Zone(spark, tmp_path)
    with zone.update() as update:
        update.record_batch(MONTHLY_SUMMARY.name, 0)
    with pytest.raises(MissingInputError, match="is gone"):
        jobs.stream_monthly_summary(spark, odd_dir, zone.path)
