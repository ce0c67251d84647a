"""Tests for nightly jobs: failure recovery, idempotent reruns, backfills and compaction."""

from datetime import date
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerlens.plans import nightly, nightly_sql, upkeep_sql
from ledgerlens.sources.zone import Zone
from tests.odd_ledger import generate_edge_case_tables
from tests.stops import stopped_at_commit
from tests.support import (
    assert_matches_sql,
    assert_rows,
    split_table,
    create_df,
    get_physical_plan,
    write_tables,
)


@pytest.fixture
def zone(spark, tmp_path) -> Zone:
    return Zone(spark, tmp_path / "output")


def test_close_books_recovers_from_failure_and_is_idempotent(spark, tmp_path, zone):
    tables = generate_edge_case_tables()
    staging_dir = tmp_path / "staging"
    feed_batches = {
        name: split_table(table, 2)
        for name, table in tables.items()
        if name.startswith("incoming")
    }
    data_dir = write_tables(
        tmp_path, tables | {name: batches[1] for name, batches in feed_batches.items()}
    )

    def run_close() -> None:
        nightly.close_books(spark, str(staging_dir), data_dir, zone.path)

    with stopped_at_commit(5):
        run_close()
    assert not (Path(zone.path) / "customer_type_totals").exists()
    write_tables(tmp_path, {name: batches[0] for name, batches in feed_batches.items()})
    run_close()
    staged_files = set(staging_dir.rglob("*"))
    report_file_count = len(list(Path(zone.path).rglob("*.parquet")))
    run_close()
    assert set(staging_dir.rglob("*")) == staged_files
    assert len(list(Path(zone.path).rglob("*.parquet"))) == report_file_count
    assert_matches_sql(
        spark.read.parquet(zone.location("customer_type_totals")),
        f"SELECT * EXCLUDE previous_amount FROM ({nightly_sql.NIGHTLY_CLOSE}) WHERE amount NOTNULL",
        data_dir,
    )


def test_churn_label_update_backfills_and_is_idempotent(spark, sample_dir, zone):
    for run_date in (
        date(2024, 1, 1),
        date(2024, 1, 20),
        date(2024, 1, 20),
        date(2024, 2, 1),
    ):
        changes = nightly.update_churn_labels(
            spark, sample_dir, zone.path, as_of=run_date
        )
    assert_matches_sql(changes, nightly_sql.NIGHTLY_CHURN_CHANGES, sample_dir)
    churned = (
        changes.groupBy("account_id")
        .count()
        .where("count % 2 = 1")
        .select("account_id")
    )
    assert_rows(
        zone.read("churn_labels").where("churn = 1").select("account_id"),
        *churned.collect(),
    )


def test_compaction_writes_balanced_files_ordered_by_account(spark, sample_dir, zone):
    with stopped_at_commit(3):
        nightly.compact_ledger(spark, sample_dir, zone.path)
    table_dir = Path(zone.location("appended_transactions"))
    assert len(list(table_dir.glob("*.parquet"))) > 20

    file_stats = sorted(nightly.compact_ledger(spark, sample_dir, zone.path).collect())
    assert_matches_sql(
        spark.read.parquet(str(table_dir)), upkeep_sql.APPEND_BATCHES, sample_dir
    )
    row_counts = [
        pq.read_metadata(file).num_rows for file in sorted(table_dir.glob("*.parquet"))
    ]
    assert [(row.file_no, row.row_count) for row in file_stats] == list(
        enumerate(row_counts, 1)
    )
    assert (
        len(file_stats) == 8
        and max(row_counts) < sum(row_counts) / 4
        and file_stats[0].first_account_id is None
    )
    assert all(prev[3:5] < curr[1:3] for prev, curr in pairwise(file_stats))


def test_compaction_handles_empty_ledger(spark, empty_dir):
    assert_rows(nightly.compact_ledger(spark, empty_dir))


def test_compaction_file_stats_avoid_sort_aggregate(spark, odd_dir):
    assert "SortAggregate" not in get_physical_plan(
        nightly.compact_ledger(spark, odd_dir)
    )


def test_file_key_range_orders_nulls_first(spark, tmp_path):
    schema = "account_id bigint, transaction_id bigint, amount decimal(18,2)"
    for rows in (
        [(3, 9, 1), (3, None, 1), (4, 1, 1), (5, None, 1)],
        [(None, 2, None), (None, 1, None)],
        [(None, 8, 1), (1, 99, 1), (2, None, 1), (2, 4, 1), (2, 4, 1)],
    ):
        create_df(spark, schema, *rows).coalesce(1).write.mode("append").parquet(
            str(tmp_path)
        )
    assert_rows(
        nightly.describe_files(spark.read.parquet(str(tmp_path))),
        (1, None, 1, None, 2, 2, 0),
        (2, None, 8, 2, 4, 5, 5),
        (3, 3, None, 5, None, 4, 4),
    )
