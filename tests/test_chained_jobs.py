"""Integration tests that check each job's output can be read by downstream jobs."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlens import cli
from ledgerlens.errors import LedgerError, SingleClassError
from ledgerlens.operators.churn import split_transactions
from ledgerlens.plans import publishing, staging, training, upkeep
from ledgerlens.sources.zone import Zone
from ledgerlens.streaming.jobs import stream_monthly_summary
from tests.odd_ledger import generate_edge_case_tables
from tests.support import assert_rows, write_files, write_tables

IDS = range(200)
HEADER = "transaction_id,account_id,date,amount,transaction_type"


@pytest.fixture
def landing(tmp_path) -> str:
    tables = {
        "customers": [
            "customer_id,name,email,join_date",
            *(f"{n},,,2019-1-9" for n in IDS),
        ],
        "accounts": [
            "account_id,customer_id,account_type,balance,created_date",
            *(f"{n},{n}, savings,0," for n in IDS),
        ],
        "transactions": [
            HEADER,
            *(f"{n},{n},{date(2024, 1, 1) - timedelta(4 * n)},1.50,debit" for n in IDS),
        ],
    }
    files = {f"{name}/first.csv": "\n".join(lines) for name, lines in tables.items()}
    return write_files(tmp_path / "landing", files)


@pytest.fixture
def staged(tmp_path) -> str:
    return str(tmp_path / "staging")


@pytest.fixture
def output(spark, tmp_path) -> Zone:
    return Zone(spark, tmp_path / "output")


def test_csv_to_reports_with_streaming_and_merge(spark, landing, staged, output):
    def get_total_amount(summary_df) -> Decimal:
        return summary_df.agg(F.sum("total_amount")).first()[0]

    staging.stage_new_files(spark, landing, staged)
    assert get_total_amount(stream_monthly_summary(spark, staged, output.path)) == 300
    write_files(
        Path(landing), {"transactions/later.csv": f"{HEADER}\n200,1,2024-1-2,7,debit"}
    )
    staging.stage_new_files(spark, landing, staged)
    assert get_total_amount(stream_monthly_summary(spark, staged, output.path)) == 307

    schema = generate_edge_case_tables()["incoming_transactions"].schema
    correction = (1, datetime(2024, 1, 3), 200, 1, " 2024-1-2", Decimal(70), "debit")
    updates = pa.Table.from_pylist([dict(zip(schema.names, correction))], schema)
    upkeep.merge_transactions(
        spark,
        write_tables(Path(staged), {"incoming_transactions": updates}),
        output.path,
    )
    publishing.publish_reports(spark, staged, output.path, merged_dir=output.path)
    assert get_total_amount(output.read("monthly_summary")) == 370

    upkeep.compact_tables(spark, staged, ["transactions"])
    with pytest.raises(LedgerError, match="counted twice"):
        stream_monthly_summary(spark, staged, output.path)


def test_train_test_split_is_independent_of_id_type(spark):
    def get_splits(sql_type: str) -> list:
        ids_df = spark.range(300).select(
            F.col("id").cast(sql_type).alias("transaction_id")
        )
        return split_transactions(ids_df).select("split").collect()

    assert get_splits("smallint") == get_splits("bigint") == get_splits("string")


def test_scored_test_split_matches_held_out_count_on_downcast_tables(
    spark, landing, staged, output
):
    staging.stage_narrowed_tables(spark, landing, staged)
    scored_df = training.churn_train_and_score(spark, staged, output.path)
    held_out_count = output.read("churn_model_quality").first().test_rows
    assert scored_df.where("split = 'test'").count() == held_out_count > 0


def test_reports_on_converted_tables_with_invalid_id(spark, landing, staged, output):
    write_files(
        Path(landing), {"accounts/bad.csv": "account_id,customer_id\nA-2041,7.5"}
    )
    staging.convert_available_tables(spark, landing, staged)
    publishing.publish_reports(spark, staged, output.path)
    assert_rows(output.read("customer_averages"), *((n, Decimal("1.50")) for n in IDS))


def test_converted_tables_preserve_long_ids_and_single_class_raises(
    spark, landing, staged, output
):
    long_id = 2**60 + 1
    files = {
        "accounts/more.csv": f"account_id,customer_id\n{long_id},0\n{long_id + 1},1\n{10**20},2",
        "transactions/more.csv": f"account_id,amount\n{long_id},2.5\n3,1.005\n4.0,9",
    }
    write_files(Path(landing), files)
    with pytest.raises(SingleClassError):
        publishing.converted_tables_to_reports(
            spark, landing, staged, output.path, as_of=date(2000, 1, 1)
        )
    averages = [(n, Decimal("1.50" if n else "2.00")) for n in IDS]
    assert_rows(output.read("customer_averages"), *averages)


def test_scheduled_run_defaults_to_today_and_fails_if_training_is_skipped(
    landing, output
):
    options = [
        "--landing-dir",
        landing,
        "--output-dir",
        output.path,
        "--threshold-days",
        "1",
    ]
    assert cli.main(["--show", "0", "landing_to_reports", *options]) == 1
    assert not output.read("churn_model_outcome").first().done and not output.has(
        "churn_model"
    )
    min_inactive_days_df = output.read("customer_churn_results").agg(
        F.min("last_transaction_days_ago")
    )
    assert min_inactive_days_df.first()[0] >= (date.today() - date(2024, 1, 2)).days
