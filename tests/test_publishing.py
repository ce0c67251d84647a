"""Tests for report publishing, the nightly pipeline and the CLI."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from ledgerlens import cli
from ledgerlens.errors import MissingInputError, SchemaError
from ledgerlens.models.classifier import ChurnClassifier
from ledgerlens.plans import publishing, publishing_sql, reports, reports_sql, upkeep
from ledgerlens.sources.zone import Zone
from tests.odd_ledger import generate_edge_case_tables
from tests.stops import stopped_at_commit
from tests.support import assert_matches_sql, assert_rows, write_files, write_tables


@pytest.fixture
def zone(spark, tmp_path) -> Zone:
    return Zone(spark, tmp_path / "reports")


def test_reports_support_sorting_and_display_names(spark, odd_dir):
    months = reports.monthly_summary(
        spark, odd_dir, ordered=True, headings=True
    ).collect()
    assert [row["Month"] for row in months] == sorted(row["Month"] for row in months)
    totals = reports.customer_type_totals(spark, odd_dir, ordered=True).collect()
    assert totals == sorted(totals)
    averages = reports.customer_averages(spark, odd_dir, headings=True)
    assert averages.columns == ["Customer ID", "Average Transaction Amount"]


def test_strict_mode_failure_preserves_previous_report(spark, odd_dir, zone):
    reports.monthly_summary(spark, odd_dir, zone.path)
    with pytest.raises(Exception, match="Unreadable date"):
        reports.monthly_summary(spark, odd_dir, zone.path, strict=True)
    assert_matches_sql(
        zone.read("monthly_summary"), reports_sql.MONTHLY_SUMMARY, odd_dir
    )


def test_publish_is_atomic_and_succeeds_on_retry(spark, odd_dir, zone):
    with stopped_at_commit(1):
        publishing.publish_reports(spark, odd_dir, zone.path)
    assert zone.names() == []
    control_totals = publishing.publish_reports(spark, odd_dir, zone.path)
    assert_matches_sql(control_totals, publishing_sql.PUBLISH_REPORTS, odd_dir)
    assert all(
        zone.read(row.report).count() == row.row_count
        for row in control_totals.collect()
    )


def test_missing_tables_and_columns_raise_before_any_write(spark, tmp_path, zone):
    tables = generate_edge_case_tables()
    customers = tables.pop("ledger_customers")
    data_dir = write_tables(tmp_path, tables)
    with pytest.raises(MissingInputError, match="customers"):
        publishing.publish_reports(spark, data_dir, zone.path)
    write_tables(tmp_path, {"ledger_customers": customers.drop_columns("join_date")})
    with pytest.raises(SchemaError, match="customers lacks the columns join_date"):
        publishing.publish_reports(spark, data_dir, zone.path)
    assert not Path(zone.path).exists()


def test_end_to_end_pipeline_publishes_reports_and_model_after_failure(
    spark, tmp_path, zone
):
    ids, as_of = range(60), date(2024, 1, 1)
    tables = {
        "customers": [
            "customer_id,join_date",
            *(f"{n},2019-1-{n % 28 + 1}" for n in ids),
        ],
        "accounts": [
            "account_id,customer_id,account_type",
            *(f"{n},{n}, savings" for n in ids),
        ],
        "transactions": [
            "transaction_id,account_id,date,amount,transaction_type",
            *(f"{n},{n},{as_of - timedelta(15 * n)}, {n}.0 ,debit" for n in ids),
        ],
    }
    files = {f"{name}.csv": "\n".join(lines) for name, lines in tables.items()}
    zone_dirs = (
        write_files(tmp_path / "landing", files),
        str(tmp_path / "staging"),
        zone.path,
    )
    with stopped_at_commit(2):
        publishing.landing_to_reports(spark, *zone_dirs, as_of=as_of)
    totals = publishing.landing_to_reports(spark, *zone_dirs, as_of=as_of)

    assert_rows(totals, *[(n, "savings", "debit", n) for n in ids])
    scored = ChurnClassifier.load(zone, "churn_model").predict(
        zone.read("customer_churn_results")
    )
    assert scored.where("prediction = churn").count() >= 58


@pytest.mark.parametrize(
    ("options", "suffix"), [({}, "gz"), ({"compression": "snappy"}, "snappy")]
)
def test_archive_month_partition_is_readable_independently(
    spark, odd_dir, zone, options, suffix
):
    summary = upkeep.archive_by_month(spark, odd_dir, zone.path, **options)
    partition_dir = Path(zone.location("transaction_archive")) / "month=2020-02"
    assert len(list(partition_dir.glob(f"*.{suffix}.parquet"))) == 1
    assert (
        spark.read.parquet(str(partition_dir)).count()
        == summary.where("month = '2020-02'").first()[1]
    )


def test_cli_runs_job_with_typed_options(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "result")
    options = [
        "--data-dir",
        odd_dir,
        "--as-of",
        "2030-01-01",
        "--thresholds",
        "5",
        "9000",
    ]
    assert cli.main(["--save", output_path, "churn_class_counts", *options]) == 0
    classes = spark.read.parquet(output_path).select(
        "threshold_days", "churn", "trainable"
    )
    assert_rows(classes, (5, 0, True), (5, 1, True), (9000, 0, False))


def test_cli_logs_error_and_fails_on_missing_input(spark, tmp_path, caplog):
    assert cli.main(["monthly_summary", "--data-dir", str(tmp_path), "--strict"]) == 1
    assert "There is no table ledger_transactions" in caplog.text


def test_readme_documents_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in cli.discover_jobs() if f"`{name}`" not in readme] == []
