"""Jobs with exact results match their reference SQL on sample, edge-case, empty and typed data."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.cli import discover_jobs
from ledgerlens.operators.cleaning import clean
from ledgerlens.plans import (
    balances_sql,
    churn_sql,
    nightly_sql,
    publishing_sql,
    quality_sql,
    reports_sql,
    risk_sql,
    upkeep_sql,
)
from ledgerlens.schemas import LEDGER_TABLES, TRANSACTIONS
from ledgerlens.sources.ledger import read_staged
from ledgerlens.sources.zone import Zone
from tests.odd_ledger import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    write_tables,
    written_plans,
)

MODULES = (
    balances_sql,
    churn_sql,
    nightly_sql,
    publishing_sql,
    quality_sql,
    reports_sql,
    risk_sql,
    upkeep_sql,
)
SQL_BY_JOB = {
    name.lower(): sql
    for module in MODULES
    for name, sql in vars(module).items()
    if name.lower() in discover_jobs()
}

parametrize_jobs = pytest.mark.parametrize("name", SQL_BY_JOB)


@parametrize_jobs
def test_matches_sql_on_sample_ledger(spark, sample_dir, name):
    with written_plans() as plans:
        result = discover_jobs()[name](spark, sample_dir)
    assert_matches_sql(result, SQL_BY_JOB[name], sample_dir)
    plan = "".join([*plans, get_physical_plan(result)])
    assert not [node for node in ("Python", "Cartesian", "NestedLoop") if node in plan]


@parametrize_jobs
def test_matches_sql_on_edge_cases(spark, odd_dir, configure, name):
    configure("spark.sql.session.timeZone", "Pacific/Kiritimati")
    configure("spark.sql.ansi.enabled", "false")
    assert_matches_sql(discover_jobs()[name](spark, odd_dir), SQL_BY_JOB[name], odd_dir)


@parametrize_jobs
def test_matches_sql_on_edge_cases_with_hot_key_splitting(
    spark, odd_dir, as_if_large, name
):
    assert_matches_sql(discover_jobs()[name](spark, odd_dir), SQL_BY_JOB[name], odd_dir)


@parametrize_jobs
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(
        discover_jobs()[name](spark, empty_dir), SQL_BY_JOB[name], empty_dir
    )


@pytest.fixture(scope="module")
def typed_dir(spark, odd_dir, tmp_path_factory) -> str:
    """Return a directory with the edge-case ledger as typed staging tables, plus its raw feeds."""
    feeds = {
        name: table
        for name, table in generate_edge_case_tables().items()
        if name.startswith("incoming")
    }
    zone = Zone(spark, write_tables(tmp_path_factory.mktemp("typed"), feeds))
    for spec in LEDGER_TABLES:
        typed_df = clean(read_staged(spark, odd_dir, spec), spec)
        zone.publish(
            spec.name,
            typed_df.withColumns({"file_name": F.lit("a"), "line_no": F.lit(2)}),
        )
    return zone.path


@pytest.mark.parametrize(
    "name",
    [
        "customer_churn_results",
        "dedupe_transactions",
        "enriched_ledger",
        "high_risk_transactions",
        "refresh_monthly_summary",
        "running_balances_signed",
        "upsert_accounts",
    ],
)
def test_matches_sql_on_typed_ledger(spark, odd_dir, typed_dir, name):
    assert_matches_sql(
        discover_jobs()[name](spark, typed_dir), SQL_BY_JOB[name], odd_dir
    )


@pytest.mark.parametrize("name", ["append_batches", "merge_transactions"])
def test_raw_batches_are_cleaned_when_loaded_into_typed_ledger(
    spark, odd_dir, typed_dir, name
):
    expected = clean(discover_jobs()[name](spark, odd_dir), TRANSACTIONS)
    assert_rows(
        discover_jobs()[name](spark, typed_dir).select(*expected.columns),
        *expected.collect()
    )
