"""Tests for staging CSV files. All customer records and malformed lines are synthetic."""

import gzip
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerlens import cli
from ledgerlens.errors import (
    LedgerError,
    MalformedInputError,
    MissingInputError,
    ReconciliationError,
    SchemaError,
)
from ledgerlens.operators import records
from ledgerlens.operators.column_types import infer_types, narrow_types
from ledgerlens.plans import staging
from ledgerlens.sources.csv_tables import read_csv, read_csv_tables
from ledgerlens.sources.landing import LandingTable
from ledgerlens.sources.zone import Zone
from ledgerlens.streaming.jobs import stream_stage_table
from tests.stops import stopped_at_commit
from tests.support import (
    assert_rows,
    create_df,
    get_physical_plan,
    write_files,
    written_plans,
)

HEADER = "transaction_id,account_id,date,amount,transaction_type"

FILES = {
    "customers.csv": '"customer_id","name","email"\n" 1 "," Ann ""A"", Jr. ","NA"\n',
    "accounts/all.csv": "account_id,customer_id,account_type,balance,created_date\n"
    "12,1, savings,-3,9/3/2021\n",
    "transactions/a.csv": f"{HEADER}\n"
    '"  7 ","12   "," 2021-03-09  ","   250.5"," credit "\n\n"8","1\n',
    "transactions/b 100%+[x].csv": '" amount ",transaction_id,branch\n"1,204.50",9,4\n1,2\n',
    "transactions/c.csv": "amount,amount \n1,2\n",
    "transactions/d.csv": f"{HEADER}\n",
}
STAGED_ROWS = [
    (7, 12, date(2021, 3, 9), Decimal("250.50"), "credit", None, "a.csv", 2),
    (9, None, None, None, None, "4", "b 100%+[x].csv", 2),
]
STAGED_COLUMNS = [*HEADER.split(","), "branch", "file_name", "line_no"]


@pytest.fixture
def landing(tmp_path) -> str:
    return write_files(tmp_path / "landing zone", FILES)


@pytest.fixture
def zone(spark, tmp_path) -> Zone:
    return Zone(spark, tmp_path / "staging")


def get_column_types(df) -> list[str]:
    return [sql_type for _, sql_type in df.dtypes]


def test_staging_uses_per_file_headers_and_quarantines_malformed_lines(
    spark, landing, zone
):
    assert_rows(
        staging.landing_to_staging(spark, landing, zone.path),
        ("customers", 1, 1, 0, 1, 3, 4, False),
        ("accounts", 1, 1, 0, 1, 5, 5, True),
        ("transactions", 4, 5, 3, 2, 6, 6, False),
    )
    assert_rows(
        zone.read("customers"), (1, 'Ann "A", Jr.', None, None, "customers.csv", 2)
    )
    assert_rows(
        zone.read("accounts"), (12, 1, "savings", -3, date(2021, 3, 9), "all.csv", 2)
    )
    assert_rows(zone.read("transactions"), *STAGED_ROWS)
    assert_rows(
        zone.read("transactions_quarantine"),
        ("a.csv", 4, '"8","1', "broken quoting"),
        ("b 100%+[x].csv", 3, "1,2", "wrong number of fields"),
        ("c.csv", 2, "1,2", "unusable header"),
    )


def test_whitespace_is_preserved_when_trimming_is_disabled(spark, landing):
    staged_df = staging.stage_table(spark, landing, "transactions", trim_values=False)
    assert_rows(
        staged_df.select("transaction_id", "transaction_type"),
        (7, " credit "),
        (9, None),
    )


def test_missing_table_fails_staging_before_any_write(spark, tmp_path, zone):
    landing = write_files(
        tmp_path / "partial", {"customers.csv": FILES["customers.csv"]}
    )
    with pytest.raises(MissingInputError, match="accounts"):
        staging.landing_to_staging(spark, landing, zone.path)
    assert not Path(zone.path).exists()


def test_load_with_row_count_mismatch_is_not_published(
    spark, landing, zone, monkeypatch
):
    monkeypatch.setattr(records, "typed_columns", lambda raw_df, spec: raw_df.limit(1))
    with pytest.raises(ReconciliationError):
        staging.stage_table(spark, landing, "transactions", zone.path)
    assert zone.names() == []


def test_lines_are_numbered_across_splits_and_part_files_without_shuffle(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 300)
    configure("spark.sql.files.openCostInBytes", 1)
    csv_text = "n\n" + "".join(f"{number}\n" for number in range(2, 500))
    files = {
        "t/whole.csv": csv_text,
        "t/cut.csv/part-0": csv_text,
        "t/cut.csv/part-1": "500",
    }
    landing_data = LandingTable(spark, write_files(tmp_path, files), "t").read()
    assert_rows(landing_data.files.drop("header"), ("whole.csv", 498), ("cut.csv", 499))
    assert (
        landing_data.lines.where(
            F.col("line") == F.col("line_no").cast("string")
        ).count()
        == 997
    )
    assert ") Exchange" not in get_physical_plan(landing_data.lines)


def test_files_in_partition_directories_use_their_own_headers(spark, tmp_path):
    files = {
        "customers/day=1/a.csv": "customer_id,name\n1,x\n",
        "customers/day=1/b.csv": "name,customer_id\ny,2\n",
    }
    staged_df = stream_stage_table(
        spark, write_files(tmp_path / "all.csv", files), "customers"
    )
    assert_rows(
        staged_df.select("customer_id", "file_name"),
        (1, "day=1/a.csv"),
        (2, "day=1/b.csv"),
    )


def test_staging_handles_crlf_bom_and_gzip(spark, tmp_path):
    landing = write_files(
        tmp_path, {"customers/a.csv": '\N{BOM}"customer_id"\r\n"1"\r\n\r\n'}
    )
    (tmp_path / "customers/b.csv.gz").write_bytes(
        gzip.compress(b"customer_id\n2\ncustomer_id\n")
    )
    staged_df = staging.stage_table(spark, landing, "customers")
    assert_rows(staged_df.select("customer_id"), (1,), (2,), (None,))


def test_conversion_skips_missing_table_without_mislabelling_next_table(
    spark, landing, zone
):
    requested_tables = ["accounts", "branches", "customers"]
    summary_df = staging.convert_available_tables(
        spark, landing, zone.path, tables=requested_tables
    )
    assert_rows(
        summary_df.drop("column_names"),
        ("accounts", "converted", 1, 5),
        ("branches", "missing", None, None),
        ("customers", "converted", 1, 3),
    )
    assert_rows(zone.read("customers"), (1, ' Ann "A", Jr. ', None, "customers.csv", 2))


def test_csv_tables_can_be_read_without_staging(spark, landing):
    paths = [f"{landing}/accounts", f"{landing}/gone.csv", f"{landing}/customers.csv"]
    with pytest.raises(FileNotFoundError, match="gone.csv"):
        read_csv_tables(spark, paths)
    tables = read_csv_tables(spark, paths, skip_missing=True)
    assert list(tables) == paths[::2]
    assert_rows(tables[paths[0]], (12, 1, "savings", -3, "9/3/2021"))
    assert_rows(tables[paths[2]], (1, 'Ann "A", Jr.', None))
    with pytest.raises(MalformedInputError, match="Line 4 of a.csv: broken quoting"):
        read_csv(spark, f"{landing}/transactions/a.csv")


def test_single_value_can_widen_inferred_type(spark):
    rows = [(" 1", "1", "1", "1", None), ("-2 ", "1.5", "9" * 20, "1e3", None)]
    inferred_df = infer_types(
        create_df(spark, "a string, b string, c string, d string, e string", *rows)
    )
    assert get_column_types(inferred_df) == [
        "bigint",
        "double",
        "double",
        "string",
        "double",
    ]


def test_type_narrowing_is_lossless_unless_tolerance_is_set(spark):
    rows = [(-128, 128, -32769, 2**31, 0.25, 262144.01), (127, 0, 0, 0, None, 1.0)]
    df = create_df(spark, "a long, b long, c long, d long, e double, f double", *rows)
    narrowed_df = narrow_types(df)
    assert get_column_types(narrowed_df) == [
        "tinyint",
        "smallint",
        "int",
        "bigint",
        "float",
        "double",
    ]
    assert_rows(narrowed_df, *rows)
    assert dict(narrow_types(df, tolerance=0.02).dtypes)["f"] == "float"


def test_narrowed_tables_are_stored_with_reported_types(spark, landing, zone):
    summary_df = staging.stage_narrowed_tables(
        spark, landing, zone.path, tables=["accounts"]
    )
    stored_df = zone.read("accounts").drop(*records.PROVENANCE_COLUMNS)
    assert_rows(summary_df.select("column_name", "stored_type"), *stored_df.dtypes)
    assert dict(stored_df.dtypes)["balance"] == "tinyint"


def test_type_narrowing_fails_on_missing_file_or_changed_value(
    spark, landing, zone, monkeypatch
):
    with pytest.raises(MissingInputError, match="gone.csv"):
        staging.stage_narrowed_tables(
            spark, landing, required_files=["accounts/gone.csv"]
        )
    monkeypatch.setattr(staging, "narrow_types", lambda df, leave: df.replace(-3, 0))
    with pytest.raises(ReconciliationError):
        staging.stage_narrowed_tables(spark, landing, zone.path, tables=["accounts"])
    assert zone.names() == []


def test_resumed_staging_loads_each_file_exactly_once(spark, landing, zone):
    with stopped_at_commit(4):
        staging.stage_new_files(spark, landing, zone.path, files_per_commit=1)
    file_log_df = staging.stage_new_files(spark, landing, zone.path)
    totals_df = file_log_df.agg(
        F.count("*"), F.sum("staged_rows"), F.sum("quarantined_rows")
    )
    assert_rows(totals_df, (6, 4, 3))
    assert_rows(zone.read("transactions").select(STAGED_COLUMNS), *STAGED_ROWS)
    assert zone.read("transactions_quarantine").count() == 3

    paths_before = set(Path(zone.path).rglob("*"))
    staging.stage_new_files(spark, landing, zone.path)
    assert set(Path(zone.path).rglob("*")) == paths_before


@pytest.mark.parametrize("after", [False, True])
def test_staging_stream_resumes_and_treats_headers_as_case_sensitive(
    spark, landing, zone, after
):
    with stopped_at_commit(1, after=after):
        stream_stage_table(spark, landing, "transactions", zone.path)
    write_files(Path(landing), {"transactions/e.csv": "Branch\n5\n"})
    staged_df = stream_stage_table(spark, landing, "transactions", zone.path)
    assert_rows(
        staged_df.where("Branch_2 IS NULL").select(STAGED_COLUMNS), *STAGED_ROWS
    )
    assert_rows(
        staged_df.where("file_name = 'e.csv'").select("branch", "Branch_2"), (None, "5")
    )


def test_staging_stream_reads_single_file_table(spark, landing):
    assert_rows(
        stream_stage_table(spark, landing, "customers").select("customer_id"), (1,)
    )


@pytest.mark.parametrize(
    ("line", "strict", "fault", "staged"),
    [
        ("1,2,2020-1-1,NA,debit", True, ("amount", "missing", None), True),
        (
            "1,2,2020-1-1,5, Debit",
            True,
            ("transaction_type", "invalid", "Debit"),
            False,
        ),
        (
            "1,2,2020-1-1,5, Debit",
            False,
            ("transaction_type", "invalid", "Debit"),
            True,
        ),
        ("1,2", True, ("*", "malformed", "1,2"), False),
    ],
)
def test_only_errors_block_strict_load(tmp_path, zone, line, strict, fault, staged):
    landing = write_files(tmp_path, {"transactions/f": f"{HEADER}\n{line}\n"})
    options = [
        "--data-dir",
        landing,
        "--output-dir",
        zone.path,
        *["--no-strict"] * (not strict),
    ]
    assert cli.main(["--show", "0", "validate_landing_transactions", *options]) == (
        not staged
    )
    assert zone.read("transactions_load_outcome").first().done == staged
    assert_rows(zone.read("transactions_faults"), ("f", 2, *fault))
    assert zone.has("transactions") == staged


def test_stream_resumed_with_smaller_batches_stages_every_file(spark, tmp_path, zone):
    files = {
        f"transactions/{n}.csv": f"{HEADER}\n{n},1,2020-1-1,5,debit\n" for n in range(6)
    }
    landing = write_files(tmp_path / "landing", files)
    with stopped_at_commit(1):
        stream_stage_table(spark, landing, "transactions", zone.path)
    staged_df = stream_stage_table(
        spark, landing, "transactions", zone.path, files_per_batch=2
    )
    assert_rows(staged_df.select("transaction_id"), *zip(range(6)))


parametrize_staging_methods = pytest.mark.parametrize(
    "stage",
    [
        staging.stage_table,
        stream_stage_table,
        lambda spark, landing, _, staging_dir: staging.stage_new_files(
            spark, landing, staging_dir
        ),
    ],
    ids=["whole", "stream", "new files"],
)


@parametrize_staging_methods
def test_hidden_files_are_rejected_and_listed_in_error(spark, landing, zone, stage):
    write_files(
        Path(landing),
        {"transactions/_late.csv": HEADER, "transactions/x/.a.csv": HEADER},
    )
    with pytest.raises(LedgerError, match=r"_late\.csv, x/\.a\.csv"):
        stage(spark, landing, "transactions", zone.path)
    assert not zone.has("transactions")


@parametrize_staging_methods
def test_empty_file_is_recorded_and_success_marker_is_ignored(
    spark, landing, zone, stage
):
    write_files(
        Path(landing), {"transactions/no rows.csv": "", "transactions/_SUCCESS": ""}
    )
    stage(spark, landing, "transactions", zone.path)
    empty_files_df = zone.read("transactions_files").where("data_lines = 0")
    assert_rows(
        empty_files_df.select("file_name", "staged_rows"),
        ("d.csv", 0),
        ("no rows.csv", 0),
    )


def test_column_limit_error_lists_offending_files(spark, landing, configure):
    configure(records.MAX_COLUMNS_CONF, 8)
    write_files(Path(landing), {"transactions/headless.csv": "1,2,3\n4,5,6\n"})
    with pytest.raises(SchemaError, match="more than 8 columns.*headless.csv"):
        staging.stage_table(spark, landing, "transactions")


def test_files_are_indexed_once_and_parsed_once(spark, landing):
    with written_plans() as plans:
        staging.stage_table(spark, landing, "transactions")
    assert sum(plan.count(") Scan text") for plan in plans) == 2


def test_column_found_only_in_malformed_lines_is_not_stored(spark, tmp_path, zone):
    files = {
        "transactions/a.csv": "Note,amount\n1\n",
        "transactions/b.csv": "amount,note\n2,x\n",
    }
    staging.stage_table(
        spark, write_files(tmp_path / "landing", files), "transactions", zone.path
    )
    stored_df = spark.read.parquet(zone.location("transactions"))
    assert stored_df.columns == [
        *HEADER.split(","),
        "note",
        *records.PROVENANCE_COLUMNS,
    ]
    assert_rows(stored_df.select("note"), ("x",))
