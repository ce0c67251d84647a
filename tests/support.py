"""Helpers for building test inputs and comparing DataFrames to expected rows or DuckDB results."""

import os
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlens.session import build_session

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def create_local_session() -> SparkSession:
    """Create a local SparkSession for tests."""
    settings = {
        "spark.driver.memory": "3g",
        # Test tables are tiny, so JIT-optimizing generated code would cost more than running it.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("local[*]", settings)
    spark.sparkContext.setLogLevel("FATAL")
    return spark


def get_data_dir(name: str) -> str:
    """Return the path of a shared test data directory, such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def create_df(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from tuples. Decimals and dates may be passed as strings."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    columns = []
    for index, field in enumerate(arrow_schema):
        values = [row[index] for row in rows]
        if pa.types.is_decimal(field.type) or pa.types.is_temporal(field.type):
            strings = [None if value is None else str(value) for value in values]
            columns.append(pa.array(strings, pa.string()).cast(field.type))
        else:
            columns.append(pa.array(values, field.type))
    return spark.createDataFrame(pa.table(columns, schema=arrow_schema), schema)


def write_tables(data_dir: Path, tables: Mapping[str, pa.Table], parts: int = 1) -> str:
    """Append to the tables in ``data_dir`` as Parquet part files that sort after existing ones."""
    for name, table in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        for part in split_table(table, parts):
            part_index = len(list(table_dir.iterdir()))
            temp_path = table_dir / "_unfinished"
            pq.write_table(part, temp_path)
            os.utime(temp_path, (part_index + 1, part_index + 1))
            temp_path.rename(table_dir / f"part-{part_index:03d}.parquet")
    return str(data_dir)


def split_table(table: pa.Table, parts: int) -> list[pa.Table]:
    """Split a table into contiguous slices of roughly equal size."""
    size = -(-len(table) // parts)
    return [table.slice(index * size, size) for index in range(parts)]


def write_files(base_dir: Path, files: Mapping[str, str]) -> str:
    """Write text files under ``base_dir`` without newline translation."""
    for name, text in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(text.encode())
    return str(base_dir)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every Parquet write inside the ``with`` block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        execution = writer._df._jdf.queryExecution()
        plans.append(
            writer._spark._jvm.PythonSQLUtils.explainString(execution, "formatted")
        )
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        yield plans


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query over the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(files)).create_view(table_path.stem)
    return connection.sql(sql)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB result, ignoring row order."""
    expected = run_sql(sql, data_dir)
    types = [str(sql_type).lower() for sql_type in expected.types]
    expected_dtypes = list(zip(expected.columns, map(_SPARK_TYPES.get, types, types)))
    assert df.dtypes == expected_dtypes, f"{df.dtypes} differ from {expected_dtypes}"
    assert_rows(df, *expected.fetchall())


def assert_rows(df: DataFrame, *expected: tuple) -> None:
    """Assert that ``df`` has exactly the expected rows, including duplicates, in any order."""
    actual_counts = _to_multiset(df.collect())
    expected_counts = _to_multiset(expected)
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert (
        not extra and not missing
    ), f"{len(extra)} unexpected rows: {extra[:5]}; {len(missing)} lacking: {missing[:5]}"


def _to_multiset(rows) -> Counter:
    return Counter(
        tuple(round(value, 8) if isinstance(value, float) else value for value in row)
        for row in rows
    )
