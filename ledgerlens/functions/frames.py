"""DataFrame utilities."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.errors import SchemaError


def column(name: str) -> Column:
    """Return a quoted column reference for a data-derived name that may have dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def require_columns(df: DataFrame, names: Iterable[str], table: str) -> None:
    """Raise ``SchemaError`` if any columns are missing, naming the table and each of them."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise SchemaError(f"Table {table} lacks the columns {', '.join(missing)}")


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, even if a later filter uses it.

    Predicate pushdown copies a projected expression into the filter. Spark cannot push a filter
    below the generator that produces its column; filters on other columns still reach the scan.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def add_codegen_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows, forcing all columns to be evaluated before the next operator.

    Spark compiles a chain of projections into one method. The JVM does not JIT-compile methods over
    8000 bytes, making them five times slower. Operators after this barrier get a new method.
    """
    return df.select(F.inline(F.array(F.struct("*"))))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few summary rows without starting Python workers."""
    structs = [F.struct(*map(F.lit, row)).cast(f"struct<{schema}>") for row in rows]
    values = F.array(*structs).cast(f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(values))
