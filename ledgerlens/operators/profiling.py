"""Column profiling with exact counts of null, distinct, padded and blank values."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.frames import column, create_literal_df, union_all
from ledgerlens.functions.text import strip

_COUNT_COLUMNS = ("row_count", "null_count", "distinct_count")
_TEXT_COUNT_COLUMNS = ("padded_count", "blank_count", "distinct_stripped")


class _ProfiledColumn(NamedTuple):
    """A column to profile. ``number`` is its surrogate key in shuffles."""

    number: int
    table_name: str
    column_name: str
    sql_type: str


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one profile row per table and column. Text metrics are null for non-string columns.

    Columns of the same type are profiled together. Value counts are computed first, so each
    distinct string is stripped once and skewed values are pre-aggregated before the shuffle.
    """
    columns = [
        (table_name, *field) for table_name, df in tables.items() for field in df.dtypes
    ]
    profiled_columns = [
        _ProfiledColumn(index, *info) for index, info in enumerate(columns)
    ]
    profiles = []
    for sql_type in sorted({col.sql_type for col in profiled_columns}):
        same_type_columns = [
            col for col in profiled_columns if col.sql_type == sql_type
        ]
        value_counts = (
            _unpivot_columns(tables, same_type_columns)
            .groupBy("number", "value")
            .count()
        )
        profiles.append(
            _profile_text(value_counts)
            if sql_type == "string"
            else _profile_values(value_counts)
        )

    # Empty tables produce no unpivoted rows, so list every column and default its counts to zero.
    columns_df = create_literal_df(
        profiles[0].sparkSession,
        profiled_columns,
        "number int, table_name string, column_name string, sql_type string",
    )
    zero_for_text = F.when(F.col("sql_type") == "string", 0)
    return columns_df.join(union_all(profiles), "number", "left").select(
        "table_name",
        "column_name",
        *[F.coalesce(name, F.lit(0)).alias(name) for name in _COUNT_COLUMNS],
        *[F.coalesce(name, zero_for_text).alias(name) for name in _TEXT_COUNT_COLUMNS],
        "max_length",
    )


def _unpivot_columns(
    tables: Mapping[str, DataFrame], columns: Sequence[_ProfiledColumn]
) -> DataFrame:
    def unpivot_table(table_name: str) -> DataFrame:
        structs = [
            F.struct(
                F.lit(col.number).alias("number"),
                column(col.column_name).alias("value"),
            )
            for col in columns
            if col.table_name == table_name
        ]
        return tables[table_name].select(F.inline(F.array(*structs)))

    return union_all(map(unpivot_table, sorted({col.table_name for col in columns})))


def _profile_values(value_counts: DataFrame) -> DataFrame:
    null_text_metrics = {
        name: F.lit(None).cast("bigint") for name in _TEXT_COUNT_COLUMNS
    }
    return (
        value_counts.groupBy("number")
        .agg(*_value_count_aggs())
        .withColumns(null_text_metrics | {"max_length": F.lit(None).cast("int")})
    )


def _profile_text(value_counts: DataFrame) -> DataFrame:
    stripped = F.col("stripped")
    return (
        value_counts.withColumn("stripped", strip(F.col("value")))
        .groupBy("number", "stripped")
        .agg(
            *_value_count_aggs(),
            _count_rows_where(F.col("value") != stripped).alias("padded_count"),
            _count_rows_where(stripped == "").alias("blank_count"),
        )
        .groupBy("number")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in (*_COUNT_COLUMNS, "padded_count", "blank_count")
            ],
            F.count_if(stripped != "").alias("distinct_stripped"),
            F.max(F.length(stripped)).alias("max_length"),
        )
    )


def _value_count_aggs() -> list[Column]:
    return [
        F.sum("count").alias("row_count"),
        _count_rows_where(F.col("value").isNull()).alias("null_count"),
        F.count("value").alias("distinct_count"),
    ]


def _count_rows_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("count")).otherwise(0))
