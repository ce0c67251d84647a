"""Type inference for string columns and numeric downcasting. Both scan all values, not a sample."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.frames import column
from ledgerlens.functions.numbers import is_plain_decimal, parse_integer
from ledgerlens.functions.text import strip
from ledgerlens.operators.records import clean_fields, split_lines

# Spark's signed integer types and their widths in bits.
_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}


def inferred_type(value: Column) -> Column:
    """Aggregate trimmed values to the first type that fits all: ``bigint``, ``double``, ``string``.

    Dates remain strings, and a column with no non-null values is inferred as ``double``.
    """
    return (
        F.when(F.count(value) == 0, "double")
        .when(F.count(parse_integer(value)) == F.count(value), "bigint")
        .when(F.bool_and(is_plain_decimal(value)), "double")
        .otherwise("string")
    )


def infer_types_by_file(lines: DataFrame) -> DataFrame:
    """Infer the column types of each source file from its well-formed lines."""
    cells = (
        split_lines(lines)
        .where("well_formed")
        .select("file_name", "names", F.posexplode("fields").alias("index", "value"))
        .select("file_name", F.get("names", "index").alias("column_name"), "value")
    )
    return (
        clean_fields(cells, ["value"])
        .groupBy("file_name", "column_name")
        .agg(
            F.count("value").alias("value_count"),
            F.count_if(F.col("value").isNull()).alias("null_count"),
            inferred_type(F.col("value")).alias("inferred_type"),
        )
    )


def lossless_type(value: Column) -> Column:
    """Like ``inferred_type``, but fall back to ``string`` if a double could lose precision."""
    inferred = inferred_type(value)
    fits_double = F.bool_and(value.rlike(r"\.[0-9]{1,2}\z") & (F.length(value) <= 16))
    return F.when((inferred != "double") | fits_double, inferred).otherwise("string")


def infer_types(
    df: DataFrame, *, leave: Collection[str] = (), lossless: bool = False
) -> DataFrame:
    """Cast string columns that contain only numbers, ignoring padding, to numeric types."""
    string_cols = [
        name for name, sql_type in df.drop(*leave).dtypes if sql_type == "string"
    ]
    infer_type = lossless_type if lossless else inferred_type
    types = _collect_aggregates(
        df, {name: infer_type(strip(column(name))) for name in string_cols}
    )
    numeric_types = {
        name: sql_type for name, sql_type in types.items() if sql_type != "string"
    }
    return df.withColumns(
        {name: strip(column(name)).cast(numeric_types[name]) for name in numeric_types}
    )


def narrow_types(
    df: DataFrame, tolerance: float = 0.0, *, leave: Collection[str] = ()
) -> DataFrame:
    """Downcast each numeric column to the smallest type that fits all its values.

    A double is cast to float only if no value changes by more than ``tolerance``. The default
    allows no precision loss, since a float cannot represent even 262144.01 to the cent.
    """
    type_aggs = {}
    for name, sql_type in df.drop(*leave).dtypes:
        if sql_type in _INTEGER_BITS:
            type_aggs[name] = _smallest_integer_type(column(name), sql_type)
        elif sql_type == "double":
            type_aggs[name] = _smallest_float_type(column(name), tolerance)
    types = _collect_aggregates(df, type_aggs)
    return df.withColumns({name: column(name).cast(types[name]) for name in types})


def _smallest_integer_type(value: Column, current_type: str) -> Column:
    candidates = [
        F.when(
            (F.min(value) >= -(2 ** (bits - 1)))
            & (F.max(value) <= 2 ** (bits - 1) - 1),
            name,
        )
        for name, bits in _INTEGER_BITS.items()
    ]
    return F.coalesce(*candidates, F.lit(current_type))


def _smallest_float_type(value: Column, tolerance: float) -> Column:
    round_tripped = value.cast("float").cast("double")
    within_tolerance = (round_tripped == value) | (
        F.abs(round_tripped - value) <= tolerance
    )
    return F.when(F.bool_and(within_tolerance), "float").otherwise("double")


def _collect_aggregates(df: DataFrame, aggregates: Mapping[str, Column]) -> dict:
    """Compute one aggregate per column in a single pass."""
    if not aggregates:
        return {}
    aliased = [
        value.alias(f"_{index}") for index, value in enumerate(aggregates.values())
    ]
    return dict(zip(aggregates, df.agg(*aliased).first()))
