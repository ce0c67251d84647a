"""Parse raw CSV lines into typed rows.

A data line is *malformed* unless it and its file's header are valid records with the same field
count and the stripped header names are unique. Columns are matched by name per file, so input files
may reorder, omit or add columns.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.errors import SchemaError
from ledgerlens.functions.csv import (
    is_fully_parsed,
    extract_leading_fields,
    unquote,
    normalize_header,
)
from ledgerlens.functions.frames import (
    column,
    add_codegen_barrier,
    with_column_no_pushdown,
)
from ledgerlens.functions.text import is_null_marker, strip
from ledgerlens.operators.cleaning import SQL_TYPES, cast_from_text
from ledgerlens.schemas import ColumnKind, TableSpec

PROVENANCE_COLUMNS = ("file_name", "line_no")

# Column metadata key that stores the source header name.
HEADER = "header"

# Column holding a malformed line and its rejection reason. Null for well-formed lines.
MALFORMED = "_malformed"

# Session config key and default for the maximum number of distinct header names per load.
# Exceeding the limit indicates that some files are missing their header row.
MAX_COLUMNS_CONF = "spark.ledgerlens.maxColumns"
DEFAULT_MAX_COLUMNS = 10_000


def split_lines(lines: DataFrame) -> DataFrame:
    """Split each data line into ``fields`` and add a ``well_formed`` flag."""
    fields = F.col("fields")
    matches_header = F.col("names").isNotNull() & (F.size(fields) == F.size("names"))
    return with_column_no_pushdown(
        lines, "fields", extract_leading_fields(F.col("line"))
    ).withColumn("well_formed", matches_header & is_fully_parsed(fields, F.col("line")))


def get_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the raw malformed lines, each with its rejection ``reason``."""
    rejected = split_lines(lines).where(~F.col("well_formed"))
    return rejected.select(*PROVENANCE_COLUMNS, "line", _malformed_reason())


def _malformed_reason() -> Column:
    return (
        F.when(F.col("names").isNull(), "unusable header")
        .when(~is_fully_parsed(F.col("fields"), F.col("line")), "broken quoting")
        .otherwise("wrong number of fields")
        .alias("reason")
    )


def clean_fields(
    rows: DataFrame, field_cols: Iterable[str], *, keep_padding: bool = False
) -> DataFrame:
    """Unquote the given columns, strip them unless ``keep_padding``, and map null markers to null.

    Each step references its input several times, so nesting them would blow up the expression size.
    """
    for step in (
        (unquote, _padded_value) if keep_padding else (unquote, strip, _stripped_value)
    ):
        rows = add_codegen_barrier(rows).withColumns(
            {name: step(F.col(name)) for name in field_cols}
        )
    return add_codegen_barrier(rows)


def _stripped_value(text: Column) -> Column:
    return F.when(~is_null_marker(text), text)


def _padded_value(text: Column) -> Column:
    return F.when(~is_null_marker(strip(text)), text)


def parse_text_columns(
    lines: DataFrame, header_mapping: Mapping[str, str], *, keep_padding: bool = False
) -> DataFrame:
    """Parse well-formed lines into one string column per header name, then provenance columns."""
    parsed = parse_lines(lines, header_mapping, keep_padding=keep_padding)
    return parsed.where(F.isnull(MALFORMED)).drop(MALFORMED)


def parse_lines(
    lines: DataFrame, header_mapping: Mapping[str, str], *, keep_padding: bool = False
) -> DataFrame:
    """Parse lines into string columns in a single pass, capturing malformed lines in MALFORMED."""
    is_well_formed = F.col("well_formed")
    fields = {
        f"value_{n}": F.when(is_well_formed, _field_by_header(header))
        for n, header in enumerate(header_mapping)
    }
    malformed = F.when(~is_well_formed, F.struct("line", _malformed_reason())).alias(
        MALFORMED
    )
    extracted = (
        split_lines(lines)
        .withColumns(fields)
        .select(*fields, *PROVENANCE_COLUMNS, malformed)
    )
    cleaned = clean_fields(extracted, fields, keep_padding=keep_padding)
    output_cols = [
        F.col(temp_name).alias(name, metadata={HEADER: header})
        for temp_name, (header, name) in zip(fields, header_mapping.items())
    ]
    return cleaned.select(*output_cols, *PROVENANCE_COLUMNS, MALFORMED)


def typed_columns(text: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast id, money and date columns to their declared types. Unparseable values become null."""
    casts = {
        name: cast_from_text(column(name), kind)
        for name, kind in spec.columns.items()
        if kind is not ColumnKind.TEXT
    }
    return text.withColumns(casts)


def staged_schema(spec: TableSpec) -> str:
    """Return the DDL schema of a staged table whose files have no extra columns."""
    column_defs = [f"{name} {SQL_TYPES[kind]}" for name, kind in spec.columns.items()]
    return ", ".join([*column_defs, "file_name string", "line_no bigint"])


def list_header_names(files: DataFrame) -> list[str]:
    """List the distinct stripped header names, ordered by average position across files."""
    max_columns = int(
        files.sparkSession.conf.get(MAX_COLUMNS_CONF, str(DEFAULT_MAX_COLUMNS))
    )
    header_stats = (
        files.withColumn("names", normalize_header(F.col("header")))
        .select("file_name", F.posexplode("names").alias("index", "name"))
        .groupBy("name")
        .agg(
            F.avg("index").alias("place"),
            F.count("*").alias("uses"),
            F.min("file_name"),
        )
        .orderBy("place", "name")
        .take(max_columns + 1)
    )
    if len(header_stats) > max_columns:
        suspect_files = dict.fromkeys(
            row[-1] for row in sorted(header_stats, key=lambda row: row.uses)[:10]
        )
        raise SchemaError(
            f"The files name more than {max_columns} columns, the limit that {MAX_COLUMNS_CONF} sets. "
            f"The rarest names are in {', '.join(suspect_files)}"
        )
    return [row["name"] for row in header_stats]


def resolve_column_names(
    headers: Iterable[str], existing_mapping: Mapping[str, str]
) -> dict[str, str]:
    """Extend a mapping from header names to unique column names.

    An empty header becomes ``unnamed``. Names that collide get a numeric suffix; as in Spark, the
    comparison is case-insensitive.
    """
    mapping = dict(existing_mapping)
    used_names = {
        name.lower() for name in (*mapping.values(), *PROVENANCE_COLUMNS, MALFORMED)
    }
    for header in headers:
        if header not in mapping:
            name, suffix = header or "unnamed", 1
            while name.lower() in used_names:
                suffix += 1
                name = f"{header or 'unnamed'}_{suffix}"
            mapping[header] = name
            used_names.add(name.lower())
    return mapping


def get_header_mapping(table: DataFrame) -> dict[str, str]:
    """Map source header names to column names using the column metadata."""
    return {
        field.metadata[HEADER]: field.name
        for field in table.schema
        if HEADER in field.metadata
    }


def find_validation_errors(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per malformed line and per missing or invalid value in a declared column."""

    def build_error(column_name: str, error_type: Column, bad_value: Column) -> Column:
        name = F.lit(column_name).alias("column_name")
        return F.struct(name, error_type.alias("fault"), bad_value.alias("bad_value"))

    def validate_column(name: str) -> Column:
        value = column(f"value_{name}")
        if name in spec.choices:
            is_valid = value.isin(*spec.choices[name])
        else:
            is_valid = cast_from_text(value, spec.columns[name]).isNotNull()
        error_type = (
            F.when(is_malformed, None)
            .when(value.isNull(), "missing")
            .when(~is_valid, "invalid")
        )
        return build_error(name, error_type, value)

    is_malformed = ~F.col("well_formed")
    line_error = build_error("*", F.when(is_malformed, "malformed"), F.col("line"))
    fields = {f"value_{name}": _field_by_header(name) for name in spec.columns}
    extracted = split_lines(lines).withColumns(fields).drop("names", "fields")
    return (
        clean_fields(extracted, fields)
        .select(
            *PROVENANCE_COLUMNS,
            F.inline(F.array(line_error, *map(validate_column, spec.columns))),
        )
        .where(F.col("fault").isNotNull())
    )


def audit_headers(files: DataFrame, spec: TableSpec) -> DataFrame:
    """Compare each file's header with the declared columns: ok, absent, extra or colliding."""
    actual = files.select(
        "file_name", F.posexplode("header").alias("index", "written")
    ).withColumn("column_name", strip(F.col("written")))
    expected = files.select(
        "file_name", F.explode(F.lit(list(spec.columns))).alias("column_name")
    )
    status = (
        F.when(F.count("index") > 1, "colliding")
        .when(F.count("index") == 0, "absent")
        .when(F.col("column_name").isin(*spec.columns), "ok")
        .otherwise("extra")
    )
    return (
        actual.unionByName(expected, allowMissingColumns=True)
        .groupBy("file_name", "column_name")
        .agg(
            status.alias("status"),
            (F.min("index") + 1).alias("field_no"),
            (F.count_if(F.col("written") != F.col("column_name")) > 0).alias("padded"),
        )
    )


def _field_by_header(header: str) -> Column:
    return F.get("fields", F.array_position("names", F.lit(header)).cast("int") - 1)
