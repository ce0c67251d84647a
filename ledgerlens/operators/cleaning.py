"""Clean ledger tables and cast their columns to the declared types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ledgerlens.functions.dates import parse_date
from ledgerlens.functions.frames import with_column_no_pushdown
from ledgerlens.functions.money import AMOUNT
from ledgerlens.functions.numbers import parse_integer, parse_money
from ledgerlens.functions.text import clean_text, strip
from ledgerlens.schemas import TRANSACTIONS, ColumnKind, TableSpec
from ledgerlens.skew.windows import SlicedWindow, next_row, running_sum

SQL_TYPES = {
    ColumnKind.ID: "bigint",
    ColumnKind.MONEY: AMOUNT,
    ColumnKind.TEXT: "string",
    ColumnKind.DATE: "date",
    ColumnKind.DAY_FIRST_DATE: "date",
}


def cast_from_text(
    text: Column, kind: ColumnKind, *, strict_dates: bool = False
) -> Column:
    """Trim a string column and parse it as ``kind``. Blank and unparseable values become null."""
    if kind is ColumnKind.ID:
        return parse_integer(strip(text))
    if kind is ColumnKind.MONEY:
        return parse_money(strip(text))
    if kind is ColumnKind.TEXT:
        return clean_text(text)
    return parse_date(
        text, day_first=kind is ColumnKind.DAY_FIRST_DATE, strict=strict_dates
    )


def clean(
    df: DataFrame, spec: TableSpec, *columns: str, strict_dates: bool = False
) -> DataFrame:
    """Trim and cast the columns of ``df`` that are declared in ``spec``.

    If ``columns`` are given, only those are selected. Cleaning is idempotent.
    """
    if columns:
        df = df.select(*columns)
    casts = {}
    for name, source_type in df.dtypes:
        kind = spec.columns.get(name)
        if kind and source_type == "string":
            casts[name] = cast_from_text(F.col(name), kind, strict_dates=strict_dates)
        elif kind is ColumnKind.ID and source_type != SQL_TYPES[kind]:
            integer_id = F.col(name).try_cast(SQL_TYPES[kind])
            casts[name] = F.when(integer_id == F.col(name), integer_id)
        elif kind and source_type != SQL_TYPES[kind]:
            is_numeric = isinstance(df.schema[name].dataType, NumericType)
            cast_via_string = is_numeric and kind is not ColumnKind.MONEY
            value = F.col(name).cast("string") if cast_via_string else F.col(name)
            casts[name] = value.try_cast(SQL_TYPES[kind])
    return df.withColumns(casts) if casts else df


def cast_id_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast only the id columns, so that they join and hash consistently across tables."""
    id_cols = {
        name: kind for name, kind in spec.columns.items() if kind is ColumnKind.ID
    }
    return clean(df, TableSpec(spec.name, id_cols))


def add_missing_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add any declared columns that are missing from ``df`` as typed nulls."""
    missing = {
        name: kind for name, kind in spec.columns.items() if name not in df.columns
    }
    return df.withColumns(
        {name: F.lit(None).cast(SQL_TYPES[kind]) for name, kind in missing.items()}
    )


def select_dated_transactions(
    transactions: DataFrame, *columns: str, strict_dates: bool = False
) -> DataFrame:
    """Select and clean ``date`` and ``columns``, dropping transactions with a null date."""
    cleaned = clean(
        transactions, TRANSACTIONS, "date", *columns, strict_dates=strict_dates
    )
    if transactions.schema["date"].dataType != cleaned.schema["date"].dataType:
        cleaned = with_column_no_pushdown(cleaned, "date", F.col("date"))
    return cleaned.where(F.col("date").isNotNull())


def dedupe_transactions(transactions: DataFrame) -> DataFrame:
    """Deduplicate the ledger to one cleaned row per transaction id.

    ``copies`` counts the id's rows and ``versions`` its distinct cleaned rows, which distinguishes
    exact duplicates from conflicts. The version that sorts last by date, amount, account and type
    is kept. Rows with a null id are never treated as duplicates.
    """
    columns = list(TRANSACTIONS.columns)
    version_cols = ["date", "amount", "account_id", "transaction_type"]
    cleaned = clean(transactions, TRANSACTIONS)
    one = F.lit(1).cast("bigint")
    # In version order, keep the last row of each version, and then the last version of each id.
    deduplicated = (
        SlicedWindow.over(cleaned, "transaction_id", version_cols)
        .with_columns(copies=running_sum(one), following=next_row(*version_cols))
        .where(~F.col("following").eqNullSafe(F.struct(*version_cols)))
        .with_columns(versions=running_sum(one))
        .where(F.col("following").isNull())
        .select(*columns, "copies", "versions")
    )
    return deduplicated.union(
        cleaned.where(F.isnull("transaction_id")).select(*columns, one, one)
    )
