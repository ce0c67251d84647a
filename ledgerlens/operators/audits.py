"""Data quality checks for staged tables."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.frames import column, union_all
from ledgerlens.functions.money import total
from ledgerlens.functions.text import clean_text
from ledgerlens.operators.cleaning import clean, cast_from_text
from ledgerlens.schemas import ACCOUNTS, TRANSACTIONS, ColumnKind, TableSpec
from ledgerlens.skew.joins import salted_join
from ledgerlens.skew.tasks import sum_by_keys, estimate_task_count


class Shape(NamedTuple):
    """Row and column counts of a DataFrame. Renaming or casting columns does not affect them."""

    rows: int
    columns: int

    @classmethod
    def of(cls, df: DataFrame) -> "Shape":
        """Count the rows and columns of a DataFrame."""
        return cls(df.count(), len(df.columns))


class Fingerprint(NamedTuple):
    """A digest of a DataFrame's content that is independent of row order."""

    checksum: int
    value_counts: dict[str, int]

    @classmethod
    def of(cls, df: DataFrame) -> "Fingerprint":
        """Sum the row hashes and count the non-null values in each column."""
        columns = [column(name) for name in df.columns]
        row_hash = F.xxhash64(*columns).cast("decimal(20,0)")
        checksum, *counts = df.agg(F.sum(row_hash), *map(F.count, columns)).first()
        return cls(int(checksum or 0), dict(zip(df.columns, counts)))


def has_same_shape(original: DataFrame, cleaned: DataFrame) -> bool:
    """Return whether two DataFrames have the same row and column counts."""
    return Shape.of(original) == Shape.of(cleaned)


def preview(df: DataFrame, order: Sequence[str], num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` by ``order`` (ascending, nulls last) without a full sort."""
    return df.orderBy(*map(F.asc_nulls_last, order)).limit(num_rows)


def count_unparseable_dates(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count non-blank date values that fail to parse, grouped by column and ``pattern``.

    The pattern is the trimmed text with every digit replaced by 9, so a format change in a source
    shows up as one row. ``example`` is the lexicographically smallest value with that pattern.
    """

    def build_failure_struct(name: str, kind: ColumnKind) -> Column:
        text = F.col(name).cast("string")
        unparseable = F.when(cast_from_text(text, kind).isNull(), clean_text(text))
        return F.struct(F.lit(name).alias("column_name"), unparseable.alias("text"))

    date_kinds = (ColumnKind.DATE, ColumnKind.DAY_FIRST_DATE)
    structs = [
        build_failure_struct(name, kind)
        for name, kind in spec.columns.items()
        if kind in date_kinds
    ]
    return (
        df.select(F.inline(F.array(*structs)))
        .where(F.col("text").isNotNull())
        .groupBy("column_name", F.regexp_replace("text", "[0-9]", "9").alias("pattern"))
        .agg(F.count("*").alias("row_count"), F.min("text").alias("example"))
    )


def find_key_violations(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return duplicate primary keys and orphaned foreign keys."""

    def count_by_key(df: DataFrame, key: str) -> DataFrame:
        unit_counts = df.select(
            F.col(key).alias("key_value"), F.lit(1).alias("row_count")
        )
        return sum_by_keys(unit_counts, estimate_task_count(df), "key_value")

    def find_duplicates(df: DataFrame, key: str) -> DataFrame:
        return count_by_key(df, key).where(
            F.col("key_value").isNotNull() & (F.col("row_count") > 1)
        )

    def find_orphans(df: DataFrame, key: str, parent: DataFrame) -> DataFrame:
        return count_by_key(df, key).join(
            count_by_key(parent, key), "key_value", "left_anti"
        )

    violations = {
        "repeated_customer": find_duplicates(customers, "customer_id"),
        "repeated_account": find_duplicates(accounts, "account_id"),
        "repeated_transaction": find_duplicates(transactions, "transaction_id"),
        "unknown_account": find_orphans(transactions, "account_id", accounts),
        "unknown_customer": find_orphans(accounts, "customer_id", customers),
    }
    return union_all(
        keys.select(F.lit(name).alias("problem"), "*")
        for name, keys in violations.items()
    )


def reconcile_totals(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Reconcile the ledger total with the customer totals report.

    Transactions are grouped by outcome: the reason the report's joins drop them, or whether they
    are counted once or fanned out. ``reported_amount`` is the outcome's contribution to the report.
    """
    has_account_type = F.col("account_type").isNotNull()
    match_counts = (
        salted_join(
            clean(accounts, ACCOUNTS, "account_id", "customer_id", "account_type"),
            customers.groupBy("customer_id").count(),
            "customer_id",
            "left",
        )
        .groupBy("account_id")
        .agg(
            F.count("count").alias("rows_with_customer"),
            F.sum(F.when(has_account_type, F.col("count"))).alias("pairs"),
        )
    )
    account_totals = (
        clean(transactions, TRANSACTIONS, "account_id", "transaction_type", "amount")
        .groupBy("account_id", F.col("transaction_type").isNotNull().alias("typed"))
        .agg(F.count("*").alias("rows"), F.sum("amount").alias("amount"))
    )
    fanout = F.coalesce(F.when(F.col("typed"), F.col("pairs")), F.lit(0))
    outcome = (
        F.when(F.col("account_id").isNull(), "no_account_id")
        .when(F.col("rows_with_customer").isNull(), "unknown_account")
        .when(F.col("rows_with_customer") == 0, "unknown_customer")
        .when(fanout == 0, "missing_type")
        .when(fanout == 1, "counted_once")
        .otherwise("multiplied")
    )
    return (
        account_totals.join(match_counts, "account_id", "left")
        .groupBy(outcome.alias("outcome"))
        .agg(
            F.sum("rows").alias("row_count"),
            total("amount").alias("ledger_amount"),
            total(F.col("amount") * fanout).alias("reported_amount"),
        )
    )
