"""Apply change feeds of new, updated and redelivered rows.

For each key, the row with the highest ``arrival_id`` takes precedence. Stored rows keep their
arrival id, so replaying a batch, or applying it after a newer one, is a no-op.

Functions that take stored rows only need those matching the incoming keys; see ``Zone.look_up``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.frames import union_all
from ledgerlens.functions.ordering import first_row
from ledgerlens.operators.cleaning import clean
from ledgerlens.schemas import ACCOUNTS, CUSTOMERS, TRANSACTIONS, TableSpec
from ledgerlens.skew.joins import with_keys_in, with_keys_not_in
from ledgerlens.skew.windows import (
    SlicedWindow,
    next_row,
    previous_row,
    running_max,
    running_sum,
)
from ledgerlens.sources.scratch import materialize

_CUSTOMER_ATTRIBUTES = ("name", "email", "join_date")


def get_latest_changes(changes: DataFrame, *key_cols: str) -> DataFrame:
    """Return the row with the highest arrival id for each key."""
    value_cols = [name for name in changes.columns if name not in key_cols]
    latest = changes.groupBy(*key_cols).agg(
        F.max_by(F.struct(*value_cols), "arrival_id").alias("row")
    )
    return latest.select(*key_cols, "row.*").select(*changes.columns)


def filter_newer_changes(
    changes: DataFrame, target: DataFrame, key: str, *extra_aggs: Column
) -> DataFrame:
    """Return the latest change per key, unless the target already has that change or a newer one.

    ``extra_aggs`` are computed over each key's target rows and appended; they are null for new keys.
    """
    target_state = target.groupBy(key).agg(
        F.max("arrival_id").alias("applied"), *extra_aggs
    )
    return (
        get_latest_changes(changes, key)
        .join(target_state, key, "left")
        .where(F.col("applied").isNull() | (F.col("arrival_id") > F.col("applied")))
        .drop("applied")
    )


def apply_deltas(
    totals: DataFrame, deltas: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Add deltas to the stored totals by key. All non-key columns are summed."""
    sums = [
        F.sum(name).cast(sql_type).alias(name)
        for name, sql_type in totals.drop(*key_cols).dtypes
    ]
    return totals.unionByName(deltas).groupBy(*key_cols).agg(*sums)


def prepare_merge_target(transactions: DataFrame) -> DataFrame:
    """Initialize the ledger as a merge target, with a null ``arrival_id`` and origin ``kept``."""
    return transactions.select(
        *TRANSACTIONS.columns,
        F.lit(None).cast("bigint").alias("arrival_id"),
        F.lit("kept").alias("origin"),
    )


def prepare_transaction_upserts(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the rows to upsert into a merge target, marked ``updated`` or ``inserted``.

    An id is marked ``updated`` if it was in the original ledger, regardless of later batches.
    """
    in_ledger = F.bool_or(F.col("origin") != "inserted").alias("in_ledger")
    changes = align_types_with_history(changes, target).select(
        *TRANSACTIONS.columns, "arrival_id"
    )
    return (
        filter_newer_changes(changes, target, "transaction_id", in_ledger)
        .withColumn(
            "origin", F.when(F.col("in_ledger"), "updated").otherwise("inserted")
        )
        .select(*target.columns)
    )


def apply_ledger_changes(transactions: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the ledger with the latest change per id upserted, without persisting the result."""
    latest = get_latest_changes(
        align_types_with_history(changes, transactions), "transaction_id"
    )
    unchanged = with_keys_not_in(transactions, changes, "transaction_id")
    return union_all(df.select(*TRANSACTIONS.columns) for df in (unchanged, latest))


def align_types_with_history(
    changes: DataFrame, history: DataFrame, spec: TableSpec = TRANSACTIONS
) -> DataFrame:
    """Return the changes as is if their column types match the history's; otherwise clean them."""
    history_types = dict(history.dtypes)
    types_match = all(
        history_types.get(name, dtype) == dtype for name, dtype in changes.dtypes
    )
    return changes if types_match else clean(changes, spec)


def deduplicate_new_transactions(incoming: DataFrame, seen: DataFrame) -> DataFrame:
    """Return the earliest incoming row for each transaction id that is not in ``seen``."""
    value_cols = [name for name in incoming.columns if name != "transaction_id"]
    redelivered_ids = with_keys_in(
        seen.select("transaction_id"), incoming, "transaction_id"
    )
    # Union seen ids in as rows with a null arrival id to avoid a join after the aggregation.
    return (
        incoming.unionByName(redelivered_ids, allowMissingColumns=True)
        .groupBy("transaction_id")
        .agg(
            F.min_by(F.struct(*value_cols), "arrival_id").alias("row"),
            F.bool_and(F.col("arrival_id").isNotNull()).alias("is_new"),
        )
        .where("is_new")
        .select("transaction_id", "row.*")
    )


def deduplicate_accounts(accounts: DataFrame) -> DataFrame:
    """Return one cleaned row per staged account: the first by its non-key columns, nulls last."""
    value_cols = [name for name in ACCOUNTS.columns if name != "account_id"]
    return (
        clean(accounts, ACCOUNTS)
        .where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(first_row(value_cols).alias("row"))
        .select(
            "account_id", "row.*", F.lit(None).cast("bigint").alias("last_arrival_id")
        )
    )


def prepare_account_upserts(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the cleaned account rows that are newer than the current ones."""
    cleaned = clean(changes, ACCOUNTS, *ACCOUNTS.columns, "arrival_id")
    target = current.withColumnRenamed("last_arrival_id", "arrival_id")
    upserts = filter_newer_changes(cleaned, target, "account_id")
    return upserts.withColumnRenamed("arrival_id", "last_arrival_id")


def build_account_scd2(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each account's holder and type.

    The staged row is the first version and has a null ``valid_from``. A change that matches the
    previous state creates no new version, but a change that reverts to an older state does.
    """
    tracked_cols = ["customer_id", "account_type"]
    staged = deduplicate_accounts(accounts).select("account_id", *tracked_cols)
    updates = clean(
        changes, ACCOUNTS, "account_id", *tracked_cols, "arrival_id", "received_at"
    )
    return (
        SlicedWindow.over(
            materialize(union_all([staged, updates])), "account_id", ["arrival_id"]
        )
        .with_columns(before=previous_row(*tracked_cols))
        .where(~F.col("before").eqNullSafe(F.struct(*tracked_cols)))
        .with_columns(version=running_sum(F.lit(1)), after=next_row("received_at"))
        .select(
            "account_id",
            F.col("version").cast("int").alias("version_no"),
            *tracked_cols,
            F.col("received_at").alias("valid_from"),
            F.col("after.received_at").alias("valid_to"),
        )
    )


def join_account_as_of_arrival(incoming: DataFrame, history: DataFrame) -> DataFrame:
    """Join each incoming transaction to the latest version of its account as of ``received_at``.

    A regular join would pair every transaction with every version of its account. Instead, both are
    unioned into one timeline per account and the latest version is forward-filled.
    """
    columns = ("arrival_id", "received_at", "transaction_id", "account_id", "amount")
    transactions = clean(incoming, TRANSACTIONS, *columns)
    versions = history.select(
        "account_id",
        F.col("valid_from").alias("received_at"),
        F.struct("version_no", "customer_id", "account_type").alias("version"),
    )
    # Version rows have a null arrival id, so they sort before transactions from the same batch.
    timeline = SlicedWindow.over(
        union_all([transactions, versions]), "account_id", ["received_at", "arrival_id"]
    )
    matched = (
        timeline.with_columns(known=running_max(F.col("version")))
        .where(F.col("arrival_id").isNotNull())
        .select(*columns, "known.*")
    )
    return union_all([matched, transactions.where(F.col("account_id").isNull())])


def deduplicate_customers(customers: DataFrame) -> DataFrame:
    """Return one row per staged customer, taking the minimum non-null value of each attribute."""
    return (
        clean(customers, CUSTOMERS)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(*[F.min(name).alias(name) for name in _CUSTOMER_ATTRIBUTES])
        .withColumn("arrival_count", F.lit(0).cast("bigint"))
    )


def get_latest_customer_attributes(changes: DataFrame) -> DataFrame:
    """Return the latest non-null value of each attribute per customer. Supports streaming input."""

    def latest_non_null(name: str) -> Column:
        return F.max_by(
            name, F.when(F.col(name).isNotNull(), F.col("arrival_id"))
        ).alias(name)

    return (
        clean(changes, CUSTOMERS)
        .groupBy("customer_id")
        .agg(
            *map(latest_non_null, _CUSTOMER_ATTRIBUTES),
            F.count("*").alias("arrival_count"),
        )
    )


def coalesce_customer_attributes(updates: DataFrame, current: DataFrame) -> DataFrame:
    """Fill null attributes in ``updates`` from the current customer rows."""
    existing = current.select(
        "customer_id", F.struct(*_CUSTOMER_ATTRIBUTES).alias("known")
    )
    coalesced = {
        name: F.coalesce(name, f"known.{name}") for name in _CUSTOMER_ATTRIBUTES
    }
    return (
        updates.join(existing, "customer_id", "left")
        .withColumns(coalesced)
        .drop("known")
    )
