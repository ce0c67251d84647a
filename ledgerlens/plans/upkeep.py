"""Jobs that incrementally update stored tables from the nightly feeds and archive the ledger.

On its first run in a zone, a job initializes its table from the ledger. Every run then reads the
feed files not yet processed for that table, applies their batches together, and writes only the
changes. A run without new files writes nothing.

The ledger must not be modified after the first run; changes come through the feed. The account
history and the archive are the exceptions: they are fully rebuilt on every run.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_label
from ledgerlens.functions.money import cast_to_total, total
from ledgerlens.operators import changes, postings
from ledgerlens.operators.balances import closing_totals
from ledgerlens.operators.cleaning import clean
from ledgerlens.operators.reports import MONTHLY_METRICS, average_amount
from ledgerlens.schemas import ACCOUNTS, TRANSACTIONS
from ledgerlens.session import map_concurrently
from ledgerlens.skew.joins import with_keys_in, with_keys_not_in
from ledgerlens.sources.feeds import consume_new_arrivals
from ledgerlens.sources.ledger import read_accounts, read_incoming, read_transactions
from ledgerlens.sources.scratch import materialize
from ledgerlens.sources.zone import Update, Zone

APPENDED_TRANSACTIONS = "appended_transactions"
MERGED_TRANSACTIONS = "merged_transactions"

_BALANCE_CHANGES_SCHEMA = (
    "received_day date, account_id bigint, previous_balance decimal(28,2), "
    "closing_balance decimal(28,2)"
)


def append_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append raw incoming transactions to the history, aligning columns by name."""
    zone = Zone(spark, output_dir)
    table = APPENDED_TRANSACTIONS
    zone.publish_if_absent(table, lambda: read_transactions(spark, data_dir))
    with zone.update() as update:
        if incoming_df := get_arrivals_to_append(update, table, data_dir):
            update.append(table, incoming_df, fold=True)
    return zone.read(table)


def get_arrivals_to_append(
    update: Update, table: str, data_dir: str
) -> DataFrame | None:
    """Return transactions from new feed files, excluding those already appended to the table."""
    incoming_df = consume_new_arrivals(update, table, data_dir, TRANSACTIONS)
    if incoming_df is None:
        return None
    history_df = update.zone.read(table)
    if "arrival_id" in history_df.columns:
        existing_df = with_keys_in(
            history_df.select("arrival_id").dropna(), incoming_df, "arrival_id"
        )
        incoming_df = with_keys_not_in(
            incoming_df, materialize(existing_df), "arrival_id"
        )
    return changes.align_types_with_history(incoming_df, history_df)


def merge_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected transactions into the stored ledger, tagging each row's origin."""
    zone = Zone(spark, output_dir)
    table = MERGED_TRANSACTIONS
    key = "transaction_id"
    ledger_df = read_transactions(spark, data_dir)
    zone.publish_if_absent(table, lambda: changes.prepare_merge_target(ledger_df))
    with zone.update() as update:
        if incoming_df := consume_new_arrivals(update, table, data_dir, TRANSACTIONS):
            existing_df = zone.look_up(table, incoming_df, key)
            update.upsert(
                table,
                changes.prepare_transaction_upserts(existing_df, incoming_df),
                [key],
            )
    return zone.read(table).drop("arrival_id")


def upsert_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the staged accounts, keeping one current, cleaned row per account."""
    zone = Zone(spark, output_dir)
    table = "current_accounts"
    key = "account_id"
    zone.publish_if_absent(
        table, lambda: changes.deduplicate_accounts(read_accounts(spark, data_dir))
    )
    with zone.update() as update:
        if incoming_df := consume_new_arrivals(update, table, data_dir, ACCOUNTS):
            existing_df = zone.look_up(table, incoming_df, key)
            update.upsert(
                table, changes.prepare_account_upserts(existing_df, incoming_df), [key]
            )
    return zone.read(table)


def account_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the SCD Type 2 history of each account's holder and type."""
    history_df = changes.build_account_scd2(
        read_accounts(spark, data_dir), read_incoming(spark, data_dir, ACCOUNTS)
    )
    return Zone(spark, output_dir).publish("account_history", history_df)


def holders_at_arrival(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each incoming transaction to its account's holder and type as of its arrival time."""
    history_df = account_history(spark, data_dir, output_dir)
    return changes.join_account_as_of_arrival(
        read_incoming(spark, data_dir, TRANSACTIONS), history_df
    )


def refresh_monthly_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the monthly summary and flag months restated since the initial load."""
    zone = Zone(spark, output_dir)
    baseline_table = "first_summary"
    table = "refreshed_summary"
    ledger_df = read_transactions(spark, data_dir)
    initial_totals_df = postings.compute_monthly_deltas(
        ledger_df.withColumn("sign", F.lit(1))
    )
    zone.publish_if_absent(baseline_table, lambda: _with_average(initial_totals_df))
    baseline_df = zone.read(baseline_table)
    zone.publish_if_absent(table, lambda: baseline_df)
    with zone.update() as update:
        if incoming_df := consume_new_arrivals(update, table, data_dir, TRANSACTIONS):
            postings_df = post_arrivals(update, table, incoming_df, ledger_df)
            deltas_df = materialize(postings.compute_monthly_deltas(postings_df))
            existing_df = zone.look_up(table, deltas_df, "month").drop("average_amount")
            updated_df = changes.apply_deltas(existing_df, deltas_df, ["month"])
            update.upsert(table, _with_average(updated_df), ["month"])

    metrics = F.struct(*MONTHLY_METRICS)
    return (
        zone.read(table)
        .where(F.col("row_count") > 0)
        .join(baseline_df.select("month", metrics.alias("first")), "month", "left")
        .select(
            "month",
            *MONTHLY_METRICS,
            (~metrics.eqNullSafe(F.col("first"))).alias("restated"),
        )
    )


def _with_average(monthly_df: DataFrame) -> DataFrame:
    return monthly_df.withColumn("average_amount", average_amount())


def roll_forward_balances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the nightly batches to the stored closing balances and return the daily changes.

    Batch boundaries and order do not matter: a late-arriving record restates the days after it.
    """
    zone = Zone(spark, output_dir)
    table = "balance_movements"
    key = "account_id"
    ledger_df = read_transactions(spark, data_dir)
    zone.publish_if_absent(
        "opening_totals",
        lambda: closing_totals(ledger_df).withColumn(
            "closing_balance", cast_to_total("closing_balance")
        ),
    )
    zone.publish_if_absent("closing_totals", lambda: zone.read("opening_totals"))
    with zone.update() as update:
        if incoming_df := consume_new_arrivals(update, table, data_dir, TRANSACTIONS):
            postings_df = materialize(
                _rebuild_daily_postings(update, table, incoming_df, ledger_df).drop(
                    "date"
                )
            )
            opening_df = zone.look_up("opening_totals", postings_df, key)
            existing_df = zone.look_up(
                table, postings_df, key, or_empty=_BALANCE_CHANGES_SCHEMA
            )
            updated_df = update.upsert(
                table,
                postings.compute_daily_balance_changes(
                    postings_df, opening_df, existing_df
                ),
                [key],
            )
            latest_balance = F.max_by("closing_balance", "received_day").alias(
                "closing_balance"
            )
            update.upsert(
                "closing_totals", updated_df.groupBy(key).agg(latest_balance), [key]
            )
    movements_df = zone.read(table, or_empty=_BALANCE_CHANGES_SCHEMA)
    return movements_df.where(F.col("previous_balance") != F.col("closing_balance"))


def _rebuild_daily_postings(
    update: Update, table: str, incoming_df: DataFrame, ledger_df: DataFrame
) -> DataFrame:
    """Rebuild all daily postings of the incoming transactions from ``<table>_daily`` versions."""
    versions_df = postings.to_transaction_versions(incoming_df)
    state_table = f"{table}_daily"
    schema = postings.get_end_of_day_versions(versions_df).schema
    existing_df = materialize(
        update.zone.look_up(state_table, versions_df, "transaction_id", or_empty=schema)
    )
    updated_df = postings.get_end_of_day_versions(
        versions_df.unionByName(existing_df.drop("replaces"))
    )
    return postings.build_postings(
        update.upsert(state_table, updated_df, ["transaction_id"]),
        ledger_df,
        existing_df,
    )


def post_arrivals(
    update: Update,
    table: str,
    incoming_df: DataFrame,
    ledger_df: DataFrame | None = None,
) -> DataFrame:
    """Return postings for the incoming records not yet applied to a table.

    The latest version of each transaction is upserted into ``<table>_applied``.
    """
    versions_df = postings.to_transaction_versions(incoming_df)
    state_table = f"{table}_applied"
    schema = versions_df.select(*postings.VERSION_COLUMNS).schema
    applied_df = update.zone.look_up(
        state_table, versions_df, "transaction_id", or_empty=schema
    )
    effective_df = materialize(
        postings.get_end_of_day_versions(versions_df, applied_df)
    )
    update.upsert(
        state_table, postings.get_latest_versions(effective_df), ["transaction_id"]
    )
    return postings.build_postings(effective_df, ledger_df)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late each nightly batch's records are and which published months they affect."""
    return postings.summarize_late_arrivals(
        read_incoming(spark, data_dir, TRANSACTIONS)
    )


def archive_by_month(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    compression: str = "gzip",
) -> DataFrame:
    """Archive the cleaned transactions, partitioned by month, and summarize each partition."""
    cleaned_df = clean(read_transactions(spark, data_dir), TRANSACTIONS)
    # Rebalance to avoid small files and to split any month that is too large for one task.
    rebalanced_df = cleaned_df.withColumn("month", month_label("date")).hint(
        "rebalance", "month"
    )
    archive_df = Zone(spark, output_dir).publish(
        "transaction_archive",
        rebalanced_df,
        partition_by=["month"],
        compression=compression,
    )
    return archive_df.groupBy("month").agg(
        F.count("*").alias("row_count"),
        total("amount").alias("total_amount"),
        F.min("transaction_id").alias("first_transaction_id"),
        F.max("transaction_id").alias("last_transaction_id"),
    )


def compact_tables(
    spark: SparkSession, output_dir: str, tables: Sequence[str]
) -> DataFrame:
    """Compact small files in the given tables and return the zone's unused directories."""
    zone = Zone(spark, output_dir)
    with zone.update() as update:
        map_concurrently(spark, update.compact, dict.fromkeys(tables))
    return spark.createDataFrame(
        [(folder,) for folder in zone.unused_folders()], "unused string"
    )
