"""Stream writers, one per live table. Start one with any trigger, or use ``run_available_now``.

Aggregations that depend only on the stream use Spark's state store. Those that need joins, ordering
or corrections run the batch operators on each micro-batch, against state in the zone's tables.
Unlike per-key state functions, these operators distribute a hot account key across many tasks.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerlens.errors import OutOfOrderError
from ledgerlens.functions.frames import union_all
from ledgerlens.functions.money import total
from ledgerlens.models.classifier import ChurnClassifier
from ledgerlens.models.recency import score_accounts
from ledgerlens.operators import (
    activity,
    balances,
    changes,
    churn,
    postings,
    readiness,
    reports,
    risk,
)
from ledgerlens.operators.cleaning import clean
from ledgerlens.plans.loading import stage_unprocessed_files
from ledgerlens.plans.staging import FILES_PER_COMMIT
from ledgerlens.plans.upkeep import post_arrivals
from ledgerlens.policy import HIGH_RISK_AMOUNT, SESSION_GAP_DAYS
from ledgerlens.schemas import TRANSACTIONS
from ledgerlens.skew.joins import with_keys_in
from ledgerlens.sources.landing import LandingTable
from ledgerlens.sources.ledger import Ledger
from ledgerlens.sources.scratch import materialize
from ledgerlens.sources.zone import Update, Zone
from ledgerlens.streaming import tables
from ledgerlens.streaming.runner import (
    UNBOUNDED_DURATION,
    build_zone_writer,
    stream_source_path,
)


def stage_csv_files(
    table: LandingTable, zone: Zone, files_per_batch: int = FILES_PER_COMMIT
) -> DataStreamWriter:
    """Stage a table's CSV files as they land.

    The stream only discovers files. Parsing a line requires its file's header, so each micro-batch
    uses the same loading, quarantine and processed-file tracking as batch staging.
    """

    def stage_batch(update: Update, files_df: DataFrame) -> None:
        # A batch replayed after a restart keeps its original size, even if the limit has changed.
        table.refuse_hidden_files()
        stage_unprocessed_files(
            update, table, files_df.union(table.empty_files()).distinct()
        )

    table.refuse_hidden_files()
    file_stream = zone.spark.readStream.load(
        stream_source_path(zone.spark, table.path),
        "binaryFile",
        "path string, modificationTime timestamp, length bigint, content binary",
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=UNBOUNDED_DURATION,
    )
    file_names_df = file_stream.select(
        table.file_name(F.col("_metadata.file_path")).alias("file_name")
    )
    return build_zone_writer(file_names_df, zone, f"stage_{table.name}", stage_batch)


def update_monthly_summary(transactions: DataFrame, zone: Zone) -> DataStreamWriter:
    """Maintain the monthly total, average and count, with no cutoff for late transactions."""
    table = tables.MONTHLY_SUMMARY
    summary_df = reports.monthly_summary(transactions)
    return build_zone_writer(summary_df, zone, table.name, table.write, aggregated=True)


def update_customer_type_totals(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame, zone: Zone
) -> DataStreamWriter:
    """Incrementally update the stored totals by customer, account type and transaction type."""
    table = tables.CUSTOMER_TYPE_TOTALS
    weights_df = materialize(reports.compute_account_weights(accounts, customers))

    def add_batch_totals(update: Update, batch_df: DataFrame) -> None:
        table.add(update, reports.compute_weighted_totals(batch_df, weights_df))

    input_df = transactions.select("account_id", "transaction_type", "amount")
    return build_zone_writer(input_df, zone, table.name, add_batch_totals)


def append_high_risk_alerts(
    arrivals: DataFrame,
    accounts: DataFrame,
    zone: Zone,
    threshold: Decimal = HIGH_RISK_AMOUNT,
) -> DataStreamWriter:
    """Append one alert per account holder for each incoming amount above the threshold."""
    table = tables.ALERTS

    def write_alerts(update: Update, batch_df: DataFrame) -> None:
        table.write(
            update,
            risk.build_holder_alerts(
                batch_df, with_keys_in(accounts, batch_df, "account_id")
            ),
        )

    return build_zone_writer(
        risk.filter_above_threshold(arrivals, threshold), zone, table.name, write_alerts
    )


def update_high_risk_exposure(
    arrivals: DataFrame, zone: Zone, threshold: Decimal = HIGH_RISK_AMOUNT
) -> DataStreamWriter:
    """Maintain each account's exposure, retracting amounts superseded by corrections.

    An account whose high-risk amounts were all retracted stays in the table with a count of 0.
    """
    table = tables.EXPOSURE

    def apply_exposure_deltas(update: Update, batch_df: DataFrame) -> None:
        entries_df = post_arrivals(update, table.name, batch_df)
        table.add(update, postings.compute_exposure_deltas(entries_df, threshold))

    return build_zone_writer(
        arrivals.drop("transaction_type"), zone, table.name, apply_exposure_deltas
    )


def append_running_balances(
    arrivals: DataFrame, history: DataFrame, zone: Zone
) -> DataStreamWriter:
    """Append each arrival with its account's running total, starting from the historical balance.

    The output is append-only, so the stream fails if an account's arrivals are out of order
    across batches. Order within a batch does not matter.
    """
    table = tables.RUNNING_BALANCES
    totals_table = tables.CLOSING_TOTALS

    def write_balances(update: Update, batch_df: DataFrame) -> None:
        closing_df = materialize(totals_table.look_up(zone, batch_df))
        _validate_arrival_order(batch_df, closing_df, "account_id")
        table.write(update, balances.continue_running_totals(batch_df, closing_df))
        opening_df = closing_df.withColumnRenamed("closing_balance", "amount")
        totals_table.write(update, _close(union_all([opening_df, batch_df])))

    posted_df = clean(history, TRANSACTIONS).withColumn(
        "arrival_id", F.lit(None).cast("bigint")
    )
    zone.publish_if_absent(totals_table.name, lambda: _close(posted_df))
    input_df = clean(
        arrivals, TRANSACTIONS, "arrival_id", "transaction_id", "account_id", "amount"
    )
    return build_zone_writer(input_df, zone, table.name, write_balances)


def _close(entries_df: DataFrame) -> DataFrame:
    return (
        entries_df.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            total("amount").alias("closing_balance"),
            F.max("arrival_id").alias("arrival_id"),
        )
    )


def _validate_arrival_order(
    batch_df: DataFrame, stored_df: DataFrame, key: str
) -> None:
    earliest_df = batch_df.groupBy(key).agg(F.min("arrival_id").alias("earliest"))
    late_row = (
        earliest_df.join(stored_df, key)
        .where(F.col("earliest") <= F.col("arrival_id"))
        .first()
    )
    if late_row:
        raise OutOfOrderError(
            f"Arrival {late_row.earliest} came after arrival {late_row.arrival_id}"
        )


def append_new_transactions(
    arrivals: DataFrame, history: DataFrame, zone: Zone
) -> DataStreamWriter:
    """Append the first arrival of each transaction not in the history, dropping duplicates.

    The output is append-only, so the stream fails if an earlier arrival of the same
    transaction appears in a later batch. Order within a batch does not matter.
    """
    table = tables.NEW_TRANSACTIONS

    def append_deduplicated(update: Update, batch_df: DataFrame) -> None:
        existing_df = table.read(zone).select("transaction_id", "arrival_id")
        matched_df = materialize(with_keys_in(existing_df, batch_df, "transaction_id"))
        _validate_arrival_order(batch_df, matched_df, "transaction_id")
        seen_ids_df = union_all(
            df.select("transaction_id") for df in (history, matched_df)
        )
        table.write(
            update,
            clean(
                changes.deduplicate_new_transactions(batch_df, seen_ids_df),
                TRANSACTIONS,
            ),
        )

    input_df = arrivals.select("arrival_id", *TRANSACTIONS.columns)
    return build_zone_writer(input_df, zone, table.name, append_deduplicated)


def gate_transactions(
    arrivals: Ledger,
    staged_accounts: DataFrame,
    staged_customers: DataFrame,
    zone: Zone,
) -> DataStreamWriter:
    """Release each transaction once its account and customer are known, holding it until then.

    Release status depends on when rows were received, not on batch boundaries. When a batch moves
    an account's ready time earlier, the transactions held for that account are re-evaluated.
    """
    table = tables.GATED_TRANSACTIONS
    ready_table = tables.READY_ACCOUNTS
    holders_table = tables.KNOWN_ACCOUNT_HOLDERS
    customers_table = tables.KNOWN_CUSTOMERS
    columns = ("arrival_id", "transaction_id", "account_id", "amount", "received_at")

    def update_readiness(
        update: Update, accounts_df: DataFrame, customers_df: DataFrame
    ) -> DataFrame:
        """Store account and customer rows, and return the ready times of the affected accounts."""
        new_holders_df = materialize(
            readiness.get_first_received_times(accounts_df, "account_id", "customer_id")
        )
        new_customers_df = materialize(
            readiness.get_first_received_times(customers_df, "customer_id")
        )
        matched_holders_df = with_keys_in(
            holders_table.read(zone), new_customers_df, "customer_id"
        )
        affected_df = materialize(new_holders_df.unionByName(matched_holders_df))
        known_customers_df = new_customers_df.union(
            with_keys_in(customers_table.read(zone), affected_df, "customer_id")
        )
        ready_times_df = readiness.get_account_ready_times(
            affected_df, known_customers_df
        ).union(ready_table.look_up(zone, affected_df))
        ready_df = materialize(
            ready_times_df.groupBy("account_id").agg(
                F.min("ready_at").alias("ready_at")
            )
        )
        holders_table.write(update, new_holders_df)
        customers_table.write(update, new_customers_df)
        ready_table.write(update, ready_df)
        return ready_df

    def update_release_status(update: Update, batch_df: DataFrame) -> None:
        materialized_df = materialize(batch_df, zone.spark)
        incoming = Ledger(
            *(materialized_df.where(F.col("feed") == name) for name in Ledger._fields)
        )
        changed_df = update_readiness(update, incoming.accounts, incoming.customers)
        delayed_df = with_keys_in(
            table.read(zone).where("status != 'direct'"), changed_df, "account_id"
        )
        ready_times_df = changed_df.union(
            ready_table.look_up(zone, incoming.transactions)
        )
        ready_df = ready_times_df.groupBy("account_id").agg(
            F.min("ready_at").alias("ready_at")
        )
        candidates_df = materialize(
            union_all([incoming.transactions, delayed_df]).select(*columns)
        )
        table.write(update, readiness.with_release_status(candidates_df, ready_df))

    if not zone.has(ready_table.name):
        with zone.update() as initial_update:
            update_readiness(
                initial_update,
                *map(
                    readiness.known_from_the_start, (staged_accounts, staged_customers)
                ),
            )
    inputs = Ledger(
        arrivals.transactions.select(*columns),
        arrivals.accounts.select("account_id", "customer_id", "received_at"),
        arrivals.customers.select("customer_id", "received_at"),
    )
    feeds_df = union_all(
        df.withColumn("feed", F.lit(name)) for name, df in inputs._asdict().items()
    )
    return build_zone_writer(feeds_df, zone, table.name, update_release_status)


def upsert_customers(
    arrivals: DataFrame, customers: DataFrame, zone: Zone
) -> DataStreamWriter:
    """Upsert one current row per customer. Missing attributes never overwrite existing values."""
    table = tables.CUSTOMERS

    def upsert_batch(update: Update, changed_df: DataFrame) -> None:
        table.write(
            update,
            changes.coalesce_customer_attributes(
                changed_df, table.look_up(zone, changed_df)
            ),
        )

    zone.publish_if_absent(table.name, lambda: changes.deduplicate_customers(customers))
    attributes_df = changes.get_latest_customer_attributes(arrivals)
    return build_zone_writer(
        attributes_df, zone, table.name, upsert_batch, aggregated=True
    )


def update_activity_sessions(
    transactions: DataFrame, zone: Zone, max_gap_days: int = SESSION_GAP_DAYS
) -> DataStreamWriter:
    """Maintain each account's activity sessions. A late transaction can merge two sessions."""
    table = tables.ACTIVITY_SESSIONS

    def merge_batch(update: Update, batch_df: DataFrame) -> None:
        new_sessions_df = materialize(
            activity.merge_sessions(activity.daily_sessions(batch_df), max_gap_days)
        )
        sessions_df = table.look_up(zone, new_sessions_df).unionByName(new_sessions_df)
        table.write(update, activity.merge_sessions(sessions_df, max_gap_days))

    return build_zone_writer(
        transactions.select("account_id", "date", "amount"),
        zone,
        table.name,
        merge_batch,
    )


def update_churn_scores(
    transactions: DataFrame,
    tenures: DataFrame,
    model: ChurnClassifier,
    zone: Zone,
    as_of: date,
) -> DataStreamWriter:
    """Recompute churn scores for the accounts with transactions in each micro-batch."""
    table = tables.CHURN_SCORES

    def score_batch(update: Update, recency_df: DataFrame) -> None:
        matched_tenures_df = with_keys_in(tenures, recency_df, "account_id")
        table.write(update, score_accounts(model, recency_df, matched_tenures_df))

    recency_df = churn.account_recency(transactions, as_of)
    return build_zone_writer(recency_df, zone, table.name, score_batch, aggregated=True)
