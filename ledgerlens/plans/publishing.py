"""Nightly jobs that publish all reports, including end-to-end runs from the landing folder."""

from collections.abc import Callable
from datetime import date
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.errors import SingleClassError
from ledgerlens.functions.frames import require_columns, union_all
from ledgerlens.models.recency import TrainingSet
from ledgerlens.operators import balances, churn, reports
from ledgerlens.operators.account_summary import AccountSummary
from ledgerlens.operators.cleaning import add_missing_columns
from ledgerlens.plans.outcomes import record_outcome
from ledgerlens.plans.staging import convert_available_tables, landing_to_staging
from ledgerlens.plans.training import train_and_save
from ledgerlens.plans.upkeep import MERGED_TRANSACTIONS
from ledgerlens.policy import CHURN_DAYS, HIGH_RISK_AMOUNT, REPORTING_DATE
from ledgerlens.schemas import get_table_spec
from ledgerlens.session import map_concurrently
from ledgerlens.sources.ledger import Ledger, read_ledger
from ledgerlens.sources.zone import Zone


class _Report(NamedTuple):
    name: str
    money_column: str
    build: Callable[[], DataFrame]


def publish_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = REPORTING_DATE,
    threshold: Decimal = HIGH_RISK_AMOUNT,
    threshold_days: int = CHURN_DAYS,
    merged_dir: str | None = None,
) -> DataFrame:
    """Atomically publish the five reports and the churn table, and return their control totals.

    Readers see either all the previous outputs or all the new ones. Row counts and sums are
    computed from the written files. If ``merged_dir`` is set, the reports use the corrected
    transactions that ``merge_transactions`` wrote there.
    """
    ledger = read_ledger(spark, data_dir, source_order=True)
    if merged_dir:
        ledger = ledger._replace(
            transactions=Zone(spark, merged_dir).read(MERGED_TRANSACTIONS)
        )
    return _publish(ledger, Zone(spark, output_dir), as_of, threshold, threshold_days)


def landing_to_reports(
    spark: SparkSession,
    landing_dir: str,
    staging_dir: str | None = None,
    output_dir: str | None = None,
    *,
    as_of: date = REPORTING_DATE,
    threshold: Decimal = HIGH_RISK_AMOUNT,
    threshold_days: int = CHURN_DAYS,
) -> DataFrame:
    """Stage the CSV files, publish all reports, train the churn model, and return customer totals.

    Each of the three steps fully overwrites its outputs, so an interrupted job is safe to rerun.
    Single-class labels do not block the reports. In that case the previous model is kept, which is
    reported by a ``HeldBackWarning`` and in the ``churn_model_outcome`` table.
    """
    staging = Zone(spark, staging_dir)
    output = Zone(spark, output_dir)
    landing_to_staging(spark, landing_dir, staging.path)
    publish_reports(
        spark,
        staging.path,
        output.path,
        as_of=as_of,
        threshold=threshold,
        threshold_days=threshold_days,
    )
    with output.update() as update:
        training_set = TrainingSet.of(read_ledger(spark, staging.path), as_of)
        try:
            train_and_save(update, training_set, threshold_days)
            record_outcome(update, "churn_model")
        except SingleClassError as error:
            record_outcome(update, "churn_model", str(error))
    return output.read("customer_type_totals")


def converted_tables_to_reports(
    spark: SparkSession,
    landing_dir: str,
    staging_dir: str | None = None,
    output_dir: str | None = None,
    *,
    as_of: date | None = None,
    threshold: Decimal = HIGH_RISK_AMOUNT,
    threshold_days: int = CHURN_DAYS,
) -> DataFrame:
    """Convert the CSV files using schema inference, then publish all reports and the churn model.

    Unparseable ids and amounts become null regardless of the inferred types. Labels are computed as
    of today by default; if they contain a single class, the job fails after publishing the reports.
    Returns the customer averages.
    """
    staging = Zone(spark, staging_dir)
    output = Zone(spark, output_dir)
    as_of = as_of or date.today()
    convert_available_tables(spark, landing_dir, staging.path, lossless=True)
    converted = read_ledger(spark, staging.path, source_order=True)._asdict()
    ledger = Ledger(
        *(
            add_missing_columns(df, get_table_spec(name))
            for name, df in converted.items()
        )
    )
    _publish(ledger, output, as_of, threshold, threshold_days)
    with output.update() as update:
        train_and_save(update, TrainingSet.of(ledger, as_of), threshold_days)
    return output.read("customer_averages")


def _publish(
    ledger: Ledger, zone: Zone, as_of: date, threshold: Decimal, threshold_days: int
) -> DataFrame:
    def write(report: _Report) -> DataFrame:
        control_total = F.coalesce(F.sum(report.money_column), F.lit(0)).cast(
            "decimal(38,2)"
        )
        return update.replace(report.name, report.build()).agg(
            F.lit(report.name).alias("report"),
            F.count("*").alias("row_count"),
            control_total.alias("control_total"),
        )

    for name, df in ledger._asdict().items():
        require_columns(df, get_table_spec(name).columns, name)
    with zone.update() as update:
        summary = AccountSummary.of(ledger.transactions, threshold)
        outputs = _define_reports(ledger, summary, as_of, threshold_days)
        update.replace(
            "control_totals", union_all(map_concurrently(zone.spark, write, outputs))
        )
    return zone.read("control_totals")


def _define_reports(
    ledger: Ledger, summary: AccountSummary, as_of: date, threshold_days: int
) -> list[_Report]:
    """Define the reports. Only transaction-level and monthly reports rescan the transactions."""
    transactions, accounts, customers = ledger
    hot_keys = summary.hot_accounts()
    return [
        _Report(
            "customer_churn_results",
            "amount",
            lambda: churn.label_transactions(
                *ledger,
                as_of,
                threshold_days,
                activity=summary.activity(as_of),
                hot_accounts=hot_keys,
            ),
        ),
        _Report(
            "cumulative_balances",
            "cumulative_balance",
            lambda: balances.distinct_running_totals(
                transactions, hot_accounts=hot_keys
            ),
        ),
        _Report(
            "customer_averages",
            "average_transaction_amount",
            lambda: reports.averages_from_sums(summary.amounts(), accounts, customers),
        ),
        _Report(
            "customer_type_totals",
            "amount",
            lambda: reports.totals_from_sums(
                summary.by_type, reports.compute_account_weights(accounts, customers)
            ),
        ),
        _Report(
            "monthly_summary",
            "total_amount",
            lambda: reports.monthly_summary(transactions),
        ),
        _Report("high_risk_exposure", "amount", summary.exposure),
    ]
