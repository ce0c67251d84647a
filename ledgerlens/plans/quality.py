"""Data quality audits for the source files and the staged ledger.

For file-level audits, ``data_dir`` may also be a landing folder containing the raw CSV files.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.frames import union_all
from ledgerlens.operators import audits, cleaning, column_types, profiling, records
from ledgerlens.plans.loading import stage_deliveries
from ledgerlens.plans.outcomes import record_outcome
from ledgerlens.schemas import LEDGER_TABLES, TRANSACTIONS, TableSpec, get_table_spec
from ledgerlens.session import map_concurrently
from ledgerlens.sources.landing import Deliveries
from ledgerlens.sources.ledger import read_deliveries, read_ledger, read_transactions
from ledgerlens.sources.zone import Zone


def landing_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source file's header with the declared schema."""
    return _audit_each_table(
        spark,
        data_dir,
        lambda deliveries, spec: records.audit_headers(deliveries.files, spec),
    )


def infer_landing_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each source file to expose schema drift."""
    return _audit_each_table(
        spark,
        data_dir,
        lambda deliveries, spec: column_types.infer_types_by_file(deliveries.lines),
    )


def _audit_each_table(
    spark: SparkSession,
    data_dir: str,
    audit: Callable[[Deliveries, TableSpec], DataFrame],
) -> DataFrame:
    def audit_table(spec: TableSpec) -> DataFrame:
        return _with_table_name(
            spec.name, audit(read_deliveries(spark, data_dir, spec), spec)
        )

    return union_all(map_concurrently(spark, audit_table, LEDGER_TABLES))


def _with_table_name(name: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(name).alias("table_name"), "*")


def validate_landing_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = True,
) -> DataFrame:
    """Validate the transaction files, publish all errors, and stage the files unless rejected.

    With ``strict``, any malformed line or invalid value blocks the whole load. Missing values are
    reported but never block it.
    """
    deliveries = read_deliveries(spark, data_dir, TRANSACTIONS)
    validation_errors = records.find_validation_errors(deliveries.lines, TRANSACTIONS)
    zone = Zone(spark, output_dir)
    with zone.update() as update:
        written_errors = update.replace("transactions_faults", validation_errors)
        if strict and not written_errors.where(F.col("fault") != "missing").isEmpty():
            record_outcome(
                update, "transactions_load", f"see transactions_faults in {zone.path}"
            )
        else:
            stage_deliveries(update, deliveries, TRANSACTIONS)
            record_outcome(update, "transactions_load")
    return zone.read("transactions_faults")


def preview_transactions(
    spark: SparkSession, data_dir: str, *, rows: int = 5
) -> DataFrame:
    """Return the first staged transactions in posting order, without cleaning them."""
    columns = list(TRANSACTIONS.columns)
    return audits.preview(
        read_transactions(spark, data_dir).select(*columns), columns, rows
    )


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate transactions by id, counting the copies and versions of each."""
    return cleaning.dedupe_transactions(
        read_transactions(spark, data_dir, source_order=True)
    )


def unreadable_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparseable dates by pattern. Reports skip these dates, or fail in strict mode."""
    return union_all(
        _with_table_name(name, audits.count_unparseable_dates(df, get_table_spec(name)))
        for name, df in read_ledger(spark, data_dir)._asdict().items()
    )


def key_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate and orphaned keys that cause joins to fan out or drop rows."""
    return audits.find_key_violations(*read_ledger(spark, data_dir))


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ledger total with the customer totals report."""
    return audits.reconcile_totals(*read_ledger(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every staged column for missing values, whitespace padding and distinct values."""
    tables = read_ledger(spark, data_dir)._asdict()
    return profiling.profile_columns(
        {f"ledger_{name}": df for name, df in tables.items()}
    )
