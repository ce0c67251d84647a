"""Definitions of the tables maintained by the streaming jobs."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from ledgerlens.operators import changes, reports
from ledgerlens.sources.scratch import materialize
from ledgerlens.sources.zone import Update, Zone


class LiveTable(NamedTuple):
    """A table maintained by a stream. It reads as empty until the first batch is committed."""

    name: str
    schema: str
    key: tuple[str, ...] = ()

    def read(self, zone: Zone) -> DataFrame:
        """Read the table as of the last committed batch."""
        return zone.read(self.name, or_empty=self.schema)

    def look_up(self, zone: Zone, batch_df: DataFrame) -> DataFrame:
        """Read the rows whose key appears in ``batch_df``."""
        return zone.look_up(self.name, batch_df, *self.key, or_empty=self.schema)

    def write(self, update: Update, rows: DataFrame) -> None:
        """Upsert rows by the table's key, or append them if it has none."""
        if self.key:
            update.upsert(self.name, rows, self.key)
        else:
            update.append(self.name, rows, fold=True)

    def add(self, update: Update, deltas_df: DataFrame) -> None:
        """Apply deltas to the table's stored totals."""
        deltas_df = materialize(deltas_df)
        existing_df = self.look_up(update.zone, deltas_df)
        self.write(update, changes.apply_deltas(existing_df, deltas_df, self.key))


MONTHLY_SUMMARY = LiveTable(
    "live_monthly_summary",
    "month string, total_amount decimal(28,2), average_amount decimal(18,2), "
    "transaction_count bigint",
    key=("month",),
)
CUSTOMER_TYPE_TOTALS = LiveTable(
    "live_customer_type_totals",
    "customer_id bigint, account_type string, transaction_type string, amount decimal(28,2)",
    key=reports.TOTALS_KEY,
)
ALERTS = LiveTable(
    "live_high_risk_alerts",
    "arrival_id bigint, customer_id bigint, transaction_id bigint, account_id bigint, date date, "
    "amount decimal(18,2)",
)
EXPOSURE = LiveTable(
    "live_high_risk_exposure",
    "account_id bigint, amount decimal(28,2), transaction_count bigint",
    key=("account_id",),
)
RUNNING_BALANCES = LiveTable(
    "live_running_balances",
    "arrival_id bigint, transaction_id bigint, account_id bigint, amount decimal(18,2), "
    "cumulative_balance decimal(28,2)",
)
CLOSING_TOTALS = LiveTable(
    "live_closing_totals",
    "account_id bigint, closing_balance decimal(28,2), arrival_id bigint",
    key=("account_id",),
)
NEW_TRANSACTIONS = LiveTable(
    "live_new_transactions",
    "transaction_id bigint, arrival_id bigint, account_id bigint, date date, "
    "amount decimal(18,2), transaction_type string",
)
CUSTOMERS = LiveTable(
    "live_customers",
    "customer_id bigint, name string, email string, join_date date, arrival_count bigint",
    key=("customer_id",),
)
ACTIVITY_SESSIONS = LiveTable(
    "live_activity_spells",
    "account_id bigint, first_date date, last_date date, row_count bigint, "
    "total_amount decimal(28,2)",
    key=("account_id",),
)
CHURN_SCORES = LiveTable(
    "live_churn_scores",
    "account_id bigint, last_transaction_days_ago int, join_days_ago int, probability double, "
    "prediction int",
    key=("account_id",),
)
KNOWN_CUSTOMERS = LiveTable(
    "live_known_customers", "customer_id bigint, received_at timestamp_ntz"
)
KNOWN_ACCOUNT_HOLDERS = LiveTable(
    "live_known_holdings",
    "account_id bigint, customer_id bigint, received_at timestamp_ntz",
)
READY_ACCOUNTS = LiveTable(
    "live_ready_accounts",
    "account_id bigint, ready_at timestamp_ntz",
    key=("account_id",),
)
GATED_TRANSACTIONS = LiveTable(
    "live_gated_transactions",
    "arrival_id bigint, transaction_id bigint, account_id bigint, amount decimal(18,2), "
    "received_at timestamp_ntz, released_at timestamp_ntz, status string",
    key=("arrival_id",),
)
