"""DuckDB SQL equivalents of the ``training`` features and labels. Model fitting is not covered."""

from datetime import date

from ledgerlens.plans.churn_sql import CUSTOMER_CHURN_RESULTS
from ledgerlens.plans.shared_sql import CUSTOMERS_CTE, TRANSACTIONS_CTE, year_first_date

LABELLED_ROWS = f"""
SELECT transaction_id, account_id, last_transaction_days_ago, join_days_ago, churn
FROM ({CUSTOMER_CHURN_RESULTS}) WHERE last_transaction_days_ago IS NOT NULL"""

HISTORY_BEFORE_CUTOFF = f"""
WITH {TRANSACTIONS_CTE}
SELECT account_id,
    (DATE '2022-11-27' - max(date) FILTER (date < DATE '2022-11-27'))::INT AS days_idle,
    (max(date) < DATE '2022-11-27')::INT AS churn,
    count(*) FILTER (date < DATE '2022-11-27') AS earlier_rows
FROM transactions WHERE account_id IS NOT NULL GROUP BY account_id HAVING earlier_rows > 0"""


def account_features(as_of: date, *transaction_tables: str) -> str:
    """Build a query for the recency and longest tenure of each account with a dated transaction."""
    dates_sql = " UNION ALL ".join(
        f"SELECT account_id, {year_first_date('date')} AS date FROM {table}"
        for table in transaction_tables
    )
    return f"""
    WITH {CUSTOMERS_CTE}
    SELECT account_id, (DATE '{as_of}' - max(date))::INT AS last_transaction_days_ago,
        (DATE '{as_of}' - min(join_date))::INT AS join_days_ago
    FROM ({dates_sql}) LEFT JOIN ledger_accounts USING (account_id)
    LEFT JOIN customers USING (customer_id)
    WHERE account_id IS NOT NULL AND date IS NOT NULL GROUP BY account_id"""
