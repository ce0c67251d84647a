"""DuckDB reference queries for the jobs in ``nightly``."""

from ledgerlens.plans.reports_sql import CUSTOMER_TYPE_TOTALS
from ledgerlens.plans.shared_sql import INCOMING_TRANSACTIONS_CTE, TRANSACTIONS_CTE
from ledgerlens.schemas import LEDGER_TABLES

_CLOSED_TABLES_CTE = ", ".join(
    f"""closed_{spec.name} AS (
        SELECT * FROM ledger_{spec.name} ANTI JOIN incoming_{spec.name} USING ({spec.key})
        UNION ALL BY NAME
        SELECT * EXCLUDE (arrival_id, received_at) FROM incoming_{spec.name}
        QUALIFY arrival_id = max(arrival_id) OVER (PARTITION BY {spec.key}))"""
    for spec in LEDGER_TABLES
)

NIGHTLY_CLOSE = f"""
WITH {_CLOSED_TABLES_CTE}
SELECT customer_id, account_type, transaction_type, earlier.amount AS previous_amount, later.amount
FROM ({CUSTOMER_TYPE_TOTALS}) AS earlier
FULL JOIN ({CUSTOMER_TYPE_TOTALS.replace("ledger_", "closed_")}) AS later
USING (customer_id, account_type, transaction_type)"""

NIGHTLY_CHURN_CHANGES = f"""
WITH {TRANSACTIONS_CTE}, {INCOMING_TRANSACTIONS_CTE},
days AS (SELECT DATE '2024-01-01' + range::INT AS as_of FROM range(32)),
standing AS (
    SELECT * FROM days JOIN arrivals ON received_at::DATE <= as_of
    QUALIFY arrival_id = max(arrival_id) OVER (PARTITION BY as_of, transaction_id)),
books AS (
    SELECT as_of, account_id, date
    FROM (SELECT * FROM days, transactions) ANTI JOIN standing USING (as_of, transaction_id)
    UNION ALL SELECT as_of, account_id, date FROM standing
    UNION ALL SELECT as_of, account_id, NULL
    FROM days, (SELECT account_id FROM transactions UNION SELECT account_id FROM arrivals)),
labelled AS (
    SELECT as_of, account_id, max(date) AS last_transaction_date,
        coalesce(as_of - max(date) > 400, false)::INT AS churn
    FROM books WHERE account_id IS NOT NULL GROUP BY as_of, account_id)
SELECT * FROM labelled
QUALIFY churn <> lag(churn, 1, 0) OVER (PARTITION BY account_id ORDER BY as_of)"""
