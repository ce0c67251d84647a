"""DuckDB SQL queries for the expected final output of the streaming jobs.

The live monthly summary and customer totals match the batch reports in ``plans.reports_sql``.
"""

from ledgerlens.plans.balances_sql import CLOSING_BALANCES, running_total
from ledgerlens.plans.shared_sql import (
    INCOMING_CUSTOMERS_CTE,
    INCOMING_TRANSACTIONS_CTE,
    CUSTOMERS_CTE,
    HOLDINGS_CTE,
    TRANSACTIONS_CTE,
    total,
)

HIGH_RISK_ALERTS = f"""
WITH {INCOMING_TRANSACTIONS_CTE}, {HOLDINGS_CTE}
SELECT arrival_id, customer_id, transaction_id, account_id, date, amount
FROM arrivals LEFT JOIN holdings USING (account_id) WHERE amount > 10000"""

HIGH_RISK_EXPOSURE = f"""
WITH standing AS (
    SELECT * FROM incoming_transactions
    QUALIFY arrival_id = max(arrival_id) OVER (PARTITION BY transaction_id))
SELECT account_id, {total("amount")} AS amount, count(*) AS transaction_count
FROM standing WHERE amount > 10000 AND account_id IS NOT NULL GROUP BY account_id"""

RUNNING_BALANCES = f"""
SELECT arrival_id, transaction_id, account_id, amount,
    {running_total("amount", "arrival_id", "coalesce(closing_balance, 0)")} AS cumulative_balance
FROM incoming_transactions LEFT JOIN ({CLOSING_BALANCES}) USING (account_id)
WHERE account_id IS NOT NULL"""

NEW_TRANSACTIONS = f"""
WITH {INCOMING_TRANSACTIONS_CTE}
SELECT transaction_id, arrival_id, account_id, date, amount, transaction_type
FROM arrivals ANTI JOIN ledger_transactions USING (transaction_id)
QUALIFY arrival_id = min(arrival_id) OVER (PARTITION BY transaction_id)"""


def _latest_non_null(col_name: str) -> str:
    latest_expr = f"arg_max({col_name}, arrival_id) FILTER ({col_name} IS NOT NULL)"
    return f"coalesce({latest_expr}, min({col_name}) FILTER (arrival_id IS NULL)) AS {col_name}"


UPSERT_CUSTOMERS = f"""
WITH {CUSTOMERS_CTE}, {INCOMING_CUSTOMERS_CTE}
SELECT customer_id, {_latest_non_null("name")}, {_latest_non_null("email")}, {_latest_non_null("join_date")},
    count(arrival_id) AS arrival_count
FROM (SELECT * FROM customers UNION ALL BY NAME SELECT * FROM arrivals) GROUP BY customer_id"""

ACTIVITY_SPELLS = f"""
WITH {TRANSACTIONS_CTE},
gaps AS (
    SELECT *, date - lag(date) OVER (PARTITION BY account_id ORDER BY date) AS gap
    FROM transactions WHERE account_id IS NOT NULL AND date IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (gap > 90) OVER (PARTITION BY account_id ORDER BY date) AS spell
    FROM gaps)
SELECT account_id, min(date) AS first_date, max(date) AS last_date, count(*) AS row_count,
    {total("amount")} AS total_amount
FROM numbered GROUP BY account_id, spell"""

HELD_TRANSACTIONS = """
WITH account_rows AS (
    SELECT account_id, customer_id, '-infinity'::TIMESTAMP AS account_at FROM ledger_accounts
    UNION ALL SELECT account_id, customer_id, received_at FROM incoming_accounts),
customer_rows AS (
    SELECT customer_id, '-infinity'::TIMESTAMP AS customer_at FROM ledger_customers
    UNION ALL SELECT customer_id, received_at FROM incoming_customers),
ready AS (
    SELECT account_id, min(greatest(account_at, customer_at)) AS ready_at
    FROM account_rows JOIN customer_rows USING (customer_id) GROUP BY account_id)
SELECT arrival_id, transaction_id, account_id, amount,
    if(ready_at IS NULL, NULL, greatest(received_at, ready_at)) AS released_at,
    CASE WHEN ready_at IS NULL THEN 'held' WHEN ready_at <= received_at THEN 'direct'
        ELSE 'released' END AS status
FROM incoming_transactions LEFT JOIN ready USING (account_id)"""
