"""DuckDB SQL equivalents of the ``upkeep`` job outputs."""

from ledgerlens.plans.reports_sql import MONTHLY_SUMMARY
from ledgerlens.plans.shared_sql import (
    ACCOUNTS_CTE,
    INCOMING_ACCOUNTS_CTE,
    INCOMING_TRANSACTIONS_CTE,
    MONTH_EXPR,
    TRANSACTIONS_CTE,
    mean,
    total,
    year_first_date,
)

APPEND_BATCHES = """
SELECT * FROM ledger_transactions UNION ALL BY NAME SELECT * FROM incoming_transactions"""

MERGE_TRANSACTIONS = """
SELECT *, 'kept' AS origin
FROM ledger_transactions ANTI JOIN incoming_transactions USING (transaction_id)
UNION ALL BY NAME
SELECT * EXCLUDE (arrival_id, received_at),
    if(transaction_id IN (SELECT transaction_id FROM ledger_transactions), 'updated', 'inserted')
        AS origin
FROM incoming_transactions
QUALIFY arrival_id = max(arrival_id) OVER (PARTITION BY transaction_id)"""

UPSERT_ACCOUNTS = f"""
WITH {ACCOUNTS_CTE}, {INCOMING_ACCOUNTS_CTE}
SELECT account_id, customer_id, account_type, balance, created_date, arrival_id AS last_arrival_id
FROM (SELECT * FROM accounts UNION ALL BY NAME SELECT * FROM arrivals)
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY arrival_id DESC NULLS LAST,
    customer_id NULLS LAST, account_type NULLS LAST, balance NULLS LAST,
    created_date NULLS LAST) = 1"""

ACCOUNT_HISTORY = f"""
WITH {ACCOUNTS_CTE}, {INCOMING_ACCOUNTS_CTE},
staged AS (
    SELECT * FROM accounts QUALIFY row_number() OVER (
        PARTITION BY account_id ORDER BY customer_id NULLS LAST, account_type NULLS LAST) = 1),
versions AS (
    SELECT * FROM (SELECT * FROM staged UNION ALL BY NAME SELECT * FROM arrivals)
    WINDOW feed AS (PARTITION BY account_id ORDER BY arrival_id NULLS FIRST)
    QUALIFY row_number() OVER feed = 1
        OR customer_id IS DISTINCT FROM lag(customer_id) OVER feed
        OR account_type IS DISTINCT FROM lag(account_type) OVER feed)
SELECT account_id, row_number() OVER feed::INT AS version_no, customer_id, account_type,
    received_at AS valid_from, lead(received_at) OVER feed AS valid_to
FROM versions WINDOW feed AS (PARTITION BY account_id ORDER BY arrival_id NULLS FIRST)"""

HOLDERS_AT_ARRIVAL = f"""
SELECT arrival_id, received_at, transaction_id, arrived.account_id, amount, version_no,
    customer_id, account_type
FROM incoming_transactions AS arrived LEFT JOIN ({ACCOUNT_HISTORY}) AS history
    ON arrived.account_id = history.account_id AND coalesce(valid_from <= received_at, true)
QUALIFY row_number() OVER (PARTITION BY arrival_id ORDER BY version_no DESC) = 1"""

REFRESH_MONTHLY_SUMMARY = f"""
WITH merged AS (SELECT {year_first_date("date")} AS date, amount FROM ({MERGE_TRANSACTIONS})),
fresh AS (
    SELECT {MONTH_EXPR} AS month, {total("amount")} AS total_amount, {mean("amount")} AS average_amount,
        count(amount) AS transaction_count
    FROM merged WHERE date IS NOT NULL GROUP BY 1)
SELECT fresh.*, fresh.total_amount IS DISTINCT FROM earlier.total_amount
    OR fresh.transaction_count IS DISTINCT FROM earlier.transaction_count AS restated
FROM fresh LEFT JOIN ({MONTHLY_SUMMARY}) AS earlier USING (month)"""

ROLL_FORWARD_BALANCES = f"""
WITH days AS (SELECT DISTINCT received_at::DATE AS received_day FROM incoming_transactions),
moments AS (SELECT received_day, unnest([received_day - 1, received_day]) AS until FROM days),
standing AS (
    SELECT received_day, until, transaction_id, account_id, amount
    FROM moments JOIN incoming_transactions ON received_at::DATE <= until
    QUALIFY arrival_id = max(arrival_id) OVER (PARTITION BY received_day, until, transaction_id)),
books AS (
    SELECT * FROM standing
    UNION ALL
    SELECT received_day, until, transaction_id, account_id, -ledger_transactions.amount
    FROM (SELECT * EXCLUDE (account_id) FROM standing)
    JOIN ledger_transactions USING (transaction_id)),
changes AS (
    SELECT received_day, account_id,
        {total("if(until < received_day, amount, 0)")} AS earlier,
        {total("if(until = received_day, amount, 0)")} AS later
    FROM books WHERE account_id IS NOT NULL GROUP BY received_day, account_id),
ledger AS (SELECT account_id, sum(amount) AS posted FROM ledger_transactions GROUP BY account_id)
SELECT received_day, account_id,
    (coalesce(posted, 0) + earlier)::DECIMAL(28, 2) AS previous_balance,
    (coalesce(posted, 0) + later)::DECIMAL(28, 2) AS closing_balance
FROM changes LEFT JOIN ledger USING (account_id) WHERE earlier <> later"""

LATE_ARRIVAL_REPORT = f"""
WITH {INCOMING_TRANSACTIONS_CTE}
SELECT received_at::DATE AS received_day, coalesce({MONTH_EXPR}, 'undated') AS month,
    count(*) AS row_count, {total("amount")} AS total_amount,
    max(received_at::DATE - date)::INT AS max_days_late
FROM arrivals GROUP BY 1, 2"""

ARCHIVE_BY_MONTH = f"""
WITH {TRANSACTIONS_CTE}
SELECT coalesce({MONTH_EXPR}, 'undated') AS month, count(*) AS row_count,
    {total("amount")} AS total_amount, min(transaction_id) AS first_transaction_id,
    max(transaction_id) AS last_transaction_id
FROM transactions GROUP BY 1"""
