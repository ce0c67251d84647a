"""DuckDB reference queries for the jobs in ``churn``."""

from ledgerlens.plans.reports_sql import ENRICHED_LEDGER
from ledgerlens.plans.shared_sql import TRANSACTIONS_CTE

CUSTOMER_CHURN_RESULTS = f"""
WITH wide AS (
    SELECT *, CASE WHEN account_id IS NOT NULL THEN max(date) OVER (PARTITION BY account_id) END
        AS last_transaction_date
    FROM ({ENRICHED_LEDGER}))
SELECT *, (DATE '2024-01-01' - last_transaction_date)::INT AS last_transaction_days_ago,
    coalesce(DATE '2024-01-01' - join_date, avg(DATE '2024-01-01' - join_date) OVER ())::DOUBLE
        AS join_days_ago,
    coalesce(last_transaction_days_ago > 400, false)::INT AS churn
FROM wide"""


def _churn_labels_sql(thresholds: list[int]) -> str:
    return f"""
    SELECT *, coalesce(last_transaction_days_ago > threshold_days, false)::INT AS churn
    FROM (
        SELECT transaction_id, account_id, customer_id, last_transaction_days_ago,
            unnest({thresholds}) AS threshold_days
        FROM ({CUSTOMER_CHURN_RESULTS}))"""


CHURN_LABELS_BY_THRESHOLD = _churn_labels_sql([30, 60, 90])

CHURN_CLASS_COUNTS = f"""
SELECT threshold_days, churn, count(*) AS row_count,
    row_number() OVER (PARTITION BY threshold_days ORDER BY count(*) DESC, churn)::INT
        AS frequency_rank,
    count(*) OVER (PARTITION BY threshold_days) = 2 AS trainable
FROM ({_churn_labels_sql([30, 60, 90, 400])}) GROUP BY threshold_days, churn"""

ACCOUNT_LAST_ACTIVITY = f"""
WITH {TRANSACTIONS_CTE},
ids AS (SELECT account_id FROM ledger_accounts UNION SELECT account_id FROM transactions)
SELECT account_id, account_id IN (SELECT account_id FROM ledger_accounts) AS known,
    count(transactions.account_id) AS transaction_count, max(date) AS last_transaction_date,
    (DATE '2024-01-01' - max(date))::INT AS last_transaction_days_ago,
    CASE WHEN transaction_count = 0 THEN 'unused'
        WHEN last_transaction_days_ago > 400 THEN 'churned' ELSE 'active' END AS status
FROM ids LEFT JOIN transactions USING (account_id)
WHERE account_id IS NOT NULL GROUP BY account_id"""

MONTHLY_CHURN_SNAPSHOTS = f"""
WITH {TRANSACTIONS_CTE},
month_ends AS (
    SELECT last_day(month) AS as_of
    FROM generate_series(DATE '2017-12-01', DATE '2023-12-01', INTERVAL 1 MONTH) AS months(month)),
statuses AS (
    SELECT as_of, account_id, as_of - max(date) > 400 AS churned
    FROM month_ends JOIN transactions ON date <= as_of
    WHERE account_id IS NOT NULL GROUP BY as_of, account_id),
steps AS (
    SELECT *, lag(churned, 1, false) OVER (PARTITION BY account_id ORDER BY as_of) AS was_churned
    FROM statuses)
SELECT as_of, count(account_id) AS accounts_seen, count(*) FILTER (churned) AS churned_accounts,
    count(*) FILTER (churned AND NOT was_churned) AS newly_churned,
    count(*) FILTER (was_churned AND NOT churned) AS reactivated
FROM month_ends LEFT JOIN steps USING (as_of) WHERE year(as_of) >= 2018 GROUP BY as_of"""
