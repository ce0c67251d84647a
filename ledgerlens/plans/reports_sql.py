"""DuckDB reference queries for the jobs in ``reports``."""

from ledgerlens.plans.shared_sql import (
    ACCOUNTS_CTE,
    CUSTOMERS_CTE,
    HOLDINGS_CTE,
    LEDGER_CTE,
    MONTH_EXPR,
    TRANSACTIONS_CTE,
    mean,
    total,
)

TOTALS_OF_CLEAN_TABLES = f"""
SELECT customer_id, account_type, transaction_type, {total("amount")} AS amount
FROM transactions JOIN accounts USING (account_id) JOIN customers USING (customer_id)
WHERE account_type IS NOT NULL AND transaction_type IS NOT NULL
GROUP BY ALL"""

CUSTOMER_TYPE_TOTALS = f"WITH {LEDGER_CTE} {TOTALS_OF_CLEAN_TABLES}"

CUSTOMER_AVERAGES = f"""
SELECT customer_id, {mean("amount")} AS average_transaction_amount
FROM ledger_transactions
JOIN ledger_accounts USING (account_id) JOIN ledger_customers USING (customer_id)
GROUP BY customer_id"""

CUSTOMER_AVERAGES_DIRECT = f"""
SELECT customer_id, {mean("amount")} AS average_transaction_amount
FROM ledger_transactions JOIN ledger_customers ON account_id = customer_id
GROUP BY customer_id"""

CUSTOMER_AVERAGE_CHANGES = f"""
SELECT customer_id, earlier.average_transaction_amount AS earlier_average,
    later.average_transaction_amount AS current_average,
    CASE WHEN earlier.customer_id IS NULL THEN 'added'
        WHEN later.customer_id IS NULL THEN 'dropped' ELSE 'changed' END AS change
FROM ({CUSTOMER_AVERAGES_DIRECT}) AS earlier
FULL JOIN ({CUSTOMER_AVERAGES}) AS later USING (customer_id)
WHERE change <> 'changed' OR earlier_average IS DISTINCT FROM current_average"""

MONTHLY_SUMMARY = f"""
WITH {TRANSACTIONS_CTE}
SELECT {MONTH_EXPR} AS month, {total("amount")} AS total_amount, {mean("amount")} AS average_amount,
    count(amount) AS transaction_count
FROM transactions WHERE date IS NOT NULL GROUP BY 1"""

MONTHLY_TRENDS = f"""
WITH {TRANSACTIONS_CTE},
calendar AS (
    SELECT strftime(unnest(generate_series(date_trunc('month', min(date)), max(date)::TIMESTAMP,
        INTERVAL 1 MONTH)), '%Y-%m') AS month
    FROM transactions),
totals AS (
    SELECT month, {total("amount")} AS total_amount
    FROM calendar LEFT JOIN transactions ON month = {MONTH_EXPR} GROUP BY month)
SELECT month, total_amount,
    (total_amount - lag(total_amount) OVER (ORDER BY month))::DECIMAL(28, 2) AS month_change,
    (total_amount - lag(total_amount, 12) OVER (ORDER BY month))::DECIMAL(28, 2) AS year_change,
    sum(total_amount) OVER (ORDER BY month ROWS 11 PRECEDING)::DECIMAL(28, 2) AS trailing_total
FROM totals"""

MONTHLY_TYPE_ROLLUP = f"""
WITH {TRANSACTIONS_CTE}, {ACCOUNTS_CTE},
joined AS (
    SELECT {MONTH_EXPR} AS month, account_type, transaction_type, amount
    FROM transactions JOIN accounts USING (account_id)
    WHERE date IS NOT NULL AND account_type IS NOT NULL AND transaction_type IS NOT NULL)
SELECT (3 - grouping(month) - grouping(account_type) - grouping(transaction_type))::INT AS depth,
    month, account_type, transaction_type, count(amount) AS transaction_count,
    {total("amount")} AS total_amount, {mean("amount")} AS average_amount
FROM joined GROUP BY ROLLUP (month, account_type, transaction_type) HAVING count(*) > 0"""

ENRICHED_LEDGER = f"""
WITH {LEDGER_CTE}
SELECT * FROM transactions
LEFT JOIN accounts USING (account_id) LEFT JOIN customers USING (customer_id)"""

CUSTOMER_OVERVIEW = f"""
WITH {TRANSACTIONS_CTE}, {HOLDINGS_CTE}
SELECT customer_id, count(DISTINCT account_id) AS account_count,
    count(amount) AS transaction_count, {total("amount")} AS total_amount,
    {total("CASE WHEN amount > 10000 THEN amount END")} AS high_risk_amount,
    {mean("amount")} AS average_amount, max(date) AS last_transaction_date,
    coalesce(DATE '2024-01-01' - max(date) > 400, false)::INT AS churn
FROM (SELECT DISTINCT customer_id FROM ledger_customers)
LEFT JOIN holdings USING (customer_id) LEFT JOIN transactions USING (account_id)
GROUP BY customer_id"""

COHORT_RETENTION = f"""
WITH {TRANSACTIONS_CTE}, {CUSTOMERS_CTE}, {HOLDINGS_CTE},
joined AS (
    SELECT customer_id, min(join_date) AS since, strftime(min(join_date), '%Y-%m') AS cohort
    FROM customers WHERE join_date IS NOT NULL GROUP BY customer_id),
cohorts AS (SELECT *, count(*) OVER (PARTITION BY cohort) AS cohort_size FROM joined)
SELECT cohort, date_diff('month', since, date)::INT AS months_since_join, cohort_size,
    count(DISTINCT customer_id) AS active_customers
FROM cohorts JOIN holdings USING (customer_id) JOIN transactions USING (account_id)
WHERE months_since_join >= 0 GROUP BY ALL"""

EXACT_ACTIVE_CUSTOMERS = f"""
WITH {TRANSACTIONS_CTE}, {HOLDINGS_CTE},
active AS (
    SELECT DISTINCT customer_id, date_trunc('month', date) AS date
    FROM holdings JOIN transactions USING (account_id) WHERE date IS NOT NULL),
months AS (SELECT DISTINCT date AS last_month FROM active)
SELECT strftime(last_month, '%Y-%m') AS month,
    count(DISTINCT customer_id) FILTER (date = last_month) AS active_customers,
    count(DISTINCT customer_id) AS active_customers_12m
FROM months JOIN active ON date BETWEEN last_month - INTERVAL 11 MONTH AND last_month
GROUP BY last_month"""

RECENCY_FREQUENCY_VALUE = f"""
WITH {TRANSACTIONS_CTE}, {HOLDINGS_CTE}
SELECT customer_id, (DATE '2024-01-01' - max(date))::INT AS days_idle,
    count(*) AS transaction_count, {total("amount")} AS total_amount
FROM holdings JOIN transactions USING (account_id)
WHERE date IS NOT NULL AND amount > 0 GROUP BY customer_id"""
