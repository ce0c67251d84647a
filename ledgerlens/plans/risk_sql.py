"""DuckDB reference queries for the jobs in ``risk``."""

from string import ascii_lowercase, ascii_uppercase

from ledgerlens.plans.shared_sql import (
    CUSTOMERS_CTE,
    HOLDINGS_CTE,
    MONTH_EXPR,
    TRANSACTIONS_CTE,
    total,
)

HIGH_RISK_EXPOSURE = f"""
SELECT account_id, {total("amount")} AS amount
FROM ledger_transactions WHERE amount > 10000 AND account_id IS NOT NULL GROUP BY account_id"""

HIGH_RISK_TRANSACTIONS = (
    f"WITH {TRANSACTIONS_CTE} SELECT * FROM transactions WHERE amount > 10000"
)

TOP_RISK_CUSTOMERS_MONTHLY = f"""
WITH {TRANSACTIONS_CTE}, {HOLDINGS_CTE},
exposures AS (
    SELECT {MONTH_EXPR} AS month, customer_id, {total("amount")} AS exposure,
        count(*) AS transaction_count
    FROM transactions JOIN holdings USING (account_id)
    WHERE amount > 10000 AND date IS NOT NULL GROUP BY ALL)
SELECT month,
    row_number() OVER (PARTITION BY month ORDER BY exposure DESC, customer_id)::INT AS risk_rank,
    customer_id, exposure, transaction_count
FROM exposures QUALIFY risk_rank <= 10"""

ROLLING_RISK_ALERTS = f"""
WITH {TRANSACTIONS_CTE}
SELECT DISTINCT account_id, date, sum(amount) OVER week::DECIMAL(28, 2) AS week_amount,
    count(*) OVER week AS week_count
FROM transactions
WHERE account_id IS NOT NULL AND date IS NOT NULL AND amount > 0 AND amount <= 10000
WINDOW week AS (PARTITION BY account_id ORDER BY date RANGE INTERVAL 6 DAY PRECEDING)
QUALIFY week_amount > 10000"""

UNUSUAL_TRANSACTIONS = """
WITH used AS (SELECT * FROM ledger_transactions WHERE amount > 0),
medians AS (
    SELECT account_id, list_sort(list(amount))[(count(*) + 1) // 2] AS median_amount
    FROM used GROUP BY account_id HAVING count(*) >= 10)
SELECT transaction_id, account_id, amount, median_amount
FROM used JOIN medians USING (account_id) WHERE amount > 10 * median_amount::DECIMAL(28, 2)"""

LINKED_CUSTOMERS = f"""
WITH RECURSIVE {CUSTOMERS_CTE}, {HOLDINGS_CTE},
held AS (SELECT * FROM holdings SEMI JOIN customers USING (customer_id)),
shared AS (
    SELECT customer_id, 'account ' || account_id AS thing FROM held
    UNION
    SELECT customer_id, 'email ' || translate(email, '{ascii_uppercase}', '{ascii_lowercase}')
    FROM customers WHERE email IS NOT NULL),
spokes AS (SELECT customer_id, min(customer_id) OVER (PARTITION BY thing) AS hub FROM shared),
links(source, target) AS (
    SELECT customer_id, hub FROM spokes UNION SELECT hub, customer_id FROM spokes),
reached(origin, customer_id) AS (
    SELECT customer_id, customer_id FROM customers
    UNION
    SELECT origin, target FROM reached JOIN links ON customer_id = source WHERE target > origin),
members AS (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY customer_id),
exposures AS (
    SELECT group_id, sum(amount) AS exposure
    FROM (SELECT DISTINCT group_id, account_id FROM members JOIN held USING (customer_id))
    JOIN ledger_transactions USING (account_id) WHERE amount > 10000 GROUP BY group_id)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
    coalesce(exposure, 0)::DECIMAL(28, 2) AS group_exposure
FROM members LEFT JOIN exposures USING (group_id)"""

# LIFO matching: a reversal cancels the latest unmatched original with the same account and amount.
MATCH_REVERSALS = """
WITH steps AS (
    SELECT *, sum(sign(amount)) OVER (
        PARTITION BY account_id, abs(amount) ORDER BY transaction_id, amount) AS height
    FROM (SELECT DISTINCT account_id, transaction_id, amount FROM ledger_transactions)
    WHERE account_id IS NOT NULL AND amount <> 0)
SELECT reversal.account_id, reversal.transaction_id, reversal.amount,
    max(original.transaction_id) AS original_id,
    coalesce(max(original.amount) > 10000, false) AS high_risk
FROM steps AS reversal
LEFT JOIN steps AS original
    ON original.account_id = reversal.account_id AND original.amount = -reversal.amount
    AND original.transaction_id < reversal.transaction_id AND original.height = reversal.height + 1
WHERE reversal.amount < 0 GROUP BY 1, 2, 3"""
