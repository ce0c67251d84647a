"""DuckDB reference queries for the jobs in ``balances``."""

from ledgerlens.plans.shared_sql import (
    MONTH_EXPR,
    TRANSACTIONS_CTE,
    field,
    parse_integer,
    landing_cte,
    mean,
    parse_money,
    total,
)


def running_total(amount: str, order_by: str, start: str = "0") -> str:
    """Build a SQL expression for the per-account running sum, null where the amount is null."""
    window = f"PARTITION BY account_id ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
    sum_expr = f"{start} + sum({amount}) OVER ({window})"
    return f"CASE WHEN {amount} IS NOT NULL THEN {sum_expr} END::DECIMAL(28, 2)"


_MOVEMENTS_CTE = f"""{TRANSACTIONS_CTE},
movements AS (
    SELECT transactions.*, coalesce(stated, 0) AS opening,
        coalesce(lower(transaction_type) = 'debit', false) AS is_debit,
        CASE WHEN is_debit THEN -amount ELSE amount END AS signed_amount
    FROM transactions
    LEFT JOIN (SELECT account_id, max(balance) AS stated FROM ledger_accounts GROUP BY account_id)
        USING (account_id)
    WHERE account_id IS NOT NULL AND date IS NOT NULL)"""

_DAILY_BALANCES_CTE = f"""{_MOVEMENTS_CTE},
day_ends AS (
    SELECT DISTINCT account_id, date,
        opening + sum(signed_amount) OVER (PARTITION BY account_id ORDER BY date) AS balance
    FROM movements WHERE amount IS NOT NULL)"""

RUNNING_BALANCES = f"""
SELECT transaction_id, account_id, amount,
    {running_total("amount", "transaction_id, amount")} AS cumulative_balance
FROM ledger_transactions WHERE account_id IS NOT NULL"""

CUMULATIVE_BALANCES = (
    f"SELECT DISTINCT account_id, cumulative_balance FROM ({RUNNING_BALANCES})"
)

CLOSING_BALANCES = """
SELECT account_id, sum(amount)::DECIMAL(28, 2) AS closing_balance
FROM ledger_transactions WHERE account_id IS NOT NULL GROUP BY account_id"""

RUNNING_BALANCES_FILE_ORDER = f"""
WITH {landing_cte("transactions")},
parsed AS (
    SELECT file_name, line_no, {parse_integer(field("account_id"))} AS account_id,
        {parse_money(field("amount"))} AS amount
    FROM lines WHERE well_formed)
SELECT *, {running_total("amount", "file_name, line_no")} AS cumulative_balance
FROM parsed WHERE account_id IS NOT NULL"""

RUNNING_BALANCES_STORED_ORDER = f"""
SELECT transaction_id, account_id, amount, {running_total("amount", "place")} AS cumulative_balance
FROM (SELECT *, row_number() OVER () AS place FROM ledger_transactions)
WHERE account_id IS NOT NULL"""

RUNNING_BALANCES_SIGNED = f"""
WITH {_MOVEMENTS_CTE}
SELECT transaction_id, account_id, date, signed_amount,
    {running_total("signed_amount", "date, transaction_id, signed_amount", "opening")}
        AS running_balance
FROM movements"""

ACCOUNT_MONTHLY_STATEMENTS = f"""
WITH {_MOVEMENTS_CTE},
months AS (
    SELECT account_id, {MONTH_EXPR} AS month, opening, count(*) AS transaction_count,
        {total("CASE WHEN NOT is_debit THEN amount END")} AS money_in,
        {total("CASE WHEN is_debit THEN amount END")} AS money_out
    FROM movements WHERE amount IS NOT NULL GROUP BY ALL),
closed AS (
    SELECT *, {running_total("money_in - money_out", "month", "opening")} AS closing_balance
    FROM months)
SELECT account_id, month, transaction_count,
    coalesce(lag(closing_balance) OVER (PARTITION BY account_id ORDER BY month), opening)
        AS opening_balance,
    money_in, money_out, closing_balance
FROM closed"""

AVERAGE_DAILY_BALANCES = f"""
WITH {_DAILY_BALANCES_CTE},
calendar AS (
    SELECT account_id,
        unnest(generate_series(min(date), DATE '2023-12-31', INTERVAL 1 DAY))::DATE AS date
    FROM day_ends GROUP BY account_id)
SELECT account_id, year(date)::INT AS year, count(*)::INT AS day_count,
    {mean("balance", 28)} AS average_balance, min(balance)::DECIMAL(28, 2) AS lowest_balance,
    max(balance)::DECIMAL(28, 2) AS highest_balance
FROM calendar ASOF JOIN day_ends USING (account_id, date) GROUP BY 1, 2"""

OVERDRAFT_EPISODES = f"""
WITH {_DAILY_BALANCES_CTE},
runs AS (
    SELECT *, count(*) FILTER (balance >= 0) OVER days AS run, lead(date) OVER days AS next_date
    FROM day_ends WINDOW days AS (PARTITION BY account_id ORDER BY date))
SELECT account_id, min(date) AS start_date, last(next_date ORDER BY date) AS recovery_date,
    min(balance)::DECIMAL(28, 2) AS lowest_balance
FROM runs WHERE balance < 0 GROUP BY account_id, run"""
