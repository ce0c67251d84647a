"""DuckDB reference queries for the jobs in ``quality``."""

from ledgerlens.plans.shared_sql import (
    ACCOUNTS_CTE,
    DECLARED_COLUMNS_CTE,
    TRANSACTIONS_CTE,
    day_first_date,
    inferred_type,
    parse_integer,
    landing_cte,
    parse_money,
    strip_whitespace,
    total,
    year_first_date,
)
from ledgerlens.schemas import LEDGER_TABLES, ColumnKind

LANDING_HEADER_AUDIT = f"""
WITH {landing_cte()}, {DECLARED_COLUMNS_CTE},
written AS (
    SELECT table_name, file_name, unnest(names) AS column_name, unnest(header) AS as_written,
        generate_subscripts(header, 1) AS place
    FROM files),
expected AS (
    SELECT table_name, file_name, column_name, true AS is_declared
    FROM files JOIN declared USING (table_name))
SELECT table_name, file_name, column_name,
    CASE WHEN count(place) > 1 THEN 'colliding' WHEN count(place) = 0 THEN 'absent'
        WHEN bool_or(is_declared) THEN 'ok' ELSE 'extra' END AS status,
    min(place)::INT AS field_no, coalesce(bool_or(as_written <> column_name), false) AS padded
FROM written FULL JOIN expected USING (table_name, file_name, column_name) GROUP BY 1, 2, 3"""

INFER_LANDING_TYPES = f"""
WITH {landing_cte()}
SELECT table_name, file_name, column_name, count(value) AS value_count,
    count(*) - count(value) AS null_count, {inferred_type("value")} AS inferred_type
FROM cells GROUP BY 1, 2, 3"""

VALIDATE_LANDING_TRANSACTIONS = f"""
WITH {landing_cte("transactions")}, {DECLARED_COLUMNS_CTE},
checked AS (
    SELECT file_name, line_no, column_name, texts[list_position(names, column_name)] AS value,
        CASE column_name
            WHEN 'amount' THEN {parse_money("value")} IS NOT NULL
            WHEN 'date' THEN {year_first_date("value")} IS NOT NULL
            WHEN 'transaction_type' THEN value IN ('debit', 'credit')
            ELSE {parse_integer("value")} IS NOT NULL END AS is_valid
    FROM lines JOIN declared USING (table_name) WHERE well_formed)
SELECT file_name, line_no, '*' AS column_name, 'malformed' AS fault, line AS bad_value
FROM lines WHERE NOT well_formed
UNION ALL
SELECT file_name, line_no, column_name, if(value IS NULL, 'missing', 'invalid'), value
FROM checked WHERE is_valid IS NOT TRUE"""

PREVIEW_TRANSACTIONS = """
SELECT transaction_id, account_id, date, amount, transaction_type
FROM ledger_transactions ORDER BY ALL NULLS LAST LIMIT 5"""

DEDUPE_TRANSACTIONS = f"""
WITH {TRANSACTIONS_CTE},
counts AS (
    SELECT transaction_id, count(*) AS copies,
        count(DISTINCT row(account_id, date, amount, transaction_type)) AS versions
    FROM transactions GROUP BY transaction_id)
SELECT * FROM transactions JOIN counts USING (transaction_id)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY date DESC NULLS LAST,
    amount DESC NULLS LAST, account_id DESC NULLS LAST, transaction_type DESC NULLS LAST) = 1"""

UNREADABLE_DATES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name,
        translate({strip_whitespace(name)}, '012345678', '999999999') AS pattern, count(*) AS row_count,
        min({strip_whitespace(name)}) AS example
    FROM ledger_{table} WHERE {strip_whitespace(name)} <> '' AND {parse_date(name)} IS NULL GROUP BY pattern"""
    for table, name, parse_date in (
        ("customers", "join_date", year_first_date),
        ("accounts", "created_date", day_first_date),
        ("transactions", "date", year_first_date),
    )
)

KEY_INTEGRITY_AUDIT = """
SELECT 'repeated_customer' AS problem, customer_id AS key_value, count(*) AS row_count
FROM ledger_customers GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'repeated_account', account_id, count(*)
FROM ledger_accounts GROUP BY account_id HAVING count(*) > 1
UNION ALL
SELECT 'repeated_transaction', transaction_id, count(*)
FROM ledger_transactions GROUP BY transaction_id HAVING count(*) > 1
UNION ALL
SELECT 'unknown_account', account_id, count(*)
FROM ledger_transactions ANTI JOIN ledger_accounts USING (account_id) GROUP BY account_id
UNION ALL
SELECT 'unknown_customer', customer_id, count(*)
FROM ledger_accounts ANTI JOIN ledger_customers USING (customer_id) GROUP BY customer_id"""

RECONCILE_TOTALS = f"""
WITH {TRANSACTIONS_CTE}, {ACCOUNTS_CTE},
pairs AS (SELECT account_id, account_type FROM accounts JOIN ledger_customers USING (customer_id)),
weighed AS (
    SELECT *, (
        SELECT count(account_type) FROM pairs
        WHERE pairs.account_id = t.account_id) * (transaction_type IS NOT NULL)::INT AS weight
    FROM transactions AS t)
SELECT CASE WHEN account_id IS NULL THEN 'no_account_id'
        WHEN account_id NOT IN (SELECT account_id FROM accounts) THEN 'unknown_account'
        WHEN account_id NOT IN (SELECT account_id FROM pairs) THEN 'unknown_customer'
        WHEN weight = 0 THEN 'missing_type' WHEN weight = 1 THEN 'counted_once'
        ELSE 'multiplied' END AS outcome,
    count(*) AS row_count, {total("amount")} AS ledger_amount,
    {total("amount * weight")} AS reported_amount
FROM weighed GROUP BY outcome"""


def _column_profile_sql(table: str, name: str, is_text: bool) -> str:
    stripped = strip_whitespace(name) if is_text else "NULL::VARCHAR"
    return f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
        count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
        if({is_text}, count(*) FILTER ({stripped} <> {name}::VARCHAR), NULL) AS padded_count,
        if({is_text}, count(*) FILTER ({stripped} = ''), NULL) AS blank_count,
        if({is_text}, count(DISTINCT nullif({stripped}, '')), NULL) AS distinct_stripped,
        max(length({stripped}))::INT AS max_length
    FROM {table}"""


COLUMN_PROFILE = " UNION ALL ".join(
    _column_profile_sql(
        f"ledger_{spec.name}", name, kind not in (ColumnKind.ID, ColumnKind.MONEY)
    )
    for spec in LEDGER_TABLES
    for name, kind in spec.columns.items()
)
