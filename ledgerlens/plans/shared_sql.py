"""Shared SQL expressions and CTEs for the DuckDB reference queries.

The queries are deliberately unoptimized: they use row-level joins, plain windows and date spines.
"""

from ledgerlens.schemas import LEDGER_TABLES

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"
_CSV_FIELD_PATTERN = r'("([^"]|"")*"|[^",]*)'


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def clean_text(text: str) -> str:
    """Strip whitespace and convert empty strings to null."""
    return f"nullif({strip_whitespace(text)}, '')"


def year_first_date(text: str) -> str:
    """Parse a date in ``yyyy-M-d`` format."""
    return _parse_date(text, r"\d{4}-\d\d?-\d\d?", "%Y-%m-%d")


def day_first_date(text: str) -> str:
    """Parse a date in ``d/M/yyyy`` format, falling back to ``yyyy-M-d``."""
    day_first = _parse_date(text, r"\d\d?/\d\d?/\d{4}", "%d/%m/%Y")
    return f"coalesce({day_first}, {year_first_date(text)})"


def _parse_date(text: str, pattern: str, date_format: str) -> str:
    parsed_date = f"try_strptime({strip_whitespace(text)}, '{date_format}')::DATE"
    matches_pattern = f"regexp_full_match({strip_whitespace(text)}, '{pattern}')"
    return f"CASE WHEN {matches_pattern} AND year({parsed_date}) > 0 THEN {parsed_date} END"


def parse_integer(text: str) -> str:
    """Parse an optionally signed integer that fits in 64 bits."""
    return rf"CASE WHEN regexp_full_match({text}, '[+-]?\d+') THEN try_cast({text} AS BIGINT) END"


def is_plain_decimal(text: str) -> str:
    """Check whether text is a decimal number with an optional sign and fractional part."""
    return rf"regexp_full_match({text}, '[+-]?\d+(\.\d+)?')"


def parse_money(text: str) -> str:
    """Parse a plain decimal that fits ``DECIMAL(18, 2)`` without rounding."""
    fits_scale = rf"regexp_full_match({text}, '[+-]?\d+(\.\d\d?0*)?')"
    return f"CASE WHEN {fits_scale} THEN try_cast({text} AS DECIMAL(18, 2)) END"


def inferred_type(text: str) -> str:
    """Build an aggregate that infers the narrowest of bigint, double and string for all values."""
    return f"""CASE WHEN count({text}) = 0 THEN 'double'
        WHEN count({parse_integer(text)}) = count({text}) THEN 'bigint'
        WHEN bool_and({is_plain_decimal(text)}) THEN 'double' ELSE 'string' END"""


def total(amount: str) -> str:
    """Build a sum aggregate that returns 0 when there are no non-null values."""
    return f"coalesce(sum({amount}), 0)::DECIMAL(28, 2)"


def mean(amount: str, precision: int = 18) -> str:
    """Build an exact mean aggregate, rounded to cents with half-even rounding."""
    cents = f"abs(sum({amount}) * 100)::HUGEINT"
    count = f"nullif(count({amount}), 0)"
    quotient = f"({cents} // {count})"
    twice_remainder = f"2 * ({cents} % {count})"
    round_up = f"{twice_remainder} > {count} OR {twice_remainder} = {count} AND {quotient} % 2 = 1"
    signed_cents = f"sign(sum({amount})) * ({quotient} + ({round_up})::INT)"
    return f"(({signed_cents})::DECIMAL(30, 0) * 0.01)::DECIMAL({precision}, 2)"


def _clean_transactions_sql(table: str) -> str:
    return f"""SELECT * REPLACE ({year_first_date("date")} AS date,
        {clean_text("transaction_type")} AS transaction_type) FROM {table}"""


def _clean_accounts_sql(table: str) -> str:
    return f"""SELECT * REPLACE ({clean_text("account_type")} AS account_type,
        {day_first_date("created_date")} AS created_date) FROM {table}"""


def _clean_customers_sql(table: str) -> str:
    return f"""SELECT * REPLACE ({clean_text("name")} AS name, {clean_text("email")} AS email,
        {year_first_date("join_date")} AS join_date) FROM {table}"""


TRANSACTIONS_CTE = f"transactions AS ({_clean_transactions_sql('ledger_transactions')})"
ACCOUNTS_CTE = f"accounts AS ({_clean_accounts_sql('ledger_accounts')})"
CUSTOMERS_CTE = f"customers AS ({_clean_customers_sql('ledger_customers')})"
LEDGER_CTE = f"{TRANSACTIONS_CTE}, {ACCOUNTS_CTE}, {CUSTOMERS_CTE}"

INCOMING_TRANSACTIONS_CTE = (
    f"arrivals AS ({_clean_transactions_sql('incoming_transactions')})"
)
INCOMING_ACCOUNTS_CTE = f"arrivals AS ({_clean_accounts_sql('incoming_accounts')})"
INCOMING_CUSTOMERS_CTE = f"arrivals AS ({_clean_customers_sql('incoming_customers')})"

HOLDINGS_CTE = """holdings AS (
    SELECT DISTINCT account_id, customer_id FROM ledger_accounts WHERE customer_id IS NOT NULL)"""

MONTH_EXPR = "strftime(date, '%Y-%m')"

DECLARED_COLUMNS_CTE = "declared(table_name, column_name) AS (VALUES {})".format(
    ", ".join(
        f"('{spec.name}', '{name}')" for spec in LEDGER_TABLES for name in spec.columns
    )
)


def landing_cte(*tables: str) -> str:
    """Build CTEs that parse landing tables into headers (``files``) and records (``lines``)."""
    union_sql = " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, * FROM landing_{table}"
        for table in tables or [spec.name for spec in LEDGER_TABLES]
    )
    return f"""
    split AS (
        SELECT *, line_no = min(line_no) OVER (PARTITION BY table_name, file_name) AS is_header,
            CASE WHEN regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN [
                CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
                FOR f IN regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},', 1)] END AS fields
        FROM ({union_sql})),
    files AS (
        SELECT table_name, file_name, fields AS header, [{strip_whitespace("f")} FOR f IN fields] AS names
        FROM split WHERE is_header),
    lines AS (
        SELECT table_name, file_name, line_no, line, names,
            [CASE WHEN {strip_whitespace("f")} NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN')
                THEN {strip_whitespace("f")} END FOR f IN fields] AS texts,
            coalesce(len(fields) = len(names) AND list_unique(names) = len(names), false)
                AS well_formed
        FROM split JOIN files USING (table_name, file_name) WHERE NOT is_header AND line <> ''),
    cells AS (
        SELECT table_name, file_name, unnest(names) AS column_name, unnest(texts) AS value
        FROM lines WHERE well_formed)"""


def field(name: str) -> str:
    """Look up a value in a parsed landing line by column name."""
    return f"texts[list_position(names, '{name}')]"
