"""Enrich transactions with account and customer data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.cleaning import clean
from ledgerlens.schemas import ACCOUNTS, CUSTOMERS, TRANSACTIONS, TableSpec
from ledgerlens.skew.joins import salted_join
from ledgerlens.skew.tasks import estimate_task_count
from ledgerlens.sources.scratch import materialize


def account_holder_pairs(accounts: DataFrame) -> DataFrame:
    """Return the distinct non-null (``account_id``, ``customer_id``) pairs."""
    return accounts.select("account_id", "customer_id").dropna().distinct()


def join_account_holders(account_metrics: DataFrame, accounts: DataFrame) -> DataFrame:
    """Join per-account metrics to each account holder, adding ``customer_id``.

    Joint accounts count in full for every holder. Accounts without a holder are dropped.
    """
    return salted_join(account_holder_pairs(accounts), account_metrics, "account_id")


def first_join_dates(customers: DataFrame) -> DataFrame:
    """Return each customer's earliest ``join_date``, excluding customers without one."""
    cleaned = clean(customers, CUSTOMERS, "customer_id", "join_date")
    return (
        cleaned.groupBy("customer_id")
        .agg(F.min("join_date").alias("join_date"))
        .dropna()
    )


def account_join_dates(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the earliest holder ``join_date`` per account, excluding accounts without one."""
    account_holders = accounts.select("account_id", "customer_id")
    joined = salted_join(account_holders, first_join_dates(customers), "customer_id")
    return joined.groupBy("account_id").agg(F.min("join_date").alias("join_date"))


def select_declared_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Clean a table and drop columns not declared in ``spec``, such as provenance columns."""
    return clean(df, spec, *(name for name in spec.columns if name in df.columns))


def join_accounts_with_customers(
    accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Left join cleaned accounts to customers. Customer columns are null for unmatched rows."""
    return salted_join(
        select_declared_columns(accounts, ACCOUNTS),
        select_declared_columns(customers, CUSTOMERS),
        "customer_id",
        "left",
        hot_in="either",
    )


def with_account_details(
    account_metrics: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Left join per-account metrics to the matching account and customer rows."""
    details = join_accounts_with_customers(accounts, customers)
    return salted_join(account_metrics, details, "account_id", "left", hot_in="lookup")


def join_transactions_with_accounts(
    transactions: DataFrame,
    account_details: DataFrame,
    hot_accounts: Mapping | None = None,
) -> DataFrame:
    """Left join cleaned transactions to account details, with transaction columns first.

    Callers should build and materialize the account side first. Transactions then go through a
    single join, and are not shuffled at all if that side is small enough to broadcast.
    """
    cleaned = select_declared_columns(transactions, TRANSACTIONS)
    joined = salted_join(
        cleaned,
        account_details,
        "account_id",
        "left",
        hot_in="either",
        hot_rows=hot_accounts,
        tasks=estimate_task_count(transactions),
    )
    column_order = [
        *TRANSACTIONS.columns,
        *ACCOUNTS.columns,
        *CUSTOMERS.columns,
        *joined.columns,
    ]
    return joined.select(*sorted(joined.columns, key=column_order.index))


def enrich_transactions(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Add account and customer columns to every transaction.

    Unmatched transactions are kept with nulls. Duplicate account or customer keys fan out the join.
    """
    return join_transactions_with_accounts(
        transactions, materialize(join_accounts_with_customers(accounts, customers))
    )
