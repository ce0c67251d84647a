"""Customer-level views of the ledger. A joint account is attributed in full to each holder."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import days_ago, month_label, month_number, month_start
from ledgerlens.functions.money import cast_to_total, total
from ledgerlens.functions.text import ascii_lower, clean_text
from ledgerlens.operators.activity import churn_label
from ledgerlens.operators.cleaning import clean, select_dated_transactions
from ledgerlens.operators.graph import connected_components, build_edges_by_shared_value
from ledgerlens.operators.holders import (
    first_join_dates,
    join_account_holders,
    account_holder_pairs,
)
from ledgerlens.operators.reports import (
    average_amount,
    merge_sum_and_count_aggs,
    sum_and_count_aggs,
)
from ledgerlens.operators.risk import high_risk_exposure
from ledgerlens.policy import CHURN_DAYS, HIGH_RISK_AMOUNT
from ledgerlens.schemas import TRANSACTIONS
from ledgerlens.skew.joins import salted_join
from ledgerlens.sources.scratch import materialize


def customer_overview(
    transactions: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    as_of: date | None = None,
    risk_threshold: Decimal = HIGH_RISK_AMOUNT,
    threshold_days: int = CHURN_DAYS,
) -> DataFrame:
    """Return each customer's account count, totals, average, exposure, last activity and churn."""
    high_risk_amount = F.when(
        F.col("amount") > Decimal(str(risk_threshold)), F.col("amount")
    )
    account_metrics = (
        clean(transactions, TRANSACTIONS, "account_id", "date", "amount")
        .groupBy("account_id")
        .agg(
            *sum_and_count_aggs(),
            F.sum(high_risk_amount).alias("exposure"),
            F.max("date").alias("last_date"),
        )
    )
    holder_metrics = salted_join(
        account_holder_pairs(accounts), account_metrics, "account_id", "left"
    )
    # Union customers in as marker rows to avoid a join after the aggregation.
    customer_markers = customers.select(
        "customer_id", F.lit(True).alias("listed")
    ).dropna()
    last_date = F.col("last_transaction_date")
    return (
        holder_metrics.unionByName(customer_markers, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            F.max("listed").alias("listed"),
            F.count("account_id").alias("account_count"),
            *merge_sum_and_count_aggs(),
            total("exposure").alias("high_risk_amount"),
            F.max("last_date").alias("last_transaction_date"),
        )
        .where("listed")
        .select(
            "customer_id",
            "account_count",
            "transaction_count",
            "total_amount",
            "high_risk_amount",
            average_amount(),
            last_date,
            churn_label(days_ago(last_date, as_of), threshold_days).alias("churn"),
        )
    )


def active_months(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return a (``customer_id``, ``month``) row for each customer account active in that month."""
    account_months = select_dated_transactions(transactions, "account_id").select(
        "account_id", month_start("date").alias("month")
    )
    return join_account_holders(account_months.distinct(), accounts).select(
        "customer_id", "month"
    )


def cohort_retention(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Count active customers by join-month cohort and months since joining."""
    cohorts = first_join_dates(customers).select(
        "customer_id", month_start("join_date").alias("cohort")
    )
    cohort_sizes = cohorts.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    month_offset = (month_number("month") - month_number("cohort")).alias(
        "months_since_join"
    )
    return (
        active_months(transactions, accounts)
        .distinct()
        .join(cohorts, "customer_id")
        .where(F.col("month") >= F.col("cohort"))
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active_customers"))
        .join(cohort_sizes, "cohort")
        .select(
            month_label("cohort").alias("cohort"),
            month_offset,
            "cohort_size",
            "active_customers",
        )
    )


def compute_rfm(
    transactions: DataFrame, accounts: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) per customer over positive amounts."""
    account_metrics = (
        select_dated_transactions(transactions, "account_id", "amount")
        .where(F.col("amount") > 0)
        .groupBy("account_id")
        .agg(F.max("date").alias("last_date"), *sum_and_count_aggs())
    )
    return (
        join_account_holders(account_metrics, accounts)
        .groupBy("customer_id")
        .agg(
            days_ago(F.max("last_date"), as_of).alias("days_idle"),
            *merge_sum_and_count_aggs(),
        )
        .select("customer_id", "days_idle", "transaction_count", "total_amount")
    )


def group_linked_customers(
    transactions: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    risk_threshold: Decimal = HIGH_RISK_AMOUNT,
) -> DataFrame:
    """Group customers into connected components linked by joint accounts or shared emails.

    ``group_id`` is the smallest customer id in the group. Group exposure counts each account once.
    """
    customer_ids = customers.select("customer_id").dropna().distinct()
    account_holders = accounts.select("account_id", "customer_id")
    valid_holders = materialize(
        salted_join(account_holders, customer_ids, "customer_id")
    )
    emails = customers.select(
        "customer_id", ascii_lower(clean_text(F.col("email"))).alias("email")
    )
    edges = build_edges_by_shared_value(
        valid_holders, "customer_id", "account_id"
    ).unionByName(build_edges_by_shared_value(emails, "customer_id", "email"))
    components = connected_components(edges).withColumnRenamed("node", "customer_id")

    # All holders of an account share a group, so its exposure can be attributed to any one of them.
    exposures = (
        valid_holders.groupBy("account_id")
        .agg(F.min("customer_id").alias("customer_id"))
        .join(high_risk_exposure(transactions, risk_threshold), "account_id")
        .groupBy("customer_id")
        .agg(F.sum("amount").alias("exposure"))
    )
    members = materialize(
        customer_ids.join(components, "customer_id", "left")
        .join(exposures, "customer_id", "left")
        .withColumn("component", F.coalesce("component", "customer_id"))
    )
    groups = members.groupBy("component").agg(
        F.min("customer_id").alias("group_id"),
        F.count("*").alias("group_size"),
        cast_to_total(F.sum("exposure")).alias("group_exposure"),
    )
    return salted_join(members.drop("exposure"), groups, "component").drop("component")
