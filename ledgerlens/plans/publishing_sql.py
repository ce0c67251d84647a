"""DuckDB reference queries for the jobs in ``publishing``."""

from ledgerlens.plans import balances_sql, churn_sql, reports_sql, risk_sql

PUBLISH_REPORTS = " UNION ALL ".join(
    f"""
    SELECT '{report}' AS report, count(*) AS row_count,
        coalesce(sum({money_column}), 0)::DECIMAL(38, 2) AS control_total
    FROM ({query})"""
    for report, money_column, query in (
        ("customer_type_totals", "amount", reports_sql.CUSTOMER_TYPE_TOTALS),
        (
            "customer_averages",
            "average_transaction_amount",
            reports_sql.CUSTOMER_AVERAGES,
        ),
        ("high_risk_exposure", "amount", risk_sql.HIGH_RISK_EXPOSURE),
        ("cumulative_balances", "cumulative_balance", balances_sql.CUMULATIVE_BALANCES),
        ("monthly_summary", "total_amount", reports_sql.MONTHLY_SUMMARY),
        ("customer_churn_results", "amount", churn_sql.CUSTOMER_CHURN_RESULTS),
    )
)
