"""Staging, reports and churn models for bank ledgers, on Apache Spark."""

__version__ = "0.1.0"
