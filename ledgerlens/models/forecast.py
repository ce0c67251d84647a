"""Churn forecasting from point-in-time features.

An account has churned if it has no transaction on or after the cutoff. Features use only data
dated before the cutoff, which prevents label leakage.
"""

from datetime import date
from typing import NamedTuple

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.holdout import TEST, TRAIN, split_label
from ledgerlens.models.classifier import LABEL, ChurnClassifier, log_loss
from ledgerlens.operators.churn import TENURE, mean_tenure
from ledgerlens.operators.cleaning import select_dated_transactions
from ledgerlens.operators.holders import account_join_dates
from ledgerlens.sources.ledger import Ledger
from ledgerlens.sources.scratch import materialize

MODEL_NAME = "churn_forecast_model"

FEATURES = (
    "days_idle",
    "log_days_idle",
    "log_rows",
    "log_rows_last_quarter",
    "log_rows_last_year",
    "log_usual_gap",
    TENURE,
)
TUNING_FEATURES = ("days_idle", "log_rows")


class EvaluationMetrics(NamedTuple):
    """Model performance on held-out accounts. The metrics are None if the test set is empty."""

    test_accounts: int
    log_loss: float | None
    accuracy: float | None
    area_under_roc: float | None


METRICS_SCHEMA = (
    "test_accounts bigint, log_loss double, accuracy double, area_under_roc double"
)


def build_point_in_time_features(
    transactions: DataFrame, *cutoffs: date, horizon_days: int | None = None
) -> DataFrame:
    """Return the label and activity features of each account active before each ``cutoff``.

    If ``horizon_days`` is set, transactions at least that many days after the cutoff are excluded.
    """
    age = F.datediff("cutoff", "date")
    pre_cutoff_age = F.when(age > 0, age)
    row_count = F.count(pre_cutoff_age)
    days_idle = F.min(pre_cutoff_age)
    within_horizon = F.lit(True) if horizon_days is None else age > -horizon_days

    def log_count_within(days: int) -> Column:
        return F.log1p(F.count_if(age.between(1, days)))

    return (
        select_dated_transactions(transactions, "account_id")
        .withColumn("cutoff", F.explode(F.lit(sorted(set(cutoffs)))))
        .where(F.col("account_id").isNotNull() & within_horizon)
        .groupBy("account_id", "cutoff")
        .agg(
            days_idle.alias("days_idle"),
            (F.min(age) > 0).cast("int").alias(LABEL),
            F.log(days_idle).alias("log_days_idle"),
            F.log(row_count).alias("log_rows"),
            log_count_within(90).alias("log_rows_last_quarter"),
            log_count_within(365).alias("log_rows_last_year"),
            F.log1p(F.try_divide(F.max(pre_cutoff_age) - days_idle, row_count)).alias(
                "log_usual_gap"
            ),
        )
        .where(F.col("days_idle").isNotNull())
    )


def build_examples(
    ledger: Ledger, *cutoffs: date, horizon_days: int | None = None
) -> DataFrame:
    """Materialize one example per account and cutoff, with a train/test split by account."""
    return materialize(
        build_point_in_time_features(
            ledger.transactions, *cutoffs, horizon_days=horizon_days
        )
        .join(
            account_join_dates(ledger.accounts, ledger.customers), "account_id", "left"
        )
        .withColumn(TENURE, F.datediff("cutoff", "join_date"))
        .withColumn("split", split_label("account_id"))
    )


def fit(examples: DataFrame, c: float = 1.0) -> ChurnClassifier:
    """Fit a forecast model on the training split, imputing tenure with that split's mean."""
    train_df = examples.where(F.col("split") == TRAIN)
    fill_values = {TENURE: mean_tenure(train_df, F.lit(1)) or 0.0}
    return ChurnClassifier.fit(train_df, FEATURES, c=c, fill=fill_values)


def evaluate_on_holdout(
    model: ChurnClassifier, examples: DataFrame
) -> EvaluationMetrics:
    """Evaluate a model on the test accounts."""
    scored = model.predict(examples.where(F.col("split") == TEST))
    is_correct = (F.col("prediction") == F.col(LABEL)).cast("int")
    count, loss, accuracy = scored.agg(
        F.count("*"), F.avg(log_loss()), F.avg(is_correct)
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="log_odds", labelCol=LABEL, numBins=0
    )
    return EvaluationMetrics(
        count, loss, accuracy, evaluator.evaluate(scored) if count else None
    )


def compute_calibration(scored: DataFrame, bin_count: int = 10) -> DataFrame:
    """Compare predicted and observed churn rates of test accounts in equal-width probability bins."""
    bin_idx = F.least(F.floor(F.col("probability") * bin_count), F.lit(bin_count - 1))
    return (
        scored.where(F.col("split") == TEST)
        .groupBy((bin_idx / bin_count).alias("probability_from"))
        .agg(
            F.count("*").alias("accounts"),
            F.avg("probability").alias("predicted_share"),
            F.avg(LABEL).alias("observed_share"),
        )
    )
