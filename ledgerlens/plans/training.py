"""Jobs that train, save and apply churn models.

If the training data has only one class, a job raises ``SingleClassError`` and publishes nothing.
"""

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.errors import ReconciliationError
from ledgerlens.functions.frames import create_literal_df, union_all
from ledgerlens.models import forecast, refresh, tuning
from ledgerlens.models.classifier import ChurnClassifier
from ledgerlens.models.recency import MODEL_NAME, TrainingSet, score_accounts
from ledgerlens.operators import churn
from ledgerlens.operators.changes import apply_ledger_changes
from ledgerlens.operators.cleaning import clean
from ledgerlens.policy import (
    CHURN_DAYS,
    EARLY_WARNING_DAYS,
    REPORTING_DATE,
    RESCORING_DATE,
    SEED,
)
from ledgerlens.schemas import TRANSACTIONS
from ledgerlens.session import map_concurrently
from ledgerlens.sources.ledger import (
    Ledger,
    read_incoming,
    read_ledger,
    read_transactions,
)
from ledgerlens.sources.zone import Update, Zone

log = logging.getLogger(__name__)


def train_and_save(
    update: Update, training_set: TrainingSet, threshold_days: int = CHURN_DAYS
) -> ChurnClassifier:
    """Fit the churn model and publish it with its holdout metrics."""
    model = training_set.fit(threshold_days)
    model.save(update, MODEL_NAME)
    metrics_df = update.replace(
        "churn_model_quality", training_set.evaluate(model, threshold_days)
    )
    log.info("Churn model on held-out rows: %s", metrics_df.first().asDict())
    return model


def load_or_train_model(zone: Zone, ledger: Ledger, as_of: date) -> ChurnClassifier:
    """Load the zone's churn model, first training one on all rows and saving it if none exists."""
    if zone.has(MODEL_NAME):
        return ChurnClassifier.load(zone, MODEL_NAME)
    with zone.update() as update:
        training_set = TrainingSet.of(ledger, as_of, test_share=0)
        trained_model = training_set.fit()
        loaded_model = ChurnClassifier.from_folder(
            zone.spark, trained_model.save(update, MODEL_NAME)
        )
        if not loaded_model.scores_like(trained_model, training_set.cases):
            raise ReconciliationError(
                "The saved churn model does not score as the trained one"
            )
        return loaded_model


def churn_train_and_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = REPORTING_DATE,
    threshold_days: int = CHURN_DAYS,
    seed: int = SEED,
) -> DataFrame:
    """Train and save the churn model, and publish every labelled row with its split and score."""
    zone = Zone(spark, output_dir)
    with zone.update() as update:
        training_set = TrainingSet.of(read_ledger(spark, data_dir), as_of, seed=seed)
        model = train_and_save(update, training_set, threshold_days)
        scored_df = training_set.score_rows(model, threshold_days)
        update.replace("churn_scored_transactions", scored_df)
    return zone.read("churn_scored_transactions")


def churn_model_coefficients(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORTING_DATE,
    threshold_days: int = CHURN_DAYS,
) -> DataFrame:
    """Fit the churn model on all labelled rows and return its coefficients and objective value."""
    training_set = TrainingSet.of(read_ledger(spark, data_dir), as_of, test_share=0)
    return training_set.describe(training_set.fit(threshold_days), threshold_days)


def churn_models_by_threshold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = REPORTING_DATE,
    thresholds: Sequence[int] = EARLY_WARNING_DAYS,
    seed: int = SEED,
) -> DataFrame:
    """Train and save one churn model per threshold, and compare them on the same holdout set."""

    def train_and_evaluate(threshold_days: int) -> DataFrame:
        model = training_set.fit(threshold_days)
        model.save(update, f"{MODEL_NAME}_{threshold_days}_days")
        return training_set.evaluate(model, threshold_days)

    zone = Zone(spark, output_dir)
    with zone.update() as update:
        training_set = TrainingSet.of(read_ledger(spark, data_dir), as_of, seed=seed)
        metrics_df = union_all(
            map_concurrently(spark, train_and_evaluate, sorted(set(thresholds)))
        )
        update.replace("churn_models_by_threshold", metrics_df)
    return zone.read("churn_models_by_threshold")


def churn_score_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    trained_as_of: date = REPORTING_DATE,
    as_of: date = RESCORING_DATE,
) -> DataFrame:
    """Score every account with the saved model, using both ledger and incoming transactions."""
    zone = Zone(spark, output_dir)
    ledger = read_ledger(spark, data_dir)
    model = load_or_train_model(zone, ledger, trained_as_of)
    activity_df = union_all(
        clean(df, TRANSACTIONS, "account_id", "date")
        for df in (ledger.transactions, read_incoming(spark, data_dir, TRANSACTIONS))
    )
    tenures_df = churn.account_tenures(ledger.accounts, ledger.customers, as_of)
    scores_df = score_accounts(
        model, churn.account_recency(activity_df, as_of), tenures_df
    )
    return zone.publish("churn_scores", scores_df)


def churn_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = REPORTING_DATE,
    horizon_days: int = CHURN_DAYS,
) -> DataFrame:
    """Predict which accounts churned using only pre-cutoff history, and save the model.

    The model maintained by ``churn_model_refresh`` has a different name and is not affected.
    """
    cutoff = as_of - timedelta(horizon_days)
    zone = Zone(spark, output_dir)
    with zone.update() as update:
        examples_df = forecast.build_examples(read_ledger(spark, data_dir), cutoff)
        model = forecast.fit(examples_df)
        model.save(update, forecast.MODEL_NAME)

        metrics = forecast.evaluate_on_holdout(model, examples_df)
        log.info("Churn forecast on held-out accounts: %s", metrics)
        update.replace(
            "churn_forecast_quality",
            create_literal_df(spark, [metrics], forecast.METRICS_SCHEMA),
        )
        columns = ("account_id", "days_idle", "churn", "split", "probability")
        update.replace("churn_forecast", model.predict(examples_df).select(*columns))
    return zone.read("churn_forecast")


def churn_forecast_calibration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    bands: int = 10,
) -> DataFrame:
    """Measure the calibration of the forecast probabilities on holdout accounts.

    Uses the zone's published forecast, generating it first if it does not exist.
    """
    zone = Zone(spark, output_dir)
    if not zone.has("churn_forecast"):
        churn_forecast(spark, data_dir, zone.path)
    return forecast.compute_calibration(zone.read("churn_forecast"), bands)


def churn_forecast_tuning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = REPORTING_DATE,
    horizon_days: int = CHURN_DAYS,
    c_exponents: Sequence[int] = (-8, -6, -4, 0),
    folds: int = 5,
) -> DataFrame:
    """Cross-validate the forecast's regularization, and publish the losses and the best penalty."""
    cutoff = as_of - timedelta(horizon_days)
    features_df = forecast.build_point_in_time_features(
        read_transactions(spark, data_dir), cutoff
    )
    zone = Zone(spark, output_dir)
    with zone.update() as update:
        losses_df = tuning.cross_validate(
            features_df, forecast.TUNING_FEATURES, c_exponents, folds
        )
        best_df = update.replace(
            "churn_forecast_best_penalty", tuning.select_best_penalty(losses_df)
        )
        log.info("Best penalty for the churn forecast: %s", best_df.first().asDict())
        update.replace("churn_forecast_tuning", losses_df)
    return zone.read("churn_forecast_tuning")


def churn_model_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    refresh_dates: Sequence[date] = (REPORTING_DATE, RESCORING_DATE),
    horizon_days: int = CHURN_DAYS,
) -> DataFrame:
    """Retrain the churn forecast at each date, promoting it only if it beats the saved model.

    Each refresh uses the ledger plus the incoming records received before its date. Dates that
    already have a decision in the zone are skipped. Returns the full decision log.
    """
    zone = Zone(spark, output_dir)
    ledger = read_ledger(spark, data_dir)
    incoming_df = read_incoming(spark, data_dir, TRANSACTIONS)
    for as_of in sorted(refresh_dates):
        received_df = incoming_df.where(F.col("received_at").cast("date") < as_of)
        snapshot = ledger._replace(
            transactions=apply_ledger_changes(ledger.transactions, received_df)
        )
        refresh.refresh_model(zone, snapshot, as_of, horizon_days)
    return zone.read(refresh.DECISIONS)
