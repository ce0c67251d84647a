"""Retrain the churn forecast model and promote it only if it outperforms the saved one."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from ledgerlens.functions.frames import create_literal_df
from ledgerlens.models import forecast
from ledgerlens.models.classifier import ChurnClassifier
from ledgerlens.policy import CHURN_DAYS
from ledgerlens.sources.ledger import Ledger
from ledgerlens.sources.zone import Zone

MODEL_NAME = "refreshed_forecast_model"
DECISIONS = "churn_model_refreshes"

_DECISION_SCHEMA = (
    "as_of date, training_cutoff date, test_cutoff date, test_accounts bigint, "
    "saved_log_loss double, candidate_log_loss double, "
    "saved_area_under_roc double, candidate_area_under_roc double, replaced boolean"
)


def refresh_model(
    zone: Zone,
    ledger: Ledger,
    as_of: date,
    horizon_days: int = CHURN_DAYS,
    lead_days: int = 30,
) -> None:
    """Train a candidate, compare it with the saved model, and record the decision.

    The candidate is trained on the ledger as it was ``lead_days`` before ``as_of``. Both models are
    then compared by log loss at the latest cutoff with known labels, on accounts that are always
    held out from training. This is a no-op unless ``as_of`` is later than the last decision.
    """
    if (
        zone.has(DECISIONS)
        and not zone.read(DECISIONS).where(F.col("as_of") >= as_of).isEmpty()
    ):
        return

    cutoffs = (
        as_of - timedelta(horizon_days + lead_days),
        as_of - timedelta(horizon_days),
    )
    with zone.update() as update:
        examples = forecast.build_examples(ledger, *cutoffs, horizon_days=horizon_days)
        train_df, test_df = (
            examples.where(F.col("cutoff") == cutoff) for cutoff in cutoffs
        )
        candidate = forecast.fit(train_df)
        new_metrics = forecast.evaluate_on_holdout(candidate, test_df)
        if zone.has(MODEL_NAME):
            old_metrics = forecast.evaluate_on_holdout(
                ChurnClassifier.load(zone, MODEL_NAME), test_df
            )
            should_promote = (
                new_metrics.test_accounts > 0
                and new_metrics.log_loss < old_metrics.log_loss
            )
        else:
            old_metrics, should_promote = (
                forecast.EvaluationMetrics(0, None, None, None),
                True,
            )
        if should_promote:
            candidate.save(update, MODEL_NAME)
        metrics = (
            old_metrics.log_loss,
            new_metrics.log_loss,
            old_metrics.area_under_roc,
            new_metrics.area_under_roc,
        )
        decision = (
            as_of,
            *cutoffs,
            new_metrics.test_accounts,
            *metrics,
            should_promote,
        )
        update.append(
            DECISIONS, create_literal_df(zone.spark, [decision], _DECISION_SCHEMA)
        )
