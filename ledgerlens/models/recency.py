"""Churn model based on recency and tenure.

The label is a threshold on recency, which is also a feature. The model therefore only turns the
churn rule into a smooth score, and its accuracy says nothing about future churn. Use ``forecast``
to predict that.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import days_ago
from ledgerlens.functions.holdout import is_held_out, split_label
from ledgerlens.models.classifier import (
    LABEL,
    ChurnClassifier,
    log_loss,
    require_both_classes,
)
from ledgerlens.operators.activity import churn_label
from ledgerlens.operators.churn import (
    RECENCY,
    TENURE,
    account_profiles,
    impute_tenure,
    mean_tenure,
)
from ledgerlens.operators.holders import with_account_details
from ledgerlens.policy import CHURN_DAYS, SEED, TEST_FRACTION
from ledgerlens.skew.joins import salted_join
from ledgerlens.sources.ledger import Ledger
from ledgerlens.sources.scratch import materialize

log = logging.getLogger(__name__)

MODEL_NAME = "churn_model"


@dataclass(frozen=True)
class TrainingSet:
    """A ledger's labelled rows, split into train and test by key and aggregated by feature values.

    Fitting on the weighted ``cases`` is exactly equivalent to fitting on the transactions, but each
    solver iteration reads only one row per (recency, tenure) pair. The number of such pairs is
    bounded by the date range.
    """

    ledger: Ledger
    as_of: date
    recency: DataFrame
    cases: DataFrame
    mean_tenure: float | None
    split: Column

    @classmethod
    def of(
        cls,
        ledger: Ledger,
        as_of: date | None = None,
        *,
        test_share: float = TEST_FRACTION,
        seed: int = SEED,
        split_key: str = "transaction_id",
    ) -> "TrainingSet":
        """Aggregate and materialize ``cases``. Rows with null recency affect only the mean tenure.

        With ``account_id`` as the split key, no account appears in both the train and test sets.
        """
        as_of = as_of or date.today()
        is_test = is_held_out(split_key, test_share, seed)
        profiles = materialize(account_profiles(*ledger, as_of, is_test))
        count_aggs = [F.sum(name).alias(name) for name in ("rows", "test_rows")]
        cases = materialize(profiles.groupBy(RECENCY, TENURE).agg(*count_aggs))
        return cls(
            ledger,
            as_of,
            profiles.select("account_id", RECENCY).dropna().distinct(),
            cases.dropna(subset=RECENCY),
            mean_tenure(cases, F.col("rows")),
            split_label(split_key, test_share, seed),
        )

    def labelled(self, threshold_days: int) -> DataFrame:
        """Return ``cases`` with the churn label added."""
        return self.cases.withColumn(LABEL, churn_label(F.col(RECENCY), threshold_days))

    def fit(
        self,
        threshold_days: int = CHURN_DAYS,
        *,
        features: Sequence[str] = (RECENCY, TENURE),
        c: float = 1.0,
    ) -> ChurnClassifier:
        """Fit a model on the training rows, using one or both features."""
        labelled = self.labelled(threshold_days)
        class_counts = require_both_classes(
            labelled, F.col("rows"), f"labels at {threshold_days} days"
        )
        log.info("Rows per churn class at %d days: %s", threshold_days, class_counts)
        return ChurnClassifier.fit(
            labelled,
            features,
            weight=F.col("rows") - F.col("test_rows"),
            c=c,
            fill={TENURE: self.mean_tenure or 0.0},
        )

    def evaluate(
        self, model: ChurnClassifier, threshold_days: int = CHURN_DAYS
    ) -> DataFrame:
        """Return one row with the class counts, and the test set's confusion matrix and accuracy."""

        def count_test_rows(label: int, prediction: int) -> Column:
            in_cell = (F.col(LABEL) == label) & (F.col("prediction") == prediction)
            return F.sum(F.when(in_cell, F.col("test_rows")).otherwise(0))

        return model.predict(self.labelled(threshold_days)).agg(
            F.lit(threshold_days).alias("threshold_days"),
            F.sum("rows").alias("labelled_rows"),
            F.sum(F.col("rows") * F.col(LABEL)).alias("churned_rows"),
            F.sum("test_rows").alias("test_rows"),
            count_test_rows(1, 1).alias("true_positives"),
            count_test_rows(0, 1).alias("false_positives"),
            count_test_rows(0, 0).alias("true_negatives"),
            count_test_rows(1, 0).alias("false_negatives"),
            F.try_divide(
                count_test_rows(1, 1) + count_test_rows(0, 0), F.sum("test_rows")
            ).alias("accuracy"),
        )

    def describe(
        self, model: ChurnClassifier, threshold_days: int = CHURN_DAYS
    ) -> DataFrame:
        """Return one row with the coefficients and the objective per training row at ``c`` = 1."""
        train_count = F.col("rows") - F.col("test_rows")
        recency_weight, tenure_weight = model.weights
        penalty = (recency_weight**2 + tenure_weight**2) / 2
        return model.predict(self.labelled(threshold_days)).agg(
            F.sum(train_count).alias("training_rows"),
            F.sum(train_count * F.col(LABEL)).alias("churned_rows"),
            F.lit(model.intercept).alias("intercept"),
            F.lit(recency_weight).alias("recency_weight"),
            F.lit(tenure_weight).alias("tenure_weight"),
            ((F.sum(train_count * log_loss()) + penalty) / F.sum(train_count)).alias(
                "objective"
            ),
        )

    def score_rows(
        self, model: ChurnClassifier, threshold_days: int = CHURN_DAYS
    ) -> DataFrame:
        """Return labelled rows with their split and score. Scoring runs before the large join."""
        transactions, accounts, customers = self.ledger
        labelled_accounts = with_account_details(
            self.recency.withColumn(LABEL, churn_label(F.col(RECENCY), threshold_days)),
            accounts.select("account_id", "customer_id"),
            customers.select("customer_id", "join_date"),
        )
        example_cols = (RECENCY, TENURE, LABEL)
        score_cols = ("probability", "prediction")
        scores = materialize(
            model.predict(
                labelled_accounts.withColumn(TENURE, days_ago("join_date", self.as_of))
            )
            .withColumn(TENURE, impute_tenure(self.mean_tenure))
            .select("account_id", *example_cols, *score_cols)
        )
        ids = transactions.select("transaction_id", "account_id")
        return salted_join(ids, scores, "account_id", hot_in="either").select(
            *ids.columns, *example_cols, self.split.alias("split"), *score_cols
        )


def score_accounts(
    model: ChurnClassifier, recency: DataFrame, tenures: DataFrame
) -> DataFrame:
    """Score each account in ``recency``, imputing missing tenure with the model's stored mean."""
    return model.predict(recency.join(tenures, "account_id", "left")).drop("log_odds")
