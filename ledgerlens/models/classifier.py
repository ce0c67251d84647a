"""A logistic regression churn classifier with built-in imputation of missing features."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.errors import SingleClassError
from ledgerlens.sources.zone import Update, Zone

LABEL = "churn"


@dataclass(frozen=True)
class ChurnClassifier:
    """A fitted churn model, persisted as a standard MLlib pipeline."""

    pipeline: PipelineModel

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        *,
        weight: Column | None = None,
        c: float = 1.0,
        fill: Mapping[str, float] | None = None,
    ) -> "ChurnClassifier":
        """Minimize ``c`` times the total log loss plus half the sum of squared coefficients.

        Features are not scaled and the intercept is not penalized. A row with weight n counts as n
        rows. ``fill`` holds the values imputed for null features in both training and prediction.
        """
        weight = F.lit(1) if weight is None else weight
        examples = df.select(*features, LABEL, weight.alias("_weight")).where(
            "_weight > 0"
        )
        row_count = sum(
            require_both_classes(examples, F.col("_weight"), "training rows").values()
        )

        fill = fill or {}
        input_cols = [
            _imputed_column_name(name) if name in fill else name for name in features
        ]
        stages = [_build_imputer(fill)] if fill else []
        stages.append(VectorAssembler(inputCols=input_cols, outputCol="_features"))
        regression = LogisticRegression(
            featuresCol="_features",
            labelCol=LABEL,
            weightCol="_weight",
            rawPredictionCol="_margins",
            probabilityCol="_probabilities",
            # MLlib averages the loss over the rows, so divide the penalty by the row count too.
            regParam=1 / (c * row_count),
            standardization=False,
        )
        model = regression.fit(PipelineModel(stages).transform(examples))
        return cls(PipelineModel([*stages, model]))

    @classmethod
    def load(cls, zone: Zone, name: str) -> "ChurnClassifier":
        """Load the model published in a zone under the given name."""
        return cls.from_folder(zone.spark, zone.location(name))

    @classmethod
    def from_folder(cls, spark: SparkSession, path: str) -> "ChurnClassifier":
        """Load a saved model from a directory."""
        return cls(PipelineModel.read().session(spark).load(path))

    def save(self, update: Update, name: str) -> str:
        """Stage the model in an update to replace any previous one, and return the staging path."""
        staging_path = update.reserve_folder(name)
        self.pipeline.write().session(update.zone.spark).save(staging_path)
        return staging_path

    @property
    def intercept(self) -> float:
        """The log odds of churn when all features are zero."""
        return self.pipeline.stages[-1].intercept

    @property
    def weights(self) -> list[float]:
        """The coefficients (change in log odds per unit of each feature), in feature order."""
        return self.pipeline.stages[-1].coefficients.toArray().tolist()

    def scores_like(self, other: "ChurnClassifier", df: DataFrame) -> bool:
        """Return whether both models produce exactly the same score for every row."""
        scored = self.predict(df).withColumnRenamed("log_odds", "own")
        comparison = other.predict(scored.drop("probability", "prediction"))
        return comparison.where(F.col("own") != F.col("log_odds")).isEmpty()

    def predict(self, df: DataFrame) -> DataFrame:
        """Add churn ``log_odds``, ``probability`` and ``prediction`` (1 if probability > 0.5)."""
        probability = vector_to_array(F.col("_probabilities"))[1]
        return self.pipeline.transform(df).select(
            *df.columns,
            vector_to_array(F.col("_margins"))[1].alias("log_odds"),
            probability.alias("probability"),
            (probability > 0.5).cast("int").alias("prediction"),
        )


def require_both_classes(
    df: DataFrame, weight: Column, description: str
) -> dict[int, int]:
    """Return the total weight per class, raising ``SingleClassError`` if either has none."""
    class_totals = df.agg(
        *[F.sum(F.when(F.col(LABEL) == label, weight)) for label in (0, 1)]
    ).first()
    if not all(class_totals):
        raise SingleClassError(
            f"The {description} do not hold both churned and retained cases"
        )
    return dict(enumerate(class_totals))


def log_loss() -> Column:
    """Return a scored row's log loss (natural log), finite even if the probability is 0 or 1."""
    neg_margin = F.when(F.col(LABEL) == 1, -F.col("log_odds")).otherwise(
        F.col("log_odds")
    )
    return F.greatest(neg_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(neg_margin)))


def _build_imputer(fill: Mapping[str, float]) -> SQLTransformer:
    # MLlib's Imputer does not support row weights, and truncates the mean for integer columns.
    imputed_exprs = [
        f"coalesce(`{name}`, double('{float(value)!r}')) AS `{_imputed_column_name(name)}`"
        for name, value in fill.items()
    ]
    return SQLTransformer(
        statement=f"SELECT *, {', '.join(imputed_exprs)} FROM __THIS__"
    )


def _imputed_column_name(feature: str) -> str:
    return f"_filled_{feature}"
