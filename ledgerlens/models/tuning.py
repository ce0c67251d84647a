"""Cross-validation of the regularization strength of a logistic regression.

Fitting each penalty and fold with MLlib takes hundreds of passes over the data in total, and its
line search stalls under strong regularization with unscaled features. With so few features, one
aggregation can instead compute the loss, gradient and Hessian of every model at once, and Newton's
method then needs fewer than ten passes to fit them all.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ledgerlens.errors import LedgerError, SingleClassError
from ledgerlens.functions.frames import create_literal_df
from ledgerlens.models.classifier import LABEL, log_loss
from ledgerlens.sources.scratch import materialize

_MAX_PASSES = 100

# A fit has converged when its next step would lower the objective by less than this fraction.
_TOLERANCE = 1e-18


@dataclass
class _FitState:
    """Optimizer state for one penalty and fold. The first coefficient is the intercept."""

    c_exponent: int
    fold: int
    coefficients: np.ndarray
    step: np.ndarray | None = None
    objective: float = np.inf
    held_out_loss: float | None = None

    def advance(self, aggregates: Row) -> None:
        """Take a Newton step, or backtrack by half the last step if the objective increased."""
        dim = len(self.coefficients)
        penalty = np.diag([0.0] + [10.0**-self.c_exponent] * (dim - 1))
        objective = (
            aggregates.loss + self.coefficients @ penalty @ self.coefficients / 2
        )
        if objective > self.objective and not np.isclose(
            objective, self.objective, rtol=1e-9
        ):
            self.step /= 2
            self.coefficients += self.step
            return
        gradient = aggregates.gradient + penalty @ self.coefficients
        self.step = np.linalg.solve(
            np.reshape(aggregates.curvature, (dim, dim)) + penalty, gradient
        )
        self.objective = objective
        self.coefficients -= self.step
        if gradient @ self.step <= _TOLERANCE * objective:
            self.held_out_loss = aggregates.held_out_loss


def cross_validate(
    accounts: DataFrame,
    features: Sequence[str],
    c_exponents: Sequence[int],
    folds: int = 5,
) -> DataFrame:
    """Return the mean out-of-fold log loss for each penalty and fold.

    The objective is the same as in ``ChurnClassifier.fit``, with ``c = 10 ** c_exponent``. An
    account's fold is its id modulo the number of folds.
    """
    fold_col = F.pmod("account_id", folds).cast("int").alias("fold")
    examples = materialize(accounts.groupBy(fold_col, *features, LABEL).count())
    fold_sizes = _fold_sizes(examples)
    fits = [
        _FitState(exponent, fold, np.zeros(len(features) + 1))
        for exponent, fold in product(sorted(set(c_exponents)), fold_sizes)
    ]
    _fit_models(examples, features, fits)
    return create_literal_df(
        accounts.sparkSession,
        [
            (fit.c_exponent, fit.fold, fold_sizes[fit.fold], fit.held_out_loss)
            for fit in fits
        ],
        "c_exponent int, fold int, accounts bigint, log_loss double",
    )


def select_best_penalty(losses: DataFrame) -> DataFrame:
    """Return one row for the penalty with the lowest mean loss. Ties go to the stronger penalty."""
    return (
        losses.groupBy("c_exponent")
        .agg(
            F.pow(F.lit(10), "c_exponent").alias("c"),
            F.avg("log_loss").alias("mean_log_loss"),
        )
        .orderBy("mean_log_loss", "c_exponent")
        .limit(1)
    )


def _fold_sizes(examples: DataFrame) -> dict[int, int]:
    """Count accounts per fold. Both classes must remain when any one fold is held out."""
    fold_stats = (
        examples.groupBy("fold").agg(F.sum("count"), F.collect_set(LABEL)).collect()
    )
    if any(sum(label in labels for _, _, labels in fold_stats) < 2 for label in (0, 1)):
        raise SingleClassError(
            "The training rows do not hold both churned and retained cases"
        )
    return {fold: size for fold, size, _ in sorted(fold_stats)}


def _fit_models(
    examples: DataFrame, features: Sequence[str], fits: Sequence[_FitState]
) -> None:
    """Fit all models to convergence, sharing one pass over the examples per iteration."""
    for _ in range(_MAX_PASSES):
        pending = [fit for fit in fits if fit.held_out_loss is None]
        if not pending:
            return
        for aggregates in _aggregate_per_fit(examples, features, pending).collect():
            pending[aggregates.fit_no].advance(aggregates)
    raise LedgerError(f"Cross-validation did not converge in {_MAX_PASSES} passes")


def _aggregate_per_fit(
    examples: DataFrame, features: Sequence[str], fits: Sequence[_FitState]
) -> DataFrame:
    inputs = [F.lit(1.0), *map(F.col, features)]
    coefficients = F.posexplode(F.lit([fit.coefficients.tolist() for fit in fits]))
    is_held_out = F.col("fold") == F.lit([fit.fold for fit in fits])[F.col("fit_no")]
    prob, weight = F.col("chance"), F.col("weight")
    held_out_weight = F.col("count") - weight
    residual = weight * (prob - F.col(LABEL))
    variance = weight * prob * (1 - prob)
    return (
        examples.select("*", coefficients.alias("fit_no", "beta"))
        .withColumn("log_odds", sum(F.col("beta")[i] * x for i, x in enumerate(inputs)))
        .withColumn("chance", 1 / (1 + F.exp(-F.col("log_odds"))))
        .withColumn("weight", F.when(is_held_out, 0).otherwise(F.col("count")))
        .groupBy("fit_no")
        .agg(
            F.sum(weight * log_loss()).alias("loss"),
            (F.sum(held_out_weight * log_loss()) / F.sum(held_out_weight)).alias(
                "held_out_loss"
            ),
            F.array(*[F.sum(residual * x) for x in inputs]).alias("gradient"),
            F.array(*[F.sum(variance * x * y) for x in inputs for y in inputs]).alias(
                "curvature"
            ),
        )
    )
