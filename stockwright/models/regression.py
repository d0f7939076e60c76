"""Median regression and holdout evaluation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.sources.scratch import materialize

# Features that are constant or collinear within this tolerance share a coefficient instead of failing the fit.
RANK_TOLERANCE = 1e-12
# Coefficients are rounded so that predictions do not depend on task completion order.
COEFFICIENT_DIGITS = 6
# Maximum number of iterations. A fit that has not converged by then raises instead of returning a model.
PASSES_BEFORE_GIVING_UP = 200


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    coefficients: Mapping[str, float]

    def prediction(self) -> Column:
        """Return the prediction as a native column expression over the feature columns."""
        return sum(
            (F.col(name) * value for name, value in self.coefficients.items()),
            F.lit(self.intercept),
        )


@dataclass(frozen=True)
class HoldoutResult:
    """Predictions, with the mean absolute error (MAE) of the model and the baseline on labelled rows."""

    predictions: DataFrame
    scored_rows: int
    model_error: float | None
    baseline_error: float | None

    def __str__(self) -> str:
        if not self.scored_rows:
            return "no outcome is known yet"
        errors = (
            f"{self.model_error:.3f} against {self.baseline_error:.3f} for the baseline"
        )
        return f"mean absolute error {errors}, on {self.scored_rows} held-out rows"


def fit_median(
    rows: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    start: LinearModel,
    tolerance: float = 1e-12,
) -> LinearModel:
    """Fit a least absolute deviations model initialised from `start`, or return `start` if `rows` is empty.

    The loss is smoothed near zero as sqrt(1 + error ** 2). Each iteration is one aggregation, whose size
    depends only on the number of features. The first step uses iteratively reweighted least squares
    (Schlossmacher, 1973), which always reduces the loss; successful steps lower the damping, moving toward
    Newton's method. The fit converges when the expected relative improvement of the next step is within
    `tolerance`, and raises `ArithmeticError` if it reaches the iteration limit first.
    """
    terms = [F.lit(1.0), *map(F.col, feature_cols)]
    upper_indices = np.triu_indices(len(terms))
    neg_gradient_exprs = [
        F.avg(F.col("_error") / F.col("_loss") * term) for term in terms
    ]
    hessian_exprs = [
        F.avg(F.col("_weight") * terms[i] * terms[j]) for i, j in zip(*upper_indices)
    ]

    def to_model(params: np.ndarray) -> LinearModel:
        return LinearModel(
            float(params[0]), dict(zip(feature_cols, params[1:].tolist()))
        )

    def compute_loss_and_step(
        params: np.ndarray, damping: float
    ) -> tuple[float, np.ndarray, float]:
        """Return the loss at `params`, the next step and its expected loss reduction."""
        residuals_df = (
            rows.withColumn("_error", F.col(label_col) - to_model(params).prediction())
            .withColumn("_loss", F.hypot("_error", F.lit(1.0)))
            .withColumn(
                "_weight",
                (damping + (1 - damping) / F.col("_loss") / F.col("_loss"))
                / F.col("_loss"),
            )
        )
        loss, *averages = residuals_df.agg(
            F.avg("_loss"), *neg_gradient_exprs, *hessian_exprs
        ).first()
        neg_gradient = np.array(averages[: len(terms)])
        hessian = np.zeros((len(terms), len(terms)))
        hessian[upper_indices] = hessian.T[upper_indices] = averages[len(terms) :]
        step = _solve_normal_equations(hessian, neg_gradient)
        return loss, step, step @ neg_gradient

    rows = rows.select(
        *(F.col(name).cast("double") for name in (*feature_cols, label_col))
    ).persist()
    try:
        if not rows.count():
            return start
        best_params, damping = (
            np.array(
                [
                    start.intercept,
                    *(start.coefficients.get(name, 0.0) for name in feature_cols),
                ]
            ),
            1.0,
        )
        loss, step, expected_gain = compute_loss_and_step(best_params, damping)
        for _ in range(PASSES_BEFORE_GIVING_UP):
            if expected_gain <= tolerance * loss:
                return to_model((best_params + step).round(COEFFICIENT_DIGITS))
            trial = compute_loss_and_step(best_params + step, damping / 4)
            if trial[0] < loss:
                best_params, damping, (loss, step, expected_gain) = (
                    best_params + step,
                    damping / 4,
                    trial,
                )
            else:
                step, expected_gain, damping = (
                    step / 4,
                    expected_gain / 4,
                    min(16 * damping, 1.0),
                )
        raise ArithmeticError(
            f"the fit of {label_col} has not converged after {PASSES_BEFORE_GIVING_UP} passes"
        )
    finally:
        rows.unpersist()


def _solve_normal_equations(gram: np.ndarray, moments: np.ndarray) -> np.ndarray:
    """Solve the normal equations, scaling the features so that large-magnitude ones do not dominate."""
    scale = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1.0))
    return (
        np.linalg.lstsq(
            gram / np.outer(scale, scale), moments / scale, rcond=RANK_TOLERANCE
        )[0]
        / scale
    )


def score(
    rows: DataFrame, label_col: str, prediction_col: str, baseline: Column
) -> HoldoutResult:
    """Materialize the predictions in `rows`, and compute the MAE of the model and of `baseline`.

    The metrics are also stored in the column metadata of `prediction_col`, so they stay with the DataFrame.
    """
    predictions_df = materialize(rows, "predictions")
    metrics_df = predictions_df.agg(
        F.count(label_col).alias("scored_rows"),
        F.avg(F.abs(F.col(prediction_col) - F.col(label_col))).alias("model_error"),
        F.avg(F.abs(baseline - F.col(label_col))).alias("baseline_error"),
    )
    metrics = metrics_df.first().asDict()
    return HoldoutResult(
        predictions_df.withMetadata(prediction_col, metrics), **metrics
    )
