"""Market-wide Huber regression of the next return, robust to splits and invalid closes.

Spark ML's Huber regression estimates its own threshold, so this module uses a damped Newton method
instead. Each iteration is a single aggregation over all rows that returns a few dozen values.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barspark.functions.formulas import rate_of_change
from barspark.functions.least_squares import require_finite
from barspark.operators.indicators import DAILY_SERIES
from barspark.runtime.workspace import staged

SIGNALS = ("above_avg_20", "above_avg_100", "momentum_14", "rsi_share")

# Absolute residual, in return units, above which the loss is linear instead of quadratic.
HUBER_THRESHOLD = 0.02

_RELATIVE_TOLERANCE = 1e-9
_MAX_ITERATIONS = 200


class _LossStats(NamedTuple):
    """Mean loss, negative gradient and inlier/outlier curvature matrices at given weights."""

    loss: float
    descent: np.ndarray
    inlier_curvature: np.ndarray
    outlier_curvature: np.ndarray

    def step(self, damping: float) -> np.ndarray:
        """Compute the weight update: Newton at damping 0, IRLS (guaranteed descent) at 1."""
        curvature = self.inlier_curvature + damping * self.outlier_curvature
        scale = np.sqrt(np.where(curvature.diagonal() > 0, curvature.diagonal(), 1.0))
        preconditioned = curvature / np.outer(scale, scale)
        return (
            np.linalg.lstsq(preconditioned, self.descent / scale, rcond=1e-13)[0]
            / scale
        )


def build_return_examples(indicators: DataFrame) -> DataFrame:
    """Compute the scale-invariant ``SIGNALS`` and ``next_return``, dropping rows with nulls."""
    close = F.col("close_price")
    exprs = {
        "above_avg_20": rate_of_change(close, F.col("moving_avg_20")),
        "above_avg_100": rate_of_change(close, F.col("moving_avg_100")),
        "momentum_14": F.col("momentum_14"),
        "rsi_share": F.col("rsi") / 100,
        "next_return": rate_of_change(F.col("next_close"), close),
    }
    labelled = indicators.withColumn("next_close", DAILY_SERIES.later_price(1))
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in exprs)
    return labelled.withColumns(exprs).select(*exprs).filter(is_complete)


def fit_huber(examples: DataFrame, threshold: float = HUBER_THRESHOLD) -> DataFrame:
    """Minimise the mean Huber loss and return the model as one row, or no rows for empty input.

    Signals are max-abs scaled during fitting to keep their products from overflowing.
    """
    models = []
    with staged(examples) as df:
        max_abs_exprs = (F.greatest(F.max(F.abs(name)), F.lit(1.0)) for name in SIGNALS)
        n_rows, *scales = df.agg(F.count("*"), *max_abs_exprs).first()
        if n_rows:
            require_finite(scales)
            scaled_signals = {
                name: F.col(name) / scale for name, scale in zip(SIGNALS, scales)
            }
            weights, loss = _minimise_huber_loss(
                df.withColumns(scaled_signals), threshold
            )
            models.append(
                (n_rows, loss, float(weights[0]), (weights[1:] / scales).tolist())
            )
    schema = (
        "n_rows bigint, mean_loss double, intercept double, coefficients array<double>"
    )
    return examples.sparkSession.createDataFrame(models, schema)


def _minimise_huber_loss(df: DataFrame, threshold: float) -> tuple[np.ndarray, float]:
    aggregates = _build_loss_aggregates(threshold)
    weights, damping = np.zeros(len(SIGNALS) + 1), 0.1
    stats = _compute_loss_stats(df, weights, aggregates)
    require_finite([stats.loss])
    for _ in range(_MAX_ITERATIONS):
        if stats.descent @ stats.step(damping=1e-4) <= _RELATIVE_TOLERANCE * stats.loss:
            return weights, stats.loss
        candidate_weights = weights + stats.step(damping)
        candidate_stats = _compute_loss_stats(df, candidate_weights, aggregates)
        if candidate_stats.loss < stats.loss:
            weights = candidate_weights
            stats = candidate_stats
            damping = damping / 10
        elif damping < 1:
            damping = min(1.0, damping * 10)
        else:
            return weights, stats.loss
    raise ArithmeticError(f"the Huber fit did not converge in {_MAX_ITERATIONS} passes")


def _residual(weights: np.ndarray) -> Column:
    intercept, *coefficients = weights.tolist()
    terms = (
        coefficient * F.col(name) for coefficient, name in zip(coefficients, SIGNALS)
    )
    return F.col("next_return") - sum(terms, start=F.lit(intercept))


def _huber_loss(threshold: float) -> Column:
    abs_error = F.abs("error")
    return F.when(abs_error <= threshold, abs_error * abs_error / 2).otherwise(
        threshold * (abs_error - threshold / 2)
    )


def _build_loss_aggregates(threshold: float) -> list[Column]:
    inputs = [F.lit(1.0), *map(F.col, SIGNALS)]
    products = [inputs[i] * inputs[j] for i, j in zip(*np.triu_indices(len(inputs)))]
    abs_error = F.abs("error")
    clipped_error = F.signum("error") * F.least(abs_error, F.lit(threshold))
    inlier_weight = (abs_error <= threshold).cast("double")
    outlier_weight = F.when(abs_error > threshold, threshold / abs_error).otherwise(0.0)
    weighted_terms = [
        (clipped_error, inputs),
        (inlier_weight, products),
        (outlier_weight, products),
    ]
    means = [
        F.array(*(F.avg(weight * term) for term in terms))
        for weight, terms in weighted_terms
    ]
    return [F.avg(_huber_loss(threshold)), *means]


def _compute_loss_stats(
    df: DataFrame, weights: np.ndarray, aggregates: list[Column]
) -> _LossStats:
    loss, descent, *upper_triangles = (
        df.withColumn("error", _residual(weights)).agg(*aggregates).first()
    )
    curvatures = np.zeros((len(upper_triangles), len(weights), len(weights)))
    row_idx, col_idx = np.triu_indices(len(weights))
    curvatures[:, row_idx, col_idx] = curvatures[:, col_idx, row_idx] = upper_triangles
    return _LossStats(loss, np.array(descent), *curvatures)
