"""Least squares from fixed-size sufficient statistics that tasks compute and merge.

The Bollinger bands sum to twice the moving average, so the features are always nearly or exactly
collinear. The statistics therefore store a QR factor, avoiding the precision loss of the normal
equations. Rank-deficient fits use the minimum-norm solution on standardised features.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from barspark.functions.values import RELATIVE_TOLERANCE


class SufficientStats(NamedTuple):
    """Sufficient statistics for a least-squares fit on rows whose last column is the label.

    ``root.T @ root`` is the matrix of centred cross products.
    """

    n_rows: int
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    root: np.ndarray

    @property
    def varies(self) -> np.ndarray:
        """Mask of the columns whose values differ by more than floating-point error."""
        magnitude = np.maximum(np.abs(self.low), np.abs(self.high))
        return (self.high - self.low > RELATIVE_TOLERANCE * magnitude) & (
            self.spread > 0
        )

    @property
    def spread(self) -> np.ndarray:
        """L2 norm of each centred column, computed with scaling to avoid overflow."""
        scale = np.maximum(np.abs(self.root).max(axis=0), np.finfo(float).tiny)
        return np.linalg.norm(self.root / scale, axis=0) * scale

    @property
    def correlations(self) -> np.ndarray:
        """Pearson correlation matrix, with NaN where either column is constant."""
        normalized = self.root / np.where(self.varies, self.spread, np.nan)
        return np.clip(normalized.T @ normalized, -1, 1)


class LinearModel(NamedTuple):
    """A linear model with an intercept and coefficients on the original feature scale."""

    coefficients: np.ndarray
    intercept: float

    def predict(self, features: np.ndarray) -> np.ndarray:
        return features @ self.coefficients + self.intercept

    def rmse(self, rows: np.ndarray) -> float:
        """Return the root mean squared error on rows whose last column is the label."""
        residuals = rows[:, -1] - self.predict(rows[:, :-1])
        return float(np.hypot.reduce(residuals, initial=0) / np.sqrt(len(residuals)))


def compute_sufficient_stats(rows: np.ndarray) -> SufficientStats:
    """Compute the sufficient statistics of one or more rows."""
    mean = rows.mean(axis=0)
    r_factor = np.linalg.qr(rows - mean, mode="r")
    return SufficientStats(
        len(rows), mean, rows.min(axis=0), rows.max(axis=0), r_factor
    )


def merge(partial_stats: Sequence[SufficientStats]) -> SufficientStats:
    """Merge partial statistics into the sufficient statistics of all their rows."""
    counts, means, mins, maxes, r_factors = zip(*partial_stats)
    mean = np.average(means, axis=0, weights=counts)
    mean_corrections = np.sqrt(counts)[:, None] * (np.array(means) - mean)
    r_factor = np.linalg.qr(np.vstack([*r_factors, mean_corrections]), mode="r")
    return SufficientStats(
        sum(counts), mean, np.min(mins, axis=0), np.max(maxes, axis=0), r_factor
    )


def solve_least_squares(
    stats: SufficientStats, penalty: float = 0.0, without: Sequence[int] = ()
) -> LinearModel:
    """Fit a least-squares model, with an optional ridge ``penalty`` on standardised coefficients.

    Constant features and those whose indices are in ``without`` get a coefficient of 0.
    """
    is_varying = stats.varies
    active = np.setdiff1d(np.flatnonzero(is_varying[:-1]), without)
    coefficients = np.zeros(len(is_varying) - 1)
    if active.size and stats.low[-1] < stats.high[-1]:
        norms = stats.spread[active]
        u, s, vt = np.linalg.svd(stats.root[:, active] / norms, full_matrices=False)
        rank_mask = s > RELATIVE_TOLERANCE * s[0]
        s_inv = s[rank_mask] / (s[rank_mask] ** 2 + penalty)
        coefficients[active] = (
            (stats.root[:, -1] @ u[:, rank_mask] * s_inv) @ vt[rank_mask] / norms
        )
    intercept = float(stats.mean[-1] - stats.mean[:-1] @ coefficients)
    require_finite([intercept, *coefficients])
    return LinearModel(coefficients, intercept)


def require_finite(values: Sequence[float]) -> None:
    """Raise ``OverflowError`` if any of a fit's inputs or results is NaN or infinite."""
    if not np.isfinite(values).all():
        raise OverflowError(
            "the fit is not finite: some price or indicator overflows a double"
        )
