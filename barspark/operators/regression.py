"""Per-symbol linear regression, fitted in parallel.

The input is a DataFrame of *examples*: daily rows with no null features and an ``is_test`` flag.
Each symbol is trained on its labelled non-test rows. Symbols with too few of them are skipped.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barspark.functions.least_squares import (
    LinearModel,
    SufficientStats,
    require_finite,
    solve_least_squares,
    compute_sufficient_stats,
)
from barspark.functions.values import exceeds
from barspark.operators.features import FEATURES
from barspark.operators.per_symbol import SymbolRows, apply_per_symbol, to_matrix

# One row per feature, plus one to determine the intercept.
MIN_TRAIN_ROWS = len(FEATURES) + 1

# Relative tolerance within which feature importances are treated as tied.
_IMPORTANCE_TOLERANCE = 1e-6

MODEL_COLUMNS = "n_train bigint, intercept double, coefficients array<double>, deviations array<double>"


def select_model_inputs(examples: DataFrame, *extra_cols: str) -> DataFrame:
    """Select only the columns needed for fitting, to minimise data transfer to Python."""
    return examples.select(
        *dict.fromkeys(("symbol", "trade_date", "is_test", *FEATURES, *extra_cols))
    )


def split_train_test(
    series: SymbolRows, label: str = "close_price"
) -> tuple[np.ndarray, np.ndarray]:
    """Split a symbol's rows into train and test matrices, with the label as the last column."""
    matrix = to_matrix(series, (*FEATURES, label))
    is_test = series["is_test"]
    return matrix[~is_test & ~np.isnan(matrix[:, -1])], matrix[is_test]


def can_fit(stats: SufficientStats, min_rows: int = MIN_TRAIN_ROWS) -> bool:
    """Return whether there are enough rows to fit. Raise if there are but their stats overflow."""
    if stats.n_rows < min_rows:
        return False
    require_finite(stats.spread)
    return True


def summarise_training_rows(train: np.ndarray) -> SufficientStats | None:
    """Return sufficient statistics for the training rows, or None if there are too few to fit."""
    stats = compute_sufficient_stats(train) if len(train) else None
    return stats if stats and can_fit(stats) else None


def build_model_row(model: LinearModel, stats: SufficientStats) -> dict:
    """Build a ``MODEL_COLUMNS`` row: training size, parameters and feature standard deviations."""
    return {
        "n_train": [stats.n_rows],
        "intercept": [model.intercept],
        "coefficients": [model.coefficients],
        "deviations": [stats.spread[:-1] / np.sqrt(stats.n_rows - 1)],
    }


def fit_models(
    examples: DataFrame, label: str = "close_price", carry: Sequence[str] = ()
) -> DataFrame:
    """Return one row per fitted symbol with its model, ``feature_means`` and test ``forecasts``.

    ``trained_through`` is the symbol's last date before the test period. Each forecast contains the
    date, the label, the numeric pass-through columns in ``carry`` and the ``prediction``. Fitting
    and prediction run in a single pass, so the features need not be persisted or recomputed.
    """
    forecast_cols = ("trade_date", label, *carry)

    def fit_and_predict(series: SymbolRows) -> dict | None:
        train, test = split_train_test(series, label)
        stats = summarise_training_rows(train)
        if stats is None:
            return None
        model = solve_least_squares(stats)
        return {
            **build_model_row(model, stats),
            "trained_through": series["trade_date"][~series["is_test"]][-1:],
            "feature_means": [to_matrix(series, FEATURES).mean(axis=0)],
            **{
                name: [series[name][series["is_test"]].tolist()]
                for name in forecast_cols
            },
            "prediction": [model.predict(test[:, :-1])],
        }

    array_cols = ("feature_means", label, *carry, "prediction")
    array_fields = ", ".join(f"{name} array<double>" for name in array_cols)
    schema = (
        f"{MODEL_COLUMNS}, trained_through date, trade_date array<date>, {array_fields}"
    )
    models = apply_per_symbol(
        select_model_inputs(examples, label, *carry), fit_and_predict, schema
    )
    return models.withColumn(
        "forecasts", F.arrays_zip(*forecast_cols, "prediction")
    ).drop(*forecast_cols, "prediction")


def explode_forecasts(models: DataFrame) -> DataFrame:
    """Explode the output of ``fit_models`` into one row per symbol and test date."""
    return models.select("symbol", F.inline("forecasts"))


def forecast(
    examples: DataFrame, label: str = "close_price", carry: Sequence[str] = ()
) -> DataFrame:
    """Fit per-symbol models and return their test rows with a ``prediction`` column."""
    return explode_forecasts(fit_models(examples, label, carry))


def prediction_expr() -> Column:
    """Build the prediction expression for rows that have both feature and model columns."""
    terms = (f"coefficients[{i}] * {name}" for i, name in enumerate(FEATURES))
    return F.expr(" + ".join(["intercept", *terms]))


def build_coefficient_table(models: DataFrame) -> DataFrame:
    """Return one row per model and term, including the intercept."""
    terms = F.map_from_arrays(
        F.lit(["intercept", *FEATURES]),
        F.array_prepend("coefficients", F.col("intercept")),
    )
    return models.select(
        "symbol", F.explode(terms).alias("term", "coefficient"), "n_train"
    )


def feature_ranking(models: DataFrame) -> DataFrame:
    """Rank each model's features by absolute coefficient, breaking ties by feature order.

    Raw magnitudes depend on each feature's units. ``scaled_importance`` is the effect of one
    standard deviation, so it is comparable across features.
    """
    feature_index = F.col("at")
    importance = F.col("importance")
    features = models.select(
        "*", F.posexplode(F.lit(list(FEATURES))).alias("at", "feature")
    )
    importance_window = Window.partitionBy("symbol").orderBy(
        importance.desc(), feature_index
    )
    starts_tier = exceeds(
        F.lag(importance).over(importance_window), importance, _IMPORTANCE_TOLERANCE
    )
    tier_window = Window.partitionBy("symbol").orderBy("tier", feature_index)
    return (
        features.withColumn("importance", F.abs(F.get("coefficients", feature_index)))
        .withColumn(
            "scaled_importance", importance * F.get("deviations", feature_index)
        )
        .withColumn("starts_tier", starts_tier)
        .withColumn("tier", F.count_if("starts_tier").over(importance_window))
        .withColumn("importance_rank", F.row_number().over(tier_window))
        .select(
            "symbol", "feature", "importance", "importance_rank", "scaled_importance"
        )
    )


def with_trend(split_bars: DataFrame) -> DataFrame:
    """Add the slope, intercept and ``trend`` of a linear fit to each symbol's training closes."""
    epoch_day = F.unix_date("trade_date")
    training_close = F.when(~F.col("is_test"), F.col("close_price"))
    symbol_window = Window.partitionBy("symbol")
    trend_params = {
        "slope": F.regr_slope(training_close, epoch_day).over(symbol_window),
        "intercept": F.regr_intercept(training_close, epoch_day).over(symbol_window),
    }
    trend = F.col("intercept") + F.col("slope") * epoch_day
    return split_bars.withColumns(trend_params).withColumn("trend", trend)
