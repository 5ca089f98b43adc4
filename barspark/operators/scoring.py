"""Model training on the full history, and scoring of newly arrived bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barspark.operators.features import (
    FEATURES,
    HAS_FEATURES,
    impute_features,
    with_imputed_features,
)
from barspark.operators.indicators import DEFAULT_PERIODS, get_latest_rows
from barspark.operators.regression import fit_models, prediction_expr


def fit_on_history(history: DataFrame) -> DataFrame:
    """Fit one model per symbol on all of its bars.

    Mean imputation preserves the mean, so a model's ``feature_means`` are also the values that
    were imputed during training.
    """
    examples = with_imputed_features(history).filter(HAS_FEATURES)
    return fit_models(examples.withColumn("is_test", F.lit(False))).drop("forecasts")


def history_tail(history: DataFrame) -> DataFrame:
    """Return each symbol's latest bars, enough to cover the lookback windows of new bars."""
    return get_latest_rows(history, DEFAULT_PERIODS.lookback).select(*history.columns)


def filter_after_training(bars: DataFrame, models: DataFrame) -> DataFrame:
    """Keep bars dated after their model's training period, dropping symbols without a model."""
    bars_with_cutoff = bars.join(models.select("symbol", "trained_through"), "symbol")
    return bars_with_cutoff.filter(
        F.col("trade_date") > F.col("trained_through")
    ).select(*bars.columns)


def score(indicators: DataFrame, models: DataFrame) -> DataFrame:
    """Score the rows of symbols with a model, imputing missing features with the training means."""
    means = [F.get("feature_means", i) for i in range(len(FEATURES))]
    imputed = impute_features(indicators.join(models, "symbol"), means)
    return imputed.select(*indicators.columns, prediction_expr().alias("prediction"))
