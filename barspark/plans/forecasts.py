"""Queries that fit regression models, forecast closing prices and evaluate the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barspark.jobs import models
from barspark.operators import metrics, model_studies, plots, regression, robust
from barspark.operators.adjustments import adjust_for_splits
from barspark.operators.backtest import backtest_long_only
from barspark.operators.bars import BAR_KEY
from barspark.operators.features import build_next_close_examples, with_split
from barspark.plans.inputs import (
    read_bars_and_actions,
    load_close_indicators,
    read_feed_bars,
    read_feed_closes,
    load_feed_examples,
    load_feed_indicators,
)
from barspark.runtime.workspace import new_folder_path
from barspark.sources.published import publish
from barspark.sources.tables import read_table


def close_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test-period closes with a per-symbol regression on the nine features."""
    return regression.forecast(load_feed_examples(spark, data_dir))


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test-period RMSE and R squared for each symbol's regression."""
    return metrics.regression_metrics(close_forecasts(spark, data_dir))


def model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each symbol's intercept and coefficients on the original feature scale."""
    fitted_models = regression.fit_models(load_feed_examples(spark, data_dir))
    return publish(
        regression.build_coefficient_table(fitted_models),
        new_folder_path(spark, "coefficients"),
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each symbol's features by absolute coefficient value."""
    return regression.feature_ranking(
        regression.fit_models(load_feed_examples(spark, data_dir))
    )


def pooled_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test-period closes with one saved pooled model, which also covers short series."""
    return models.forecast_pooled(
        read_feed_bars(spark, data_dir), new_folder_path(spark, "pooled")
    )


def spark_ml_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-symbol test metrics for the saved and reloaded pooled Spark ML regression."""
    bars = read_feed_bars(spark, data_dir)
    output_dir = new_folder_path(spark, "spark-ml")
    return metrics.regression_metrics(models.forecast_with_spark_ml(bars, output_dir))


def trend_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each symbol's training closes and extrapolate over its test period."""
    trend_df = regression.with_trend(with_split(read_feed_closes(spark, data_dir)))
    return trend_df.filter("is_test AND trend IS NOT NULL").select(
        *BAR_KEY,
        "close_price",
        F.col("trend").alias("prediction"),
        "slope",
        "intercept",
    )


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the regression's test metrics with linear trend and previous-close baselines."""
    examples = regression.with_trend(load_feed_examples(spark, data_dir))
    prediction_columns = {
        "regression": "prediction",
        "trend": "trend",
        "previous_close": "prev_close",
    }
    forecasts = regression.forecast(examples, carry=("trend", "prev_close"))
    return metrics.compare_forecasters(forecasts, prediction_columns)


def next_close_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next bar's close without data leakage from later bars."""
    return regression.forecast(
        build_next_close_examples(read_feed_bars(spark, data_dir)), label="next_close"
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest trading on next-close forecasts against buy-and-hold over the test period.

    Closes are first cleaned of invalid values and adjusted for splits. Dividends are excluded.
    """
    examples = build_next_close_examples(
        adjust_for_splits(*read_bars_and_actions(spark, data_dir))
    )
    forecasts = regression.forecast(examples, label="next_close", carry=["close_price"])
    return backtest_long_only(forecasts)


def walk_forward_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's quarterly walk-forward error, refitting on all earlier data."""
    return model_studies.validate_walk_forward(load_feed_indicators(spark, data_dir))


def score_new_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the stored history, save the models, and use them to score newer feed bars."""
    output_dir = new_folder_path(spark, "scoring")
    models.train_on_history(read_table(spark, data_dir, "stored_bars"), output_dir)
    return models.score_bars(
        read_feed_bars(spark, data_dir), output_dir, f"{output_dir}/predictions"
    )


def ridge_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate five ridge penalties for the collinear features and flag the best per symbol."""
    return model_studies.validate_ridge_penalties(load_feed_examples(spark, data_dir))


def sparse_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-symbol lasso weights, where zero means the feature was not selected."""
    return model_studies.lasso_weights(load_feed_examples(spark, data_dir))


def robust_pooled_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one market-wide model of the next return, using Huber loss for robustness to outliers."""
    return robust.fit_huber(
        robust.build_return_examples(load_close_indicators(spark, data_dir))
    )


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each indicator group's contribution from the test error of a refit without it."""
    return model_studies.run_ablation(load_feed_examples(spark, data_dir))


def forecast_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail percentiles of relative forecast error per month."""
    return metrics.monthly_error_percentiles(close_forecasts(spark, data_dir))


def plot_scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each symbol's actual and predicted closes into a 10 by 10 grid of counts."""
    return plots.build_scatter_grid(close_forecasts(spark, data_dir))


def plot_market_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market-wide relative forecast error and worst-predicted symbol for each day."""
    return metrics.daily_market_errors(close_forecasts(spark, data_dir))
