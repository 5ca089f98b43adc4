"""Forecast evaluation metrics, computed from the ``close_price`` and ``prediction`` columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barspark.functions.dates import month_start
from barspark.operators.quantiles import approximate_percentiles

ERROR_PERCENTILES = (50, 90, 99)


def prediction_error() -> Column:
    """Return the residual (actual minus predicted), positive when the model underpredicts."""
    return F.col("close_price") - F.col("prediction")


def regression_metrics(
    forecasts: DataFrame, group_cols: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Compute RMSE and R squared over non-null closes; R squared is null if they are constant."""
    mse = F.avg(prediction_error() * prediction_error())
    has_variance = F.min("close_price") < F.max("close_price")
    return (
        forecasts.dropna(subset="close_price")
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_test"),
            F.sqrt(mse).alias("rmse"),
            F.when(has_variance, 1 - F.try_divide(mse, F.var_pop("close_price"))).alias(
                "r2"
            ),
        )
    )


def compare_forecasters(
    forecasts: DataFrame, forecasters: Mapping[str, str]
) -> DataFrame:
    """Evaluate several forecasters on the same rows, given a map of name to prediction column."""
    prediction_cols = [
        F.col(column).alias(name) for name, column in forecasters.items()
    ]
    unpivoted = forecasts.unpivot(
        ["symbol", "close_price"], prediction_cols, "forecaster", "prediction"
    )
    return regression_metrics(unpivoted, ("symbol", "forecaster"))


def with_relative_error(forecasts: DataFrame) -> DataFrame:
    """Filter to positive closes and add the prediction error as a fraction of the close."""
    positive_df = forecasts.filter(F.col("close_price") > 0)
    return positive_df.withColumn(
        "relative_error", prediction_error() / F.col("close_price")
    )


def monthly_error_percentiles(forecasts: DataFrame) -> DataFrame:
    """Compute approximate monthly percentiles of the absolute relative error across all symbols."""
    abs_errors = with_relative_error(forecasts).select(
        month_start("trade_date").alias("month_start"),
        F.abs("relative_error").alias("relative_error"),
    )
    return approximate_percentiles(
        abs_errors, ["month_start"], "relative_error", ERROR_PERCENTILES
    )


def daily_market_errors(forecasts: DataFrame) -> DataFrame:
    """Return each day's mean and RMS relative error, and its worst-predicted symbol."""
    error = F.col("relative_error")
    return (
        with_relative_error(forecasts)
        .groupBy("trade_date")
        .agg(
            F.count("*").alias("n_symbols"),
            F.avg(error).alias("mean_error"),
            F.sqrt(F.avg(error * error)).alias("rms_error"),
            F.min_by("symbol", F.struct(-F.abs(error), "symbol")).alias("worst_symbol"),
        )
    )
