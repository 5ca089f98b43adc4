"""Plot datasets and figures for visual inspection of forecasts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barspark.functions.figure import render_analysis_figure
from barspark.operators.bars import BAR_KEY
from barspark.operators.metrics import prediction_error
from barspark.operators.per_symbol import SymbolRows, apply_per_symbol

OVERLAYS = ("moving_avg_20", "moving_avg_100", "upper_bb", "lower_bb")
GRID_CELLS = 10

# Ensures a value on a bin edge falls in the upper bin despite floating-point error.
_EDGE_MARGIN = 1e-6


def build_plot_data(forecasts: DataFrame) -> DataFrame:
    """Select the columns used by the plots. The input must include the ``OVERLAYS`` columns."""
    error = prediction_error().alias("prediction_error")
    return forecasts.select(*BAR_KEY, "close_price", "prediction", error, *OVERLAYS)


def with_diagonal_bounds(forecasts: DataFrame) -> DataFrame:
    """Add ``axis_min`` and ``axis_max``, the endpoints of each symbol's identity (y = x) line."""
    symbol_window = Window.partitionBy("symbol")
    return forecasts.withColumns(
        {
            "axis_min": F.min(F.least("close_price", "prediction")).over(symbol_window),
            "axis_max": F.max(F.greatest("close_price", "prediction")).over(
                symbol_window
            ),
        }
    )


def build_plot_datasets(plot_df: DataFrame) -> dict[str, DataFrame]:
    """Split the output of ``build_plot_data`` into four DataFrames keyed by plot name."""
    points = plot_df.select(*BAR_KEY, "close_price", "prediction")
    return {
        "actual_vs_predicted": points,
        "prediction_error": plot_df.select(*BAR_KEY, "prediction_error"),
        "scatter": with_diagonal_bounds(points),
        "price_and_bands": plot_df.select(*BAR_KEY, "close_price", *OVERLAYS),
    }


def build_scatter_grid(forecasts: DataFrame, n_bins: int = GRID_CELLS) -> DataFrame:
    """Build a 2D histogram of actual versus predicted closes for each symbol."""

    def bin_index(col_name: str) -> Column:
        low, high = F.col("axis_min"), F.col("axis_max")
        position = F.coalesce(
            F.try_divide(n_bins * (F.col(col_name) - low), high - low), F.lit(0.0)
        )
        return F.least(F.floor(position + _EDGE_MARGIN), F.lit(n_bins - 1)).cast("int")

    bin_cols = (
        bin_index("close_price").alias("actual_cell"),
        bin_index("prediction").alias("predicted_cell"),
    )
    return (
        with_diagonal_bounds(forecasts.dropna(subset="close_price"))
        .groupBy("symbol", *bin_cols)
        .agg(
            F.count("*").alias("n_points"),
            F.min("axis_min").alias("axis_min"),
            F.max("axis_max").alias("axis_max"),
        )
    )


def render_figures(plot_df: DataFrame) -> DataFrame:
    """Render one four-panel SVG per symbol into ``content``, from ``build_plot_data`` output."""

    def render_symbol(series: SymbolRows) -> dict:
        dates = series["trade_date"]
        return {
            "first_date": dates[:1],
            "last_date": dates[-1:],
            "n_points": [len(dates)],
            "content": [render_analysis_figure(series["title"][0], series)],
        }

    output_ddl = "first_date date, last_date date, n_points bigint, content string"
    return apply_per_symbol(
        plot_df.withColumn("title", F.col("symbol")), render_symbol, output_ddl
    )
