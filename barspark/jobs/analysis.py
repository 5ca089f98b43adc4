"""Jobs that build features, forecasts, reports, figures and stored bars from a landing folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barspark.functions.dates import split_cutoff
from barspark.jobs.ingest import ingest, read_landing_bars
from barspark.operators import plots, regression
from barspark.operators.bars import BAR_KEY, STORED_VALUES
from barspark.operators.features import (
    FEATURES,
    TRAIN_PERCENT,
    build_close_examples,
    with_imputed_features,
)
from barspark.operators.metrics import regression_metrics
from barspark.runtime import files
from barspark.runtime.concurrency import concurrently
from barspark.runtime.workspace import staged
from barspark.sources.bar_store import BarStore
from barspark.sources.layouts import BY_SYMBOL
from barspark.sources.published import publish, publish_all
from barspark.sources.text_files import safe_file_name, with_files_written


def build_features(spark: SparkSession, landing_dir: str, path: str) -> DataFrame:
    """Publish the landed bars with their nine mean-imputed features."""
    features = with_imputed_features(read_landing_bars(spark, landing_dir))
    return publish(features.select(*BAR_KEY, *STORED_VALUES, *FEATURES), path)


def export_plots(spark: SparkSession, landing_dir: str, output_dir: str) -> DataFrame:
    """Publish ``forecasts`` and the four ``plots`` for the landed bars, returning the forecasts."""
    forecasts = publish(
        _build_landing_plot_rows(spark, landing_dir), f"{output_dir}/forecasts"
    )
    _publish_plots(forecasts, output_dir)
    return forecasts


def draw_charts(spark: SparkSession, landing_dir: str, output_dir: str) -> DataFrame:
    """Fit models on the landed bars and run ``chart_forecasts`` for every symbol with a model."""
    return chart_forecasts(_build_landing_plot_rows(spark, landing_dir), output_dir)


def chart_forecasts(forecasts: DataFrame, output_dir: str) -> DataFrame:
    """Write each symbol's figure to a new folder and publish the ``chart_index`` table."""
    chart_dir = files.next_numbered_folder(
        forecasts.sparkSession, f"{output_dir}/charts"
    )
    figures = plots.render_figures(forecasts).withColumns(
        {"folder": F.lit(chart_dir), "file_name": safe_file_name("symbol", ".svg")}
    )
    return publish(with_files_written(figures, chart_dir), f"{output_dir}/chart_index")


def run_daily_analysis(
    spark: SparkSession,
    landing_dir: str,
    store: BarStore,
    output_dir: str,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Ingest, load, model and report on every symbol in a landing folder, or only on ``symbols``.

    Publishes under ``output_dir``: ``bars``, ``quarantine``, ``models``, ``forecasts``,
    ``metrics``, ``coefficients``, ``feature_ranking``, the four ``plots``, and ``summary``.
    Returns the summary. Models are fitted on the landed bars only, not the stored history.
    """
    bars = ingest(spark, landing_dir, output_dir, symbols).select(
        *BAR_KEY, *STORED_VALUES
    )
    appended, metrics = concurrently(
        spark, lambda: store.load(bars), lambda: model_and_report(bars, output_dir)
    )
    return publish(_build_run_summary(bars, metrics, appended), f"{output_dir}/summary")


def model_and_report(bars: DataFrame, output_dir: str) -> DataFrame:
    """Fit per-symbol models, publish them with reports and plot data, and return ``metrics``."""
    with staged(
        regression.fit_models(build_close_examples(bars), carry=plots.OVERLAYS)
    ) as models:
        forecasts = plots.build_plot_data(regression.explode_forecasts(models))
        reports = {
            "models": models.drop("forecasts"),
            "forecasts": forecasts,
            "metrics": regression_metrics(forecasts),
            "coefficients": regression.build_coefficient_table(models),
            "feature_ranking": regression.feature_ranking(models),
        }
        published, _ = concurrently(
            bars.sparkSession,
            lambda: publish_all(reports, output_dir),
            lambda: _publish_plots(forecasts, output_dir),
        )
    return published["metrics"]


def _publish_plots(forecasts: DataFrame, output_dir: str) -> None:
    publish_all(plots.build_plot_datasets(forecasts), f"{output_dir}/plots", BY_SYMBOL)


def _build_landing_plot_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    examples = build_close_examples(read_landing_bars(spark, landing_dir))
    return plots.build_plot_data(regression.forecast(examples, carry=plots.OVERLAYS))


def _build_run_summary(
    bars: DataFrame, metrics: DataFrame, appended: DataFrame
) -> DataFrame:
    cutoff = split_cutoff(F.min("trade_date"), F.max("trade_date"), TRAIN_PERCENT)
    bar_stats = bars.groupBy("symbol").agg(
        F.count("*").alias("n_bars"), cutoff.alias("cutoff_date")
    )
    append_counts = appended.groupBy("symbol").agg(F.count("*").alias("n_appended"))
    summary = bar_stats.join(metrics, "symbol", "left").join(
        append_counts, "symbol", "left"
    )
    return summary.fillna(0, ["n_test", "n_appended"])
