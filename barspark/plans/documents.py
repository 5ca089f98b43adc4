"""Queries over raw quote service responses."""

from pyspark.sql import DataFrame, SparkSession

from barspark.jobs import analysis, ingest
from barspark.operators import documents
from barspark.operators.bars import BAR_KEY, CALENDAR_FIELDS, OHLCV
from barspark.plans.inputs import landed_responses, landing_and_store
from barspark.runtime.workspace import new_folder_path
from barspark.sources.tables import read_table


def daily_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline and summarize each symbol's bars, model metrics and new bar count."""
    with landing_and_store(spark, data_dir) as (landing_dir, store):
        return analysis.run_daily_analysis(
            spark, landing_dir, store, new_folder_path(spark, "daily-run")
        )


def ingest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest one typed bar per symbol and date, keeping the most recently refreshed version."""
    with landed_responses(spark, data_dir) as landing_dir:
        bars = ingest.ingest(spark, landing_dir, new_folder_path(spark, "ingest"))
    return bars.select(
        *BAR_KEY, *OHLCV, *CALENDAR_FIELDS, "last_refreshed", "response_id"
    )


def documents_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nine model features from the documents, imputing nulls with per-symbol means."""
    with landed_responses(spark, data_dir) as landing_dir:
        return analysis.build_features(
            spark, landing_dir, new_folder_path(spark, "features")
        )


def forecast_plot_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export test-period closes, predictions, errors, averages and bands for the four plots."""
    with landed_responses(spark, data_dir) as landing_dir:
        return analysis.export_plots(
            spark, landing_dir, new_folder_path(spark, "plots")
        )


def symbol_chart_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render a four-panel SVG chart for each modelled symbol and list the files."""
    with landed_responses(spark, data_dir) as landing_dir:
        return analysis.draw_charts(
            spark, landing_dir, new_folder_path(spark, "charts")
        ).drop("folder")


def document_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dated entries of valid documents into typed rows with their source response ID."""
    responses = documents.distinct_responses(
        read_table(spark, data_dir, "quote_responses")
    )
    return documents.delivered_bars(responses).select("response_id", *BAR_KEY, *OHLCV)


def response_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's outcome and header, exposing error bodies sent with HTTP 200."""
    responses = read_table(spark, data_dir, "quote_responses")
    return ingest.triage_responses(responses, new_folder_path(spark, "triage")).drop(
        "fetched_at"
    )


def rejected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates and numbers that are dropped or set to null during document parsing."""
    return documents.unreadable_values(read_table(spark, data_dir, "quote_responses"))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unexpected and missing fields against the declared schema, and when drift began."""
    return documents.drift_from_schema(read_table(spark, data_dir, "quote_responses"))
