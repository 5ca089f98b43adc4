"""Queries that replay a table through a streaming job and return the job's output table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barspark.jobs.models import FORECAST_COLUMNS, train_on_history
from barspark.operators.bars import BAR_KEY, RECENCY_ORDER, OHLCV, STORED_VALUES
from barspark.plans.inputs import read_feed_closes, create_store_copy
from barspark.runtime.workspace import new_folder_path
from barspark.sources.append_only import get_write_ids
from barspark.sources.published import read_published
from barspark.sources.tables import read_table
from barspark.streaming import bars, documents, trades
from barspark.streaming.replay import replayed, replayed_landing


def stream_document_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed bars parsed from each incoming document, appended exactly once."""
    table_path, checkpoint_dir = _new_stream_folders(spark)
    with replayed_landing(read_table(spark, data_dir, "quote_responses")) as responses:
        documents.start_ingest(responses, table_path, checkpoint_dir).awaitTermination()
    ingested_bars, _ = documents.read_ingested(spark, table_path)
    return ingested_bars.select("response_id", *BAR_KEY, *OHLCV)


def stream_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new bars to the store as they arrive, and return the appended rows."""
    store = create_store_copy(spark, data_dir)
    existing_write_ids = get_write_ids(store.read())
    with replayed_landing(read_table(spark, data_dir, "quote_responses")) as responses:
        documents.start_load(
            responses, store, new_folder_path(spark, "stream")
        ).awaitTermination()
    return store.read("response_id bigint", existing_write_ids).dropna(
        subset="response_id"
    )


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, refused, malformed and empty responses per hour."""
    table_path, checkpoint_dir = _new_stream_folders(spark)
    with replayed_landing(read_table(spark, data_dir, "quote_responses")) as responses:
        documents.start_fetch_health(
            responses, table_path, checkpoint_dir
        ).awaitTermination()
    return read_published(spark, table_path)


def stream_latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each bar, upserted as new records and corrections arrive."""
    table_path, checkpoint_dir = _new_stream_folders(spark)
    with replayed(_read_deliveries(spark, data_dir, OHLCV)) as feed:
        bars.start_latest_bars(feed, table_path, checkpoint_dir).awaitTermination()
    return read_published(spark, table_path).select(*BAR_KEY, "entry_id", *OHLCV)


def stream_indicator_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's current indicators, updated as new, late and corrected bars arrive."""
    table_path, checkpoint_dir = _new_stream_folders(spark)
    with replayed(_read_deliveries(spark, data_dir, ["close_price"])) as feed:
        bars.start_indicator_snapshot(
            feed, table_path, checkpoint_dir
        ).awaitTermination()
    return read_published(spark, table_path).drop("recent_bars", "symbol_bucket")


def stream_forecast_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming bars with models trained on the stored history, rescoring on corrections."""
    table_path, checkpoint_dir = _new_stream_folders(spark)
    model_dir = new_folder_path(spark, "models")
    train_on_history(read_table(spark, data_dir, "stored_bars"), model_dir)
    with replayed(_read_deliveries(spark, data_dir, STORED_VALUES)) as feed:
        bars.start_scoring(
            feed, model_dir, table_path, checkpoint_dir
        ).awaitTermination()
    return read_published(spark, table_path).select(*FORECAST_COLUMNS)


def stream_trade_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five-minute bars from a stream that includes late and duplicate trades."""
    table_path, checkpoint_dir = _new_stream_folders(spark)
    with replayed(read_table(spark, data_dir, "trade_ticks")) as ticks:
        trades.start_trade_bars(ticks, table_path, checkpoint_dir).awaitTermination()
    return read_published(spark, table_path)


def stream_band_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per streamed trade outside the latest daily bands preceding its date."""
    table_path, checkpoint_dir = _new_stream_folders(spark)
    bands = trades.publish_bands(
        read_feed_closes(spark, data_dir), new_folder_path(spark, "bands")
    )
    with replayed(read_table(spark, data_dir, "trade_ticks")) as ticks:
        trades.start_band_alerts(
            ticks, bands, table_path, checkpoint_dir
        ).awaitTermination()
    return trades.read_alerts(spark, table_path).drop("trade_date")


def _read_deliveries(
    spark: SparkSession, data_dir: str, value_cols: Sequence[str]
) -> DataFrame:
    return read_table(spark, data_dir, "bar_feed").select(
        *BAR_KEY, *RECENCY_ORDER, *value_cols
    )


def _new_stream_folders(spark: SparkSession) -> tuple[str, str]:
    folder = new_folder_path(spark, "stream")
    return f"{folder}/table", f"{folder}/checkpoint"
