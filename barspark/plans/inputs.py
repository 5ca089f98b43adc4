"""Input loaders shared across queries."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from barspark.operators.bars import OHLCV, compact_history, current_bars
from barspark.operators.features import build_close_examples
from barspark.operators.indicators import with_indicators, with_price_indicators
from barspark.operators.returns import get_latest_corporate_actions
from barspark.runtime.concurrency import concurrently
from barspark.runtime.workspace import new_folder_path, transient_folder
from barspark.sources.bar_store import ParquetBarStore
from barspark.sources.landing import write_landing
from barspark.sources.tables import read_table


def read_feed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest close and volume for each symbol and date in the feed."""
    return current_bars(read_table(spark, data_dir, "bar_feed"))


def read_feed_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only closes. Deduplication picks whole records, so Spark cannot prune volume later."""
    return current_bars(read_table(spark, data_dir, "bar_feed"), ["close_price"])


def read_bars_and_actions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the feed's OHLCV bars and the latest announcement of each split and dividend."""
    bars = current_bars(read_table(spark, data_dir, "bar_feed"), OHLCV)
    return bars, get_latest_corporate_actions(
        read_table(spark, data_dir, "corporate_actions")
    )


def load_close_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed's closes with the indicators that depend only on the close."""
    return with_price_indicators(read_feed_closes(spark, data_dir))


def load_feed_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed's bars with all indicators, without imputing nulls."""
    return with_indicators(read_feed_bars(spark, data_dir))


def load_feed_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed's bars with imputed features and a chronological train/test split."""
    return build_close_examples(read_feed_bars(spark, data_dir))


def read_stored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored closes and volumes, deduplicated by symbol and date."""
    return compact_history(read_table(spark, data_dir, "stored_bars"))


def create_store_copy(spark: SparkSession, data_dir: str) -> ParquetBarStore:
    """Create a bar store containing an unmodified copy of the stored table."""
    store = ParquetBarStore(spark, new_folder_path(spark, "store"))
    store.append(read_table(spark, data_dir, "stored_bars"))
    return store


@contextmanager
def landed_responses(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Write all responses to a temporary landing directory and yield its path."""
    with transient_folder(spark, "landing") as landing_dir:
        write_landing(read_table(spark, data_dir, "quote_responses"), landing_dir)
        yield landing_dir


@contextmanager
def landing_and_store(
    spark: SparkSession, data_dir: str
) -> Iterator[tuple[str, ParquetBarStore]]:
    """Write a temporary landing directory and a bar store copy concurrently, and yield both."""
    responses = read_table(spark, data_dir, "quote_responses")
    with transient_folder(spark, "landing") as landing_dir:
        _, store = concurrently(
            spark,
            lambda: write_landing(responses, landing_dir),
            lambda: create_store_copy(spark, data_dir),
        )
        yield landing_dir, store
