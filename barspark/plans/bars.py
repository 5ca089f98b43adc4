"""Queries that build bars and validate the bar feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barspark.jobs.ingest import validate_feed
from barspark.operators import adjustments, bars, market, sessions, trades
from barspark.operators.bars import BAR_KEY, OHLCV
from barspark.plans.inputs import read_bars_and_actions
from barspark.runtime.workspace import new_folder_path
from barspark.sources.tables import read_table


def latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each bar by refresh time, regardless of arrival order."""
    latest = bars.bars_with_delivery_counts(read_table(spark, data_dir, "bar_feed"))
    return latest.select(*BAR_KEY, "entry_id", *OHLCV, "n_deliveries")


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source revision to the close or volume of a previously delivered bar."""
    return bars.find_revisions(read_table(spark, data_dir, "bar_feed"))


def bar_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed into clean and quarantined entries and return one row per validation error."""
    feed, calendar = (
        read_table(spark, data_dir, name) for name in ("bar_feed", "market_sessions")
    )
    entries = validate_feed(feed, calendar, new_folder_path(spark, "validated"))
    quarantined = entries.filter(F.col("status") == "quarantined")
    return quarantined.select("entry_id", F.explode("problems").alias("problem"))


def missing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each symbol's series. Gaps make row-based windows span more sessions."""
    bar_keys = bars.clean_bar_rows(read_table(spark, data_dir, "bar_feed")).distinct()
    return sessions.find_session_gaps(
        bar_keys, read_table(spark, data_dir, "market_sessions")
    )


def price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect close-to-close jumps and classify them as invalid values, splits or real moves."""
    return adjustments.detect_jumps(*read_bars_and_actions(spark, data_dir))


def feed_overlap_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly row counts with distinct symbols and bars to estimate polling duplication."""
    return market.monthly_overlap(read_table(spark, data_dir, "bar_feed"))


def daily_bars_from_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into daily bars, assigning late-arriving ticks to their trade date."""
    valid_trades = trades.deduplicate_valid_trades(
        read_table(spark, data_dir, "trade_ticks")
    )
    return trades.aggregate_trades_to_bars(
        valid_trades, F.col("traded_at").cast("date").alias("trade_date")
    )


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily bars by month and compute each month's return."""
    return bars.roll_up_by_month(
        bars.current_bars(read_table(spark, data_dir, "bar_feed"), OHLCV)
    )
