"""Queries for technical indicators over daily bars, hourly bars and individual trades."""

from pyspark.sql import DataFrame, SparkSession

from barspark.functions.dates import interval_start
from barspark.operators import trades
from barspark.operators.adjustments import adjust_for_splits
from barspark.operators.bars import BAR_KEY
from barspark.operators.indicators import (
    PRICE_INDICATORS,
    SeriesSpec,
    latest_indicators,
    with_price_indicators,
)
from barspark.operators.point_in_time import compute_indicators_by_fetch_month
from barspark.operators.sessions import get_watchlist_symbols
from barspark.operators.smoothing import compute_smoothed_indicators
from barspark.plans.inputs import (
    read_bars_and_actions,
    load_close_indicators,
    read_feed_closes,
    load_feed_indicators,
)
from barspark.sources.tables import read_table


def technical_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar with moving averages, Bollinger bands, lags, momentum, RSI and epoch day."""
    return load_feed_indicators(spark, data_dir).select(
        *BAR_KEY,
        "close_price",
        "volume",
        "moving_avg_20",
        "moving_avg_100",
        "stddev_20",
        "upper_bb",
        "lower_bb",
        "prev_close",
        "prev_volume",
        "momentum_14",
        "rsi",
        "days_since_epoch",
    )


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20- and 100-bar simple moving averages of the close."""
    columns = ("close_price", "moving_avg_20", "moving_avg_100")
    return load_close_indicators(spark, data_dir).select(*BAR_KEY, *columns)


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bands two sample standard deviations above and below the 20-bar moving average."""
    columns = ("close_price", "moving_avg_20", "stddev_20", "upper_bb", "lower_bb")
    return load_close_indicators(spark, data_dir).select(*BAR_KEY, *columns)


def lags_and_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous bar's close and volume, and the 14-bar rate of change as a ratio."""
    columns = ("close_price", "prev_close", "prev_volume", "momentum_14")
    return load_feed_indicators(spark, data_dir).select(*BAR_KEY, *columns)


def rsi_14(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RSI from 14-bar simple moving averages; null when the average loss is zero."""
    columns = ("price_change", "avg_gain", "avg_loss", "rs", "rsi")
    return load_close_indicators(spark, data_dir).select(*BAR_KEY, *columns)


def smoothed_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20- and 100-bar EMAs and Wilder's RSI, which depend on the full price history."""
    return compute_smoothed_indicators(read_feed_closes(spark, data_dir))


def split_adjusted_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price indicators on cleaned, split-adjusted closes to avoid false signals."""
    indicators_df = with_price_indicators(
        adjust_for_splits(*read_bars_and_actions(spark, data_dir))
    )
    return indicators_df.select(
        *BAR_KEY, "split_factor", "close_price", "volume", *PRICE_INDICATORS
    )


def tick_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-trade price indicators, treating each symbol as one series across days."""
    indicators_df = trades.compute_trade_indicators(
        read_table(spark, data_dir, "trade_ticks")
    )
    return indicators_df.select(
        "trade_id", "symbol", "traded_at", "price", *PRICE_INDICATORS
    )


def hourly_bar_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price indicators on hourly bars built from trades, skipping hours without trades."""
    valid_trades = trades.deduplicate_valid_trades(
        read_table(spark, data_dir, "trade_ticks")
    )
    hourly_bars = trades.aggregate_trades_to_bars(
        valid_trades, interval_start("traded_at", 60).alias("hour_start")
    )
    indicators_df = with_price_indicators(
        hourly_bars, SeriesSpec(order=("hour_start",))
    )
    return indicators_df.select(
        "symbol", "hour_start", "close_price", "volume", *PRICE_INDICATORS
    )


def point_in_time_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute indicators as of each month end, so backtests exclude later corrections."""
    indicators_df = compute_indicators_by_fetch_month(
        read_table(spark, data_dir, "bar_feed")
    )
    return indicators_df.select(
        "symbol", "month_start", "trade_date", "close_price", *PRICE_INDICATORS
    )


def watchlist_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watchlist symbol's latest close and indicators, or nulls if it has no bars."""
    watchlist_symbols = get_watchlist_symbols(read_table(spark, data_dir, "watchlist"))
    snapshot_df = watchlist_symbols.join(
        latest_indicators(read_feed_closes(spark, data_dir)), "symbol", "left"
    )
    return snapshot_df.select(*BAR_KEY, "close_price", *PRICE_INDICATORS)
