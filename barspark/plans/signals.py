"""Queries that derive trading signals and market-wide metrics from the indicators."""

from pyspark.sql import DataFrame, SparkSession

from barspark.operators import market, signals, trades
from barspark.plans.inputs import load_close_indicators, read_feed_closes
from barspark.sources.tables import read_table


def average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a symbol's 20-bar and 100-bar moving averages cross."""
    return signals.find_crossovers(load_close_indicators(spark, data_dir))


def band_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive bars in which a symbol closes outside its Bollinger bands."""
    return signals.find_breakouts(load_close_indicators(spark, data_dir))


def rsi_zone_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate forward returns by year and RSI zone (oversold, neutral or overbought)."""
    return signals.compute_returns_by_rsi_zone(load_close_indicators(spark, data_dir))


def momentum_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten and bottom ten symbols by 14-bar momentum."""
    return market.momentum_extremes(load_close_indicators(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancing and declining symbols per day, with the cumulative advance-decline line."""
    return market.compute_breadth(load_close_indicators(spark, data_dir))


def indicator_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily RSI and momentum percentiles for use as screening thresholds."""
    return market.daily_percentiles(load_close_indicators(spark, data_dir))


def trades_against_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trades per symbol and day that fall outside the most recent prior daily bands."""
    ticks = read_table(spark, data_dir, "trade_ticks")
    start_date, _ = trades.get_trade_date_range(ticks)
    bands = trades.compute_daily_bands(
        read_feed_closes(spark, data_dir), since=start_date
    )
    return trades.count_outside_bands(trades.with_band_side(ticks, bands))
