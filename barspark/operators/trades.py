"""Trade-level operators: bar aggregation, indicators and comparison with daily Bollinger bands."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barspark.functions.dates import date_literal
from barspark.functions.formulas import band_side
from barspark.functions.values import finite, normalize_symbol
from barspark.operators.bars import BAR_KEY
from barspark.operators.indicators import (
    DAILY_SERIES,
    DEFAULT_PERIODS,
    Periods,
    SeriesSpec,
    with_price_indicators,
)
from barspark.operators.partitioning import repartition_by_key
from barspark.operators.skew import (
    BLOCK_ROWS,
    find_hot_keys,
    split_into_blocks,
    salted_join,
)

TRADE_ORDER = ("traded_at", "trade_id")


def filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a symbol, a positive price and a positive size. Does not deduplicate."""
    is_valid = (
        (F.trim("symbol") != "") & (finite(F.col("price")) > 0) & (F.col("shares") > 0)
    )
    return ticks.filter(is_valid).select(
        "trade_id",
        normalize_symbol("symbol").alias("symbol"),
        "traded_at",
        "price",
        "shares",
    )


def deduplicate_valid_trades(ticks: DataFrame) -> DataFrame:
    """Deduplicate valid trades. Duplicates match on every column, which allows a hash aggregate."""
    return filter_valid_ticks(ticks).distinct()


def aggregate_trades_to_bars(trades: DataFrame, period: Column) -> DataFrame:
    """Aggregate trades into OHLCV bars with a trade count, per symbol and ``period``."""
    sort_key = F.struct(*TRADE_ORDER)
    return trades.groupBy("symbol", period).agg(
        F.min_by("price", sort_key).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", sort_key).alias("close_price"),
        F.sum(F.col("shares").cast("double")).alias("volume"),
        F.count("*").alias("n_trades"),
    )


def compute_trade_indicators(
    ticks: DataFrame, block_rows: int = BLOCK_ROWS, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Compute price indicators for each trade, with window lengths measured in trades.

    Unlike daily series, trade series are unbounded, so long ones are split into blocks.
    """
    valid_ticks = filter_valid_ticks(ticks).drop("shares")
    blocks = split_into_blocks(
        valid_ticks, ["symbol"], TRADE_ORDER, periods.lookback, block_rows
    )
    series_spec = SeriesSpec(("symbol", "block"), TRADE_ORDER, "price")
    indicators = with_price_indicators(blocks, series_spec, periods)
    return indicators.filter(~F.col("is_context")).drop("block", "is_context")


def get_trade_date_range(ticks: DataFrame) -> tuple[date | None, date | None]:
    """Return the first and last trade dates, or ``(None, None)`` if there are no trades."""
    trade_date = F.col("traded_at").cast("date")
    start_date, end_date = ticks.agg(F.min(trade_date), F.max(trade_date)).first()
    return start_date, end_date


def compute_daily_bands(bars: DataFrame, since: date | None = None) -> DataFrame:
    """Compute each bar's Bollinger bands, valid for dates in ``(band_date, valid_through]``.

    If ``since`` is given, only bands valid on or after that date are computed.
    """

    def lead_date(offset: int) -> Column:
        return F.lead("trade_date", offset).over(DAILY_SERIES.window)

    end_dates = {
        "valid_through": lead_date(1),
        "needed_through": lead_date(DEFAULT_PERIODS.short),
    }
    required_bars = (
        repartition_by_key(bars, DAILY_SERIES.keys)
        .withColumns(end_dates)
        .filter(_is_valid_through("needed_through", since))
    )
    return (
        with_price_indicators(required_bars)
        .filter(_is_valid_through("valid_through", since))
        .withColumnRenamed("trade_date", "band_date")
        .select("symbol", "band_date", "valid_through", "upper_bb", "lower_bb")
    )


def filter_bands_between(
    bands: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Keep the ``compute_daily_bands`` rows valid on any day in the inclusive date range."""
    return bands.filter(
        _is_valid_through("valid_through", start_date)
        & (F.col("band_date") < date_literal(end_date))
    )


def join_bands_as_of(symbol_dates: DataFrame, bands: DataFrame) -> DataFrame:
    """As-of join each symbol and ``trade_date`` to the symbol's latest bands before that date.

    Dates and bands are unioned and sorted per symbol, then the bands are forward-filled, so each
    date matches at most one row of bands.
    """
    band_events = bands.select(
        "symbol",
        F.col("band_date").alias("trade_date"),
        F.struct("band_date", "upper_bb", "lower_bb").alias("band"),
    )
    is_band = F.col("band").isNotNull()
    cumulative_window = (
        Window.partitionBy("symbol")
        .orderBy("trade_date", is_band)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        symbol_dates.unionByName(band_events, allowMissingColumns=True)
        .withColumn(
            "in_force", F.last("band", ignorenulls=True).over(cumulative_window)
        )
        .filter(~is_band)
        .select(*BAR_KEY, "in_force.*")
    )


def with_band_side(
    ticks: DataFrame, bands: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Join each valid trade to its effective bands and add the ``side`` it breached, if any."""
    valid_ticks = filter_valid_ticks(ticks).withColumn(
        "trade_date", F.col("traded_at").cast("date")
    )
    band_lookup = join_bands_as_of(valid_ticks.select(*BAR_KEY).distinct(), bands)
    hot_keys = find_hot_keys(valid_ticks, BAR_KEY, block_rows)
    joined = salted_join(
        valid_ticks.drop("shares").distinct(),
        band_lookup,
        BAR_KEY,
        hot_keys,
        "trade_id",
    )
    return joined.withColumn("side", band_side(F.col("price")))


def count_outside_bands(trades_with_side: DataFrame) -> DataFrame:
    """Count total trades and those above and below the bands, per symbol and day."""
    return trades_with_side.groupBy(*BAR_KEY, "band_date").agg(
        F.count("*").alias("n_trades"),
        F.count_if(F.col("side") == "above").alias("n_above"),
        F.count_if(F.col("side") == "below").alias("n_below"),
    )


def build_band_alerts(trades_with_side: DataFrame) -> DataFrame:
    """Return the trades outside the bands, each with the value of the band it breached."""
    breached_band = F.when(F.col("side") == "above", F.col("upper_bb")).otherwise(
        F.col("lower_bb")
    )
    breaches = trades_with_side.filter(F.col("side").isNotNull())
    return breaches.withColumn("band_value", breached_band).drop("upper_bb", "lower_bb")


def _is_valid_through(end_col: str, as_of_date: date | None) -> Column:
    """Check that ``end_col`` is on or after ``as_of_date``. True if either is null."""
    return F.coalesce(F.col(end_col) >= date_literal(as_of_date), F.lit(True))
