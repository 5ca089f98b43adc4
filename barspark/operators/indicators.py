"""Moving averages, Bollinger bands, lags, momentum and RSI over ordered price series.

Window frames are row-based, not date-based, and are partial at the start of a series. A null price
counts towards the frame size but is excluded from averages. All windows share one partitioning and
sort order, and Spark prunes those whose columns are not selected. Column expressions are cached
because streaming queries reuse them for every micro-batch.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barspark.functions import formulas
from barspark.operators.partitioning import repartition_by_key

# Column names of the price-only indicators under the default periods.
PRICE_INDICATORS = (
    "moving_avg_20",
    "moving_avg_100",
    "upper_bb",
    "lower_bb",
    "momentum_14",
    "rsi",
)


@dataclass(frozen=True)
class SeriesSpec:
    """Partition keys, sort columns and price column that define a price series."""

    keys: tuple[str, ...] = ("symbol",)
    order: tuple[str, ...] = ("trade_date",)
    price: str = "close_price"

    @property
    def window(self) -> WindowSpec:
        """Window over each series in ascending order."""
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    @property
    def newest_first(self) -> WindowSpec:
        """Window over each series in descending order."""
        return Window.partitionBy(*self.keys).orderBy(
            *(F.desc(name) for name in self.order)
        )

    @property
    def so_far(self) -> WindowSpec:
        """Expanding window from the start of the series through the current row."""
        return self.window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def trailing(self, length: int) -> WindowSpec:
        """Return a rolling window of ``length`` rows ending at the current row."""
        return self.window.rowsBetween(1 - length, Window.currentRow)

    def earlier_price(self, offset: int) -> Column:
        """Return the price ``offset`` rows back, or null before the start of the series."""
        return F.lag(self.price, offset).over(self.window)

    def later_price(self, offset: int) -> Column:
        """Return the price ``offset`` rows ahead, or null past the end of the series."""
        return F.lead(self.price, offset).over(self.window)


@dataclass(frozen=True)
class Periods:
    """Window lengths in rows, and the Bollinger band half-width in standard deviations.

    The moving average, standard deviation and momentum column names are suffixed with their period.
    """

    short: int = formulas.SHORT_PERIOD
    long: int = formulas.LONG_PERIOD
    momentum: int = formulas.MOMENTUM_PERIOD
    rsi: int = formulas.RSI_PERIOD
    band_width: float = formulas.BAND_DEVIATIONS

    def __post_init__(self) -> None:
        if min(self.short, self.momentum, self.rsi) < 1 or self.long <= self.short:
            raise ValueError(
                "periods must be positive, and the long one above the short one"
            )

    @property
    def lookback(self) -> int:
        """Maximum number of preceding rows that any indicator reads."""
        return max(self.long - 1, self.momentum, self.rsi)


DAILY_SERIES = SeriesSpec()
DEFAULT_PERIODS = Periods()


def with_price_indicators(
    df: DataFrame, series: SeriesSpec = DAILY_SERIES, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Add the price indicators and their intermediate columns to every row."""
    return _with_rolling_stats(repartition_by_key(df, series.keys), series, periods)


def with_indicators(bars: DataFrame, periods: Periods = DEFAULT_PERIODS) -> DataFrame:
    """Add the price indicators, the previous volume and the epoch day to daily bars."""
    daily_cols = {
        "prev_volume": F.lag("volume").over(DAILY_SERIES.window),
        "days_since_epoch": F.unix_date("trade_date"),
    }
    return _with_rolling_stats(
        repartition_by_key(bars, DAILY_SERIES.keys).withColumns(daily_cols),
        DAILY_SERIES,
        periods,
    )


def get_latest_rows(
    df: DataFrame, n_rows: int, series: SeriesSpec = DAILY_SERIES
) -> DataFrame:
    """Return the latest ``n_rows`` rows of each series with a ``recency`` rank (1 = latest)."""
    ranked = df.withColumn("recency", F.row_number().over(series.newest_first))
    return ranked.filter(F.col("recency") <= n_rows)


def latest_indicators(
    bars: DataFrame,
    keys: Sequence[str] = ("symbol",),
    periods: Periods = DEFAULT_PERIODS,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return the date, close and price indicators of the latest bar in each series.

    Aggregates the most recent bars once instead of sliding a window over the full history.
    ``also`` lists additional aggregate expressions to compute over those bars.
    """
    series = SeriesSpec(tuple(keys))
    close = F.col("close_price")
    return (
        get_latest_rows(bars, periods.lookback + 1, series)
        .withColumn("price_change", close - F.lead(close).over(series.newest_first))
        .groupBy(*keys)
        .agg(*_latest_bar_aggregates(periods), *also)
        .withColumns(_derive_indicators(series.price, periods))
        .drop("momentum_base")
    )


def _with_rolling_stats(
    df: DataFrame, series: SeriesSpec, periods: Periods
) -> DataFrame:
    return (
        df.withColumns(_price_window_columns(series, periods))
        .withColumn("price_change", F.col(series.price) - F.col("prev_close"))
        .withColumns(_rolling_average_columns(series, periods))
        .withColumns(_derive_indicators(series.price, periods))
        .drop("short_sum", "short_count", "momentum_base")
    )


@cache
def _price_window_columns(series: SeriesSpec, periods: Periods) -> dict[str, Column]:
    short_window = series.trailing(periods.short)
    return {
        "short_sum": F.sum(series.price).over(short_window),
        "short_count": F.count(series.price).over(short_window),
        f"stddev_{periods.short}": F.stddev_samp(series.price).over(short_window),
        "prev_close": series.earlier_price(1),
        "momentum_base": series.earlier_price(periods.momentum),
    }


@cache
def _rolling_average_columns(series: SeriesSpec, periods: Periods) -> dict[str, Column]:
    change = F.col("price_change")
    rsi_window = series.trailing(periods.rsi)
    return {
        f"moving_avg_{periods.short}": F.try_divide("short_sum", "short_count"),
        f"moving_avg_{periods.long}": _long_average(series, periods),
        "avg_gain": F.avg(formulas.gain(change)).over(rsi_window),
        "avg_loss": F.avg(formulas.loss(change)).over(rsi_window),
    }


def _long_average(series: SeriesSpec, periods: Periods) -> Column:
    """Compute the long moving average, reusing non-overlapping short-window sums where possible.

    Spark re-aggregates a sliding window for every row, so adding five partial sums is far cheaper
    than adding 100 prices. A cumulative sum would be cheaper still, but one extreme price would
    degrade its floating-point precision for the rest of the series.
    """
    if periods.long % periods.short:
        return F.avg(series.price).over(series.trailing(periods.long))
    window = series.window
    offsets = range(0, periods.long, periods.short)

    def sum_lags(col_name: str) -> Column:
        return sum(
            F.zeroifnull(F.lag(col_name, offset).over(window)) for offset in offsets
        )

    return F.try_divide(sum_lags("short_sum"), sum_lags("short_count"))


@cache
def _latest_bar_aggregates(periods: Periods) -> tuple[Column, ...]:
    close = F.col("close_price")
    change = F.col("price_change")
    recency = F.col("recency")

    def last_n(n_rows: int, value: Column) -> Column:
        return F.when(recency <= n_rows, value)

    return (
        F.max("trade_date").alias("trade_date"),
        F.max(last_n(1, close)).alias("close_price"),
        F.avg(last_n(periods.short, close)).alias(f"moving_avg_{periods.short}"),
        F.avg(last_n(periods.long, close)).alias(f"moving_avg_{periods.long}"),
        F.stddev_samp(last_n(periods.short, close)).alias(f"stddev_{periods.short}"),
        F.max(F.when(recency == periods.momentum + 1, close)).alias("momentum_base"),
        F.avg(last_n(periods.rsi, formulas.gain(change))).alias("avg_gain"),
        F.avg(last_n(periods.rsi, formulas.loss(change))).alias("avg_loss"),
    )


@cache
def _derive_indicators(price_col: str, periods: Periods) -> dict[str, Column]:
    mean = F.col(f"moving_avg_{periods.short}")
    stddev = F.col(f"stddev_{periods.short}")
    momentum = formulas.rate_of_change(F.col(price_col), F.col("momentum_base"))
    return {
        **formulas.bands(mean, stddev, periods.band_width),
        f"momentum_{periods.momentum}": momentum,
        **formulas.relative_strength(F.col("avg_gain"), F.col("avg_loss")),
    }
