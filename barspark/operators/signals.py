"""Per-symbol trading signals derived from indicators, and their forward returns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barspark.functions.formulas import band_side
from barspark.functions.values import exceeds
from barspark.operators.bars import BAR_KEY
from barspark.operators.indicators import DAILY_SERIES

OVERSOLD_BELOW = 30
OVERBOUGHT_ABOVE = 70
HORIZONS = (1, 5, 14)


def find_crossovers(indicators: DataFrame) -> DataFrame:
    """Find bars where the short moving average crosses the long moving average."""
    short_ma = F.col("moving_avg_20")
    long_ma = F.col("moving_avg_100")
    direction = F.when(exceeds(short_ma, long_ma), "up").when(
        exceeds(long_ma, short_ma), "down"
    )
    return (
        indicators.select(*BAR_KEY, direction.alias("direction"), short_ma, long_ma)
        .dropna(subset="direction")
        .withColumn("earlier_side", F.lag("direction").over(DAILY_SERIES.window))
        .filter("direction != earlier_side")
        .drop("earlier_side")
    )


def find_breakouts(indicators: DataFrame) -> DataFrame:
    """Find runs of consecutive bars that close outside the Bollinger bands on the same side."""
    bar_number = F.row_number().over(DAILY_SERIES.window)
    side, close = F.col("side"), F.col("close_price")
    prev_side = F.lag(side).over(DAILY_SERIES.window)
    return (
        indicators.withColumn("side", band_side(close))
        .withColumn("run_start", F.when(~side.eqNullSafe(prev_side), bar_number))
        .dropna(subset="side")
        .withColumn("run", F.max("run_start").over(DAILY_SERIES.window))
        .groupBy("symbol", "run", "side")
        .agg(
            F.min("trade_date").alias("start_date"),
            F.max("trade_date").alias("end_date"),
            F.count("*").alias("n_bars"),
            F.when(side == "above", F.max(close))
            .otherwise(F.min(close))
            .alias("extreme_close"),
        )
        .select("symbol", "start_date", "end_date", "side", "n_bars", "extreme_close")
    )


def compute_returns_by_rsi_zone(indicators: DataFrame) -> DataFrame:
    """Aggregate forward returns across all symbols by year, RSI zone and horizon (in bars)."""
    rsi = F.round("rsi", 6)
    close = F.col("close_price")
    future_close = F.col("later_close")
    zone = (
        F.when(rsi < OVERSOLD_BELOW, "oversold")
        .when(rsi > OVERBOUGHT_ABOVE, "overbought")
        .otherwise("neutral")
    )
    horizon_closes = [
        F.struct(
            F.lit(horizon).alias("horizon"),
            DAILY_SERIES.later_price(horizon).alias("later_close"),
        )
        for horizon in HORIZONS
    ]
    return (
        indicators.withColumn("outlooks", F.array(*horizon_closes))
        .filter(F.col("rsi").isNotNull() & (close > 0))
        .select(
            F.year("trade_date").alias("bar_year"),
            zone.alias("rsi_zone"),
            close,
            "outlooks",
        )
        .select("*", F.inline("outlooks"))
        .filter(future_close > 0)
        .groupBy("bar_year", "rsi_zone", "horizon")
        .agg(
            F.count("*").alias("n_returns"),
            F.avg(future_close / close - 1).alias("mean_return"),
            F.avg((future_close > close).cast("double")).alias("share_up"),
        )
    )
