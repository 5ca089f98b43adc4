"""Backtest a trading strategy based on next-close forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barspark.functions.values import exceeds
from barspark.operators.indicators import DAILY_SERIES


def backtest_long_only(forecasts: DataFrame) -> DataFrame:
    """Backtest each symbol, going long for one bar on a predicted rise, with no transaction costs.

    A forecast that only lags the close has a high R squared but a ``hit_rate`` no better than
    chance. ``holding_return`` is the buy-and-hold return over the same days, and ``max_drawdown``
    is the strategy's largest peak-to-trough decline. Only days where both the close and the next
    close are positive are included.
    """
    close = F.col("close_price")
    next_close = F.col("next_close")
    is_long = exceeds(F.col("prediction"), close)
    log_return = F.log(next_close / close)
    strategy_log_return = F.when(is_long, log_return).otherwise(0.0)
    return (
        forecasts.filter((close > 0) & (next_close > 0))
        .withColumn("log_wealth", F.sum(strategy_log_return).over(DAILY_SERIES.so_far))
        .withColumn(
            "log_peak",
            F.greatest(F.max("log_wealth").over(DAILY_SERIES.so_far), F.lit(0.0)),
        )
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_days"),
            F.count_if(is_long).alias("n_held"),
            F.avg((is_long == (next_close > close)).cast("double")).alias("hit_rate"),
            F.expm1(F.sum(strategy_log_return)).alias("strategy_return"),
            F.expm1(F.sum(log_return)).alias("holding_return"),
            (1 - F.exp(F.min(F.col("log_wealth") - F.col("log_peak")))).alias(
                "max_drawdown"
            ),
        )
    )
