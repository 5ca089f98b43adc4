"""Yearly risk metrics from daily returns, cleaned of split effects and invalid closes."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barspark.operators.adjustments import with_jumps
from barspark.operators.bars import BAR_KEY
from barspark.operators.indicators import DAILY_SERIES
from barspark.operators.returns import gross_return
from barspark.operators.sessions import number_sessions

SESSIONS_PER_YEAR = 252

# Minimum returns per year to report a metric. Also sets the tail: the worst 1 / MIN_RETURNS.
MIN_RETURNS = 20

# Returns whose range is at most this differ only by floating-point error.
MIN_RETURN_RANGE = 1e-9


def compute_daily_returns(
    bars: DataFrame, actions: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Compute returns between valid closes on consecutive sessions, excluding suspected splits."""
    session_pairs = number_sessions(sessions).select("session_date", "next_date")
    return (
        with_jumps(bars, actions)
        .filter("is_good")
        .withColumn("prev_date", F.lag("trade_date").over(DAILY_SERIES.window))
        .filter(~F.col("jump").eqNullSafe("suspected_split"))
        .join(
            F.broadcast(session_pairs.toDF("prev_date", "trade_date")),
            ["prev_date", "trade_date"],
        )
        .select(*BAR_KEY, (gross_return() - 1).alias("daily_return"))
        .withColumn("bar_year", F.year("trade_date"))
    )


def compute_yearly_risk(returns: DataFrame, benchmark_symbol: str) -> DataFrame:
    """Compute volatility, historical 95% VaR and expected shortfall, and beta per symbol and year.

    The benchmark has at most one return per session, so it is small enough to broadcast.
    """
    daily_return = F.col("daily_return")
    market_return = F.col("market")
    benchmark = returns.filter(F.col("symbol") == benchmark_symbol).select(
        "trade_date", daily_return.alias("market")
    )
    year_window = Window.partitionBy("symbol", "bar_year")
    tail_length = F.ceil(F.count("*").over(year_window) / MIN_RETURNS)
    in_tail = F.row_number().over(year_window.orderBy(daily_return)) <= tail_length
    has_beta = (F.count(market_return) >= MIN_RETURNS) & (
        F.max(market_return) - F.min(market_return) > MIN_RETURN_RANGE
    )
    return (
        returns.join(F.broadcast(benchmark), "trade_date", "left")
        .withColumn("tail_loss", F.when(in_tail, -daily_return))
        .groupBy("symbol", "bar_year")
        .agg(
            F.count("*").alias("n_returns"),
            (F.stddev_samp(daily_return) * math.sqrt(SESSIONS_PER_YEAR)).alias(
                "volatility"
            ),
            F.min("tail_loss").alias("value_at_risk"),
            F.greatest(F.avg("tail_loss"), F.min("tail_loss")).alias(
                "expected_shortfall"
            ),
            F.count(market_return).alias("n_paired"),
            F.when(has_beta, F.regr_slope(daily_return, market_return)).alias("beta"),
        )
        .filter(F.col("n_returns") >= MIN_RETURNS)
    )
