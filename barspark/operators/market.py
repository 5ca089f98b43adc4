"""Market-wide aggregates. Each operator reduces by day or month map-side before the shuffle."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barspark.functions.dates import month_start
from barspark.functions.values import exceeds
from barspark.operators.bars import BAR_KEY, clean_bar_rows
from barspark.operators.quantiles import approximate_percentiles

SCREEN_PERCENTILES = (5, 25, 50, 75, 95)

# Round momentum to this many decimals before ranking so floating-point error does not break ties.
_RANKED_DECIMALS = 9

# HyperLogLog sketches with 2^14 registers estimate distinct counts with a standard error of 0.8%.
_SKETCH_BITS = 14


def momentum_extremes(indicators: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top and bottom ``top_n`` symbols by momentum; ties sort by symbol."""
    rank_window = Window.partitionBy("trade_date", "side").orderBy("distance", "symbol")
    sort_keys = F.create_map(
        F.lit("top"), -F.col("rounded"), F.lit("bottom"), F.col("rounded")
    )
    return (
        indicators.dropna(subset="momentum_14")
        .withColumn("rounded", F.round("momentum_14", _RANKED_DECIMALS))
        .select(*BAR_KEY, "momentum_14", F.explode(sort_keys).alias("side", "distance"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("trade_date", "side", "place", "symbol", "momentum_14")
    )


def compute_breadth(indicators: DataFrame) -> DataFrame:
    """Compute daily breadth: advancers, decliners and symbols above their long moving average."""
    close = F.col("close_price")
    daily_df = indicators.groupBy("trade_date").agg(
        F.count("*").alias("n_symbols"),
        F.count_if(close > F.col("prev_close")).alias("n_up"),
        F.count_if(close < F.col("prev_close")).alias("n_down"),
        F.count_if(exceeds(close, F.col("moving_avg_100"))).alias("n_above_average"),
        F.avg("rsi").alias("mean_rsi"),
    )
    # An unpartitioned window is safe here because there is only one row per day.
    advance_decline = F.sum(F.col("n_up") - F.col("n_down")).over(
        Window.orderBy("trade_date")
    )
    return daily_df.withColumn("advance_decline", advance_decline)


def daily_percentiles(indicators: DataFrame) -> DataFrame:
    """Compute approximate daily percentiles of RSI and momentum."""
    unpivoted = indicators.unpivot(
        "trade_date", ["rsi", "momentum_14"], "indicator_name", "quantile_value"
    )
    percentiles = approximate_percentiles(
        unpivoted.dropna(),
        ["trade_date", "indicator_name"],
        "quantile_value",
        SCREEN_PERCENTILES,
    )
    return percentiles.withColumnRenamed("n_rows", "n_values")


def monthly_overlap(feed: DataFrame) -> DataFrame:
    """Return the row count and approximate distinct symbol and bar counts per fetch month."""

    def estimate_distinct(sketch_col: str) -> Column:
        # Union the sketch with itself: an unmerged sketch's estimate depends on input order.
        return F.hll_sketch_estimate(F.hll_union(sketch_col, sketch_col))

    monthly_df = (
        clean_bar_rows(feed, keep=["fetched_at"])
        .groupBy(month_start("fetched_at").alias("month_start"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("symbol", _SKETCH_BITS).alias("symbols"),
            F.hll_sketch_agg(F.xxhash64(*BAR_KEY), _SKETCH_BITS).alias("bars"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per month.
    cumulative_sketch = F.hll_union_agg("bars").over(Window.orderBy("month_start"))
    return monthly_df.withColumn("bars_to_date", cumulative_sketch).select(
        "month_start",
        "n_rows",
        estimate_distinct("symbols").alias("approx_symbols"),
        estimate_distinct("bars").alias("approx_bars"),
        estimate_distinct("bars_to_date").alias("approx_bars_to_date"),
    )
