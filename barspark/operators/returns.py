"""Bar-to-bar total returns, computed from unadjusted bars and corporate action notices."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barspark.functions.values import exceeds
from barspark.operators.bars import BAR_KEY, clean_bar_rows
from barspark.operators.indicators import DAILY_SERIES
from barspark.operators.keys import max_row_per_key
from barspark.operators.partitioning import repartition_by_key

# Relative margin by which a valid close may fall outside its bar's open/high/low range.
RANGE_MARGIN = 0.25


def has_valid_close() -> Column:
    """Check that the close is positive and within the margin of the open/high/low range, if any."""
    close = F.col("close_price")
    other_prices = [
        _positive_or_null(name) for name in ("open_price", "high_price", "low_price")
    ]
    lower_bound = F.least(*other_prices) * (1 - RANGE_MARGIN)
    upper_bound = F.greatest(*other_prices) * (1 + RANGE_MARGIN)
    is_out_of_range = (
        exceeds(lower_bound, close) | exceeds(close, upper_bound)
    ).eqNullSafe(True)
    return close.isNotNull() & (close > 0) & ~is_out_of_range


def get_latest_corporate_actions(notices: DataFrame) -> DataFrame:
    """Return the latest ``split_ratio`` and ``dividend`` per symbol and effective ``trade_date``.

    A later notice fully replaces earlier ones. Invalid values default to no split or no dividend.
    """
    order_cols = ("announced_at", "notice_id")
    renamed = notices.withColumnRenamed("effective_date", "trade_date")
    cleaned = clean_bar_rows(renamed, ["split_ratio", "dividend"], order_cols)
    return max_row_per_key(cleaned, BAR_KEY, order_cols).select(
        *BAR_KEY,
        F.coalesce(_positive_or_null("split_ratio"), F.lit(1.0)).alias("split_ratio"),
        F.zeroifnull(_positive_or_null("dividend")).alias("dividend"),
    )


def with_corporate_actions(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Add ``is_good``, the previous valid close (``prev_close``) and the actions since that close.

    ``split_ratio`` and ``dividend`` are cumulative, per share held at ``prev_close``. All three are
    null for invalid closes and for a symbol's first valid close. Bars and actions are unioned and
    sorted by date, so an action during a halt or on a holiday applies to the next valid close.
    """
    is_bar = F.col("is_good").isNotNull()
    is_valid_close = F.col("is_good")

    def build_cumulative_window(*keys: str) -> WindowSpec:
        window = Window.partitionBy("symbol", *keys).orderBy("trade_date", is_bar)
        return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    preceding_window = build_cumulative_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    period_exprs = {
        "prev_close": F.last(
            F.when(is_valid_close, F.col("close_price")), ignorenulls=True
        ).over(preceding_window),
        "step": F.count_if(is_valid_close).over(preceding_window),
    }
    has_return = is_valid_close & F.col("prev_close").isNotNull()
    cumulative_split = F.product(F.coalesce("split_ratio", F.lit(1.0))).over(
        build_cumulative_window("step")
    )
    cumulative_dividend = F.sum(F.zeroifnull("dividend") * F.col("split_ratio")).over(
        build_cumulative_window("step")
    )
    added_cols = ("prev_close", "split_ratio", "dividend")
    flagged_bars = bars.withColumn("is_good", has_valid_close())
    timeline = flagged_bars.unionByName(actions, allowMissingColumns=True)
    return (
        repartition_by_key(timeline, DAILY_SERIES.keys)
        .withColumns(period_exprs)
        .withColumn("split_ratio", cumulative_split)
        .withColumn("dividend", cumulative_dividend)
        .filter(is_bar)
        .withColumns({name: F.when(has_return, F.col(name)) for name in added_cols})
        .select(*bars.columns, "is_good", *added_cols)
    )


def gross_return() -> Column:
    """Compute the gross return since the previous close, for ``with_corporate_actions`` output."""
    return (F.col("close_price") * F.col("split_ratio") + F.col("dividend")) / F.col(
        "prev_close"
    )


def compute_total_returns(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Return each valid close with its ``gross_return`` and the symbol's cumulative ``growth``."""
    growth = F.product(F.coalesce("gross_return", F.lit(1.0))).over(DAILY_SERIES.so_far)
    return (
        with_corporate_actions(bars, actions)
        .filter("is_good")
        .select(*BAR_KEY, "close_price", "prev_close", "split_ratio", "dividend")
        .withColumn("gross_return", gross_return())
        .withColumn("growth", growth)
    )


def _positive_or_null(col_name: str) -> Column:
    return F.when(F.col(col_name) > 0, F.col(col_name))
