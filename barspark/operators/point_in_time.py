"""Point-in-time indicators as of each month end, excluding later corrections and backfills."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barspark.functions.dates import month_start
from barspark.functions.formulas import LONG_PERIOD
from barspark.functions.values import let
from barspark.operators.bars import RECENCY_ORDER, clean_bar_rows
from barspark.operators.indicators import SeriesSpec, latest_indicators, get_latest_rows
from barspark.operators.keys import max_row_per_key

_VINTAGE_KEY = ("symbol", "month_start")


def compute_indicators_by_fetch_month(feed: DataFrame) -> DataFrame:
    """Compute indicators for the latest bar known at month end, per symbol and fetch month.

    A bar that drops out of the longest window never re-enters it, so only each month's latest bars
    are needed. A single pass over a symbol's months then updates the window incrementally.
    """
    cleaned_df = clean_bar_rows(feed, ["close_price"], (*RECENCY_ORDER, "fetched_at"))
    with_month = cleaned_df.withColumn("month_start", month_start("fetched_at")).drop(
        "fetched_at"
    )
    latest_versions = max_row_per_key(
        with_month, (*_VINTAGE_KEY, "trade_date"), RECENCY_ORDER
    )
    monthly_bars = (
        get_latest_rows(latest_versions, LONG_PERIOD, SeriesSpec(_VINTAGE_KEY))
        .groupBy(*_VINTAGE_KEY)
        .agg(
            F.collect_list(F.struct("trade_date", *RECENCY_ORDER, "close_price")).alias(
                "bars"
            )
        )
        .groupBy("symbol")
        .agg(
            F.sort_array(F.collect_list(F.struct("month_start", "bars"))).alias(
                "months"
            )
        )
    )
    windows = F.aggregate("months", F.slice("months", 1, 0), _append_month_window)
    as_of_bars = monthly_bars.select("symbol", F.inline(windows)).select(
        *_VINTAGE_KEY, F.inline("bars")
    )
    return latest_indicators(as_of_bars, _VINTAGE_KEY)


def _append_month_window(windows: Column, month: Column) -> Column:
    """Merge one month's bars into the previous window and append the result to ``windows``."""
    previous_bars = F.coalesce(F.try_element_at(windows, F.lit(-1))["bars"], F.array())
    newest_first = F.sort_array(F.concat(previous_bars, month["bars"]), asc=False)

    def deduplicate_by_date(bars: Column) -> Column:
        return F.filter(
            bars,
            lambda bar, i: ~bar["trade_date"].eqNullSafe(
                F.get(bars, i - 1)["trade_date"]
            ),
        )

    window = F.slice(let(newest_first, deduplicate_by_date), 1, LONG_PERIOD)
    return F.array_append(windows, month.withField("bars", window))
