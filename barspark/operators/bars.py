"""Deduplicate overlapping deliveries and repeated appends to one bar per symbol and date.

Deliveries can be heavily skewed towards one symbol, so they are always deduplicated by symbol *and*
date first. That leaves at most one row per symbol and calendar day, which lets downstream operators
process each symbol's series in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barspark.functions.dates import calendar_fields, month_start
from barspark.functions.formulas import rate_of_change
from barspark.functions.values import finite, normalize_symbol
from barspark.operators.keys import max_row_per_key
from barspark.operators.skew import BLOCK_ROWS, split_into_blocks, number_across_blocks

BAR_KEY = ("symbol", "trade_date")
PRICES = ("open_price", "high_price", "low_price", "close_price")
OHLCV = (*PRICES, "volume")
STORED_VALUES = ("close_price", "volume")
CALENDAR_FIELDS = ("bar_year", "bar_month", "bar_day")
STORED_COLUMNS = (*BAR_KEY, *STORED_VALUES, *CALENDAR_FIELDS)

# Sort key for the deliveries of a bar; the highest value is the latest delivery.
RECENCY_ORDER = ("last_refreshed", "entry_id")


def has_bar_key() -> Column:
    """Return whether a row has a non-blank symbol and a non-null date."""
    return (
        F.col("symbol").isNotNull()
        & (F.trim("symbol") != "")
        & F.col("trade_date").isNotNull()
    )


def clean_bar_rows(
    df: DataFrame, numeric_cols: Sequence[str] = (), keep: Sequence[str] = ()
) -> DataFrame:
    """Drop rows without a bar key, normalise symbols and null out non-finite ``numeric_cols``."""
    return df.filter(has_bar_key()).select(
        normalize_symbol("symbol").alias("symbol"),
        "trade_date",
        *(finite(F.col(name)).alias(name) for name in numeric_cols),
        *keep,
    )


def with_calendar_fields(bars: DataFrame) -> DataFrame:
    """Add or replace the year, month and day of ``trade_date``."""
    return bars.withColumns(calendar_fields())


def get_latest_deliveries(
    feed: DataFrame, numeric_cols: Sequence[str] = STORED_VALUES
) -> DataFrame:
    """Return the latest delivery of each bar, including the ``RECENCY_ORDER`` columns."""
    return max_row_per_key(
        clean_bar_rows(feed, numeric_cols, RECENCY_ORDER), BAR_KEY, RECENCY_ORDER
    )


def current_bars(
    feed: DataFrame, numeric_cols: Sequence[str] = STORED_VALUES
) -> DataFrame:
    """Return one bar per symbol and date, with ``numeric_cols`` from its latest delivery."""
    return get_latest_deliveries(feed, numeric_cols).drop(*RECENCY_ORDER)


def bars_with_delivery_counts(feed: DataFrame) -> DataFrame:
    """Return the latest delivery of each bar, with the bar's count of distinct deliveries."""
    deliveries = clean_bar_rows(feed, OHLCV, RECENCY_ORDER).distinct()
    return max_row_per_key(deliveries, BAR_KEY, RECENCY_ORDER, count_as="n_deliveries")


def compact_history(stored: DataFrame, count_as: str | None = None) -> DataFrame:
    """Deduplicate a stored table by bar key, keeping the highest-volume (most complete) row."""
    cleaned = clean_bar_rows(stored, STORED_VALUES)
    return max_row_per_key(cleaned, BAR_KEY, ("volume", "close_price"), count_as)


def find_revisions(feed: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Return a numbered revision for each delivery that changed a bar's close or volume."""
    deliveries = clean_bar_rows(feed, STORED_VALUES, (*RECENCY_ORDER, "fetched_at"))
    values = F.struct(*STORED_VALUES)
    block_window = Window.partitionBy(*BAR_KEY, "block").orderBy(*RECENCY_ORDER)
    changes = (
        split_into_blocks(
            deliveries, BAR_KEY, RECENCY_ORDER, lookback=1, block_rows=block_rows
        )
        .withColumn("old", F.lag(values).over(block_window))
        .filter(~F.col("is_context") & (F.col("old") != values))
    )
    return number_across_blocks(changes, BAR_KEY, RECENCY_ORDER, "revision").select(
        *BAR_KEY,
        F.col("revision").cast("int"),
        "entry_id",
        "fetched_at",
        F.col("old.close_price").alias("old_close"),
        F.col("close_price").alias("new_close"),
        F.col("old.volume").alias("old_volume"),
        F.col("volume").alias("new_volume"),
    )


def roll_up_by_month(bars: DataFrame) -> DataFrame:
    """Aggregate daily bars by month, with the return relative to the previous calendar month."""

    def date_if_not_null(price_col: str) -> Column:
        return F.when(F.col(price_col).isNotNull(), F.col("trade_date"))

    monthly_bars = bars.groupBy("symbol", month_start("trade_date").alias("month")).agg(
        F.count("*").alias("n_bars"),
        F.min_by("open_price", date_if_not_null("open_price")).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", date_if_not_null("close_price")).alias("close_price"),
        F.sum("volume").alias("volume"),
    )
    month_window = Window.partitionBy("symbol").orderBy("month")
    is_consecutive_month = F.lag("month").over(month_window) == F.add_months(
        "month", -1
    )
    previous_close = F.when(
        is_consecutive_month, F.lag("close_price").over(month_window)
    )
    return monthly_bars.select(
        "symbol",
        F.year("month").alias("bar_year"),
        F.month("month").alias("bar_month"),
        "n_bars",
        *OHLCV,
        rate_of_change(F.col("close_price"), previous_close).alias("monthly_return"),
    )
