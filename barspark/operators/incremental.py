"""Incremental loading: append or upsert bars into history and recompute affected indicators."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barspark.functions.dates import month_start
from barspark.functions.values import finite, normalize_symbol
from barspark.operators.bars import (
    BAR_KEY,
    RECENCY_ORDER,
    STORED_VALUES,
    compact_history,
    current_bars,
    clean_bar_rows,
)
from barspark.operators.indicators import (
    DAILY_SERIES,
    DEFAULT_PERIODS,
    get_latest_rows,
    with_indicators,
)
from barspark.operators.keys import max_row_per_key, min_row_per_key
from barspark.operators.partitioning import repartition_by_key

# Sort key that defines the arrival order of responses.
ARRIVAL = ("fetched_at", "response_id")

MAX_BROADCAST_MARKS = 1_000_000

# Deduplicates deliveries to one bar per symbol and date.
Deduplicator = Callable[[DataFrame], DataFrame]


def watermarks_with_counts(stored: DataFrame) -> DataFrame:
    """Return each symbol's latest stored date, row count and distinct date count."""
    valid_rows = stored.filter(F.trim("symbol") != "")
    return valid_rows.groupBy(normalize_symbol("symbol").alias("symbol")).agg(
        F.max("trade_date").alias("watermark"),
        F.count("*").alias("n_rows"),
        F.count_distinct("trade_date").alias("n_dates"),
    )


def watermarks(stored: DataFrame) -> DataFrame:
    """Return each symbol's latest stored date as ``watermark``."""
    return watermarks_with_counts(stored).select("symbol", "watermark")


def period_totals(stored: DataFrame) -> DataFrame:
    """Return row counts, symbol counts and sums of finite values per month (or ``undated``)."""
    month = F.substring_index(F.col("trade_date").cast("string"), "-", 2)
    return stored.groupBy(F.coalesce(month, F.lit("undated")).alias("period")).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(F.nullif(normalize_symbol("symbol"), F.lit(""))).alias(
            "n_symbols"
        ),
        F.sum(finite(F.col("close_price"))).alias("close_sum"),
        F.sum(finite(F.col("volume"))).alias("volume_sum"),
    )


def filter_after_watermark(bars: DataFrame, symbol_watermarks: DataFrame) -> DataFrame:
    """Keep the bars dated after their symbol's watermark, and all bars of symbols without one.

    The watermark table grows with the number of symbols, so Spark is left to choose the join
    strategy from its measured size.
    """
    is_new = F.col("watermark").isNull() | (F.col("trade_date") > F.col("watermark"))
    return (
        bars.join(symbol_watermarks, "symbol", "left")
        .filter(is_new)
        .select(*bars.columns)
    )


def prefilter_by_watermark(rows: DataFrame, symbol_watermarks: DataFrame) -> DataFrame:
    """Drop rows on or before their symbol's watermark with a broadcast join, before any shuffle.

    At most ``MAX_BROADCAST_MARKS`` watermarks are broadcast, and rows for all other symbols pass
    through. This is only an optimisation and must be followed by an exact filter.
    """
    return filter_after_watermark(
        rows, F.broadcast(symbol_watermarks.limit(MAX_BROADCAST_MARKS))
    )


def select_new_bars(
    rows: DataFrame,
    symbol_watermarks: DataFrame,
    deduplicate: Deduplicator | None = None,
) -> DataFrame:
    """Return the bars after the watermarks. Pass ``deduplicate`` if ``rows`` are raw deliveries."""
    return filter_after_watermark(
        (
            deduplicate(prefilter_by_watermark(rows, symbol_watermarks))
            if deduplicate
            else rows
        ),
        symbol_watermarks,
    )


def get_first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the first delivery of each symbol and date, by arrival order."""
    return min_row_per_key(
        deliveries.select(*BAR_KEY, *STORED_VALUES, *ARRIVAL), BAR_KEY, ARRIVAL
    )


def replay_appends(deliveries: DataFrame) -> DataFrame:
    """Return the bars that one append-only run per response, run in fetch order, would store.

    A run stores a date only if no earlier run delivered that date or a later one. This makes a
    sequential replay unnecessary: a bar's first delivery is kept unless a later date arrived first.
    """
    arrival = F.struct(*ARRIVAL)
    on_or_after_window = DAILY_SERIES.newest_first.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    first_deliveries = get_first_deliveries(deliveries).withColumn(
        "reached_by", F.min(arrival).over(on_or_after_window)
    )
    return first_deliveries.filter(F.col("reached_by") == arrival).drop("reached_by")


def join_history_and_feed(history: DataFrame, bars: DataFrame) -> DataFrame:
    """Full outer join on the bar key, with ``stored`` and ``feed`` structs (null if unmatched)."""
    values = F.struct(*STORED_VALUES)
    return history.select(*BAR_KEY, values.alias("stored")).join(
        bars.select(*BAR_KEY, values.alias("feed")), list(BAR_KEY), "full"
    )


def merge(history: DataFrame, bars: DataFrame) -> DataFrame:
    """Upsert the bars into the history; ``merge_action`` is inserted, updated or kept."""
    stored, feed = F.col("stored"), F.col("feed")
    action = (
        F.when(stored.isNull(), "inserted")
        .when(stored != feed, "updated")
        .otherwise("kept")
    )
    merged = join_history_and_feed(history, bars).withColumn(
        "merged", F.coalesce(feed, stored)
    )
    return merged.select(*BAR_KEY, "merged.*", action.alias("merge_action"))


def find_discrepancies(
    history: DataFrame, bars: DataFrame, symbol_watermarks: DataFrame
) -> DataFrame:
    """Return mismatches between the stored history and the feed, up to each symbol's watermark."""
    stored, feed = F.col("stored"), F.col("feed")
    mismatch_type = (
        F.when(stored.isNull(), "missing")
        .when(feed.isNull(), "extra")
        .otherwise("changed")
    )
    return (
        join_history_and_feed(history, bars)
        .filter(~stored.eqNullSafe(feed))
        .join(symbol_watermarks, "symbol")
        .filter(F.col("trade_date") <= F.col("watermark"))
        .select(
            *BAR_KEY,
            mismatch_type.alias("finding"),
            stored["close_price"].alias("stored_close"),
            stored["volume"].alias("stored_volume"),
            feed["close_price"].alias("feed_close"),
            feed["volume"].alias("feed_volume"),
        )
    )


def extend_history(history: DataFrame, bars: DataFrame) -> DataFrame:
    """Append the bars after each symbol's watermark to its history, flagged as ``is_new``."""
    series = history.withColumn("is_new", F.lit(False)).unionByName(
        bars.withColumn("is_new", F.lit(True)), allowMissingColumns=True
    )
    stored_date = F.when(~F.col("is_new"), F.col("trade_date"))
    return (
        repartition_by_key(series, DAILY_SERIES.keys)
        .withColumn("watermark", F.max(stored_date).over(Window.partitionBy("symbol")))
        .filter("NOT is_new OR watermark IS NULL OR trade_date > watermark")
        .drop("watermark")
    )


def upsert_bars(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Keep the latest bar per symbol and date, flagging those from ``incoming`` as ``is_changed``.

    Each input has one row per symbol and date, so this step and the downstream windows can share a
    single shuffle by symbol.
    """
    candidates = existing.withColumn("is_known", F.lit(True)).unionByName(
        incoming.withColumn("is_known", F.lit(False))
    )
    latest_bars = max_row_per_key(
        repartition_by_key(candidates, DAILY_SERIES.keys),
        BAR_KEY,
        [*RECENCY_ORDER, "is_known"],
    )
    return latest_bars.withColumn("is_changed", ~F.col("is_known")).drop("is_known")


def compute_affected_indicators(series: DataFrame, changed_col: str) -> DataFrame:
    """Compute indicators only for bars whose windows include a bar flagged in ``changed_col``.

    Bars more than one lookback away from every change are pruned before indicators are computed.
    A range of bars contains a change if the running count of changes increases across it.
    """
    window = DAILY_SERIES.window
    lookback = DEFAULT_PERIODS.lookback
    change_counts = {
        "n_behind": F.lag("n_changes", lookback + 1, default=0).over(window),
        "n_ahead": F.lead("n_changes", lookback).over(window),
    }
    bars_near_changes = (
        repartition_by_key(series, DAILY_SERIES.keys)
        .withColumn("n_changes", F.count_if(changed_col).over(DAILY_SERIES.so_far))
        .withColumns(change_counts)
        .filter("n_ahead IS NULL OR n_ahead > n_behind")
    )
    return (
        with_indicators(bars_near_changes)
        .filter("n_changes > n_behind")
        .drop("n_changes", *change_counts)
    )


def compute_new_indicators(history: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute indicators for the bars after each symbol's history, matching a full recompute."""
    return compute_affected_indicators(extend_history(history, bars), "is_new")


def get_history_bounds(stored: DataFrame) -> DataFrame:
    """Return each symbol's ``watermark`` and its lookback cutoff date, ``out_of_reach``.

    Bars on or before the cutoff fall outside the windows of every bar after the watermark. Distinct
    dates are counted with a monthly bitmap, so each task shuffles one row per symbol and month.
    """
    day_bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.day("trade_date"))
    by_month = clean_bar_rows(stored).groupBy(
        "symbol", month_start("trade_date").alias("month")
    )
    monthly_counts = by_month.agg(
        F.max("trade_date").alias("last"), F.bit_count(F.bit_or(day_bit)).alias("n")
    )
    n_later = F.sum("n").over(
        Window.partitionBy("symbol").orderBy(F.desc("month"))
    ) - F.col("n")
    is_outside_lookback = F.col("n_later") >= DEFAULT_PERIODS.lookback
    return (
        monthly_counts.withColumn("n_later", n_later)
        .groupBy("symbol")
        .agg(
            F.max("last").alias("watermark"),
            F.max(F.when(is_outside_lookback, F.col("last"))).alias("out_of_reach"),
        )
    )


def get_new_bars_and_lookback(
    stored: DataFrame, feed: DataFrame, history_bounds: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the feed's bars after the watermarks, and the stored bars in their lookback windows.

    ``history_bounds`` is the output of ``get_history_bounds``.
    """
    symbol_watermarks = history_bounds.select("symbol", "watermark")
    new_bars = select_new_bars(
        clean_bar_rows(feed, STORED_VALUES, RECENCY_ORDER),
        symbol_watermarks,
        current_bars,
    )
    lookback_cutoffs = history_bounds.select(
        "symbol", F.col("out_of_reach").alias("watermark")
    )
    recent_history = compact_history(
        prefilter_by_watermark(clean_bar_rows(stored, STORED_VALUES), lookback_cutoffs)
    )
    matched_history = recent_history.join(
        new_bars.select("symbol").distinct(), "symbol", "left_semi"
    )
    return new_bars, get_latest_rows(matched_history, DEFAULT_PERIODS.lookback).drop(
        "recency"
    )


def restate_indicators(merged: DataFrame) -> DataFrame:
    """Recompute the indicators affected by inserted and updated bars in a merged history."""
    flagged = merged.withColumn("is_changed", F.col("merge_action") != "kept")
    return compute_affected_indicators(flagged, "is_changed")
