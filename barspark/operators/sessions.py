"""Trading calendar checks: feed validation, gap detection and fetch request sizing.

The calendar has at most one row per day, regardless of the number of symbols and deliveries, so it
is safe to number in an unpartitioned window and to broadcast.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barspark.functions.dates import date_literal
from barspark.functions.values import finite, normalize_symbol
from barspark.operators.bars import OHLCV, PRICES
from barspark.operators.indicators import DAILY_SERIES

# Number of most recent bars returned by a compact request.
COMPACT_BARS = 100


def with_validation_errors(feed: DataFrame, sessions: DataFrame) -> DataFrame:
    """Deduplicate feed entries and add a ``problems`` array listing their failed checks."""
    finite_values = {name: finite(F.col(name)) for name in OHLCV}
    max_price = F.greatest(*(finite_values[name] for name in PRICES))
    min_price = F.least(*(finite_values[name] for name in PRICES))
    checks = {
        "no_symbol": F.coalesce(F.trim("symbol"), F.lit("")) == "",
        "no_session": F.col("closes_at").isNull(),
        "unfinished": F.col("fetched_at") < F.col("closes_at"),
        "missing_value": reduce(
            or_, (value.isNull() for value in finite_values.values())
        ),
        "bad_sign": (min_price <= 0) | (finite_values["volume"] < 0),
        "bad_range": (finite_values["high_price"] < max_price)
        | (finite_values["low_price"] > min_price),
    }
    # Removing nulls with array_compact would disable codegen for the whole projection.
    error_codes = (
        F.when(failed, name).otherwise("") for name, failed in checks.items()
    )
    errors = F.array_remove(F.array(*error_codes), "")
    close_times = sessions.select(
        F.col("session_date").alias("trade_date"), "closes_at"
    )
    entries = feed.distinct().join(F.broadcast(close_times), "trade_date", "left")
    return entries.select(*feed.columns, errors.alias("problems"))


def number_sessions(sessions: DataFrame) -> DataFrame:
    """Return each session date with its 1-based ``number`` and the next session's date."""
    window = Window.orderBy("session_date")
    return sessions.select(
        "session_date",
        F.row_number().over(window).alias("number"),
        F.lead("session_date").over(window).alias("next_date"),
    )


def with_session_counts(df: DataFrame, date_col: str, sessions: DataFrame) -> DataFrame:
    """Add ``is_session``, ``sessions_through`` and ``sessions_after`` relative to ``date_col``."""
    n_sessions, last_session = sessions.agg(F.count("*"), F.max("session_date")).first()
    dates_until_next_session = F.sequence(
        "session_date", F.coalesce(F.date_sub("next_date", 1), "session_date")
    )
    calendar_days = number_sessions(sessions).select(
        F.explode(dates_until_next_session).alias(date_col), "session_date", "number"
    )
    out_of_range_count = F.when(
        F.col(date_col) > date_literal(last_session), n_sessions
    ).when(F.col(date_col).isNotNull(), 0)
    sessions_through = F.coalesce("number", out_of_range_count)
    return df.join(F.broadcast(calendar_days), date_col, "left").select(
        *df.columns,
        F.coalesce(F.col("session_date") == F.col(date_col), F.lit(False)).alias(
            "is_session"
        ),
        sessions_through.alias("sessions_through"),
        (n_sessions - sessions_through).alias("sessions_after"),
    )


def find_session_gaps(bar_keys: DataFrame, sessions: DataFrame) -> DataFrame:
    """Find ranges of consecutive missing sessions between each symbol's first and last bar."""
    indexed_bars = with_session_counts(bar_keys, "trade_date", sessions)
    is_endpoint = F.lag("trade_date").over(DAILY_SERIES.window).isNull() | (
        F.lead("trade_date").over(DAILY_SERIES.window).isNull()
    )
    # A bar on a non-trading day can start or end a series, but it does not split a gap.
    anchors = indexed_bars.withColumn(
        "is_anchor", F.col("is_session") | is_endpoint
    ).filter("is_anchor")
    gaps = anchors.select(
        "symbol",
        (F.lag("sessions_through").over(DAILY_SERIES.window) + 1).alias("first"),
        (F.col("sessions_through") - F.col("is_session").cast("int")).alias("last"),
    ).filter("first <= last")
    session_dates = number_sessions(sessions).select("number", "session_date")
    return (
        gaps.join(F.broadcast(session_dates.toDF("first", "gap_start")), "first")
        .join(F.broadcast(session_dates.toDF("last", "gap_end")), "last")
        .select(
            "symbol",
            "gap_start",
            "gap_end",
            F.expr("last - first + 1").alias("n_sessions"),
        )
    )


def get_watchlist_symbols(watchlist: DataFrame) -> DataFrame:
    """Return the distinct symbols currently on the watchlist."""
    active_entries = watchlist.filter(
        F.col("removed_on").isNull() & (F.trim("symbol") != "")
    )
    return active_entries.select(normalize_symbol("symbol").alias("symbol")).distinct()


def compute_request_sizes(
    symbols: DataFrame, watermarks: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Choose the smallest request that covers each symbol's backlog: none, compact or full."""
    sessions_behind = F.col("sessions_after")
    request_size = (
        F.when(sessions_behind == 0, "none")
        .when(sessions_behind <= COMPACT_BARS, "compact")
        .otherwise("full")
    )
    symbol_watermarks = symbols.join(watermarks, "symbol", "left")
    return with_session_counts(symbol_watermarks, "watermark", sessions).select(
        "symbol",
        "watermark",
        sessions_behind.alias("sessions_behind"),
        request_size.alias("request_size"),
    )
