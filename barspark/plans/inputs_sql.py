"""DuckDB SQL for the inputs shared across queries."""

from collections.abc import Sequence

FEATURE_NAMES = (
    "prev_close",
    "prev_volume",
    "moving_avg_20",
    "moving_avg_100",
    "upper_bb",
    "lower_bb",
    "momentum_14",
    "rsi",
    "days_since_epoch",
)
FEATURES = ", ".join(FEATURE_NAMES)
PRICE_INDICATORS = "moving_avg_20, moving_avg_100, upper_bb, lower_bb, momentum_14, rsi"
OHLCV = "open_price, high_price, low_price, close_price, volume"
CALENDAR = """
year(trade_date)::INT AS bar_year, month(trade_date)::INT AS bar_month,
day(trade_date)::INT AS bar_day"""


def finite_or_null_sql(columns: Sequence[str]) -> str:
    """Build a select list that replaces non-finite values in ``columns`` with null."""
    return ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in columns
    )


def exceeds_sql(left: str, right: str) -> str:
    """Build a predicate for ``left > right`` with a relative tolerance of 1e-9."""
    return f"({left} - {right} > 1e-9 * greatest(abs({left}), abs({right})))"


def build_indicators_sql(
    bars_sql: str, keys: str = "symbol", order: str = "trade_date"
) -> str:
    """Build a query that adds all ``close_price`` indicators to the rows of ``bars_sql``."""
    window = f"PARTITION BY {keys} ORDER BY {order}"
    return f"""
SELECT *, moving_avg_20 + 2 * stddev_20 AS upper_bb, moving_avg_20 - 2 * stddev_20 AS lower_bb,
       avg_gain / nullif(avg_loss, 0) AS rs,
       100 - 100 / (1 + avg_gain / nullif(avg_loss, 0)) AS rsi
FROM (
    SELECT *,
           avg(close_price) OVER ({window} ROWS 19 PRECEDING) AS moving_avg_20,
           avg(close_price) OVER ({window} ROWS 99 PRECEDING) AS moving_avg_100,
           stddev_samp(close_price) OVER ({window} ROWS 19 PRECEDING) AS stddev_20,
           (close_price - base) / nullif(base, 0) AS momentum_14,
           avg(if(price_change > 0, price_change, 0)) OVER ({window} ROWS 13 PRECEDING) AS avg_gain,
           avg(if(price_change < 0, -price_change, 0)) OVER ({window} ROWS 13 PRECEDING) AS avg_loss
    FROM (
        SELECT *, lag(close_price) OVER ({window}) AS prev_close,
               close_price - lag(close_price) OVER ({window}) AS price_change,
               lag(close_price, 14) OVER ({window}) AS base
        FROM ({bars_sql})))"""


def build_daily_indicators_sql(bars_sql: str) -> str:
    """Build a query that adds all nine features to daily bars, without imputing nulls."""
    return build_indicators_sql(f"""
SELECT *, lag(volume) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_volume,
       (trade_date - DATE '1970-01-01')::INT AS days_since_epoch
FROM ({bars_sql})""")


def build_filled_features_sql(bars_sql: str) -> str:
    """Build a query that adds all nine daily features, imputing nulls with per-symbol means."""
    imputation_exprs = ", ".join(
        f"coalesce({name}, avg({name}) OVER (PARTITION BY symbol)) AS {name}"
        for name in FEATURE_NAMES[:-1]
    )
    return f"SELECT * REPLACE ({imputation_exprs}) FROM ({build_daily_indicators_sql(bars_sql)})"


def build_after_watermarks_sql(bars_sql: str) -> str:
    """Build a query for rows after their symbol's watermark, or all its rows if it has none."""
    return f"""
SELECT bars.* FROM ({bars_sql}) bars LEFT JOIN ({WATERMARKS}) USING (symbol)
WHERE watermark IS NULL OR trade_date > watermark"""


def build_trade_bars_sql(period_expr: str) -> str:
    """Build a query that aggregates valid trades into bars per symbol and period."""
    return f"""
SELECT symbol, {period_expr}, first(price ORDER BY traded_at, trade_id) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY traded_at, trade_id) AS close_price,
       sum(shares)::DOUBLE AS volume, count(*) AS n_trades
FROM ({TRADES}) GROUP BY 1, 2"""


DELIVERIES = f"""
SELECT DISTINCT entry_id, upper(trim(symbol, ' ')) AS symbol, trade_date,
       {finite_or_null_sql(OHLCV.split(", "))}, last_refreshed, fetched_at
FROM bar_feed WHERE trade_date IS NOT NULL AND trim(symbol, ' ') <> ''"""

FEED_BARS = f"""
SELECT *, count(*) OVER (PARTITION BY symbol, trade_date) AS n_deliveries FROM ({DELIVERIES})
QUALIFY row_number() OVER (
    PARTITION BY symbol, trade_date ORDER BY last_refreshed DESC NULLS LAST, entry_id DESC) = 1"""

FEED_INDICATORS = build_daily_indicators_sql(FEED_BARS)

VALID_CLOSES = f"""
SELECT *, lag(trade_date) OVER series AS prev_date, lag(close_price) OVER series AS prev_close
FROM (SELECT *, [p FOR p IN [open_price, high_price, low_price] IF p > 0] AS others
      FROM ({FEED_BARS}))
WHERE close_price > 0 AND NOT coalesce(
    {exceeds_sql("0.75 * list_min(others)", "close_price")}
    OR {exceeds_sql("close_price", "1.25 * list_max(others)")}, false)
WINDOW series AS (PARTITION BY symbol ORDER BY trade_date)"""

CORPORATE_ACTIONS = """
SELECT upper(trim(symbol, ' ')) AS issuer, effective_date,
       if(isfinite(split_ratio) AND split_ratio > 0, split_ratio, 1) AS ratio,
       if(isfinite(dividend) AND dividend > 0, dividend, 0) AS cash
FROM corporate_actions
QUALIFY row_number() OVER (
    PARTITION BY issuer, effective_date ORDER BY announced_at DESC, notice_id DESC) = 1"""

HOLDING_PERIOD_RETURNS = f"""
SELECT *, (close_price * split_ratio + dividend) / prev_close AS gross_return
FROM (SELECT symbol, trade_date, prev_date, open_price, close_price, prev_close,
             if(prev_close IS NULL, NULL, coalesce(product(ratio), 1)) AS split_ratio,
             if(prev_close IS NULL, NULL, coalesce(sum(paid), 0)) AS dividend
      FROM (SELECT *, cash * product(ratio) OVER (
                PARTITION BY symbol, trade_date ORDER BY effective_date) AS paid
            FROM ({VALID_CLOSES}) LEFT JOIN ({CORPORATE_ACTIONS})
              ON issuer = symbol AND effective_date > prev_date AND effective_date <= trade_date)
      GROUP BY symbol, trade_date, prev_date, open_price, close_price, prev_close)"""

STORED_HISTORY = f"""
SELECT *, count(*) OVER (PARTITION BY symbol, trade_date) AS n_copies
FROM (SELECT upper(trim(symbol, ' ')) AS symbol, trade_date, {finite_or_null_sql(["close_price", "volume"])}
      FROM stored_bars WHERE trade_date IS NOT NULL AND trim(symbol, ' ') <> '')
QUALIFY row_number() OVER (
    PARTITION BY symbol, trade_date ORDER BY volume DESC NULLS LAST, close_price DESC NULLS LAST
) = 1"""

WATERMARKS = """
SELECT upper(trim(symbol, ' ')) AS symbol, max(trade_date) AS watermark, count(*) AS n_rows,
       count(DISTINCT trade_date) AS n_dates
FROM stored_bars GROUP BY 1"""

TRADES = """
SELECT DISTINCT trade_id, upper(trim(symbol, ' ')) AS symbol, traded_at, price, shares
FROM trade_ticks WHERE trim(symbol, ' ') <> '' AND isfinite(price) AND price > 0 AND shares > 0"""

WATCHLIST_SYMBOLS = """
SELECT DISTINCT upper(trim(symbol, ' ')) AS symbol
FROM watchlist WHERE removed_on IS NULL AND trim(symbol, ' ') <> ''"""
