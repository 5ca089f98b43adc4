"""DuckDB SQL for the indicator queries."""

from barspark.plans.bars_sql import CLASSIFIED_RETURNS
from barspark.plans.inputs_sql import (
    DELIVERIES,
    FEED_BARS,
    FEED_INDICATORS,
    PRICE_INDICATORS,
    TRADES,
    WATCHLIST_SYMBOLS,
    build_indicators_sql,
    build_trade_bars_sql,
)

TECHNICAL_INDICATORS = f"""
SELECT symbol, trade_date, close_price, volume, moving_avg_20, moving_avg_100, stddev_20, upper_bb,
       lower_bb, prev_close, prev_volume, momentum_14, rsi, days_since_epoch
FROM ({FEED_INDICATORS})"""

MOVING_AVERAGES = f"""
SELECT symbol, trade_date, close_price, moving_avg_20, moving_avg_100 FROM ({FEED_INDICATORS})"""

BOLLINGER_BANDS = f"""
SELECT symbol, trade_date, close_price, moving_avg_20, stddev_20, upper_bb, lower_bb
FROM ({FEED_INDICATORS})"""

LAGS_AND_MOMENTUM = f"""
SELECT symbol, trade_date, close_price, prev_close, prev_volume, momentum_14
FROM ({FEED_INDICATORS})"""

RSI_14 = f"""
SELECT symbol, trade_date, price_change, avg_gain, avg_loss, rs, rsi FROM ({FEED_INDICATORS})"""

ADJUSTED_BARS = f"""
SELECT symbol, trade_date, split_factor, volume * split_factor AS volume,
       if(jump = 'spike', NULL, good_close / split_factor) AS close_price
FROM (SELECT bars.*, jump, steps.close_price AS good_close,
             coalesce(product(new_shares) OVER later, 1) AS split_factor
      FROM ({FEED_BARS}) bars LEFT JOIN ({CLASSIFIED_RETURNS}) steps USING (symbol, trade_date)
      WINDOW later AS (PARTITION BY symbol ORDER BY trade_date
                       ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))"""

SPLIT_ADJUSTED_INDICATORS = f"""
SELECT symbol, trade_date, split_factor, close_price, volume, {PRICE_INDICATORS}
FROM ({build_indicators_sql(ADJUSTED_BARS)})"""

_TICKS = f"SELECT *, price AS close_price FROM ({TRADES})"

TICK_INDICATORS = f"""
SELECT trade_id, symbol, traded_at, price, {PRICE_INDICATORS}
FROM ({build_indicators_sql(_TICKS, order="traded_at, trade_id")})"""

_HOURLY_BARS = build_trade_bars_sql("date_trunc('hour', traded_at) AS hour_start")

HOURLY_BAR_INDICATORS = f"""
SELECT symbol, hour_start, close_price, volume, {PRICE_INDICATORS}
FROM ({build_indicators_sql(_HOURLY_BARS, order="hour_start")})"""

_BARS_AS_OF_MONTH = f"""
WITH dated AS (SELECT *, date_trunc('month', fetched_at)::DATE AS fetched_in FROM ({DELIVERIES}))
SELECT symbol, month_start, trade_date, close_price
FROM (SELECT DISTINCT symbol, fetched_in AS month_start FROM dated) JOIN dated USING (symbol)
WHERE fetched_in <= month_start
QUALIFY row_number() OVER (PARTITION BY symbol, month_start, trade_date
                           ORDER BY last_refreshed DESC NULLS LAST, entry_id DESC) = 1"""

POINT_IN_TIME_INDICATORS = f"""
SELECT symbol, month_start, trade_date, close_price, {PRICE_INDICATORS}
FROM ({build_indicators_sql(_BARS_AS_OF_MONTH, keys="symbol, month_start")})
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol, month_start)"""

LATEST_INDICATORS = f"""
SELECT symbol, trade_date, close_price, {PRICE_INDICATORS} FROM ({FEED_INDICATORS})
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)"""

WATCHLIST_SNAPSHOT = f"SELECT * FROM ({WATCHLIST_SYMBOLS}) LEFT JOIN ({LATEST_INDICATORS}) USING (symbol)"
