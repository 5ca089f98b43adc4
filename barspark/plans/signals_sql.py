"""DuckDB SQL for the signal and market queries."""

from barspark.plans.inputs_sql import FEED_INDICATORS, TRADES, exceeds_sql


def _band_side_sql(price_col: str) -> str:
    return f"""
CASE WHEN {exceeds_sql(price_col, "upper_bb")} THEN 'above'
     WHEN {exceeds_sql("lower_bb", price_col)} THEN 'below' END"""


AVERAGE_CROSSOVERS = f"""
SELECT * FROM (
    SELECT symbol, trade_date,
           CASE WHEN {exceeds_sql("moving_avg_20", "moving_avg_100")} THEN 'up'
                WHEN {exceeds_sql("moving_avg_100", "moving_avg_20")} THEN 'down' END AS direction,
           moving_avg_20, moving_avg_100
    FROM ({FEED_INDICATORS}))
WHERE direction IS NOT NULL
QUALIFY direction <> lag(direction) OVER (PARTITION BY symbol ORDER BY trade_date)"""

BAND_BREAKOUTS = f"""
SELECT symbol, min(trade_date) AS start_date, max(trade_date) AS end_date, side, count(*) AS n_bars,
       if(side = 'above', max(close_price), min(close_price)) AS extreme_close
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date)
                - row_number() OVER (PARTITION BY symbol, side ORDER BY trade_date) AS run
      FROM (SELECT *, {_band_side_sql("close_price")} AS side FROM ({FEED_INDICATORS})))
WHERE side IS NOT NULL GROUP BY symbol, side, run"""

RSI_ZONE_RETURNS = f"""
WITH ahead AS (
    SELECT *, [lead(close_price, 1) OVER series, lead(close_price, 5) OVER series,
               lead(close_price, 14) OVER series] AS closes
    FROM ({FEED_INDICATORS}) WINDOW series AS (PARTITION BY symbol ORDER BY trade_date))
SELECT year(trade_date)::INT AS bar_year,
       CASE WHEN round(rsi, 6) < 30 THEN 'oversold' WHEN round(rsi, 6) > 70 THEN 'overbought'
            ELSE 'neutral' END AS rsi_zone,
       horizon, count(*) AS n_returns, avg(later / close_price - 1) AS mean_return,
       avg((later > close_price)::INT) AS share_up
FROM (SELECT *, unnest([1, 5, 14]) AS horizon, unnest(closes) AS later FROM ahead)
WHERE rsi IS NOT NULL AND close_price > 0 AND later > 0 GROUP BY ALL"""

MOMENTUM_LEADERS = f"""
SELECT trade_date, side,
       row_number() OVER (PARTITION BY trade_date, side
                          ORDER BY sign * round(momentum_14, 9), symbol)::INT AS place,
       symbol, momentum_14
FROM (SELECT *, unnest(['top', 'bottom']) AS side, unnest([-1, 1]) AS sign
      FROM ({FEED_INDICATORS}) WHERE momentum_14 IS NOT NULL)
QUALIFY place <= 10"""

MARKET_BREADTH = f"""
SELECT *, (sum(n_up - n_down) OVER (ORDER BY trade_date))::BIGINT AS advance_decline
FROM (SELECT trade_date, count(*) AS n_symbols,
             count(*) FILTER (close_price > prev_close) AS n_up,
             count(*) FILTER (close_price < prev_close) AS n_down,
             count(*) FILTER ({exceeds_sql("close_price", "moving_avg_100")}) AS n_above_average,
             avg(rsi) AS mean_rsi
      FROM ({FEED_INDICATORS}) GROUP BY trade_date)"""

TRADES_WITH_BANDS = f"""
SELECT trades.*, bands.trade_date AS band_date, upper_bb, lower_bb, {_band_side_sql("price")} AS side
FROM ({TRADES}) trades ASOF LEFT JOIN ({FEED_INDICATORS}) bands
  ON trades.symbol = bands.symbol AND traded_at::DATE > bands.trade_date"""

TRADES_AGAINST_BANDS = f"""
SELECT symbol, traded_at::DATE AS trade_date, band_date, count(*) AS n_trades,
       count(*) FILTER (side = 'above') AS n_above, count(*) FILTER (side = 'below') AS n_below
FROM ({TRADES_WITH_BANDS}) GROUP BY ALL"""
