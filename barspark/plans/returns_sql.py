"""DuckDB SQL for the return and risk queries."""

from barspark.plans.bars_sql import PRICE_JUMPS
from barspark.plans.inputs_sql import HOLDING_PERIOD_RETURNS

TOTAL_RETURNS = f"""
SELECT symbol, trade_date, close_price, prev_close, split_ratio, dividend, gross_return,
       product(coalesce(gross_return, 1)) OVER (PARTITION BY symbol ORDER BY trade_date) AS growth
FROM ({HOLDING_PERIOD_RETURNS})"""

_DAILY_RETURNS = f"""
SELECT symbol, trade_date, year(trade_date)::INT AS bar_year, gross_return - 1 AS change
FROM ({HOLDING_PERIOD_RETURNS})
JOIN (SELECT session_date AS trade_date, lag(session_date) OVER (ORDER BY session_date) AS prev_date
      FROM market_sessions) USING (trade_date, prev_date)
ANTI JOIN (FROM ({PRICE_JUMPS}) WHERE jump = 'suspected_split') USING (symbol, trade_date)"""

RISK_REPORT = f"""
WITH daily AS MATERIALIZED ({_DAILY_RETURNS})
SELECT symbol, bar_year, n_returns, volatility, -list_max(tail) AS value_at_risk,
       -list_avg(tail) AS expected_shortfall, n_paired, beta
FROM (SELECT symbol, bar_year, count(*) AS n_returns, stddev_samp(change) * sqrt(252) AS volatility,
             list(change ORDER BY change)[:(count(*) + 19) // 20] AS tail,
             count(market) AS n_paired,
             if(n_paired >= 20 AND max(market) - min(market) > 1e-9,
                regr_slope(change, market), NULL) AS beta
      FROM daily
      LEFT JOIN (SELECT trade_date, change AS market FROM daily WHERE symbol = 'QZINDX')
      USING (trade_date)
      GROUP BY symbol, bar_year HAVING n_returns >= 20)"""

CORRELATED_PEERS = f"""
WITH daily AS MATERIALIZED ({_DAILY_RETURNS}),
pairs AS (
    SELECT own.symbol, own.bar_year, other.symbol AS peer, count(*) AS n_shared,
           corr(own.change, other.change) AS correlation
    FROM daily own JOIN daily other
      ON own.trade_date = other.trade_date AND own.symbol <> other.symbol
    GROUP BY ALL
    HAVING n_shared >= 60 AND max(own.change) - min(own.change) > 1e-9
       AND max(other.change) - min(other.change) > 1e-9)
SELECT symbol, bar_year,
       row_number() OVER (PARTITION BY symbol, bar_year
                          ORDER BY round(correlation, 9) DESC, peer)::INT AS place,
       peer, n_shared, correlation
FROM pairs QUALIFY place <= 5"""
