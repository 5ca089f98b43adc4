"""DuckDB SQL for the bar aggregation and feed validation queries."""

from barspark.plans.inputs_sql import (
    DELIVERIES,
    FEED_BARS,
    HOLDING_PERIOD_RETURNS,
    OHLCV,
    finite_or_null_sql,
    build_trade_bars_sql,
)

LATEST_BARS = (
    f"SELECT symbol, trade_date, entry_id, {OHLCV}, n_deliveries FROM ({FEED_BARS})"
)

BAR_REVISIONS = f"""
SELECT symbol, trade_date,
       row_number() OVER (PARTITION BY symbol, trade_date ORDER BY delivery)::INT AS revision,
       entry_id, fetched_at, old_close, close_price AS new_close, old_volume, volume AS new_volume
FROM (SELECT *, row_number() OVER bar AS delivery, lag(close_price) OVER bar AS old_close,
             lag(volume) OVER bar AS old_volume
      FROM ({DELIVERIES})
      WINDOW bar AS (PARTITION BY symbol, trade_date ORDER BY last_refreshed NULLS FIRST, entry_id))
WHERE delivery > 1
  AND (close_price IS DISTINCT FROM old_close OR volume IS DISTINCT FROM old_volume)"""

_NORMAL_RETURN_RANGE = "BETWEEN 1 / 1.4 AND 1.4"

CLASSIFIED_RETURNS = f"""
WITH neighbours AS (
    SELECT *, lead(gross_return) OVER (PARTITION BY symbol ORDER BY trade_date) AS next_return,
           gross_return * if(open_price > 0, open_price / close_price, 1) AS overnight
    FROM ({HOLDING_PERIOD_RETURNS})),
marked AS (
    SELECT *, coalesce(gross_return NOT {_NORMAL_RETURN_RANGE} AND next_return NOT {_NORMAL_RETURN_RANGE}
                       AND gross_return * next_return {_NORMAL_RETURN_RANGE}, false) AS is_spike,
           [r FOR r IN flatten([[n::DOUBLE, 1 / n] FOR n IN [1.5, 2, 3, 4, 5, 8, 10, 20]])
            IF abs(overnight * r - 1) <= 0.04][1] AS usual
    FROM neighbours)
SELECT *, CASE WHEN is_spike THEN 'spike'
               WHEN gross_return IS NULL OR gross_return {_NORMAL_RETURN_RANGE}
                 OR lag(is_spike) OVER (PARTITION BY symbol ORDER BY trade_date)
               THEN if(split_ratio NOT {_NORMAL_RETURN_RANGE}, 'split', NULL)
               WHEN next_return IS NULL THEN 'unconfirmed'
               WHEN next_return {_NORMAL_RETURN_RANGE} AND usual IS NOT NULL THEN 'suspected_split'
               ELSE 'move' END AS jump,
       coalesce(split_ratio, 1) * if(jump = 'suspected_split', usual, 1) AS new_shares
FROM marked"""

PRICE_JUMPS = f"""
SELECT symbol, trade_date, coalesce(steps.jump, 'bad_close') AS jump, prev_close, bars.close_price,
       nullif(new_shares, 1) AS split_ratio
FROM ({FEED_BARS}) bars LEFT JOIN ({CLASSIFIED_RETURNS}) steps USING (symbol, trade_date)
WHERE steps.jump IS NOT NULL OR bars.close_price > 0 AND new_shares IS NULL"""

BAR_VALIDATION = f"""
WITH entries AS (
    SELECT DISTINCT entry_id, symbol, trade_date, fetched_at, {finite_or_null_sql(OHLCV.split(", "))}
    FROM bar_feed)
SELECT * FROM (
    SELECT entry_id, unnest([
        if(symbol IS NULL OR trim(symbol, ' ') = '', 'no_symbol', NULL),
        if(session_date IS NULL, 'no_session', NULL),
        if(fetched_at < closes_at, 'unfinished', NULL),
        if(list_count([{OHLCV}]) < 5, 'missing_value', NULL),
        if(open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0 OR volume < 0,
           'bad_sign', NULL),
        if(high_price < open_price OR high_price < low_price OR high_price < close_price
           OR low_price > open_price OR low_price > close_price, 'bad_range', NULL)]) AS problem
    FROM entries LEFT JOIN market_sessions ON session_date = trade_date)
WHERE problem IS NOT NULL"""

MISSING_SESSIONS = f"""
WITH bars AS ({FEED_BARS}),
spans AS (SELECT symbol, min(trade_date) AS since, max(trade_date) AS until FROM bars GROUP BY 1),
sessions AS (SELECT *, row_number() OVER (ORDER BY session_date) AS number FROM market_sessions),
missing AS (
    SELECT symbol, session_date,
           number - row_number() OVER (PARTITION BY symbol ORDER BY number) AS run
    FROM spans JOIN sessions ON session_date BETWEEN since AND until
    WHERE NOT EXISTS (FROM bars WHERE bars.symbol = spans.symbol AND trade_date = session_date))
SELECT symbol, min(session_date) AS gap_start, max(session_date) AS gap_end,
       count(*)::INT AS n_sessions
FROM missing GROUP BY symbol, run"""

DAILY_BARS_FROM_TRADES = build_trade_bars_sql("traded_at::DATE AS trade_date")

MONTHLY_BARS = f"""
WITH months AS (
    SELECT symbol, year(trade_date)::INT AS bar_year, month(trade_date)::INT AS bar_month,
           count(*) AS n_bars,
           first(open_price ORDER BY trade_date) FILTER (open_price IS NOT NULL) AS open_price,
           max(high_price) AS high_price, min(low_price) AS low_price,
           last(close_price ORDER BY trade_date) FILTER (close_price IS NOT NULL) AS close_price,
           sum(volume) AS volume
    FROM ({FEED_BARS}) GROUP BY ALL)
SELECT this.*,
       (this.close_price - earlier.close_price) / nullif(earlier.close_price, 0) AS monthly_return
FROM months this LEFT JOIN months earlier ON earlier.symbol = this.symbol
 AND earlier.bar_year * 12 + earlier.bar_month + 1 = this.bar_year * 12 + this.bar_month"""
