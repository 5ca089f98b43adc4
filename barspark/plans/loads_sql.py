"""DuckDB SQL for the expected results of loading, repairing and auditing the stored table."""

from barspark.plans.documents_sql import DELIVERED_BARS, INGEST_DOCUMENTS
from barspark.plans.inputs_sql import (
    CALENDAR,
    FEATURES,
    FEED_BARS,
    PRICE_INDICATORS,
    STORED_HISTORY,
    WATCHLIST_SYMBOLS,
    WATERMARKS,
    build_after_watermarks_sql,
    build_daily_indicators_sql,
)

STORED_WATERMARKS = f"SELECT * FROM ({WATERMARKS}) WHERE symbol <> ''"

REFETCH_PLAN = f"""
SELECT *, CASE WHEN sessions_behind = 0 THEN 'none' WHEN sessions_behind <= 100 THEN 'compact'
               ELSE 'full' END AS request_size
FROM (SELECT symbol, watermark,
             if(watermark IS NULL, NULL,
                (SELECT count(*) FROM market_sessions WHERE session_date > watermark)
             )::INT AS sessions_behind
      FROM ({WATCHLIST_SYMBOLS}) LEFT JOIN ({WATERMARKS}) USING (symbol))"""

FIRST_LOAD = (
    f"SELECT symbol, trade_date, close_price, volume, {CALENDAR} FROM ({FEED_BARS})"
)

_APPENDED = f"""
SELECT symbol, trade_date, close_price, volume, bar_year, bar_month, bar_day
FROM ({build_after_watermarks_sql(INGEST_DOCUMENTS)})"""

INCREMENTAL_LOAD = f"SELECT * FROM stored_bars UNION ALL {_APPENDED}"

STORE_TAKEOVER = f"""
SELECT coalesce(strftime(trade_date, '%Y-%m'), 'undated') AS period,
       count(*) FILTER (NOT is_new) AS n_before, count(*) AS n_after,
       count(DISTINCT nullif(upper(trim(symbol, ' ')), '')) AS n_symbols,
       sum(close_price) FILTER (isfinite(close_price)) AS close_sum,
       sum(volume) FILTER (isfinite(volume)) AS volume_sum
FROM (SELECT symbol, trade_date, close_price, volume, false AS is_new FROM stored_bars
      UNION ALL SELECT symbol, trade_date, close_price, volume, true
      FROM ({build_after_watermarks_sql(FEED_BARS)}))
GROUP BY period"""

POLLING_REPLAY = f"""
WITH bars AS ({build_after_watermarks_sql(DELIVERED_BARS)}),
runs AS (
    SELECT response_id, max(max(trade_date)) OVER (
        PARTITION BY symbol ORDER BY fetched_at, response_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM bars GROUP BY symbol, fetched_at, response_id)
SELECT symbol, trade_date, close_price, volume, response_id
FROM bars JOIN runs USING (response_id) WHERE reached IS NULL OR trade_date > reached"""

SQL_TABLE_LOAD = f"""
SELECT symbol, max(trade_date) FILTER (NOT is_new) AS watermark,
       count(*) FILTER (is_new) AS n_appended, count(*) AS n_rows, max(trade_date) AS last_date
FROM (SELECT upper(trim(symbol, ' ')) AS symbol, trade_date, false AS is_new FROM stored_bars
      UNION ALL SELECT symbol, trade_date, true FROM ({_APPENDED}))
GROUP BY symbol"""

_STORE_FEED_COMPARISON = f"""
SELECT symbol, trade_date,
       CASE WHEN n_copies IS NULL THEN 'missing' WHEN entry_id IS NULL THEN 'extra'
            WHEN old.close_price IS DISTINCT FROM new.close_price
              OR old.volume IS DISTINCT FROM new.volume THEN 'changed' END AS finding,
       old.close_price AS stored_close, old.volume AS stored_volume,
       new.close_price AS feed_close, new.volume AS feed_volume
FROM ({STORED_HISTORY}) old FULL JOIN ({FEED_BARS}) new USING (symbol, trade_date)"""

BAR_UPSERT = f"""
SELECT symbol, trade_date, if(finding = 'extra', stored_close, feed_close) AS close_price,
       if(finding = 'extra', stored_volume, feed_volume) AS volume, {CALENDAR},
       CASE finding WHEN 'missing' THEN 'inserted' WHEN 'changed' THEN 'updated'
                    ELSE 'kept' END AS merge_action
FROM ({_STORE_FEED_COMPARISON})"""

STORE_COMPACTION = f"""
SELECT symbol, trade_date, close_price, volume, {CALENDAR}, n_copies FROM ({STORED_HISTORY})"""

STORE_RECONCILIATION = f"""
SELECT sides.* FROM ({_STORE_FEED_COMPARISON}) sides JOIN ({WATERMARKS}) USING (symbol)
WHERE finding IS NOT NULL AND trade_date <= watermark"""

_EXTENDED_HISTORY = f"""
SELECT symbol, trade_date, close_price, volume, false AS is_new FROM ({STORED_HISTORY})
UNION ALL SELECT symbol, trade_date, close_price, volume, true
FROM ({build_after_watermarks_sql(FEED_BARS)})"""

INDICATOR_REFRESH = f"""
SELECT symbol, trade_date, close_price, {FEATURES}
FROM ({build_daily_indicators_sql(_EXTENDED_HISTORY)}) WHERE is_new"""

INDICATOR_RESTATEMENT = f"""
SELECT symbol, trade_date, close_price, {PRICE_INDICATORS} FROM ({build_daily_indicators_sql(BAR_UPSERT)})
QUALIFY bool_or(merge_action <> 'kept') OVER (
    PARTITION BY symbol ORDER BY trade_date ROWS 99 PRECEDING)"""
