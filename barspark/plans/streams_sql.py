"""DuckDB SQL for the expected output tables of the streaming jobs."""

from barspark.plans.documents_sql import DOCUMENT_BARS, RESPONSE_OUTCOMES
from barspark.plans.indicators_sql import LATEST_INDICATORS
from barspark.plans.inputs_sql import FEED_BARS, OHLCV, build_trade_bars_sql
from barspark.plans.signals_sql import TRADES_WITH_BANDS

STREAM_DOCUMENT_INGEST = DOCUMENT_BARS

STREAM_FETCH_HEALTH = f"""
SELECT date_trunc('hour', fetched_at) AS hour_start, outcome,
       count(DISTINCT response_id) AS n_responses
FROM ({RESPONSE_OUTCOMES}) JOIN quote_responses USING (response_id) GROUP BY ALL"""

STREAM_LATEST_BARS = f"SELECT symbol, trade_date, entry_id, {OHLCV} FROM ({FEED_BARS})"

STREAM_INDICATOR_SNAPSHOT = LATEST_INDICATORS

STREAM_TRADE_BARS = build_trade_bars_sql(
    "time_bucket(INTERVAL 5 MINUTE, traded_at) AS bar_start"
)

STREAM_BAND_ALERTS = f"""
SELECT trade_id, symbol, traded_at, price, band_date, side,
       if(side = 'above', upper_bb, lower_bb) AS band_value
FROM ({TRADES_WITH_BANDS}) WHERE side IS NOT NULL"""
