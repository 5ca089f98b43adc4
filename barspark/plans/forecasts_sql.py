"""DuckDB SQL for the linear trend, the only forecast model that can be fitted in SQL."""

from barspark.plans.features_sql import TIME_SPLIT
from barspark.plans.inputs_sql import FEED_BARS

TREND_FORECASTS = f"""
WITH bars AS (
    SELECT *, trade_date - DATE '1970-01-01' AS epoch_day
    FROM ({FEED_BARS}) JOIN ({TIME_SPLIT}) USING (symbol)),
lines AS (
    SELECT symbol, regr_slope(close_price, epoch_day) AS slope,
           regr_intercept(close_price, epoch_day) AS intercept
    FROM bars WHERE trade_date <= cutoff_date GROUP BY symbol HAVING count(close_price) >= 2)
SELECT symbol, trade_date, close_price, intercept + slope * epoch_day AS prediction,
       slope, intercept
FROM bars JOIN lines USING (symbol) WHERE trade_date > cutoff_date"""
