"""DuckDB SQL for the queries that prepare and profile model features."""

from barspark.plans.inputs_sql import (
    FEATURE_NAMES,
    FEATURES,
    FEED_BARS,
    FEED_INDICATORS,
    exceeds_sql,
    build_filled_features_sql,
)

FEATURE_MEANS = f"""
SELECT symbol, feature, count(value) AS n_values, count(*) - count(value) AS n_missing,
       avg(value) AS mean_value
FROM (SELECT symbol, unnest({list(FEATURE_NAMES)}) AS feature, unnest([{FEATURES}]) AS value
      FROM ({FEED_INDICATORS}))
GROUP BY ALL"""

FILLED_FEATURES = f"""
SELECT symbol, trade_date, close_price, {FEATURES} FROM ({build_filled_features_sql(FEED_BARS)})"""

FEATURE_PREVIEW = f"""
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY trade_date)::INT AS bar_number,
       trade_date, close_price, {FEATURES}
FROM ({FILLED_FEATURES}) QUALIFY bar_number <= 5"""

TIME_SPLIT = f"""
WITH bars AS ({FEED_BARS}),
spans AS (
    SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date,
           (last_date - first_date)::INT AS total_days,
           first_date + total_days * 4 // 5 AS cutoff_date
    FROM bars GROUP BY symbol)
SELECT spans.*, count(*) FILTER (trade_date <= cutoff_date) AS n_train,
       count(*) FILTER (trade_date > cutoff_date) AS n_test
FROM spans JOIN bars USING (symbol) GROUP BY ALL"""

TRAIN_TEST_SETS = f"""
SELECT symbol, trade_date, if(trade_date <= cutoff_date, 'train', 'test') AS split_name,
       [{FEATURES}] AS features, close_price
FROM ({FILLED_FEATURES}) JOIN ({TIME_SPLIT}) USING (symbol) WHERE list_count(features) = 9"""

FEATURE_DRIFT = f"""
SELECT symbol, feature, avg(train) AS train_mean, avg(test) AS test_mean,
       if({exceeds_sql("max(train)", "min(train)")},
          (test_mean - train_mean) / stddev_samp(train), NULL) AS shift
FROM (SELECT *, if(split_name = 'train', value, NULL) AS train,
             if(split_name = 'test', value, NULL) AS test
      FROM (SELECT symbol, split_name, unnest({list(FEATURE_NAMES)}) AS feature,
                   unnest(features) AS value
            FROM ({TRAIN_TEST_SETS})))
GROUP BY 1, 2 HAVING count(test) > 0"""

FEATURE_CORRELATIONS = f"""
WITH cells AS (
    SELECT symbol, trade_date, unnest(range(10)) AS place,
           unnest({[*FEATURE_NAMES, "close_price"]}) AS name,
           unnest(features || [close_price]) AS value
    FROM ({TRAIN_TEST_SETS}) WHERE split_name = 'train' AND close_price IS NOT NULL)
SELECT symbol, a.name AS variable_a, b.name AS variable_b,
       if({exceeds_sql("max(a.value)", "min(a.value)")} AND {exceeds_sql("max(b.value)", "min(b.value)")},
          corr(a.value, b.value), NULL) AS correlation
FROM cells a JOIN cells b USING (symbol, trade_date) WHERE a.place < b.place
GROUP BY 1, 2, 3 HAVING count(*) >= 10"""
