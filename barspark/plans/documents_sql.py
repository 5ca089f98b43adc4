"""DuckDB SQL for the queries over raw quote service responses."""

from barspark.plans.inputs_sql import (
    CALENDAR,
    FEATURES,
    OHLCV,
    build_filled_features_sql,
)

_BAR_FIELDS = ["1. open", "2. high", "3. low", "4. close", "5. volume"]
_HEADER_FIELDS = [
    "1. Information",
    "2. Symbol",
    "3. Last Refreshed",
    "4. Output Size",
    "5. Time Zone",
]


def _parse_date_sql(expr: str) -> str:
    return rf"if(regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d'), try_cast({expr} AS DATE), NULL)"


def _parse_number_sql(expr: str) -> str:
    is_decimal = (
        f"regexp_full_match({expr}, ' *[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)? *')"
    )
    value = f"try_cast(trim({expr}) AS DOUBLE)"
    return f"if({is_decimal} AND isfinite({value}), {value}, NULL)"


_DOCUMENTS = """
SELECT *,
       CASE WHEN status_code IS DISTINCT FROM 200 THEN 'http_error'
            WHEN document IS NULL THEN 'malformed'
            WHEN json_type(series) IS DISTINCT FROM 'OBJECT' THEN 'no_series'
            WHEN len(json_keys(series)) = 0 THEN 'empty_series'
            ELSE 'ok' END AS outcome
FROM (
    SELECT *, document -> '$."Meta Data"' AS header,
           document -> '$."Time Series (Daily)"' AS series
    FROM (
        SELECT DISTINCT response_id, requested_symbol, fetched_at, status_code,
               if(status_code = 200 AND json_type(try_cast(payload AS JSON)) = 'OBJECT',
                  try_cast(payload AS JSON), NULL) AS document
        FROM quote_responses))"""

_ENTRIES = f"""
SELECT response_id, fetched_at,
       coalesce(nullif(upper(trim(header ->> '$."2. Symbol"', ' ')), ''),
                nullif(upper(trim(requested_symbol, ' ')), '')) AS symbol,
       {_parse_date_sql("left(refreshed, 10)")} AS last_refreshed,
       entry_key, {_parse_date_sql("entry_key")} AS trade_date, entry
FROM (SELECT response_id, fetched_at, requested_symbol, header,
             header ->> '$."3. Last Refreshed"' AS refreshed,
             unnest(json_keys(series)) AS entry_key, unnest(json_extract(series, '$.*')) AS entry,
             generate_subscripts(json_keys(series), 1) AS place
      FROM ({_DOCUMENTS}) WHERE outcome = 'ok')
QUALIFY place = max(place) OVER (PARTITION BY response_id, entry_key)"""

_TYPED_FIELDS = ", ".join(
    _parse_number_sql(f"""(entry ->> '$."{field}"')""") + f" AS {column}"
    for field, column in zip(_BAR_FIELDS, OHLCV.split(", "))
)

DELIVERED_BARS = f"""
SELECT response_id, fetched_at, last_refreshed, symbol, trade_date, {_TYPED_FIELDS}
FROM ({_ENTRIES}) WHERE symbol IS NOT NULL AND trade_date IS NOT NULL"""

DOCUMENT_BARS = (
    f"SELECT response_id, symbol, trade_date, {OHLCV} FROM ({DELIVERED_BARS})"
)

INGEST_DOCUMENTS = f"""
SELECT symbol, trade_date, {OHLCV}, {CALENDAR}, last_refreshed, response_id FROM ({DELIVERED_BARS})
QUALIFY row_number() OVER (
    PARTITION BY symbol, trade_date ORDER BY last_refreshed DESC NULLS LAST, response_id DESC
) = 1"""

DOCUMENTS_TO_FEATURES = f"""
SELECT symbol, trade_date, close_price, volume, {FEATURES}
FROM ({build_filled_features_sql(INGEST_DOCUMENTS)})"""

RESPONSE_OUTCOMES = f"""
SELECT response_id, outcome,
       if(outcome = 'ok', list_unique(json_keys(series)), 0)::INT AS n_entries,
       header ->> '$."2. Symbol"' AS header_symbol,
       header ->> '$."3. Last Refreshed"' AS header_refreshed,
       header ->> '$."4. Output Size"' AS header_size,
       header ->> '$."5. Time Zone"' AS header_zone
FROM ({_DOCUMENTS})"""

REJECTED_VALUES = f"""
WITH entries AS ({_ENTRIES}),
fields AS (
    SELECT *, entry ->> ('$."' || field_name || '"') AS raw_value
    FROM (SELECT *, unnest({_BAR_FIELDS}) AS field_name FROM entries WHERE trade_date IS NOT NULL))
SELECT response_id, entry_key, 'date' AS field_name, 'bad_date' AS problem, entry_key AS raw_value
FROM entries WHERE trade_date IS NULL
UNION ALL
SELECT response_id, entry_key, field_name, if(raw_value IS NULL, 'missing', 'bad_number'), raw_value
FROM fields WHERE {_parse_number_sql("raw_value")} IS NULL"""

SCHEMA_DRIFT = f"""
WITH documents AS ({_DOCUMENTS}),
places AS (
    SELECT response_id, fetched_at, 'document' AS place, document AS object,
           ['Meta Data', 'Time Series (Daily)'] AS declared FROM documents
    UNION ALL SELECT response_id, fetched_at, 'header', header, {_HEADER_FIELDS} FROM documents
    UNION ALL SELECT response_id, fetched_at, 'bar', entry, {_BAR_FIELDS} FROM ({_ENTRIES})),
fields AS (
    SELECT *, json_keys(object) AS present, unnest(json_keys(object) || declared) AS field_name
    FROM places WHERE json_type(object) = 'OBJECT')
SELECT place, field_name, if(list_contains(declared, field_name), 'absent', 'unexpected') AS drift,
       count(DISTINCT response_id) AS n_responses,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM fields WHERE list_contains(declared, field_name) <> list_contains(present, field_name)
GROUP BY ALL"""
