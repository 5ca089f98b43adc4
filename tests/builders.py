"""Builders for small test input tables. All symbols, prices and documents are synthetic."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from barspark.sources.tables import SCHEMAS

FETCHED_AT = datetime(2024, 12, 31, 18)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(number: int) -> date:
    """Return the date ``number`` days after 1 January 2024."""
    return date(2024, 1, 1) + timedelta(days=number)


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Omitted columns are null."""
    columns = (column.split() for column in SCHEMAS[name].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema((field, _ARROW_TYPES[dtype]) for field, dtype in columns)
    )


def make_dataframe(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_bar(
    symbol: str,
    trade_date: date | None,
    close: float | None,
    volume: float | None = 100.0,
) -> dict:
    """Build a ``stored_bars`` row. Add feed fields such as ``entry_id`` for a ``bar_feed`` row."""
    date_parts = (
        {
            "bar_year": trade_date.year,
            "bar_month": trade_date.month,
            "bar_day": trade_date.day,
        }
        if trade_date
        else {}
    )
    return {
        "symbol": symbol,
        "trade_date": trade_date,
        "close_price": close,
        "volume": volume,
        **date_parts,
    }


def bars(spark: SparkSession, closes: dict[str, list], step: int = 1) -> DataFrame:
    """Build clean daily bars from each symbol's closing prices, spaced ``step`` days apart."""
    rows = [
        make_bar(symbol, day(i * step), close, 100.0 + i * 37 % 11)
        for symbol, series in closes.items()
        for i, close in enumerate(series)
    ]
    return make_dataframe(spark, "stored_bars", rows).select(
        "symbol", "trade_date", "close_price", "volume"
    )


def make_entry(close, volume="100") -> dict:
    return {
        "1. open": "1",
        "2. high": "2",
        "3. low": "0.5",
        "4. close": close,
        "5. volume": volume,
    }


def document(
    symbol: str | None, series, last_refreshed: str | None = "2024-12-31"
) -> str:
    metadata = {
        "1. Information": "Made up, and it's only a test",
        "2. Symbol": symbol,
        "3. Last Refreshed": last_refreshed,
        "4. Output Size": "Compact",
        "5. Time Zone": "UTC",
    }
    return json.dumps({"Meta Data": metadata, "Time Series (Daily)": series})


def make_response(
    response_id: int,
    payload: str | None,
    status: int | None = 200,
    asked: str = "ASKED",
) -> dict:
    return {
        "response_id": response_id,
        "requested_symbol": asked,
        "output_size": "compact",
        "fetched_at": FETCHED_AT + timedelta(minutes=response_id, microseconds=7),
        "status_code": status,
        "payload": payload,
    }


def make_quote_response(
    response_id: int,
    symbol: str,
    closes: dict[int, float],
    last_refreshed: str = "2024-12-31",
) -> dict:
    """Build a valid response from closing prices keyed by day offset."""
    series = {
        str(day(offset)): make_entry(str(close)) for offset, close in closes.items()
    }
    return make_response(response_id, document(symbol, series, last_refreshed))


def make_trade(
    trade_id: int, symbol: str | None, traded_at: datetime, price, shares=10
) -> dict:
    return {
        "trade_id": trade_id,
        "symbol": symbol,
        "traded_at": traded_at,
        "price": price,
        "shares": shares,
        "received_at": traded_at,
    }
