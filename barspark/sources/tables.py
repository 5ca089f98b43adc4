"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SCHEMAS = {
    "quote_responses": (
        "response_id bigint, requested_symbol string, output_size string, "
        "fetched_at timestamp_ntz, status_code int, payload string"
    ),
    "bar_feed": (
        "entry_id bigint, symbol string, trade_date date, open_price double, high_price double, "
        "low_price double, close_price double, volume double, last_refreshed date, "
        "fetched_at timestamp_ntz"
    ),
    "stored_bars": (
        "symbol string, trade_date date, close_price double, volume double, "
        "bar_year int, bar_month int, bar_day int"
    ),
    "trade_ticks": (
        "trade_id bigint, symbol string, traded_at timestamp_ntz, price double, shares bigint, "
        "received_at timestamp_ntz"
    ),
    "watchlist": "watch_id bigint, symbol string, added_on date, removed_on date",
    "market_sessions": "session_date date, opens_at timestamp_ntz, closes_at timestamp_ntz",
    "corporate_actions": (
        "notice_id bigint, symbol string, effective_date date, split_ratio double, "
        "dividend double, announced_at timestamp_ntz"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table without inferring its schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that Catalyst knows is empty, so joins with it can be optimised away."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns).filter(F.lit(False))
