"""Streaming jobs for trade ticks, which may be late or duplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from barspark.functions.dates import interval_start
from barspark.operators import trades
from barspark.sources.append_only import append_missing, read_appended
from barspark.sources.layouts import BY_DAY, Layout
from barspark.sources.published import publish
from barspark.streaming.repeats import deduplicate_stream
from barspark.streaming.runner import start_foreach_batch, start_upserting

_ALERT_SCHEMA = (
    "trade_id bigint, symbol string, traded_at timestamp_ntz, price double, band_date date, "
    "side string, band_value double, trade_date date"
)


def start_trade_bars(
    ticks: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = None,
    minutes: int = 5,
    remember: str | None = None,
) -> StreamingQuery:
    """Maintain a published table of bars at ``minutes`` intervals, built from deduplicated trades.

    Bars are never finalised, as that would drop late trades. On-disk state holds one row per bar
    and one ID per trade; ``remember`` sets a TTL for the IDs. A batch accesses only its own keys.
    """
    valid_ticks = deduplicate_stream(
        trades.filter_valid_ticks(ticks), "trade_id", remember
    )
    bars = trades.aggregate_trades_to_bars(
        valid_ticks, interval_start("traded_at", minutes).alias("bar_start")
    )
    return start_upserting(bars, path, ("symbol", "bar_start"), checkpoint, every)


def publish_bands(bars: DataFrame, path: str) -> DataFrame:
    """Publish all daily bands, sorted by ``valid_through`` so recent-date reads skip older data."""
    sorted_layout = Layout(
        arrange=lambda bands: bands.sortWithinPartitions("valid_through")
    )
    return publish(trades.compute_daily_bands(bars), path, sorted_layout)


def start_band_alerts(
    ticks: DataFrame,
    bands: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append one alert for each trade outside the daily bands effective on its date.

    ``bands`` comes from ``publish_bands``, and each batch reads only the rows valid in its date
    range. Alerts are deduplicated against the alert table's matching date partitions, without
    streaming state.
    """

    def append_batch(batch: DataFrame) -> None:
        effective_bands = trades.filter_bands_between(
            bands, *trades.get_trade_date_range(batch)
        )
        alerts = trades.build_band_alerts(trades.with_band_side(batch, effective_bands))
        append_missing(alerts, path, ["trade_id"], BY_DAY)

    return start_foreach_batch(ticks, append_batch, checkpoint, every)


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Read the alerts written by ``start_band_alerts``."""
    return read_appended(spark, path, StructType.fromDDL(_ALERT_SCHEMA))
