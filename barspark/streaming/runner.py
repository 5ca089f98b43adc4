"""Helpers for starting streaming queries."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from barspark.sources.published import create_if_absent, upsert

# State grows with the number of distinct keys, so store it on disk with changelog checkpointing.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would add a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_start_lock = Lock()


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval ``every`` (e.g. "1 minute"), or availableNow if unset.

    The state store defaults to RocksDB unless the session overrides it. A query copies the session
    config at startup, so the original config is restored immediately afterwards.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with _start_lock, _temporary_defaults(spark, _ROCKSDB_STATE_SETTINGS):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def start_foreach_batch(
    stream: DataFrame,
    batch_fn: Callable[[DataFrame], object],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Call ``batch_fn`` on each batch's new or updated rows. A failure may replay a batch."""
    writer = stream.writeStream.outputMode("update").foreachBatch(
        lambda batch, _: batch_fn(batch)
    )
    return start(stream.sparkSession, writer, checkpoint, every)


def start_upserting(
    aggregates: DataFrame,
    path: str,
    key: Sequence[str],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Sync a streaming aggregation to a published table, upserting only the changed groups."""
    create_if_absent(aggregates.sparkSession, path, aggregates.schema)
    return start_foreach_batch(
        aggregates, lambda updates: upsert(updates, path, key), checkpoint, every
    )


@contextmanager
def _temporary_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
