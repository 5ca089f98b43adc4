"""Streaming jobs that process quote responses from a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barspark.functions.dates import interval_start
from barspark.functions.documents import SKIPPED_OBJECT
from barspark.operators import documents
from barspark.operators.bars import (
    BAR_KEY,
    STORED_COLUMNS,
    STORED_VALUES,
    with_calendar_fields,
)
from barspark.operators.incremental import (
    ARRIVAL,
    get_first_deliveries,
    filter_after_watermark,
)
from barspark.runtime import files
from barspark.sources.append_only import append_missing, get_write_ids
from barspark.sources.bar_store import ParquetBarStore
from barspark.sources.layouts import BY_MONTH
from barspark.sources.published import is_published, publish, read_published
from barspark.streaming.repeats import deduplicate_stream
from barspark.streaming.runner import start, start_foreach_batch, start_upserting


def start_ingest(
    responses: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = None,
    remember: str | None = None,
) -> StreamingQuery:
    """Append each response's bars, or its quarantine reason, to a table exactly once.

    Bars and quarantined rows go to two ``status`` partitions of one file sink, so each document is
    parsed once and both commit atomically. Parsing precedes deduplication so only typed entries are
    shuffled. State holds one ID per response, retained indefinitely unless ``remember`` sets a TTL.
    """
    status = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined")
    deduplicated = deduplicate_stream(
        documents.typed_documents(responses), "response_id", remember
    )
    validated = documents.sift_typed(deduplicated).withColumn("status", status)
    writer = (
        validated.writeStream.format("parquet")
        .partitionBy("status")
        .option("path", path)
    )
    return start(responses.sparkSession, writer, checkpoint, every)


def read_ingested(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read the accepted bars and quarantined rows written by ``start_ingest``."""
    ingested = spark.read.schema(f"{documents.SIFTED_SCHEMA}, status string").parquet(
        path
    )
    return (
        documents.accepted(ingested.filter(F.col("status") == "accepted")),
        documents.quarantined(ingested.filter(F.col("status") == "quarantined")),
    )


def start_load(
    responses: DataFrame,
    store: ParquetBarStore,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append the first bar received for each symbol and date, with its ``response_id``.

    Watermarks are captured before the first batch and saved with the checkpoint. Advancing them on
    every batch would drop the bars of out-of-order documents.

    The writes used to compute the watermarks contain no later bars, so each batch deduplicates only
    against subsequent writes, whether from this stream or any other load.
    """
    watermarks, prior_write_ids = _get_initial_watermarks(
        responses.sparkSession, store, checkpoint
    )

    def append_batch(batch: DataFrame) -> None:
        new_bars = filter_after_watermark(get_first_deliveries(batch), watermarks)
        output = with_calendar_fields(new_bars).select(*STORED_COLUMNS, "response_id")
        append_missing(
            output, store.path, BAR_KEY, BY_MONTH, skip_writes=prior_write_ids
        )

    deliveries = documents.delivered_bars(responses).select(
        *BAR_KEY, *STORED_VALUES, *ARRIVAL
    )
    return start_foreach_batch(deliveries, append_batch, checkpoint, every)


def start_fetch_health(
    responses: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = None,
    remember: str | None = None,
) -> StreamingQuery:
    """Maintain a published table of hourly response counts by outcome."""
    hour = interval_start("fetched_at", 60).alias("hour_start")
    # A landed payload was already parsed as one string, so no value in it exceeds the length limit.
    outcomes = documents.outcomes(responses, SKIPPED_OBJECT).select(
        "response_id", hour, "outcome"
    )
    counts = (
        deduplicate_stream(outcomes, "response_id", remember)
        .groupBy("hour_start", "outcome")
        .agg(F.count("*").alias("n_responses"))
    )
    return start_upserting(counts, path, ("hour_start", "outcome"), checkpoint, every)


def _get_initial_watermarks(
    spark: SparkSession, store: ParquetBarStore, checkpoint: str
) -> tuple[DataFrame, list[str]]:
    """Return the watermarks saved on first start and the write IDs they are known to cover."""
    watermarks_path = f"{checkpoint}/watermarks"
    writes_path = f"{checkpoint}/watermarks/_WRITES"
    if not is_published(spark, watermarks_path):
        store.recover()
        watermarks = store.watermarks()
        publish(watermarks, watermarks_path)
        files.create_text_atomically(
            spark, writes_path, "\n".join(get_write_ids(watermarks))
        )
    write_ids = (
        files.read_text(spark, writes_path).split()
        if files.exists(spark, writes_path)
        else []
    )
    return read_published(spark, watermarks_path), write_ids
