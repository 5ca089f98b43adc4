"""Ingestion jobs that split raw input into valid and quarantined rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barspark.functions.values import normalize_symbol
from barspark.operators import documents
from barspark.operators.bars import BAR_KEY, STORED_VALUES, with_calendar_fields
from barspark.operators.sessions import with_validation_errors
from barspark.operators.skew import with_global_index
from barspark.runtime.workspace import staged, staging
from barspark.sources.bar_store import BarStore
from barspark.sources.landing import write_landing, read_document_files, read_landing
from barspark.sources.layouts import Layout
from barspark.sources.published import publish, publish_all
from barspark.sources.quote_service import MAX_CONNECTIONS


def import_documents(spark: SparkSession, source_dir: str, landing_dir: str) -> None:
    """Import one document per file into the landing folder, using save time as fetch time.

    The file name is the fallback when the header has no symbol. As in polling, IDs increase with
    time, so the later of two documents with the same refresh date takes precedence.
    """
    with staging(spark) as stage:
        indexed = with_global_index(
            read_document_files(spark, source_dir), ["saved_at", "path"], stage
        )
        responses = indexed.select(
            (F.unix_micros("saved_at") * MAX_CONNECTIONS + F.col("position")).alias(
                "response_id"
            ),
            F.col("name").alias("requested_symbol"),
            F.lit("unknown").alias("output_size"),
            F.col("saved_at").cast("timestamp_ntz").alias("fetched_at"),
            F.lit(documents.HTTP_OK).alias("status_code"),
            F.col("text").alias("payload"),
        )
        write_landing(responses, landing_dir)


def read_landing_bars(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the latest close and volume for each symbol and date in a landing folder."""
    return _extract_storable_bars(
        documents.delivered_bars(read_landing(spark, landing_dir))
    )


def load_landing(spark: SparkSession, landing_dir: str, store: BarStore) -> DataFrame:
    """Append new bars from a landing folder to the store and return them."""
    return store.load(
        documents.delivered_bars(read_landing(spark, landing_dir)),
        _extract_storable_bars,
    )


def ingest(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Ingest a landing folder into the ``bars`` and ``quarantine`` tables and return the bars.

    Each document is parsed once for both tables. ``symbols`` restricts the job to those symbols.
    """
    parsed = documents.sift(read_landing(spark, landing_dir))
    if symbols is not None:
        parsed = parsed.filter(
            F.col("symbol").isin(
                [normalize_symbol(F.lit(symbol)) for symbol in symbols]
            )
        )
    with staged(documents.freshest_sifted(parsed)) as deduplicated:
        tables = {
            "bars": with_calendar_fields(
                documents.accepted(deduplicated).drop("fetched_at")
            ),
            "quarantine": documents.quarantined(deduplicated),
        }
        return publish_all(tables, output_dir)["bars"]


def triage_responses(responses: DataFrame, output_dir: str) -> DataFrame:
    """Publish and return the ``outcomes`` of all responses, writing failures to ``quarantine``."""
    with staged(documents.outcomes(responses).distinct()) as outcomes:
        failed = outcomes.filter(F.col("outcome") != "ok")
        tables = {
            "outcomes": outcomes.drop("payload"),
            "quarantine": failed.select(
                "response_id", "fetched_at", "outcome", "payload"
            ),
        }
        return publish_all(tables, output_dir)["outcomes"]


def validate_feed(feed: DataFrame, sessions: DataFrame, path: str) -> DataFrame:
    """Validate the feed and publish it partitioned by ``status`` (clean or quarantined)."""
    status = F.when(F.size("problems") == 0, "clean").otherwise("quarantined")
    validated = with_validation_errors(feed, sessions).withColumn("status", status)
    return publish(validated, path, Layout(folders=("status",)))


def _extract_storable_bars(raw_bars: DataFrame) -> DataFrame:
    return documents.freshest_bars(raw_bars, STORED_VALUES).select(
        *BAR_KEY, *STORED_VALUES
    )
