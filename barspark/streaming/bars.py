"""Streaming jobs for the bar feed, whose records may be new, late, duplicated or corrected.

Each job's only state is its output table. Micro-batches are upserted into it by recency, so the
result does not depend on arrival order and replaying a batch is idempotent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barspark.jobs.models import read_model_artifacts
from barspark.operators import scoring
from barspark.operators.bars import (
    BAR_KEY,
    RECENCY_ORDER,
    OHLCV,
    STORED_VALUES,
    get_latest_deliveries,
    clean_bar_rows,
    with_calendar_fields,
)
from barspark.operators.incremental import (
    compute_affected_indicators,
    prefilter_by_watermark,
    upsert_bars,
)
from barspark.operators.indicators import PRICE_INDICATORS, latest_indicators
from barspark.operators.keys import max_row_per_key
from barspark.sources.layouts import BY_BUCKET, BY_MONTH, with_symbol_bucket
from barspark.sources.published import create_if_absent, read_published, upsert
from barspark.streaming.runner import start_foreach_batch


def start_latest_bars(
    feed: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a published table with the latest version of each bar."""

    def get_latest_bars(deliveries: DataFrame) -> DataFrame:
        return with_calendar_fields(get_latest_deliveries(deliveries, OHLCV))

    def upsert_batch(batch: DataFrame) -> None:
        upsert(
            get_latest_bars(batch),
            path,
            BAR_KEY,
            precedence=RECENCY_ORDER,
            layout=BY_MONTH,
        )

    create_if_absent(feed.sparkSession, path, get_latest_bars(feed).schema)
    return start_foreach_batch(feed, upsert_batch, checkpoint, every)


def start_indicator_snapshot(
    feed: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a published table with each symbol's latest close and indicators.

    Each row also stores enough ``recent_bars`` to cover the longest window. Older bars can never
    re-enter a window, so a batch needs no other history.
    """
    deliveries = clean_bar_rows(feed, ["close_price"], RECENCY_ORDER)
    recent_bars = F.collect_list(F.struct(*deliveries.drop("symbol").columns)).alias(
        "recent_bars"
    )

    def build_snapshot(bars: DataFrame) -> DataFrame:
        latest = latest_indicators(bars, also=[recent_bars])
        columns = (*BAR_KEY, "close_price", *PRICE_INDICATORS, "recent_bars")
        return with_symbol_bucket(latest.select(*columns))

    def upsert_batch(batch: DataFrame) -> None:
        snapshots = read_published(
            batch.sparkSession, path, matching=_distinct_symbols(batch)
        )
        existing = snapshots.filter(_bucket_filter(batch)).select(
            "symbol", F.inline("recent_bars")
        )
        incoming = max_row_per_key(batch, BAR_KEY, RECENCY_ORDER)
        upsert(
            build_snapshot(upsert_bars(existing, incoming)),
            path,
            ["symbol"],
            layout=BY_BUCKET,
        )

    create_if_absent(feed.sparkSession, path, build_snapshot(deliveries).schema)
    return start_foreach_batch(deliveries, upsert_batch, checkpoint, every)


def start_scoring(
    feed: DataFrame,
    model_dir: str,
    path: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a published table of saved models' predictions for bars after the training period.

    Each batch rescores the bars whose windows contain a new or updated record. Reads of the models,
    their history and the predictions are pruned to the buckets of the batch's symbols.
    """
    artifacts = read_model_artifacts(feed.sparkSession, model_dir)
    deliveries = clean_bar_rows(feed, STORED_VALUES, RECENCY_ORDER)

    def upsert_batch(batch: DataFrame) -> None:
        in_buckets = _bucket_filter(batch)
        models, history = (
            table.filter(in_buckets).drop("symbol_bucket") for table in artifacts
        )
        recent = prefilter_by_watermark(
            batch, models.selectExpr("symbol", "trained_through AS watermark")
        )
        symbols = _distinct_symbols(recent)
        prior_scores = read_published(
            batch.sparkSession, path, matching=symbols
        ).filter(in_buckets)
        existing = history.join(symbols, "symbol", "left_semi").unionByName(
            prior_scores.select(*batch.columns), allowMissingColumns=True
        )
        incoming = scoring.filter_after_training(
            max_row_per_key(recent, BAR_KEY, RECENCY_ORDER), models
        )
        merged = upsert_bars(existing, incoming)
        scored = scoring.score(
            compute_affected_indicators(merged, "is_changed"), models
        )
        updates = with_symbol_bucket(scored.select(*batch.columns, "prediction"))
        upsert(updates, path, BAR_KEY, layout=BY_BUCKET)

    unscored = deliveries.withColumn("prediction", F.lit(None).cast("double"))
    create_if_absent(feed.sparkSession, path, with_symbol_bucket(unscored).schema)
    return start_foreach_batch(deliveries, upsert_batch, checkpoint, every)


def _bucket_filter(df: DataFrame) -> Column:
    return BY_BUCKET.folders_of(with_symbol_bucket(df))


def _distinct_symbols(df: DataFrame) -> DataFrame:
    return df.select("symbol").distinct()
