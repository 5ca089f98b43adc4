"""Jobs that poll the quote service and write its responses to the landing folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barspark.operators.sessions import compute_request_sizes, get_watchlist_symbols
from barspark.sources.bar_store import BarStore
from barspark.sources.landing import write_landing
from barspark.sources.quote_service import QuoteService


def poll_symbols(
    spark: SparkSession,
    service: QuoteService,
    symbols: Sequence[str],
    size: str,
    landing_dir: str,
) -> None:
    """Fetch one compact or full document per symbol into the landing folder."""
    rows = [(symbol, size) for symbol in symbols]
    requests = spark.createDataFrame(rows, "symbol string, request_size string")
    write_landing(service.fetch(requests), landing_dir)


def poll_watchlist(
    service: QuoteService,
    watchlist: DataFrame,
    sessions: DataFrame,
    store: BarStore,
    landing_dir: str,
) -> None:
    """Fetch the smallest document needed to bring each watchlist symbol up to date in the store."""
    requests = compute_request_sizes(
        get_watchlist_symbols(watchlist), store.watermarks(), sessions
    )
    write_landing(service.fetch(requests), landing_dir)
