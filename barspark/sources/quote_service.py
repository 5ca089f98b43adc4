"""Poll the quote service from Spark executors."""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# response_id = arrival time in microseconds * MAX_CONNECTIONS + the connection's partition ID.
MAX_CONNECTIONS = 1_000

_TIMEOUT_SECONDS = 30

_RESPONSE_SCHEMA = "symbol string, request_size string, arrival bigint, status_code int, payload string"

QuoteResponse = tuple[int | None, str | None]


def http_get(url: str) -> QuoteResponse:
    """Return the HTTP status code and body, or ``(None, None)`` if no response is received."""
    try:
        with urlopen(url, timeout=_TIMEOUT_SECONDS) as response:
            return response.status, response.read().decode(errors="replace")
    except HTTPError as error:
        return error.code, error.read().decode(errors="replace")
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class QuoteService:
    """Quote service client with rate limiting and retries.

    Each of the ``connections`` waits ``pause_seconds`` after a request. Connection failures,
    timeouts, throttling and server errors are retried with the backoff delays in ``retry_seconds``.
    """

    endpoint: str
    api_key: str = field(repr=False)
    connections: int = 1
    pause_seconds: float = 0.0
    retry_seconds: tuple[float, ...] = (2.0, 10.0)
    market_zone: str = "UTC"
    get: Callable[[str], QuoteResponse] = http_get

    def __post_init__(self) -> None:
        if not 0 < self.connections <= MAX_CONNECTIONS:
            raise ValueError(f"connections must be from 1 to {MAX_CONNECTIONS}")

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Fetch one raw response per ``symbol`` whose ``request_size`` is compact or full.

        Requests are sent every time the result is evaluated, so pass it directly to
        ``write_landing``. Failed requests also produce rows, which are quarantined at ingestion.
        """
        schema = StructType.fromDDL(_RESPONSE_SCHEMA)
        arrow_schema = to_arrow_schema(schema)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for request in (row for batch in batches for row in batch.to_pylist()):
                status, body = self._ask(request["symbol"], request["request_size"])
                arrival_micros = time.time_ns() // 1_000
                row = request | {
                    "arrival": arrival_micros,
                    "status_code": status,
                    "payload": body,
                }
                yield pa.RecordBatch.from_pylist([row], arrow_schema)
                time.sleep(self.pause_seconds)

        pending = requests.where(F.col("request_size") != "none").select(
            "symbol", "request_size"
        )
        responses = pending.repartition(self.connections, "symbol").mapInArrow(
            fetch_partition, schema
        )
        arrived_at = F.timestamp_micros("arrival")
        return responses.select(
            (F.col("arrival") * MAX_CONNECTIONS + F.spark_partition_id()).alias(
                "response_id"
            ),
            F.col("symbol").alias("requested_symbol"),
            F.col("request_size").alias("output_size"),
            F.convert_timezone(None, F.lit(self.market_zone), arrived_at).alias(
                "fetched_at"
            ),
            "status_code",
            "payload",
        )

    def _ask(self, symbol: str, output_size: str) -> QuoteResponse:
        # Query parameters for the daily time series API.
        parameters = {
            "function": "TIME_SERIES_DAILY",
            "symbol": symbol,
            "outputsize": output_size,
            "apikey": self.api_key,
        }
        url = f"{self.endpoint}?{urlencode(parameters)}"
        for delay in self.retry_seconds:
            status, body = self.get(url)
            if not _is_transient_error(status):
                return status, body
            time.sleep(delay)
        return self.get(url)


def _is_transient_error(status: int | None) -> bool:
    return (
        status in (None, HTTPStatus.TOO_MANY_REQUESTS)
        or status >= HTTPStatus.INTERNAL_SERVER_ERROR
    )
