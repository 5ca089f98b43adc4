"""Thread-safe helper for temporarily enabling a Spark session setting."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_lock = Lock()
_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


@contextmanager
def enabled(spark: SparkSession, key: str) -> Iterator[None]:
    """Enable a config flag within the ``with`` block, unless the user has set it explicitly."""
    with _lock:
        is_managed = _ref_counts[spark, key] > 0 or spark.conf.get(key, None) is None
        if is_managed:
            _ref_counts[spark, key] += 1
            spark.conf.set(key, "true")
    try:
        yield
    finally:
        if is_managed:
            _release_setting(spark, key)


def _release_setting(spark: SparkSession, key: str) -> None:
    with _lock:
        _ref_counts[spark, key] -= 1
        if not _ref_counts[spark, key]:
            del _ref_counts[spark, key]
            spark.conf.unset(key)
