"""Discovery of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barspark.plans import (
    bars,
    documents,
    features,
    forecasts,
    indicators,
    loads,
    returns,
    signals,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    documents,
    bars,
    indicators,
    features,
    forecasts,
    signals,
    returns,
    loads,
    streams,
)


def get_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
