"""Spark session builder with settings shared by the CLI, tests and notebooks."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    # Parsing, window functions and model fitting are CPU-heavy, so parallelize even small inputs.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.files.openCostInBytes": "512k",
    # A job generates more classes than the default cache size of 100, and micro-batches reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Otherwise, each streaming query gets its own class loader and recompiles those classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Adaptive query execution regenerates the plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
    # Recording the call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the session. If ``master`` is omitted, the ``spark-submit`` value is used."""
    builder = SparkSession.builder.appName("barspark").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
