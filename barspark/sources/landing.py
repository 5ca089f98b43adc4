"""The landing folder: raw responses stored as JSON Lines, with their bodies unmodified."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barspark.sources.tables import SCHEMAS

# Spark's default format would truncate timestamps to milliseconds.
_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}


def write_landing(responses: DataFrame, folder: str, rows_per_file: int = 0) -> None:
    """Append responses to a landing folder as new files. ``rows_per_file=0`` means no limit."""
    responses.write.options(**_OPTIONS, maxRecordsPerFile=rows_per_file).json(
        folder, mode="append"
    )


def read_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Read all responses in a landing folder."""
    return (
        spark.read.schema(SCHEMAS["quote_responses"]).options(**_OPTIONS).json(folder)
    )


def read_landing_stream(
    spark: SparkSession, folder: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Read the responses in a landing folder as a stream, processing each file once."""
    reader = spark.readStream.schema(SCHEMAS["quote_responses"])
    return reader.options(**_OPTIONS, maxFilesPerTrigger=files_per_batch).json(folder)


def read_document_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read JSON files recursively, one row each: ``path``, ``name``, ``saved_at`` and ``text``."""
    raw_df = spark.read.text(
        folder, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    return raw_df.select(
        F.col("_metadata.file_path").alias("path"),
        F.regexp_replace("_metadata.file_name", r"\.json$", "").alias("name"),
        F.col("_metadata.file_modification_time").alias("saved_at"),
        F.col("value").alias("text"),
    )
