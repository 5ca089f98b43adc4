"""Replay an existing table as micro-batches to backfill or test a streaming job."""

from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from barspark.runtime import files
from barspark.runtime.workspace import transient_folder
from barspark.sources.landing import write_landing, read_landing_stream

BATCHES = 3

# Each batch has one Parquet file per core, unless files would have fewer rows than this.
_MIN_FILE_ROWS = 25_000


@contextmanager
def replayed(df: DataFrame, batches: int = BATCHES) -> Iterator[DataFrame]:
    """Yield a stream that replays all rows of ``df`` from temporary Parquet files."""
    spark = df.sparkSession
    batch_size = _ceil_div(df.count(), batches)
    batch_files = min(
        spark.sparkContext.defaultParallelism, max(1, batch_size // _MIN_FILE_ROWS)
    )
    with transient_folder(spark, "replay") as temp_dir:
        df.write.option(
            "maxRecordsPerFile", _ceil_div(batch_size, batch_files)
        ).parquet(temp_dir)
        read_options = {
            "maxFilesPerTrigger": _files_per_batch(spark, temp_dir, batches)
        }
        yield spark.readStream.schema(df.schema).options(**read_options).parquet(
            temp_dir
        )


@contextmanager
def replayed_landing(
    responses: DataFrame, batches: int = BATCHES
) -> Iterator[DataFrame]:
    """Yield a stream that replays all responses from a temporary landing directory."""
    spark = responses.sparkSession
    with transient_folder(spark, "landing") as temp_dir:
        write_landing(
            responses, temp_dir, rows_per_file=_ceil_div(responses.count(), batches)
        )
        yield read_landing_stream(
            spark, temp_dir, _files_per_batch(spark, temp_dir, batches)
        )


def _files_per_batch(spark: SparkSession, source_dir: str, batches: int) -> int:
    return _ceil_div(files.count_data_files(spark, source_dir), batches)


def _ceil_div(total: int, divisor: int) -> int:
    return max(1, ceil(total / divisor))
