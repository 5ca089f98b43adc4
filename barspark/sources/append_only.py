"""Append-only Parquet tables."""

import re
from collections.abc import Sequence
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barspark.runtime import files
from barspark.runtime.workspace import staged
from barspark.sources.layouts import Layout
from barspark.sources.tables import empty_dataframe

# Fail on corrupt or missing files instead of returning partial data, regardless of session config.
STRICT_READ_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}

# Spark generates a UUID for each write and includes it in every output file name.
_WRITE_ID_PATTERN = r"^part-[0-9]+-([0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})"


def get_write_ids(df: DataFrame) -> list[str]:
    """Extract the write IDs from the input file names of ``df``, without opening the files."""
    matches = (re.match(_WRITE_ID_PATTERN, basename(file)) for file in df.inputFiles())
    return sorted({match[1] for match in matches if match})


def read_appended(
    spark: SparkSession, path: str, schema: StructType, skip_writes: Sequence[str] = ()
) -> DataFrame:
    """Read the table, or return an empty DataFrame if nothing has been appended yet.

    Files whose write ID is in ``skip_writes`` (see ``get_write_ids``) are pruned from the scan.
    """
    if not files.exists(spark, path):
        return empty_dataframe(spark, schema)
    df = spark.read.options(**STRICT_READ_OPTIONS).schema(schema).parquet(path)
    if skip_writes:
        df = df.filter(
            ~F.regexp_extract("_metadata.file_name", _WRITE_ID_PATTERN, 1).isin(
                *skip_writes
            )
        )
    return df.select(*schema.names)


def append_missing(
    df: DataFrame,
    path: str,
    key: Sequence[str],
    layout: Layout,
    skip_writes: Sequence[str] = (),
) -> None:
    """Append only the rows whose key is not already in the table, making retries idempotent.

    Only the date partitions present in ``df`` are read. A semi join first narrows them to the
    incoming keys, since an anti join alone would shuffle them in full even for a small input.
    ``skip_writes`` lists the IDs of earlier writes known to contain none of those keys.
    """
    spark = df.sparkSession
    target_df = read_appended(spark, path, df.schema, skip_writes)
    all_skipped = bool(skip_writes) and target_df.rdd.getNumPartitions() == 0
    if not files.list_child_names(spark, path) or all_skipped:
        layout.write(df, path, mode="append")
        return
    with staged(df) as staged_df:
        pruned_df = layout.in_folders_of(staged_df, target_df)
        existing_keys = (
            pruned_df.select(*key).distinct().join(staged_df, list(key), "left_semi")
        )
        missing_df = staged_df.join(existing_keys, list(key), "left_anti").select(
            *df.columns
        )
        layout.write(missing_df, path, mode="append")
