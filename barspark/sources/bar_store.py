"""The append-only bar store, written as Parquet partitioned by year and month."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barspark.operators import incremental
from barspark.operators.bars import BAR_KEY, STORED_COLUMNS, with_calendar_fields
from barspark.operators.incremental import Deduplicator
from barspark.runtime import files
from barspark.runtime.workspace import stage
from barspark.sources.append_only import (
    STRICT_READ_OPTIONS,
    append_missing,
    read_appended,
)
from barspark.sources.layouts import BY_MONTH, MONTH_COLUMNS
from barspark.sources.tables import SCHEMAS

_TAKEOVER_MARKERS = ("_TAKEOVER_BEGUN", "_TAKEOVER_VERIFIED")

_log = logging.getLogger(__name__)


class BarStore(Protocol):
    """A target that the load jobs can append bars to."""

    def watermarks(self) -> DataFrame:
        """Return each stored symbol with its latest date as ``watermark``."""

    def load(
        self, bars: DataFrame, deduplicate: Deduplicator | None = None
    ) -> DataFrame:
        """Append the bars that are newer than their symbol's watermark, and return them.

        Pass ``deduplicate`` if the input has duplicates, so that it runs after watermark filtering.
        """


@dataclass(frozen=True)
class ParquetBarStore:
    """A bar store that any Parquet reader can open. Concurrent loads are not supported.

    A load that failed after writing only its latest months would advance the watermarks past the
    unwritten ones. Each load therefore first stages its rows under ``_loads``, which readers
    ignore, and the next load recovers any interrupted one before reading the watermarks.
    """

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether the store exists. Raises if the path contains anything other than bars."""
        self._check_content()
        return files.exists(self.spark, self.path)

    def read(
        self, extra_columns: str | None = None, skip_writes: Sequence[str] = ()
    ) -> DataFrame:
        """Read all stored rows. ``extra_columns`` is DDL for columns that only some rows have.

        To exclude earlier writes, pass ``get_write_ids`` of a previous read as ``skip_writes``.
        """
        schema_ddl = ", ".join(filter(None, (SCHEMAS["stored_bars"], extra_columns)))
        return read_appended(
            self.spark, self.path, StructType.fromDDL(schema_ddl), skip_writes
        )

    def append(self, df: DataFrame) -> None:
        """Append rows without filtering or deduplicating them."""
        BY_MONTH.write(df, self.path, mode="append")

    def take_over(self, source_path: str) -> DataFrame:
        """Migrate all rows of an external Parquet table into this new store, and return them.

        Only the calendar fields are recomputed, and the source is never modified. The store
        rejects loads until it is verified to contain exactly those rows. An interrupted migration
        can be resumed, and rerunning a completed one is a no-op.
        """
        source_df = self.spark.read.options(
            **STRICT_READ_OPTIONS, mergeSchema=True
        ).parquet(source_path)
        if set(source_df.dtypes) != set(self.read().dtypes):
            raise ValueError(
                f"{source_path} does not have the columns {SCHEMAS['stored_bars']}"
            )
        bars = with_calendar_fields(source_df).select(*STORED_COLUMNS)
        begun_marker, verified_marker = (
            f"{self.path}/{name}" for name in _TAKEOVER_MARKERS
        )
        if not files.exists(self.spark, begun_marker):
            if files.list_child_names(self.spark, self.path):
                raise ValueError(
                    f"a takeover needs a new store, and {self.path} is not empty"
                )
            files.create_text_atomically(self.spark, begun_marker, source_path)
            self.append(bars)
        elif files.read_text(self.spark, begun_marker) != source_path:
            raise ValueError(f"{self.path} has taken over another table")
        elif files.exists(self.spark, verified_marker):
            return bars
        else:
            self.append(bars.exceptAll(self.read()))
        signed_df = bars.withColumn("n", F.lit(1)).union(
            self.read().withColumn("n", F.lit(-1))
        )
        if (
            signed_df.groupBy(*STORED_COLUMNS)
            .agg(F.sum("n").alias("n"))
            .filter("n != 0")
            .count()
        ):
            raise ValueError(
                f"{self.path} does not hold exactly the rows of {source_path}"
            )
        files.create_text_atomically(self.spark, verified_marker)
        return bars

    def watermarks(self) -> DataFrame:
        """Return each symbol's latest stored date. Raises if the path contains non-bar data."""
        self._check_content()
        return incremental.watermarks(self.read())

    def load(
        self, bars: DataFrame, deduplicate: Deduplicator | None = None
    ) -> DataFrame:
        """Append the bars that are newer than their symbol's watermark, and return them."""
        staged_bars = self.begin_load(bars, deduplicate)
        self.append(staged_bars.select(*STORED_COLUMNS))
        files.create_text_atomically(self.spark, f"{self._latest_load()}/_APPENDED")
        _log.info("finished a load into %s", self.path)
        return staged_bars

    def begin_load(
        self, bars: DataFrame, deduplicate: Deduplicator | None = None
    ) -> DataFrame:
        """Stage the new rows in ``bars`` so that ``recover`` can complete an interrupted load."""
        self.recover()
        new_bars = incremental.select_new_bars(bars, self.watermarks(), deduplicate)
        folder = files.next_numbered_folder(self.spark, f"{self.path}/_loads")
        staged_bars = stage(with_calendar_fields(new_bars), folder)
        files.create_text_atomically(self.spark, f"{folder}/_BEGUN")
        return staged_bars

    def recover(self) -> None:
        """Complete an interrupted load by appending the staged rows missing from the store."""
        folder = self._latest_load()
        has_begun = folder is not None and files.exists(self.spark, f"{folder}/_BEGUN")
        if has_begun and not files.exists(self.spark, f"{folder}/_APPENDED"):
            _log.warning("completing the interrupted load %s", folder)
            staged_bars = self.spark.read.schema(SCHEMAS["stored_bars"]).parquet(folder)
            append_missing(staged_bars, self.path, BAR_KEY, BY_MONTH)
            files.create_text_atomically(self.spark, f"{folder}/_APPENDED")

    def _latest_load(self) -> str | None:
        return max(
            files.list_numbered_folders(self.spark, f"{self.path}/_loads"), default=None
        )

    def _check_content(self) -> None:
        """Validate the store's migration state, partition layout and columns.

        With an explicit schema, an unrelated table would read as all nulls and appear to be empty.
        """
        markers = (f"{self.path}/{name}" for name in _TAKEOVER_MARKERS)
        has_begun, is_verified = (
            files.exists(self.spark, marker) for marker in markers
        )
        if has_begun and not is_verified:
            raise ValueError(
                f"the takeover into {self.path} has not finished; run it again"
            )
        folder = self.path
        for column in MONTH_COLUMNS:
            paths = [
                f"{folder}/{name}"
                for name in files.list_child_names(self.spark, folder)
            ]
            partition_paths = [
                path for path in paths if path.startswith(f"{folder}/{column}=")
            ]
            # Spark writes an empty table as one unpartitioned file with a schema and no rows.
            unpartitioned_paths = sorted({*paths} - {*partition_paths})
            if (
                unpartitioned_paths
                and not self._with_columns(
                    unpartitioned_paths, STORED_COLUMNS
                ).isEmpty()
            ):
                raise ValueError(
                    f"{self.path} is not laid out by month; let a store take it over"
                )
            if not partition_paths:
                return
            folder = partition_paths[0]
        if files.list_child_names(self.spark, folder):
            self._with_columns([folder], {*STORED_COLUMNS} - {*MONTH_COLUMNS})

    def _with_columns(
        self, paths: Sequence[str], required_cols: Iterable[str]
    ) -> DataFrame:
        df = self.spark.read.options(**STRICT_READ_OPTIONS).parquet(*paths)
        if missing_cols := {*required_cols} - {*df.columns}:
            raise ValueError(f"{self.path} lacks the columns {sorted(missing_cols)}")
        return df
