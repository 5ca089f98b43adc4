"""Partitioning and sort order for Parquet tables."""

import secrets
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONTH_COLUMNS = ("bar_year", "bar_month")

# Part of the on-disk format of bucket-partitioned tables, so it cannot change for existing ones.
SYMBOL_BUCKETS = 16

# Hadoop commits all task output found under a job's attempt ID, which Spark leaves at 0. Without a
# unique ID per write, an append would also commit the leftover output of a killed job.
_ATTEMPT_ID_KEY = "mapreduce.job.application.attempt.id"


class Layout(NamedTuple):
    """A table's partition columns, and an optional transform to repartition and sort its rows."""

    folders: tuple[str, ...] = ()
    arrange: Callable[[DataFrame], DataFrame] | None = None

    def write(self, rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
        """Write rows as Parquet in this layout."""
        output_df = self.arrange(rows) if self.arrange else rows
        writer = output_df.write.option(_ATTEMPT_ID_KEY, secrets.randbits(31))
        writer.mode(mode).partitionBy(*self.folders).parquet(path)

    def folders_of(self, rows: DataFrame) -> Column:
        """Build a predicate matching the partitions in ``rows``, for any table with this layout.

        The partition values are collected first so that Spark can prune all other partitions.
        """
        partition_key = F.concat_ws("/", *self.folders)
        partition_values = (
            rows.select(*self.folders).distinct().select(partition_key).collect()
        )
        return partition_key.isin([value for (value,) in partition_values])

    def in_folders_of(self, rows: DataFrame, table: DataFrame) -> DataFrame:
        """Filter a table with this layout to the partitions present in ``rows``."""
        return table.filter(self.folders_of(rows))


def with_symbol_bucket(rows: DataFrame) -> DataFrame:
    """Add the ``symbol_bucket`` partition column used by the ``BY_BUCKET`` layout."""
    return rows.withColumn("symbol_bucket", F.pmod(F.hash("symbol"), SYMBOL_BUCKETS))


def newest_first(bars: DataFrame) -> DataFrame:
    """Sort each partition by month, then by descending trade date, then by symbol."""
    return bars.sortWithinPartitions(*MONTH_COLUMNS, F.desc("trade_date"), "symbol")


def _rebalance_by_month(bars: DataFrame) -> DataFrame:
    # Daily loads are heavily skewed to one month. Unlike repartition, rebalance splits that month.
    return newest_first(bars.hint("rebalance", *MONTH_COLUMNS))


def _rebalance_by_day(rows: DataFrame) -> DataFrame:
    return rows.hint("rebalance", "trade_date")


def _repartition_by_symbol(bars: DataFrame) -> DataFrame:
    return bars.repartition("symbol").sortWithinPartitions("symbol", "trade_date")


def _rebalance_by_bucket(rows: DataFrame) -> DataFrame:
    return rows.hint("rebalance", "symbol_bucket").sortWithinPartitions(
        "symbol_bucket", "symbol"
    )


UNPARTITIONED = Layout()
BY_BUCKET = Layout(("symbol_bucket",), _rebalance_by_bucket)
BY_MONTH = Layout(MONTH_COLUMNS, _rebalance_by_month)
BY_DAY = Layout(("trade_date",), _rebalance_by_day)
BY_SYMBOL = Layout(arrange=_repartition_by_symbol)
