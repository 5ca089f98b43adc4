"""Distributed prefix sums over ordered data too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barspark.runtime.workspace import Stage


def with_offset(
    df: DataFrame,
    order_by: Sequence[str],
    weight: Column,
    materialize: Stage,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``weight`` by the unique sort key ``order_by``.

    The sum restarts for each value of ``within``, which must not be null. Rows are
    range-partitioned, so a skewed key spans many tasks and only the per-partition totals are
    accumulated sequentially. The partitions are materialized because Spark would sample different
    range boundaries if it recomputed them.
    """
    partitioned = materialize(
        df.repartitionByRange(*within, *order_by).withColumn(
            "range_id", F.spark_partition_id()
        )
    )
    keys = [*within, "range_id"]
    range_sums = partitioned.groupBy(*keys).agg(F.sum(weight).alias("range_sum"))
    range_offset = _exclusive_prefix_sum(
        F.col("range_sum"), within or [F.lit(0)], ["range_id"]
    )
    joined = partitioned.join(
        range_sums.select(*keys, range_offset.alias("range_offset")), keys
    )
    offset = F.col("range_offset") + _exclusive_prefix_sum(weight, keys, order_by)
    return joined.select(*df.columns, offset.alias("offset"))


def _exclusive_prefix_sum(
    weight: Column, keys: Sequence[Column | str], order_by: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(weight).over(window) - weight
