"""Partitioning helpers for compute-intensive steps: sliding windows and model fitting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces them."""
    return int(
        spark.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def repartition_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition by ``keys``; data already partitioned this way is not reshuffled."""
    return df.repartition(*keys)
