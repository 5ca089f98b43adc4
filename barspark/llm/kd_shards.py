"""Partition similar documents into size-balanced shards using a k-d tree over their metadata.

Uses only built-in Spark SQL functions. Only IDs, sizes and coordinates are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barspark.functions.values import finite
from barspark.llm.offsets import with_offset
from barspark.llm.rows import deduplicate_by_id
from barspark.runtime.workspace import Stage, stage, staging

# Limits the size of the only broadcast table, which has one row per node in a tree level.
MAX_SHARDS = 1 << 20

# Groups up to this fraction of the mean shard size are never split.
_GROUP_SHARE = 0.02


def categorical_coordinate(column: Column | str) -> Column:
    """Hash a categorical column to a numeric coordinate, treating null as its own category."""
    return F.xxhash64(column).cast("double")


def assign_shards(
    docs: DataFrame,
    size: Column,
    dimensions: Sequence[Column],
    target_bytes: int | None = None,
    shards: int | None = None,
    group: Column | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Assign each document a ``shard`` and a zero-based ``slot`` within it, ordered by ``doc_id``.

    Each node is split along its widest dimension (relative to that dimension's global range) at
    the exact median weighted by ``size``. A node with an odd number of leaves is split in
    proportion to its children's leaf counts. Splitting stops when the leaf size reaches
    ``target_bytes`` or the leaf count reaches ``shards``.
    Returns ``doc_id``, ``size``, ``shard``, ``slot`` and the passthrough columns in ``carry``.

    Rows with the same ``group`` are co-located if their total size is at most the larger of the
    largest document and 2% of a shard. Shard sizes deviate from the mean by at most that amount,
    so larger groups and rows with tied coordinates can be split across shards. A document larger
    than a shard can leave other shards empty.

    Null or negative sizes are treated as 0, and null or non-finite coordinates as the minimum.
    Rows with a null ``doc_id`` are dropped and the rest are deduplicated by ``doc_id``. Other
    columns are ignored. Empty input produces empty output.
    """
    if (target_bytes is None) == (shards is None) or not dimensions:
        raise ValueError(
            "give at least one dimension, and either target_bytes or shards"
        )
    with staging(docs.sparkSession) as materialize:
        metadata = docs.select(
            "doc_id",
            F.greatest(size.cast("long"), F.lit(0)).alias("size"),
            F.array(*(finite(axis.cast("double")) for axis in dimensions)).alias(
                "point"
            ),
            F.xxhash64("doc_id" if group is None else group).alias("unit"),
            F.struct("doc_id", *carry).alias("carried"),
        )
        points = deduplicate_by_id(materialize(metadata))
        coordinates = [F.col("point")[axis] for axis in range(len(dimensions))]
        total, max_size, *extents = points.agg(
            F.zeroifnull(F.sum("size")),
            F.zeroifnull(F.max("size")),
            *(F.array(F.min(value), F.max(value)) for value in coordinates),
        ).first()
        n_shards = shards if target_bytes is None else max(1, -(-total // target_bytes))
        if not 1 <= n_shards <= MAX_SHARDS:
            raise ValueError(f"{n_shards} shards are not between 1 and {MAX_SHARDS}")

        scaled = points.withColumn(
            "point", F.array(*map(_min_max_scale, coordinates, extents))
        )
        points = materialize(
            _split_oversized_groups(
                scaled, max(max_size, _GROUP_SHARE * total / n_shards), materialize
            )
        )
        leaves = _build_kd_tree(
            points, len(dimensions), n_shards, total / n_shards, materialize
        )
        assignments = points.join(leaves, "unit").select(
            "doc_id", "size", "shard", "carried"
        )
        slots = with_offset(
            assignments, ["doc_id"], F.lit(1), materialize, within=["shard"]
        )
        passthrough_cols = (F.col("carried")[name].alias(name) for name in carry)
        slot = F.col("offset").alias("slot")
        return stage(slots.select("doc_id", "size", "shard", slot, *passthrough_cols))


def _min_max_scale(value: Column, extent: Sequence[float | None]) -> Column:
    """Scale a coordinate to [0, 1], halving values first to avoid overflow on very wide ranges."""
    half_min, half_max = ((bound or 0.0) / 2 for bound in extent)
    return F.zeroifnull(F.try_divide(value / 2 - half_min, F.lit(half_max - half_min)))


def _split_oversized_groups(
    points: DataFrame, max_group_bytes: float, materialize: Stage
) -> DataFrame:
    """Assign a separate ``unit`` to each row of any group larger than ``max_group_bytes``."""
    group_sizes = points.groupBy("unit").agg(F.sum("size").alias("weight"))
    salted_unit = F.when(F.col("weight").isNotNull(), F.xxhash64("unit", "doc_id"))
    flagged = points.join(
        materialize(group_sizes.filter(F.col("weight") > max_group_bytes)),
        "unit",
        "left",
    )
    return flagged.withColumn("unit", F.coalesce(salted_unit, "unit")).drop("weight")


def _build_kd_tree(
    points: DataFrame,
    n_dimensions: int,
    n_shards: int,
    shard_bytes: float,
    materialize: Stage,
) -> DataFrame:
    """Map each ``unit`` to a ``shard``. A node covers ``n_leaves`` shards starting at ``shard``.

    All nodes in a level are split with one global sort. Split points are offsets from the start of
    that global order, so rounding error at one level is corrected at the next.
    """
    units = points.groupBy("unit").agg(
        F.sum("size").alias("size"), F.min("point").alias("point")
    )
    units = materialize(
        units.withColumns({"shard": F.lit(0), "n_leaves": F.lit(n_shards)})
    )
    shard = F.col("shard")
    n_leaves = F.col("n_leaves")
    point = F.col("point")
    widths = F.array(
        *(F.max(point[axis]) - F.min(point[axis]) for axis in range(n_dimensions))
    )
    widest_axis = (F.array_position(widths, F.array_max(widths)) - 1).cast("int")
    n_left = F.shiftright(n_leaves, 1)
    midpoint = F.col("offset") + F.col("size") / 2
    in_left_child = (n_left > 0) & (midpoint < (shard + n_left) * shard_bytes)
    child_cols = {
        "shard": F.when(in_left_child, shard).otherwise(shard + n_left),
        "n_leaves": F.when(in_left_child, n_left).otherwise(n_leaves - n_left),
    }
    for _ in range((n_shards - 1).bit_length()):
        split_axes = units.groupBy("shard").agg(widest_axis.alias("axis"))
        projected = units.join(F.broadcast(split_axes), "shard").withColumn(
            "value", point[F.col("axis")]
        )
        ordered = with_offset(
            projected, ["shard", "value", "unit"], F.col("size"), materialize
        )
        units = materialize(ordered.withColumns(child_cols).select(*units.columns))
    return units.select("unit", "shard")
