"""Data skew handling: distribute hot keys across tasks for joins and ordered windows.

The choice of hot keys only affects how the work is partitioned. It never changes the results or
drops rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barspark.operators.partitioning import repartition_by_key
from barspark.runtime.workspace import Stage

# Target rows per block when splitting a hot key. A block plus its context rows then fits within
# the 4,096 rows a Spark window holds before switching to its slower, spillable buffer.
BLOCK_ROWS = 3_000

# Caps the broadcast size. Any key beyond this limit has less than 1/50,000 of all rows.
MAX_FREQUENT_KEYS = 50_000

# Caps how many times a lookup row is replicated for a hot key in a salted join.
MAX_BLOCKS_PER_KEY = 100_000

# Caps the sample used to choose block boundaries, and therefore their broadcast size. For tables
# that hit the cap, blocks grow to at most about 1/10,000 of the table's rows.
MAX_SAMPLE_ROWS = 4_000_000

# Approximate minimum number of sampled rows per block for size estimates.
_PROBES_PER_BLOCK = 40

# Minimum ratio of block length to context length.
_BLOCK_TO_CONTEXT = 4


def find_hot_keys(rows: DataFrame, keys: Sequence[str], block_rows: int) -> DataFrame:
    """Return keys with an estimated ``n_blocks`` of at least two, with a broadcast hint."""
    fraction = min(1.0, _PROBES_PER_BLOCK / block_rows)
    n_blocks = F.least(
        F.floor(F.count("*") / (fraction * block_rows)), F.lit(MAX_BLOCKS_PER_KEY)
    )
    block_counts = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(n_blocks.alias("n_blocks"))
    )
    hot_keys = (
        block_counts.filter("n_blocks >= 2")
        .orderBy(F.desc("n_blocks"))
        .limit(MAX_FREQUENT_KEYS)
    )
    return F.broadcast(_materialise_locally(hot_keys))


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame,
    salt_by: str,
) -> DataFrame:
    """Inner join ``facts`` to ``lookup``, salting ``hot_keys`` with a hash of ``salt_by``."""
    n_salts = F.coalesce("n_blocks", F.lit(1))
    salted_facts = facts.join(hot_keys, list(keys), "left").withColumn(
        "salt", F.pmod(F.xxhash64(salt_by), n_salts)
    )
    replicated_lookup = lookup.join(hot_keys, list(keys), "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_facts.join(replicated_lookup, [*keys, "salt"]).drop(
        "salt", "n_blocks"
    )


def with_global_index(rows: DataFrame, order: Sequence[str], hold: Stage) -> DataFrame:
    """Add a 0-based global ``position`` in the given order, avoiding a single-partition sort.

    Rows are range-partitioned, sorted and staged, so the index is stable after executor loss. Only
    the partition sizes, one row per shuffle partition, are summed in a single task and broadcast.
    """
    sorted_rows = hold(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                "range_id": F.spark_partition_id(),
                "serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_sizes = sorted_rows.groupBy("range_id").agg(
        F.count("*").alias("n_rows"), F.min("serial").alias("first_serial")
    )
    rows_before = F.sum("n_rows").over(Window.orderBy("range_id")) - F.col("n_rows")
    offsets = partition_sizes.select(
        "range_id", (rows_before - F.col("first_serial")).alias("shift")
    )
    return sorted_rows.join(F.broadcast(offsets), "range_id").select(
        *rows.columns, (F.col("serial") + F.col("shift")).alias("position")
    )


def split_into_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    lookback: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Split long series into overlapping blocks for a window over ``lookback`` preceding rows.

    Rows are deduplicated on the last column of ``order``, an ID whose duplicates must be identical
    rows. Each numbered ``block`` is prefixed with copies of the preceding rows, flagged
    ``is_context``. Short series are not split and get a null ``block``. Callers should partition
    the window by the keys and ``block``, then drop the context rows.

    Boundaries come from a sample, so each row is assigned independently and shuffled only once. The
    context starts ``lookback`` sampled rows before its block, covering at least as many input rows.
    """
    if lookback < 1:
        raise ValueError("a window that needs blocks looks at least one row back")
    boundaries = _sample_block_boundaries(rows, keys, order, lookback, block_rows)
    heavy_hitters = boundaries.select(F.inline("floods"))
    remaining_rows = rows.join(
        F.broadcast(heavy_hitters.select(order[-1])), order[-1], "left_anti"
    )
    indexed = _with_boundary_index(
        remaining_rows.unionByName(heavy_hitters), boundaries, keys, order
    )
    primary_block = F.floor(F.col("passed") / 2)
    last_block = F.ceil(F.col("passed") / 2)
    blocks = (
        indexed.withColumn(
            "block", F.explode_outer(F.sequence(primary_block, last_block))
        )
        .withColumn("is_context", ~F.col("block").eqNullSafe(primary_block))
        .select(*rows.columns, "block", "is_context")
    )
    return _without_copies(repartition_by_key(blocks, [*keys, "block"]), keys, order)


def number_across_blocks(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number per series, as ``name``, to rows kept from ``split_into_blocks``."""
    rows_before = F.sum("count").over(
        Window.partitionBy(*keys).orderBy("block")
    ) - F.col("count")
    offsets = (
        rows.filter(F.col("block").isNotNull())
        .groupBy(*keys, "block")
        .count()
        .select(*keys, "block", rows_before.alias("offset"))
    )
    block_row_number = F.row_number().over(
        Window.partitionBy(*keys, "block").orderBy(*order)
    )
    return (
        rows.withColumn(name, block_row_number)
        .join(offsets, [*keys, "block"], "left")
        .withColumn(name, F.col(name) + F.coalesce("offset", F.lit(0)))
        .drop("offset")
    )


def _sample_block_boundaries(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    lookback: int,
    block_rows: int,
) -> DataFrame:
    """Sample the boundaries (``edges``) and heavy hitters (``floods``) of each key that has any.

    Boundaries alternate between the start of a context and the start of its block. A heavy hitter
    is a row with so many duplicates that shuffling them all to one block would cause skew.
    """
    samples_per_block = max(_PROBES_PER_BLOCK, _BLOCK_TO_CONTEXT * lookback)
    fraction = min(
        1.0, samples_per_block / block_rows, MAX_SAMPLE_ROWS / max(rows.count(), 1)
    )
    position = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        % samples_per_block
    )
    marker_exprs = {
        "edge": F.when(
            position.isin(samples_per_block - lookback, 0), F.struct(*order)
        ),
        "flood": F.when(F.col("count") >= _PROBES_PER_BLOCK, F.struct(*rows.columns)),
    }
    sample = (
        repartition_by_key(rows.sample(fraction, seed=0), keys)
        .groupBy(*rows.columns)
        .count()
    )
    marked = sample.withColumns(marker_exprs).filter(
        "edge IS NOT NULL OR flood IS NOT NULL"
    )
    edges = F.sort_array(F.collect_list("edge"))
    heavy_hitters = F.collect_list("flood")
    return _materialise_locally(
        marked.groupBy(*keys).agg(edges.alias("edges"), heavy_hitters.alias("floods"))
    )


def _with_boundary_index(
    rows: DataFrame, boundaries: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``passed`` by binary search: edges at or before the row, or null if its key has none."""
    edges = boundaries.select(*keys, "edges").filter("size(edges) > 0")
    indexed = rows.join(F.broadcast(edges), list(keys), "left")
    indexed = indexed.withColumn("passed", F.when(F.col("edges").isNotNull(), 0))
    max_edges = max(
        (size for (size,) in edges.select(F.size("edges")).collect()), default=0
    )
    for bit in reversed(range(max_edges.bit_length())):
        candidate_index = F.col("passed") + (1 << bit)
        is_at_or_after_edge = F.get("edges", candidate_index - 1) <= F.struct(*order)
        boundary_index = F.when(is_at_or_after_edge, candidate_index).otherwise(
            F.col("passed")
        )
        indexed = indexed.withColumn("passed", boundary_index)
    return indexed


def _materialise_locally(small_df: DataFrame) -> DataFrame:
    """Materialise a small result on the driver so that every use and retry sees the same sample."""
    return small_df.sparkSession.createDataFrame(small_df.toArrow(), small_df.schema)


def _without_copies(
    blocks: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Drop adjacent duplicates, reusing the sort that the windows need to avoid an aggregation."""
    window = Window.partitionBy(*keys, "block").orderBy(*order)
    is_duplicate = F.col(order[-1]).eqNullSafe(F.lag(order[-1]).over(window))
    return (
        blocks.withColumn("is_copy", is_duplicate)
        .filter(~F.col("is_copy"))
        .drop("is_copy")
    )
