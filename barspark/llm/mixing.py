"""Mix sources to target weights and partition the result into shuffled shards.

Each source's documents are concatenated in a seeded order and repeated until they reach its
target. That stream is split into blocks, and the block count is the source's quota. A binary tree
over the shards splits the quotas by multivariate hypergeometric sampling, which gives the same
distribution as a global shuffle of the blocks without performing one. Each shard then takes its
own range of every source's permuted blocks and shuffles its documents locally.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barspark.llm.arrays import concat_ranges, hash64, slice_by_size
from barspark.llm.batches import map_batches
from barspark.llm.offsets import with_offset
from barspark.llm.rows import deduplicate_by_id
from barspark.runtime.workspace import stage, staging

# Number of tree levels a task expands before its subtrees are redistributed.
_LEVELS_PER_TASK = 6

# NumPy's sampler requires fewer than a billion items, so larger mixes use larger blocks.
_MAX_BLOCKS = 500_000_000

_FEISTEL_ROUNDS = 6
_DRAWS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class MixLayout:
    """Block and shard sizes, in the same unit as the document sizes."""

    block_size: int = 2048
    shard_size: int = 1 << 21
    min_shards: int = 16
    seed: int = 0


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def with_targets(
    sources: DataFrame, budget_share: float = 1.0, max_epochs: float = 3
) -> DataFrame:
    """Add a ``target`` size for each source, based on its ``source_size`` and ``weight``.

    A budget of ``budget_share`` times the total size is allocated by weight. Each target is capped
    at ``max_epochs`` times its source's size, and the excess is redistributed until no target
    exceeds its cap. A null, non-finite or non-positive weight gives a target of 0.
    """
    raw_weight = F.col("weight").cast("double")
    weight = F.when(
        (raw_weight > 0) & (raw_weight < float("inf")), raw_weight
    ).otherwise(0.0)
    cap = F.zeroifnull("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        total, capped, free_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_scale = (
            (budget_share * total - (capped or 0)) / free_weight
            if free_weight
            else scale
        )
        if next_scale <= scale:
            return sources.withColumn("target", F.least(cap, weight * scale))
        scale = next_scale


def mix_sources(
    docs: DataFrame, targets: DataFrame, layout: MixLayout = MixLayout()
) -> DataFrame:
    """Sample documents (``doc_id``, ``source``, ``size``) until each source meets its ``target``.

    Returns one row per sampled copy: ``shard``, ``position`` within the shard, ``doc_id``,
    ``source``, ``size`` and ``epoch``. Documents are never split, so each source ends up within
    half a document of its target. No document is repeated until every document in its source has
    been sampled once. The result depends on the seed but not on input row order.

    A null source is treated as a regular source. Documents whose size is null or below 1 and
    sources without a target are skipped; multiple targets for a source are summed. Rows with a
    null ``doc_id`` are dropped and the rest are deduplicated by it. Other columns are ignored.
    Empty input returns an empty result.
    """
    key = F.to_json(F.array("source")).alias("key")
    with staging(docs.sparkSession) as materialize:
        doc_sizes = materialize(
            docs.select("doc_id", "source", F.col("size").cast("long"))
        )
        doc_sizes = deduplicate_by_id(doc_sizes).filter("size > 0").select("*", key)
        sources = materialize(
            doc_sizes.groupBy("key")
            .agg(F.sum("size").alias("source_size"))
            .join(
                targets.groupBy(key).agg(
                    F.sum("target").cast("double").alias("target")
                ),
                "key",
            )
            .filter("target > 0")
        )
        total = int(sources.agg(F.sum("target")).first()[0] or 0)
        block_size = max(layout.block_size, total // _MAX_BLOCKS + 1)
        n_shards = max(layout.min_shards, total // layout.shard_size + 1)
        quotas = sources.select(
            "key", F.ceil(F.col("target") / block_size).alias("quota")
        )
        blocks = materialize(
            _sample_blocks(split_quotas(quotas, n_shards, layout.seed), layout.seed)
        )

        hashed = doc_sizes.withColumn("luck", F.xxhash64("doc_id", F.lit(layout.seed)))
        offsets = with_offset(
            hashed, ["luck", "doc_id"], F.col("size"), materialize, within=["key"]
        )
        midpoint = F.col("offset") + F.col("size") / 2
        n_epochs = F.ceil((F.col("target") - midpoint) / F.col("source_size"))
        stream_offset = F.col("epoch") * F.col("source_size") + midpoint
        copies = (
            offsets.join(sources, "key")
            .filter(n_epochs > 0)
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), n_epochs - 1)))
            .withColumn("block", F.floor(stream_offset / block_size))
        )
        shuffle_order = (F.xxhash64("luck", "epoch"), "doc_id", "epoch")
        shard_window = Window.partitionBy("shard").orderBy(*shuffle_order)
        position = (
            (F.row_number().over(shard_window) - 1).cast("long").alias("position")
        )
        # Force a sort-merge join: the blocks compress so well that Spark would broadcast them.
        sharded = copies.join(blocks.hint("merge"), ["key", "block"])
        return stage(
            sharded.select("shard", position, "doc_id", "source", "size", "epoch")
        )


def split_quotas(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Split each ``key``'s ``quota`` across shards so that shard totals differ by at most one.

    Each ``shard`` gets ``count`` of the key's samples, starting at index ``first``. A tree node
    holds one row per key and seeds its own RNG, so subtrees can be processed independently.
    """

    def expand_subtree(node: pa.Table) -> pa.Table:
        nodes = [node.sort_by("key")]
        for _ in range(_LEVELS_PER_TASK):
            nodes = [child for parent in nodes for child in _split_node(parent, seed)]
        return pa.concat_tables(nodes)

    root = {"count": F.col("quota"), "first": 0, "shard": 0, "width": n_shards}
    nodes = quotas.withColumns(
        {name: F.lit(value).cast("long") for name, value in root.items()}
    )
    schema = nodes.schema.simpleString()
    for _ in range(0, (n_shards - 1).bit_length(), _LEVELS_PER_TASK):
        nodes = nodes.groupBy("shard").applyInArrow(expand_subtree, schema)
    return nodes.drop("width")


def feistel_permute(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through the permutation of ``range(size)`` determined by its key.

    A Feistel network permutes a domain whose size is a power of four, and is reapplied to
    out-of-range results (cycle walking).
    """
    half_bits = (np.frexp(sizes - 1)[1].astype(np.int64) + 1) // 2
    permuted = indices.copy()
    pending = np.arange(len(indices))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (1 << bits) - 1
        left = permuted[pending] >> bits
        right = permuted[pending] & mask
        for round_idx in range(_FEISTEL_ROUNDS):
            round_hash = hash64(key ^ (right * _FEISTEL_ROUNDS + round_idx)).view(
                np.int64
            )
            left, right = right, left ^ (round_hash & mask)
        permuted[pending] = left << bits | right
        pending = pending[permuted[pending] >= sizes[pending]]
    return permuted


def _split_node(node: pa.Table, seed: int) -> Iterator[pa.Table]:
    """Split a node covering ``width`` shards from ``shard`` in two; yield a leaf unchanged."""
    shard = node["shard"][0].as_py()
    width = node["width"][0].as_py()
    if width == 1:
        yield node
        return
    count = node["count"].to_numpy()
    first = node["first"].to_numpy()
    half = width // 2
    rng = np.random.default_rng([seed % 2**64, shard, width])
    left = rng.multivariate_hypergeometric(count, int(count.sum()) * half // width)
    halves = (
        (left, first, shard, half),
        (count - left, first + left, shard + half, width - half),
    )
    for child in halves:
        columns = [
            node["key"],
            node["quota"],
            *map(np.array, np.broadcast_arrays(*child)),
        ]
        if child[0].any():
            yield pa.table(columns, schema=node.schema).filter(child[0] > 0)


def _sample_blocks(leaves: DataFrame, seed: int) -> DataFrame:
    """Assign each ``block`` to a ``shard``. Disjoint index ranges map to disjoint block sets."""

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            first = batch["first"].to_numpy()
            count = batch["count"].to_numpy()
            for chunk in slice_by_size(count, _DRAWS_PER_BATCH):
                rows = batch.take(np.repeat(np.arange(len(batch))[chunk], count[chunk]))
                quotas = rows["quota"].to_numpy()
                keys = rows["luck"].to_numpy()
                blocks = feistel_permute(
                    concat_ranges(first[chunk], count[chunk]), quotas, keys
                )
                yield rows["key"], blocks, rows["shard"]

    keyed = leaves.withColumn("luck", F.xxhash64("key", F.lit(seed))).repartition(
        "shard"
    )
    return map_batches(keyed, assign_blocks, "key string, block long, shard int")
