"""Self-join documents on the Jaccard similarity of their word shingles.

MinHash LSH generates candidate pairs and a Bayesian test on the signatures prunes them. Text is
fetched for exact comparison only for the remaining candidates. Pairs exist only within tasks: large
buckets are split into blocks, each pair of blocks forms a tile of bounded size, and each tile emits
at most one row per text.
"""

from collections.abc import Iterator
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barspark.llm import minhash
from barspark.llm.arrays import (
    min_per_set,
    concat_ranges,
    run_bounds,
    slice_by_size,
    union_sets,
)
from barspark.llm.batches import (
    BatchTransform,
    strings_to_buffer,
    map_batches,
    map_texts,
    align_batches_by_key,
)
from barspark.llm.components import find_connected_components
from barspark.llm.minhash import JaccardConfig
from barspark.llm.rows import deduplicate_by_id, select_texts
from barspark.runtime.workspace import Stage, stage, staging

_TILE_KEY = ("bucket", "band", "low_block", "high_block")
_PAIRS_PER_BATCH = 1 << 14


def cluster_by_jaccard(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Cluster documents by linking pairs whose shingle sets meet the similarity threshold.

    Returns one row per document: ``doc_id``, ``n_links`` (the number of directly linked documents),
    ``class_id`` (the smallest ``doc_id`` in its cluster) and ``kept`` (``doc_id == class_id``).

    Text is lowercased and split on ASCII whitespace. Null text is treated as empty. Texts shorter
    than one shingle, including empty ones, match only texts with the same words. Long texts are not
    truncated. Rows with a null ``doc_id`` are dropped and the rest are deduplicated by ``doc_id``.
    Other columns are ignored. Empty input produces empty output.
    """
    texts = deduplicate_by_id(select_texts(docs))
    with staging(docs.sparkSession) as materialize:
        sketches = materialize(_compute_sketches(texts, config))
        unique_sketches = materialize(
            sketches.groupBy("digest", "signature", "n_shingles").agg(
                F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
            )
        )
        candidates = materialize(
            _prune_tiles(_assign_tiles(unique_sketches, config, materialize), config)
        )
        candidate_texts = candidates.join(
            unique_sketches.join(texts, "doc_id"), "doc_id"
        )
        links = materialize(
            _verify_candidates(
                candidate_texts.select("*", F.inline("tiles")).drop("tiles"), config
            )
        )
        components = find_connected_components(
            links.select("doc_id", "reaches"), materialize
        )
        near_duplicate_counts = links.groupBy("doc_id").agg(
            F.sum("n_links").alias("n_near")
        )
        clusters = (
            unique_sketches.join(near_duplicate_counts, "doc_id", "left")
            .join(components.toDF("doc_id", "component"), "doc_id", "left")
            .select(
                "digest",
                (F.zeroifnull("n_near") + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "doc_id").alias("class_id"),
            )
        )
        is_canonical = (F.col("doc_id") == F.col("class_id")).alias("kept")
        return stage(
            sketches.join(clusters, "digest").select(
                "doc_id", "n_links", "class_id", is_canonical
            )
        )


def _compute_sketches(texts: DataFrame, config: JaccardConfig) -> DataFrame:
    """Compute each text's MinHash signature and a digest shared by texts with the same words."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            shingles, bounds = minhash.shingle_hashes(
                batch["text"], config.shingle_words
            )
            signatures = minhash.compute_signatures(shingles, bounds, config.n_hashes)
            digests = [
                blake2b(shingles[a:b], digest_size=16).digest()
                for a, b in pairwise(bounds)
            ]
            yield batch["doc_id"], np.diff(bounds), digests, [
                row.tobytes() for row in signatures
            ]

    return map_texts(
        texts,
        sketch_batches,
        "doc_id long, n_shingles long, digest binary, signature binary",
    )


def _assign_tiles(
    unique_sketches: DataFrame, config: JaccardConfig, materialize: Stage
) -> DataFrame:
    """Replicate each signature to every tile it belongs to, skipping singleton buckets."""
    band_bytes = 2 * config.band_rows
    bands = (
        F.substring("signature", band * band_bytes + 1, band_bytes)
        for band in range(config.bands)
    )
    buckets = F.posexplode(F.array(*map(F.xxhash64, bands))).alias("band", "bucket")
    bucket_members = unique_sketches.select("doc_id", "n_shingles", buckets)
    bucket_size = F.count("*")
    blocks_needed = F.greatest(
        bucket_size / config.block_texts, F.sum("n_shingles") / config.block_shingles
    )
    candidate_buckets = materialize(
        bucket_members.groupBy("bucket", "band")
        .agg(
            bucket_size.alias("size"),
            F.least(F.ceil(blocks_needed), bucket_size).alias("n_blocks"),
        )
        .filter("size > 1")
    )
    block = F.pmod(F.xxhash64("doc_id"), "n_blocks")
    other_block = F.col("other_block")
    return (
        bucket_members.drop("n_shingles")
        .join(candidate_buckets, ["bucket", "band"])
        .join(unique_sketches.select("doc_id", "signature"), "doc_id")
        .withColumn(
            "other_block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
        )
        .withColumns(
            {
                "low_block": F.least(block, other_block),
                "high_block": F.greatest(block, other_block),
            }
        )
        .select(*_TILE_KEY, block.alias("block"), "doc_id", "signature")
    )


def _prune_tiles(tiles: DataFrame, config: JaccardConfig) -> DataFrame:
    """Collect, for each text, the ``tiles`` where it has a pair that passes the Bayesian test."""

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            has_pair = np.zeros(len(batch), bool)
            for left, right in _find_candidate_pairs(batch, config):
                has_pair[left] = has_pair[right] = True
            yield batch.drop_columns("signature").filter(has_pair).columns

    candidates = _map_tiles(
        tiles, prune_batches, tiles.drop("signature").schema.simpleString()
    )
    return candidates.groupBy("doc_id").agg(
        F.collect_list(F.struct(*_TILE_KEY, "block")).alias("tiles")
    )


def _verify_candidates(tiles: DataFrame, config: JaccardConfig) -> DataFrame:
    """Verify candidates by exact similarity, returning one row per matched text and tile.

    Within the tile, ``n_links`` counts linked documents and ``reaches`` is the lowest reachable ID.
    """

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            ids, copies = batch["doc_id"].to_numpy(), batch["copies"].to_numpy()
            n_links, roots = np.zeros(len(batch), np.int64), np.arange(len(batch))
            for left, right in _find_similar_pairs(batch, config):
                np.add.at(n_links, left, copies[right])
                np.add.at(n_links, right, copies[left])
                union_sets(roots, left, right)
            yield tuple(
                column[n_links > 0]
                for column in (ids, n_links, min_per_set(roots, ids))
            )

    projected = tiles.select(
        *_TILE_KEY, "block", "doc_id", "copies", "signature", "text"
    )
    return _map_tiles(
        projected, verify_batches, "doc_id long, n_links long, reaches long"
    )


def _map_tiles(
    tiles: DataFrame, transform: BatchTransform, schema_ddl: str
) -> DataFrame:
    """Apply ``transform`` to batches of whole tiles, as most are too small for a separate call."""
    sorted_tiles = tiles.repartition(*_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY, "block"
    )
    return map_batches(
        sorted_tiles,
        lambda batches: transform(align_batches_by_key(batches, *_TILE_KEY)),
        schema_ddl,
    )


def _find_similar_pairs(
    batch: pa.RecordBatch, config: JaccardConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each tile's candidate pairs whose exact Jaccard similarity meets the threshold."""
    shingles, bounds = minhash.shingle_hashes(batch["text"], config.shingle_words)
    tile_bounds = run_bounds(*(batch[name].to_numpy() for name in _TILE_KEY))
    for chunk in slice_by_size(np.diff(tile_bounds) ** 2, _PAIRS_PER_BATCH):
        chunk_bounds = tile_bounds[chunk.start : chunk.stop + 1]
        candidates = zip(
            *_find_candidate_pairs(batch[chunk_bounds[0] : chunk_bounds[-1]], config)
        )
        left_rows, right_rows = (
            np.concatenate(side) + chunk_bounds[0] for side in candidates
        )
        for (start, stop), (a, b) in zip(
            pairwise(chunk_bounds), pairwise(np.searchsorted(left_rows, chunk_bounds))
        ):
            left = left_rows[a:b]
            right = right_rows[a:b]
            text_bounds = bounds[start : stop + 1]
            similarity = minhash.exact_jaccard(
                shingles, text_bounds, left - start, right - start
            )
            yield left[similarity >= config.threshold], right[
                similarity >= config.threshold
            ]


def _find_candidate_pairs(
    batch: pa.RecordBatch, config: JaccardConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row pairs assigned to each tile that pass the Bayesian test, ordered by left row.

    A pair that collides in several bands is assigned to the first one to avoid double counting.
    """
    tile_key = [batch[name].to_numpy() for name in _TILE_KEY]
    _, band, low_block, high_block = tile_key
    signatures = (
        strings_to_buffer(batch["signature"])[0].view(np.uint16).reshape(len(batch), -1)
    )
    band_keys = minhash.band_keys(signatures, config.bands)
    row_indices = np.arange(len(batch))
    tile_stop, block_stop = (
        np.repeat(bounds[1:], np.diff(bounds))
        for bounds in (
            run_bounds(*tile_key),
            run_bounds(*tile_key, batch["block"].to_numpy()),
        )
    )
    right_start = np.where(low_block == high_block, row_indices + 1, block_stop)
    n_pairs = tile_stop - right_start
    for chunk in slice_by_size(n_pairs, _PAIRS_PER_BATCH):
        left = np.repeat(row_indices[chunk], n_pairs[chunk])
        right = concat_ranges(right_start[chunk], n_pairs[chunk])
        is_first_match = (band_keys[left] == band_keys[right]).argmax(axis=1) == band[
            left
        ]
        yield minhash.prune_candidate_pairs(
            signatures, left[is_first_match], right[is_first_match], config
        )
