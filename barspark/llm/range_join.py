"""Find near-duplicate embeddings with an exact metric range join.

For unit vectors, a cosine threshold is equivalent to a Euclidean ``radius``. Pivots partition each
label's vectors into cells. A vector is a *host* (build side) in its home cell and is replicated as
a *visitor* (probe side) to cells where the triangle inequality cannot rule out a match. Each cell
is then joined independently, in tiles of bounded size.

Each pivot has two cells. Its *core* holds the vectors within half the radius. These are all linked
without being compared, which keeps large groups of duplicates cheap. Its *rim* holds the remaining
vectors for which it is the nearest pivot.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barspark.functions.values import finite
from barspark.llm.arrays import min_per_set, lengths_to_offsets, run_bounds, union_sets
from barspark.llm.batches import map_batches
from barspark.llm.components import find_connected_components
from barspark.llm.rows import hash_sample, deduplicate_by_id
from barspark.runtime.workspace import stage, staging

# Larger than the floating-point error of a distance, so rounding cannot make a bound unsafe.
_MARGIN = 1e-6

_ROWS_PER_BATCH = 256


def cluster_by_cosine(
    vectors: DataFrame,
    threshold: float = 0.93,
    cell_rows: int = 1024,
    max_pivots: int = 8192,
    tile_rows: int = 4096,
) -> DataFrame:
    """Cluster ``embedding``s within each ``label``, linking pairs with cosine >= ``threshold``.

    Returns one row per vector: ``vec_id``, ``n_links`` (number of direct neighbors),
    ``component_id`` (the minimum ``vec_id`` in its connected component) and ``kept`` (whether it
    has that id). One pivot is sampled per ``cell_rows`` vectors, and at most ``max_pivots`` are
    broadcast. These settings and ``tile_rows`` only affect how the work is partitioned: every link
    is found, in double precision.

    A vector has no links if its label is null, if it is null, empty or all zeros, or if it contains
    a null or non-finite value. Vectors of different dimensions are never linked. Rows with a null
    ``vec_id`` are dropped and the rest are deduplicated by it. Other columns are ignored. Empty
    input returns an empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    radius = float(np.sqrt(2 - 2 * threshold))
    deduped = deduplicate_by_id(
        vectors.select(F.col("vec_id").cast("long"), "label", "embedding"), "vec_id"
    )
    is_valid = (
        F.col("label").isNotNull()
        & F.forall("embedding", lambda value: finite(value.cast("double")).isNotNull())
        & F.exists("embedding", lambda value: value != 0)
    )
    space = F.concat_ws(" ", F.size("embedding"), F.col("label").cast("string")).alias(
        "space"
    )
    valid_df = deduped.filter(is_valid).select("vec_id", space, "embedding")
    n_pivots = min(max_pivots, deduped.count() // cell_rows + 1)
    with staging(vectors.sparkSession) as materialize:
        assignments = materialize(
            _with_cells(valid_df, _sample_pivots(valid_df, n_pivots, radius), radius)
        )
        members = _explode_cell_members(assignments)
        cells = materialize(_cell_sizes(members))
        tiles = _assign_tiles(members, cells, tile_rows)
        links = materialize(
            _core_links(assignments, cells).union(_tile_links(tiles, threshold))
        )
        components = find_connected_components(
            links.select("vec_id", "reaches"), materialize
        )
        component = F.coalesce("component", "vec_id")
        return stage(
            deduped.join(
                links.groupBy("vec_id").agg(F.sum("n_links").alias("n")),
                "vec_id",
                "left",
            )
            .join(components.toDF("vec_id", "component"), "vec_id", "left")
            .select(
                "vec_id",
                F.zeroifnull("n").alias("n_links"),
                component.alias("component_id"),
                (component == F.col("vec_id")).alias("kept"),
            )
        )


def assign_cells(distances: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's home cell and a mask of the cells it probes, given pivot distances.

    Pivot ``p`` has core cell ``2p`` and rim cell ``2p + 1``. A core can hold a match only if its
    pivot is within 1.5 radii, and a rim only if its pivot is at most two radii farther away than
    the nearest pivot. Each pair of cells is probed in one direction only: rims probe cores, and
    otherwise pivot parity picks the direction to balance the load. A rim also probes itself.
    """
    home = distances.argmin(axis=1)[:, None]
    min_dist = distances.min(axis=1)[:, None]
    pivot = np.arange(distances.shape[1])
    in_rim = min_dist > radius / 2 - _MARGIN
    is_probe = (pivot != home) & ((pivot > home) == ((pivot + home) % 2 == 1))
    cores = (distances <= 1.5 * radius + _MARGIN) & (in_rim | is_probe)
    rims = (
        (distances <= min_dist + 2 * radius + _MARGIN)
        & in_rim
        & (is_probe | (pivot == home))
    )
    return (2 * home + in_rim)[:, 0], np.stack((cores, rims), axis=2).reshape(
        len(distances), -1
    )


def _sample_pivots(
    vectors: DataFrame, n_pivots: int, radius: float
) -> dict[str, np.ndarray]:
    """Sample pivots per space, over one radius apart so a group of duplicates gets only one."""
    sample = hash_sample(vectors, "vec_id", n_pivots).toArrow()
    pivots = {}
    for space, rows in _group_by_space(sample):
        unit_vectors = _normalize_vectors(rows)
        keep_mask = np.ones(len(unit_vectors), bool)
        for i, vector in enumerate(unit_vectors):
            if keep_mask[i]:
                keep_mask[i + 1 :] &= (
                    _pairwise_distances(unit_vectors[i + 1 :], vector) > radius
                )
        pivots[space] = unit_vectors[keep_mask]
    return pivots


def _with_cells(
    vectors: DataFrame, pivots: dict[str, np.ndarray], radius: float
) -> DataFrame:
    """Add each vector's home ``cell`` and its ``visits``. A space with no pivot is a single rim."""
    pivots_bc = vectors.sparkSession.sparkContext.broadcast(pivots)

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for space, space_rows in (
            group for batch in batches for group in _group_by_space(batch)
        ):
            for start in range(0, len(space_rows), _ROWS_PER_BATCH):
                rows = space_rows.slice(start, _ROWS_PER_BATCH)
                if space in pivots_bc.value:
                    distances = _pairwise_distances(
                        _normalize_vectors(rows), pivots_bc.value[space]
                    )
                else:
                    distances = np.full((len(rows), 1), np.inf)
                cell, probe_mask = assign_cells(distances, radius)
                offsets = lengths_to_offsets(probe_mask.sum(axis=1))
                probe_cells = pa.ListArray.from_arrays(offsets, probe_mask.nonzero()[1])
                yield [*rows.columns, cell, probe_cells]

    columns = ", ".join(f"{name} {dtype}" for name, dtype in vectors.dtypes)
    return map_batches(
        vectors, assign_batches, f"{columns}, cell int, visits array<int>"
    )


def _explode_cell_members(assignments: DataFrame) -> DataFrame:
    """Explode each vector into a host row for its ``home`` and a row per ``cell`` it probes."""
    cells = F.posexplode(F.array_prepend("visits", F.col("home"))).alias(
        "place", "cell"
    )
    members = assignments.withColumnRenamed("cell", "home").select("*", cells)
    return members.withColumn("is_host", F.col("place") == 0).drop("visits", "place")


def _cell_sizes(members: DataFrame) -> DataFrame:
    is_host = F.col("is_host")
    return members.groupBy("space", "cell").agg(
        F.count_if(is_host).alias("n_hosts"),
        F.count_if(~is_host).alias("n_visitors"),
        F.min(F.when(is_host, F.col("vec_id"))).alias("reaches"),
    )


def _core_links(assignments: DataFrame, cells: DataFrame) -> DataFrame:
    """Count the links within each core cell, where every pair of vectors is linked."""
    core_members = assignments.filter("cell % 2 = 0").join(cells, ["space", "cell"])
    return core_members.select(
        "vec_id", (F.col("n_hosts") - 1).alias("n_links"), "reaches"
    )


def _assign_tiles(members: DataFrame, cells: DataFrame, tile_rows: int) -> DataFrame:
    """Hash each cell's hosts and visitors into blocks, replicated once per opposite-side block."""
    is_host = F.col("is_host")
    n_build_blocks, n_probe_blocks = (
        F.ceil(F.col(name) / tile_rows) for name in ("n_hosts", "n_visitors")
    )
    n_blocks = F.when(is_host, n_build_blocks).otherwise(n_probe_blocks)
    n_replicas = n_build_blocks + n_probe_blocks - n_blocks
    block = F.pmod(F.xxhash64("vec_id"), n_blocks)
    other_block = F.col("other")
    return (
        members.join(cells.filter("n_hosts > 0 AND n_visitors > 0"), ["space", "cell"])
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_replicas - 1)))
        .select(
            "space",
            "cell",
            F.when(is_host, block).otherwise(other_block).alias("host_block"),
            F.when(is_host, other_block).otherwise(block).alias("visitor_block"),
            is_host.alias("is_host"),
            (F.col("home") == F.col("cell")).alias("is_home"),
            "vec_id",
            "embedding",
        )
    )


def _tile_links(tiles: DataFrame, threshold: float) -> DataFrame:
    """Return each vector's link count and minimum reachable id (``reaches``) within each tile."""

    def join_tile(tile: pa.Table) -> pa.Table:
        ids, is_host, is_home = (
            tile[name].to_numpy() for name in ("vec_id", "is_host", "is_home")
        )
        unit_vectors = _normalize_vectors(tile)
        build_idx = is_host.nonzero()[0]
        probe_idx = (~is_host).nonzero()[0]
        n_links = np.zeros(len(ids), np.int64)
        roots = np.arange(len(ids))
        build_vectors = unit_vectors[build_idx].T
        for batch in np.split(
            probe_idx, range(_ROWS_PER_BATCH, len(probe_idx), _ROWS_PER_BATCH)
        ):
            left, right = (unit_vectors[batch] @ build_vectors >= threshold).nonzero()
            left, right = batch[left], build_idx[right]
            dedup_mask = ~is_home[left] | (ids[left] < ids[right])
            n_links += np.bincount(
                np.append(left[dedup_mask], right[dedup_mask]), minlength=len(ids)
            )
            union_sets(roots, left[dedup_mask], right[dedup_mask])
        columns = {
            "vec_id": ids,
            "n_links": n_links,
            "reaches": min_per_set(roots, ids),
        }
        return pa.table(columns).filter(n_links > 0)

    by_tile = tiles.groupBy("space", "cell", "host_block", "visitor_block")
    return by_tile.applyInArrow(join_tile, "vec_id long, n_links long, reaches long")


def _group_by_space(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[str, pa.Table | pa.RecordBatch]]:
    rows = rows.sort_by("space")
    spaces = rows["space"].to_numpy(zero_copy_only=False)
    offsets = run_bounds(spaces)
    return (
        (spaces[start], rows[start:stop]) for start, stop in zip(offsets, offsets[1:])
    )


def _normalize_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """L2-normalize embeddings, scaling by max magnitude first to avoid overflow and underflow."""
    vectors = (
        pc.list_flatten(rows["embedding"])
        .to_numpy()
        .astype(float)
        .reshape(len(rows), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _pairwise_distances(
    unit_vectors: np.ndarray, other_vectors: np.ndarray
) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * unit_vectors @ other_vectors.T, 0))
