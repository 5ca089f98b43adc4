"""Exact substring deduplication by merging per-shard Burrows-Wheeler transforms (BWTs).

Building one suffix array for the whole corpus would shuffle a rank for every byte on every pass.
Identical windows have identical anchors, so the work can be partitioned without missing matches:

1. Deduplicate identical texts and compute an anchor for every window.
2. Partition the text segments with repeated anchors into groups of bounded size, so that all
   occurrences of an anchor land in the same group.
3. Compute the BWT of each shard of a group independently, then shuffle and merge only the BWTs.
   Suffix intervals whose common prefix is at least one window long are the duplicates.
4. Recursively process segments whose anchor is too frequent for one group (a skewed key),
   treating them as separate texts and using longer anchors to distinguish them.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barspark.llm import bwt
from barspark.llm.anchors import find_anchor_runs
from barspark.llm.arrays import lengths_to_offsets, run_bounds, slice_by_size
from barspark.llm.batches import (
    strings_to_buffer,
    map_texts,
    build_struct_list_array,
    use_small_batches,
)
from barspark.llm.rows import deduplicate_by_id
from barspark.runtime.workspace import Stage, stage, staging

# Number of candidate substrings per anchor at each recursion level. At 1 the anchor is the whole
# window, so the following level only collapses exact duplicates and cannot be skewed.
_CHOICES = (128, 12, 1, 1)

# Anchors with at most this many occurrences are routed by a region of one text containing them,
# so that a near-duplicate is shuffled as one segment instead of many overlapping ones.
_FEW_OCCURRENCES = 32
_REGION_BYTES = 8192

_STRETCH_BATCH_BYTES = 1 << 22

# Routing keys for groups are odd. These even sentinels mark skewed runs, which go to the next
# level, and collapsed duplicates, which need no further search.
_CROWDED, _FOLDED = 0, 2


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Minimum duplicate length and partitioning settings. Only ``window`` affects the result."""

    window: int = 200
    group_bytes: int = 1 << 18
    shards_per_group: int = 4
    crowded_above: int = 3000


def remove_duplicate_substrings(
    docs: DataFrame,
    config: SubstringDedupConfig = SubstringDedupConfig(),
    whole_characters: bool = False,
) -> DataFrame:
    """Remove every byte covered by a window that also occurs elsewhere in the corpus.

    Adds ``spans``, the maximal removed byte ranges (``start``, ``stop``), and ``kept``, the
    remaining bytes. All occurrences are removed, including overlapping ones within a document.
    Windows never cross document boundaries. With ``whole_characters``, spans are widened so that
    ``kept`` is valid UTF-8.

    Null texts are treated as empty, and texts shorter than the window are unchanged. Texts may
    have any length. Rows with a null ``doc_id`` are dropped and the rest are deduplicated by
    ``doc_id``. Other columns pass through unless the added columns overwrite them. Empty input
    produces empty output.
    """
    if config.window < 2:
        raise ValueError("a window has at least two bytes")
    docs = deduplicate_by_id(docs)
    text = F.coalesce(docs["text"], F.lit("")).cast("binary")
    with staging(docs.sparkSession) as hold:
        texts = docs.select(
            F.col("doc_id").cast("long").alias("id"), text.alias("text")
        )
        spans = _find_duplicate_spans(texts, config, 0, hold)
        all_spans = F.collect_list(F.array("start", "stop")).alias("all")
        doc_spans = stage(spans.groupBy("id").agg(all_spans))
    use_small_batches(docs.sparkSession)
    cleaned = _remove_spans(
        F.when(doc_spans["all"].isNotNull(), text), doc_spans["all"], whole_characters
    )
    return (
        docs.join(doc_spans, docs["doc_id"] == doc_spans["id"], "left")
        .withColumns(
            {"spans": cleaned["spans"], "kept": F.coalesce(cleaned["kept"], text)}
        )
        .drop(doc_spans["id"], doc_spans["all"])
    )


def _find_duplicate_spans(
    texts: DataFrame, config: SubstringDedupConfig, level: int, hold: Stage
) -> DataFrame:
    """Return possibly overlapping ``id, start, stop`` ranges covering all duplicate windows."""
    sketches = hold(
        _compute_sketches(texts, config.window, min(_CHOICES[level], config.window))
    )
    duplicate_digests = hold(
        sketches.groupBy("digest")
        .agg(F.min("id").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicates = hold(
        sketches.join(duplicate_digests, "digest").select("id", "original", "n_bytes")
    )
    distinct = sketches.join(duplicates.filter("id != original"), "id", "left_anti")
    crowded_above = config.crowded_above if level + 1 < len(_CHOICES) else None
    shared_runs = hold(
        _find_shared_runs(distinct.select("id", F.inline("runs")), crowded_above, hold)
    )
    segments = _extract_segments(texts.join(shared_runs, "id"), config.window)
    segments = hold(segments.withColumn("stretch", F.monotonically_increasing_id()))

    is_skewed = F.col("route") == _CROWDED
    is_collapsed = F.col("route") == _FOLDED
    spans = duplicates.select(
        "id", F.lit(0).alias("start"), F.col("n_bytes").alias("stop")
    ).union(
        segments.filter(is_collapsed).select(
            "id", "first", F.col("first") + F.col("n_bytes")
        )
    )
    segments = segments.filter(~is_collapsed)
    bytes_by_skew = dict(segments.groupBy(is_skewed).agg(F.sum("n_bytes")).collect())
    if False in bytes_by_skew:
        shards = _build_bwt_shards(
            segments.filter(~is_skewed), bytes_by_skew[False], config
        )
        spans = spans.union(_merged_repeats(shards, config.window))
    if True in bytes_by_skew:
        skewed_segments = segments.filter(is_skewed)
        skewed_texts = skewed_segments.select(F.col("stretch").alias("id"), "text")
        local_spans = _find_duplicate_spans(
            skewed_texts, config, level + 1, hold
        ).withColumnRenamed("id", "stretch")
        shifted_bounds = (F.col("first") + F.col(bound) for bound in ("start", "stop"))
        spans = spans.union(
            local_spans.join(skewed_segments, "stretch").select("id", *shifted_bounds)
        )
    return spans


def _compute_sketches(texts: DataFrame, window: int, choices: int) -> DataFrame:
    """Compute the digest and anchor runs of each text that is at least one window long."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            data, bounds = strings_to_buffer(batch["text"])
            text_idx, first, last, anchor = find_anchor_runs(
                data, bounds, window, choices
            )
            run_offsets = np.searchsorted(text_idx, np.arange(len(bounds)))
            digests = [
                blake2b(text.as_buffer(), digest_size=16).digest()
                for text in batch["text"]
            ]
            runs = build_struct_list_array(
                run_offsets, first=first, last=last, anchor=anchor
            )
            yield batch["id"], np.diff(bounds), digests, runs

    return map_texts(
        texts.filter(F.length("text") >= window),
        sketch_batches,
        "id long, n_bytes int, digest binary, runs array<struct<first int, last int, anchor long>>",
    )


def _find_shared_runs(
    runs: DataFrame, crowded_above: int | None, hold: Stage
) -> DataFrame:
    """Collect each text's runs whose anchor is repeated, assigning one ``route`` per anchor."""
    region = F.xxhash64("id", F.floor(F.col("first") / _REGION_BYTES))
    occurrences = F.count("*")
    route = F.when(occurrences <= _FEW_OCCURRENCES, F.min(region)).otherwise(
        F.col("anchor")
    )
    route = route.bitwiseOR(1)
    if crowded_above is not None:
        route = F.when(occurrences > crowded_above, _CROWDED).otherwise(route)
    routes = runs.groupBy("anchor").agg(
        occurrences.alias("occurrences"), route.alias("route")
    )
    sorted_runs = F.sort_array(F.collect_list(F.struct("first", "last", "route")))
    shared_runs = runs.join(hold(routes.filter("occurrences > 1")), "anchor")
    return shared_runs.groupBy("id").agg(sorted_runs.alias("runs"))


def _extract_segments(texts: DataFrame, window: int) -> DataFrame:
    """Extract the segments covered by ``runs``, merging adjacent runs that share a route."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            data, bounds = strings_to_buffer(batch["text"])
            row = batch["runs"].value_parent_indices().to_numpy()
            first, last, route = (
                field.to_numpy() for field in batch["runs"].flatten().flatten()
            )
            route = _collapse_duplicate_runs(
                data, bounds[row] + first, bounds[row] + last + window, route
            )
            starts_segment = (first != np.roll(last, 1) + 1) | (route == _CROWDED)
            edges = run_bounds(row, route, np.cumsum(starts_segment))
            row = row[edges[:-1]]
            first = first[edges[:-1]]
            route = route[edges[:-1]]
            sizes = last[edges[1:] - 1] - first + window
            payload_sizes = sizes * (route != _FOLDED)
            for part in slice_by_size(payload_sizes, _STRETCH_BATCH_BYTES):
                extents = zip(
                    (bounds[row[part]] + first[part]).tolist(),
                    payload_sizes[part].tolist(),
                )
                payloads = [
                    data[start : start + size].tobytes() for start, size in extents
                ]
                yield batch["id"].take(row[part]), first[part], route[part], sizes[
                    part
                ], payloads

    return map_texts(
        texts,
        segment_batches,
        "id long, first int, route long, n_bytes int, text binary",
    )


def _collapse_duplicate_runs(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, routes: np.ndarray
) -> np.ndarray:
    """Return the routes after collapsing identical skewed runs (e.g. periodic text) in a batch.

    Two copies are retained, which is enough for their windows to be detected as duplicates.
    """
    routes, counts = routes.copy(), Counter()
    for run in np.flatnonzero(routes == _CROWDED):
        content = data[starts[run] : stops[run]].tobytes()
        counts[content] += 1
        if counts[content] > 2:
            routes[run] = _FOLDED
    return routes


def _build_bwt_shards(
    segments: DataFrame, n_bytes: int, config: SubstringDedupConfig
) -> DataFrame:
    """Return one row per shard with its BWT and the source location of each of its segments."""

    def transform_shard(shard: pa.Table) -> pa.Table:
        last, primary = bwt.transform(
            strings_to_buffer(shard["text"].combine_chunks())[0]
        )
        source_columns = {
            name: [shard[name].to_numpy()] for name in ("id", "first", "n_bytes")
        }
        shard_columns = {
            "group": shard["group"][:1],
            "last": [last],
            "primary": [primary],
        }
        return pa.table(shard_columns | source_columns)

    sharded = segments.withColumns(
        {
            "group": F.pmod(F.xxhash64("route"), n_bytes // config.group_bytes + 1),
            "shard": F.pmod(F.xxhash64("id"), config.shards_per_group),
        }
    )
    return sharded.groupBy("group", "shard").applyInArrow(
        transform_shard,
        "group long, last binary, primary long, "
        "id array<long>, first array<int>, n_bytes array<int>",
    )


def _merged_repeats(shards: DataFrame, window: int) -> DataFrame:
    """Merge each group's BWTs and map duplicate suffix intervals to source byte ranges."""

    def find_group_duplicates(group: pa.Table) -> pa.Table:
        transforms = map(
            bwt.BurrowsWheelerTransform,
            group["last"].to_pylist(),
            group["primary"].to_pylist(),
        )
        positions, lcp = bwt.merge(list(transforms), window)
        ids, source_offsets, sizes = (
            group[name].combine_chunks().flatten().to_numpy()
            for name in ("id", "first", "n_bytes")
        )
        bounds = lengths_to_offsets(sizes)
        window_fits = (np.repeat(bounds[1:], sizes) - np.arange(bounds[-1]) >= window)[
            positions
        ]
        interval = np.cumsum(lcp < window)[window_fits]
        repeated = np.sort(positions[window_fits][np.bincount(interval)[interval] > 1])
        edges = run_bounds(repeated - np.arange(len(repeated)))
        start = repeated[edges[:-1]]
        stop = repeated[edges[1:] - 1] + window
        segment_idx = np.searchsorted(bounds, start, "right") - 1
        shift = (source_offsets[segment_idx] - bounds[segment_idx]).astype(np.int32)
        return pa.table(
            {"id": ids[segment_idx], "start": start + shift, "stop": stop + shift}
        )

    return shards.groupBy("group").applyInArrow(
        find_group_duplicates, "id long, start int, stop int"
    )


def _remove_spans(text: Column, ranges: Column, whole_characters: bool) -> Column:
    """Merge ranges into ``spans`` and return the remaining bytes as ``kept`` (null if no ranges)."""
    span_type = pa.struct({"start": pa.int32(), "stop": pa.int32()})
    result_type = pa.struct({"spans": pa.list_(span_type), "kept": pa.binary()})

    def remove_ranges(
        data: bytes, byte_ranges: list[list[int]]
    ) -> tuple[list[tuple[int, int]], bytes]:
        edges = [0]
        for start, stop in sorted(byte_ranges):
            if whole_characters:
                start = _find_char_boundary(data, start, -1)
                stop = _find_char_boundary(data, stop, 1)
            if len(edges) > 1 and start <= edges[-1]:
                edges[-1] = max(edges[-1], stop)
            else:
                edges += [start, stop]
        gaps = zip(edges[::2], [*edges[1::2], len(data)])
        return list(zip(edges[1::2], edges[2::2])), b"".join(data[a:b] for a, b in gaps)

    @F.arrow_udf("spans array<struct<start int, stop int>>, kept binary")
    def remove_ranges_udf(texts: pa.Array, ranges_per_text: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), ranges_per_text.to_pylist())
        return pa.array(
            [
                remove_ranges(data, spans) if spans else ([], None)
                for data, spans in rows
            ],
            result_type,
        )

    # Mark the UDF nondeterministic so Spark does not duplicate it into a filter on its result.
    # Otherwise each task would process every text twice, in two Python workers that both stay
    # in executor memory afterwards.
    return remove_ranges_udf.asNondeterministic()(text, ranges)


def _find_char_boundary(data: bytes, offset: int, direction: int) -> int:
    """Return the nearest UTF-8 character boundary from ``offset`` in the given direction."""
    while 0 < offset < len(data) and data[offset] & 0xC0 == 0x80:
        offset += direction
    return offset
