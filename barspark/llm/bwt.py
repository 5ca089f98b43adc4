"""Compute per-shard Burrows-Wheeler transforms (BWTs) and merge them by interleave refinement.

The rows of a BWT are the sorted suffixes of its text. An interleave gives the order in which the
rows of several BWTs appear in the merged BWT. Holt and McMillan (2014) refine it by one symbol per
pass; this implementation doubles the sorted prefix length on each pass.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from barspark.llm.arrays import lengths_to_offsets, run_start_mask

# Number of 9-bit symbols (a byte or the end marker) that fit in one sort key.
_KEY_SYMBOLS = 7


class BurrowsWheelerTransform(NamedTuple):
    """The byte preceding each suffix. Row ``primary`` (the full text) has none and is omitted."""

    last: bytes
    primary: int


class MergedSuffixArray(NamedTuple):
    """A generalized suffix array over all texts.

    ``positions`` holds the start of each non-empty suffix in the concatenated texts.
    ``common`` holds the length of its longest common prefix (LCP) with the previous suffix.
    """

    positions: np.ndarray
    common: np.ndarray


def transform(text: np.ndarray) -> BurrowsWheelerTransform:
    """Compute the BWT of one shard's bytes. This is the only step that sorts suffixes."""
    suffix_array = _build_suffix_array(text)
    return BurrowsWheelerTransform(
        text[suffix_array[suffix_array > 0] - 1].tobytes(), int(suffix_array.argmin())
    )


def merge(shards: Sequence[BurrowsWheelerTransform], depth: int) -> MergedSuffixArray:
    """Merge BWTs into a suffix array sorted by the first ``depth`` bytes of each suffix.

    Rows with equal prefixes share a rank. Each pass breaks ties by the rank of the suffix that
    follows the prefix. Each shard's rows are already sorted, so the stable sort only merges one
    ascending run per shard. LCP lengths are exact up to ``depth`` and capped at that value.
    """
    lengths = np.array([len(shard.last) for shard in shards])
    row_offsets = lengths_to_offsets(lengths + 1)
    symbols, successors = zip(*map(_first_column, shards, row_offsets))
    ranks = [np.concatenate(symbols)]
    jumps = [np.concatenate(successors)]
    interleave = np.argsort(ranks[0], kind="stable")
    for _ in range((depth - 1).bit_length()):
        rank, jump = ranks[-1], jumps[-1]
        keys = rank.astype(np.int64) << 32 | rank.take(jump)
        interleave = np.argsort(keys, kind="stable")
        next_rank = np.empty(len(keys), np.int32)
        next_rank[interleave] = np.cumsum(
            run_start_mask(keys.take(interleave)), dtype=np.int32
        )
        ranks.append(next_rank)
        jumps.append(jump.take(jump))

    positions = np.zeros(len(interleave), np.int32)
    suffix_lengths = np.zeros(len(interleave), np.int32)
    for shard, row_offset, start, length in zip(
        shards, row_offsets, lengths_to_offsets(lengths), lengths
    ):
        rows = _rows_in_text_order(row_offset + shard.primary, length, jumps)
        positions[rows], suffix_lengths[rows] = start + np.arange(length), np.arange(
            length, 0, -1
        )
    rows = interleave[len(shards) :]
    max_lcp = np.minimum(suffix_lengths[rows], depth)
    lcp = np.zeros(len(rows), np.int32)
    lcp[1:] = _common_prefix_lengths(rows[:-1], rows[1:], ranks, jumps)
    return MergedSuffixArray(positions[rows], np.minimum(lcp, max_lcp))


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array (empty suffix first) by prefix doubling, re-sorting only ties."""
    n_suffixes = len(text) + 1
    symbols = np.pad(text.astype(np.int64) + 1, (0, _KEY_SYMBOLS))
    keys = np.zeros(n_suffixes, np.int64)
    for shift in range(_KEY_SYMBOLS):
        keys = keys << 9 | symbols[shift : shift + n_suffixes]
    suffix_array = np.empty(n_suffixes, np.int64)
    rank = np.empty(n_suffixes, np.int64)
    unsorted_rows = suffixes = np.arange(n_suffixes)
    depth = _KEY_SYMBOLS
    while len(unsorted_rows):
        order = np.argsort(keys)
        suffix_array[unsorted_rows] = suffixes = suffixes[order]
        is_run_start = run_start_mask(keys[order])
        rank[suffixes] = np.maximum.accumulate(unsorted_rows * is_run_start)
        tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        unsorted_rows = unsorted_rows[tied]
        suffixes = suffixes[tied]
        keys = rank[suffixes] * n_suffixes + rank[suffixes + depth]
        depth *= 2
    return suffix_array


def _first_column(
    shard: BurrowsWheelerTransform, row_offset: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's first symbol (0 is the end marker) and successor (inverse LF mapping)."""
    last_column = np.insert(
        np.frombuffer(shard.last, np.uint8).astype(np.uint16) + 1, shard.primary, 0
    )
    successor = np.argsort(last_column, kind="stable")
    return last_column[successor], (successor + row_offset).astype(np.int32)


def _rows_in_text_order(
    primary_row: int, length: int, jumps: Sequence[np.ndarray]
) -> np.ndarray:
    """Return a text's rows, longest suffix first. ``jumps[i]`` advances by ``2 ** i`` bytes."""
    rows = np.array([primary_row])
    for jump in jumps[:-1]:
        rows = np.concatenate((rows, jump[rows]))
    chunks = [rows]
    while len(chunks) * len(rows) < length:
        chunks.append(jumps[-1][chunks[-1]])
    return np.concatenate(chunks)[:length]


def _common_prefix_lengths(
    left: np.ndarray,
    right: np.ndarray,
    ranks: Sequence[np.ndarray],
    jumps: Sequence[np.ndarray],
) -> np.ndarray:
    """Compute the LCP length of each pair of rows from their ranks in each doubling pass."""
    lcp = np.full(len(left), 1 << (len(ranks) - 1), np.int32)
    mismatched = np.flatnonzero(ranks[-1].take(left) != ranks[-1].take(right))
    left = left[mismatched]
    right = right[mismatched]
    match_lengths = np.zeros(len(mismatched), np.int32)
    for level in reversed(range(len(ranks) - 1)):
        tied = np.flatnonzero(ranks[level].take(left) == ranks[level].take(right))
        match_lengths[tied] += 1 << level
        left[tied], right[tied] = jumps[level][left[tied]], jumps[level][right[tied]]
    lcp[mismatched] = match_lengths
    return lcp
