"""Word shingling, MinHash signatures, and Bayesian pruning of candidate pairs."""

from dataclasses import dataclass
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barspark.llm.arrays import (
    odd_constants,
    lengths_to_offsets,
    run_start_mask,
    concat_ranges,
    hash64,
    slice_by_size,
)
from barspark.llm.batches import build_byte_mask, strings_to_buffer, split_words

_WORD_BYTES = ~build_byte_mask(b" \t\n\v\f\r")

# Limits the number of 64-bit words of the shingle bitsets compared per batch.
_WORDS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class JaccardConfig:
    """Similarity and recall settings for near-duplicate detection with MinHash LSH.

    Two texts form a candidate pair when all ``band_rows`` values match in any of their ``bands``.
    Signatures are then compared ``step`` values at a time, and a pair is pruned once its
    probability of reaching ``threshold`` falls below ``tolerance``. With the defaults, the false
    negative rate at the threshold is under one in a million. The block sizes only affect how the
    work is partitioned.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    band_rows: int = 5
    step: int = 20
    tolerance: float = 1e-7
    block_texts: int = 1024
    block_shingles: int = 400_000

    @property
    def n_hashes(self) -> int:
        return self.bands * self.band_rows

    def fewest_matches(self, n_compared: int) -> int:
        """Return the minimum matches among ``n_compared`` values for a pair to survive pruning.

        Under a uniform prior, the similarity after m matches out of n is Beta(m + 1, n - m + 1).
        Its tail above the threshold equals the CDF of Binomial(n + 1, threshold) at m.
        """
        trials, p = n_compared + 1, self.threshold
        pmf = (
            comb(trials, m) * p**m * (1 - p) ** (trials - m) for m in range(n_compared)
        )
        return sum(posterior < self.tolerance for posterior in accumulate(pmf))


def shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of the lowercased word shingles, and each text's offsets into them.

    A text with fewer than ``shingle_words`` words, even none, yields one shingle of all its words.
    """
    words = split_words(pc.utf8_lower(texts), _WORD_BYTES)
    n_words = np.diff(words.bounds)
    starts = lengths_to_offsets(n_words + shingle_words)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = _hash_words(words.values)
    n_windows = len(padded) - shingle_words + 1
    weights = enumerate(odd_constants(shingle_words, family=3))
    sums = sum(padded[i : i + n_windows] * weight for i, weight in weights)
    n_shingles = np.maximum(n_words - shingle_words + 1, 1)
    return hash64(sums[concat_ranges(starts[:-1], n_shingles)]), lengths_to_offsets(
        n_shingles
    )


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Return each text's MinHash signature: the low 16 bits of its minimum per permutation."""
    values = shingles.astype(np.uint32)
    permuted = np.empty_like(values)
    signatures = np.empty((len(offsets) - 1, n_hashes), np.uint16)
    factors, shifts = (
        odd_constants(n_hashes, family).astype(np.uint32) for family in (4, 5)
    )
    for column, (factor, shift) in enumerate(zip(factors, shifts)):
        np.multiply(values, factor, out=permuted)
        permuted += shift
        signatures[:, column] = np.minimum.reduceat(permuted, offsets[:-1])
    return signatures


def band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Return the LSH bucket key for each band of each signature."""
    banded = signatures.reshape(len(signatures), bands, -1)
    return (banded * odd_constants(banded.shape[2], family=6)).sum(axis=2)


def prune_candidate_pairs(
    signatures: np.ndarray, left: np.ndarray, right: np.ndarray, config: JaccardConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that pass the Bayesian test at every step (Satuluri et al., 2012)."""
    matches = np.zeros(len(left), np.int32)
    for start in range(0, config.n_hashes, config.step):
        values = signatures[:, start : start + config.step]
        matches += np.count_nonzero(values[left] == values[right], axis=1)
        keep_mask = matches >= config.fewest_matches(start + values.shape[1])
        left = left[keep_mask]
        right = right[keep_mask]
        matches = matches[keep_mask]
    return left, right


def exact_jaccard(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact Jaccard similarity of text pairs, with shingles delimited by ``offsets``.

    Each text is encoded as a bitset over the shingles that occur in more than one text.
    """
    n_texts = len(offsets) - 1
    hashes = shingles[offsets[0] : offsets[-1]]
    order = np.argsort(hashes, kind="stable")
    sorted_hashes = hashes[order]
    text_ids = np.repeat(np.arange(n_texts), np.diff(offsets))[order]
    is_distinct = run_start_mask(sorted_hashes, text_ids)
    is_run_start = run_start_mask(sorted_hashes[is_distinct])
    text_ids = text_ids[is_distinct]
    sizes = np.bincount(text_ids, minlength=n_texts)
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    bit_idx = np.cumsum(is_run_start[is_shared])
    bitsets = np.zeros((n_texts, bit_idx.max(initial=0) // 64 + 1), np.uint64)
    np.add.at(
        bitsets,
        (text_ids[is_shared], bit_idx // 64),
        1 << (bit_idx % 64).astype(np.uint64),
    )
    overlap = np.empty(len(left), np.int64)
    for batch in slice_by_size(np.full(len(left), bitsets.shape[1]), _WORDS_PER_BATCH):
        overlap[batch] = np.bitwise_count(
            bitsets[left[batch]] & bitsets[right[batch]]
        ).sum(axis=1)
    return overlap / (sizes[left] + sizes[right] - overlap)


def _hash_words(words: pa.Array) -> np.ndarray:
    """Hash each word eight bytes at a time."""
    data, offsets = strings_to_buffer(words)
    lengths = np.diff(offsets)
    n_lanes = (lengths + 7) // 8
    lane_offsets = 8 * concat_ranges(np.zeros_like(n_lanes), n_lanes)
    remaining = np.repeat(lengths, n_lanes) - lane_offsets
    uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    lanes = uint64_view[np.repeat(offsets[:-1], n_lanes) + lane_offsets]
    lanes <<= (8 * np.maximum(8 - remaining, 0)).astype(np.uint64)
    return np.add.reduceat(
        hash64(lanes + hash64(remaining)), lengths_to_offsets(n_lanes)[:-1]
    )
