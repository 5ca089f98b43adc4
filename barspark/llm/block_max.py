"""Exact top-k search over sparse vectors with a block-max inverted index.

Examples get sequential IDs and are grouped into blocks. A term's postings within a block form a
*segment*, which stores its maximum weight. These maxima give an upper bound on a query's score in
each block. Blocks are scored in descending order of upper bound, terminating early once no
remaining block can change the result (Ding and Suel, 2011; Mallia et al., 2024).
"""

from typing import NamedTuple

import numpy as np

from barspark.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
    slice_by_size,
)

_BOUNDS_AT_ONCE = 1 << 19


class Sparse(NamedTuple):
    """CSR vectors with positive weights. Vector ``i`` spans entries ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the row index of each entry."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def take(self, rows: np.ndarray) -> "Sparse":
        lengths = np.diff(self.bounds)[rows]
        entries = concat_ranges(self.bounds[rows], lengths)
        return Sparse(
            lengths_to_offsets(lengths), self.terms[entries], self.weights[entries]
        )


class BlockMaxIndex(NamedTuple):
    """Postings sorted by term and example ID. Segments are keyed by ``term * n_blocks + block``."""

    block_size: int
    n_blocks: int
    segment_keys: np.ndarray
    segment_maxima: np.ndarray
    segment_bounds: np.ndarray
    examples: np.ndarray
    weights: np.ndarray


def build_index(vectors: Sparse, block_size: int = 64) -> BlockMaxIndex:
    """Index vectors by row number. Upper bounds are tight when adjacent vectors are similar."""
    n_blocks = (len(vectors.bounds) - 1) // block_size + 1
    order = np.argsort(vectors.terms, kind="stable")
    examples = vectors.owners()[order].astype(np.int32)
    weights = vectors.weights[order]
    keys = vectors.terms[order].astype(np.int64) * n_blocks + examples // block_size
    bounds = run_bounds(keys)
    maxima = np.maximum.reduceat(weights, bounds[:-1])
    return BlockMaxIndex(
        block_size, n_blocks, keys[bounds[:-1]], maxima, bounds, examples, weights
    )


def search_top_k(
    index: BlockMaxIndex, queries: Sparse, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the IDs and dot-product scores of the top ``k`` examples for each query.

    Ties are broken by lowest ID. If fewer than ``k`` examples share a term with the query, the row
    is padded with ID -1 and score 0.
    """
    n_terms = np.diff(queries.bounds)
    examples = np.full((len(n_terms), k), -1)
    scores = np.zeros((len(n_terms), k))
    nonempty = np.flatnonzero(n_terms)
    for chunk in slice_by_size(
        n_terms[nonempty] * max(index.n_blocks, index.block_size), _BOUNDS_AT_ONCE
    ):
        rows = nonempty[chunk]
        examples[rows], scores[rows] = _search(index, queries.take(rows), k)
    return examples, scores


def _search(
    index: BlockMaxIndex, queries: Sparse, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Score one block per active query per iteration, in descending order of upper bound."""
    upper_bounds = _block_upper_bounds(index, queries)
    examples = np.full((len(upper_bounds), k), -1)
    scores = np.zeros((len(upper_bounds), k))
    active = np.arange(len(upper_bounds))
    for next_block in np.argsort(-upper_bounds, axis=1).T:
        upper_bound = upper_bounds[active, next_block[active]]
        active = active[(upper_bound > 0) & (upper_bound >= scores[active, -1])]
        if not len(active):
            break
        candidate_scores = _block_scores(
            index, queries.take(active), next_block[active]
        )
        can_improve = candidate_scores.max(axis=1) >= scores[active, -1]
        rows = active[can_improve]
        block_examples = next_block[rows, None] * index.block_size + np.arange(
            index.block_size
        )
        candidates = np.hstack((examples[rows], block_examples))
        candidate_scores = np.hstack((scores[rows], candidate_scores[can_improve]))
        top_k = np.lexsort((candidates, -candidate_scores))[:, :k]
        examples[rows] = np.take_along_axis(candidates, top_k, axis=1)
        scores[rows] = np.take_along_axis(candidate_scores, top_k, axis=1)
    return examples, scores


def _block_upper_bounds(index: BlockMaxIndex, queries: Sparse) -> np.ndarray:
    """Compute an upper bound on each query's score in each block."""
    start, stop = np.searchsorted(
        index.segment_keys, (queries.terms + [[0], [1]]) * index.n_blocks
    )
    segments = concat_ranges(start, stop - start)
    blocks = index.segment_keys[segments] % index.n_blocks
    return _accumulate_scores(
        queries, stop - start, blocks, index.segment_maxima[segments], index.n_blocks
    )


def _block_scores(
    index: BlockMaxIndex, queries: Sparse, blocks: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each query ``i`` with every example in ``blocks[i]``."""
    keys = queries.terms.astype(np.int64) * index.n_blocks + blocks[queries.owners()]
    start, stop = index.segment_bounds[
        np.searchsorted(index.segment_keys, [keys, keys + 1])
    ]
    postings = concat_ranges(start, stop - start)
    slots = index.examples[postings] % index.block_size
    return _accumulate_scores(
        queries, stop - start, slots, index.weights[postings], index.block_size
    )


def _accumulate_scores(
    queries: Sparse,
    counts: np.ndarray,
    columns: np.ndarray,
    weights: np.ndarray,
    width: int,
) -> np.ndarray:
    """Scatter-add weight products into a score matrix with one row per query.

    Query entry ``i`` is paired with the next ``counts[i]`` values of ``columns`` and ``weights``.
    """
    n_queries = len(queries.bounds) - 1
    flat_indices = np.repeat(queries.owners() * width, counts) + columns
    products = np.repeat(queries.weights, counts) * weights
    return np.bincount(flat_indices, products, n_queries * width).reshape(
        n_queries, width
    )
