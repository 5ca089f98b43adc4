"""Detect license names and notices using a positional index of their rarest words.

The first pass over the corpus computes the IDF of each template word. The second looks up a
document's rarest license words in the index, and each posting yields a candidate start position for
a template. The remaining template words are checked at their relative offsets, and key phrases must
match exactly.
"""

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barspark.llm.arrays import run_start_mask
from barspark.llm.batches import (
    Words,
    build_byte_mask,
    map_texts,
    build_struct_list_array,
    split_words,
)
from barspark.llm.license_templates import LICENSE_NAMES, LICENSE_NOTICES
from barspark.llm.rows import select_texts
from barspark.llm.term_rarity import inverse_document_frequencies

_WORD_BYTES = build_byte_mask(
    (string.digits + string.ascii_lowercase).encode() + bytes(range(128, 256))
)


@dataclass(frozen=True)
class Template:
    """A license template as lowercase words, with the word range of each key phrase."""

    label: str
    words: tuple[str, ...]
    key_phrases: tuple[range, ...]

    @classmethod
    def parse(cls, label: str, text: str) -> "Template":
        """Parse template text, which must contain at least one key phrase in square brackets."""
        parts = _tokenize(pa.array(re.split(r"[\[\]]", text)))
        key_phrases = tuple(map(range, parts.bounds[1::2], parts.bounds[2::2]))
        if not key_phrases or not all(key_phrases):
            raise ValueError(
                f"the template for {label} needs key phrases in square brackets"
            )
        return cls(label, tuple(parts.values.to_pylist()), key_phrases)


class _IndexedTemplate(NamedTuple):
    """A template's word IDs, normalized IDF weights, posting offsets and key phrase ranges."""

    words: np.ndarray
    shares: np.ndarray
    postings: np.ndarray
    key_phrases: tuple[range, ...]


def scan_licenses(
    docs: DataFrame,
    template_specs: Sequence[tuple[str, str]] = LICENSE_NAMES + LICENSE_NOTICES,
    min_coverage: float = 0.6,
    slop: int = 3,
) -> DataFrame:
    """Find all matches of the ``(label, text)`` templates in ``template_specs``.

    A match requires all key phrases, and words covering at least ``min_coverage`` of the template's
    total IDF, each within ``slop`` words of its expected position. Returns ``doc_id``, ``n_words``,
    the sorted ``labels``, the highest ``score``, and ``matches`` ordered by position. Each match
    has the ``template`` index, its ``label``, the ``word`` position of its first key phrase, and a
    ``score`` from 0 to 1 (the coverage, discounted for very short templates).

    Words are runs of digits, letters and non-ASCII characters; only ASCII letters are lowercased.
    Each input row produces one output row, even with a null or duplicate ID. Null text is treated
    as empty and scores 0. Long texts are not truncated. Other columns are ignored. Empty input
    produces empty output.
    """
    templates = [Template.parse(*spec) for spec in template_specs]
    vocabulary = pa.array(
        sorted({word for template in templates for word in template.words})
    )
    labels = pa.array([template.label for template in templates])
    gap = max(len(template.words) for template in templates) + 2 * slop

    def extract_license_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = _tokenize(texts)
        positions, word_ids = _lookup_words(words, vocabulary)
        return words.text_of(positions), word_ids

    idf = inverse_document_frequencies(
        select_texts(docs), extract_license_words, len(vocabulary)
    )
    indexed_templates = [
        _index_template(template, vocabulary, idf, min_coverage)
        for template in templates
    ]

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            words = _tokenize(batch["text"])
            # Insert a position gap between texts so that a match cannot span two documents.
            text_starts = words.bounds + gap * np.arange(len(words.bounds))
            index = _build_positional_index(words, vocabulary, gap)
            results = [
                _match_template(template, index, min_coverage, slop)
                for template in indexed_templates
            ]
            template_ids = np.repeat(
                np.arange(len(indexed_templates)),
                [len(starts) for starts, _ in results],
            )
            starts, scores = map(np.concatenate, zip(*results))
            order = starts.argsort(kind="stable")
            starts, scores, template_ids = (
                starts[order],
                scores[order],
                template_ids[order],
            )
            bounds = np.searchsorted(starts, text_starts)
            offsets = starts - np.repeat(text_starts[:-1], np.diff(bounds))
            label = labels.take(template_ids)
            matches = build_struct_list_array(
                bounds, template=template_ids, label=label, word=offsets, score=scores
            )
            yield batch["doc_id"], np.diff(words.bounds), matches

    scanned = map_texts(
        select_texts(docs),
        scan_batches,
        "doc_id long, n_words long, "
        "matches array<struct<template int, label string, word long, score double>>",
    )
    return scanned.withColumns(
        {
            "labels": F.sort_array(F.array_distinct("matches.label")),
            "score": F.zeroifnull(F.array_max("matches.score")),
        }
    )


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), _WORD_BYTES)


def _lookup_words(words: Words, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and vocabulary IDs of in-vocabulary words."""
    word_ids = pc.index_in(words.values, vocabulary).fill_null(-1).to_numpy()
    positions = np.flatnonzero(word_ids >= 0)
    return positions, word_ids[positions]


def _build_positional_index(
    words: Words, vocabulary: pa.Array, gap: int
) -> list[np.ndarray]:
    """Return the sorted positions of each vocabulary word, with ``gap`` positions between texts."""
    positions, word_ids = _lookup_words(words, vocabulary)
    positions_by_word = (positions + gap * words.text_of(positions))[
        word_ids.argsort(kind="stable")
    ]
    return np.split(
        positions_by_word,
        np.bincount(word_ids, minlength=len(vocabulary)).cumsum()[:-1],
    )


def _index_template(
    template: Template, vocabulary: pa.Array, idf: np.ndarray, min_coverage: float
) -> _IndexedTemplate:
    """Index a template's rarest words until the rest cannot reach ``min_coverage`` on their own."""
    word_ids = pc.index_in(pa.array(template.words), vocabulary).to_numpy()
    weights = idf[word_ids] / idf[word_ids].sum()
    rarest_first = np.argsort(-weights, kind="stable")
    remaining_weight = np.cumsum(weights[rarest_first][::-1])[::-1]
    postings = rarest_first[remaining_weight.round(9) >= min_coverage]
    return _IndexedTemplate(word_ids, weights, postings, template.key_phrases)


def _match_template(
    template: _IndexedTemplate,
    index: Sequence[np.ndarray],
    min_coverage: float,
    slop: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position of each match's first key phrase and the best score at that position."""
    positions = [index[word_id] for word_id in template.words]
    starts = np.unique(
        np.concatenate([positions[offset] - offset for offset in template.postings])
    )
    coverage = np.zeros(len(starts))
    if not len(starts):
        return starts, coverage
    for offset, weight in enumerate(template.shares):
        coverage += weight * (
            np.abs(_distance_to_nearest(positions[offset], starts + offset)) <= slop
        )
    is_match = coverage.round(9) >= min_coverage
    shifts = [
        _distance_to_nearest(_find_phrase_starts(positions, phrase), starts)
        for phrase in template.key_phrases
    ]
    is_match &= (np.abs(shifts) <= slop).all(axis=0)
    match_starts = (
        starts[is_match] + shifts[0][is_match] + template.key_phrases[0].start
    )
    scores = coverage[is_match].round(9) * (1 - 0.5 ** len(positions))
    order = np.lexsort((-scores, match_starts))
    best = order[run_start_mask(match_starts[order])]
    return match_starts[best], scores[best]


def _find_phrase_starts(positions: Sequence[np.ndarray], phrase: range) -> np.ndarray:
    """Return the template start positions at which every word of ``phrase`` matches exactly."""
    starts = positions[phrase.start] - phrase.start
    for offset in phrase[1:]:
        starts = starts[_distance_to_nearest(positions[offset], starts + offset) == 0]
    return starts


def _distance_to_nearest(positions: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return signed distances from ``expected`` to the nearest of the sorted ``positions``."""
    sentinel = np.iinfo(np.int64).max // 2
    padded = np.concatenate(([-sentinel], positions, [sentinel]))
    next_index = np.searchsorted(padded, expected)
    before = padded[next_index - 1] - expected
    after = padded[next_index] - expected
    return np.where(after <= -before, after, before)
