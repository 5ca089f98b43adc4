"""Anchors (minimizers): byte-window keys shared by identical windows and most adjacent ones.

A window's anchor is the minimum hash of its ``choices`` equal-length substrings, as in winnowing
(Schleimer et al., 2003). About ``choices / 2`` consecutive windows share an anchor position.
"""

from typing import NamedTuple

import numpy as np

from barspark.llm.arrays import odd_constants, run_start_mask

# Hash this many windows per batch so the arrays fit in the CPU cache.
_STRIDE = 1 << 15

_BYTE_HASHES = odd_constants(256, family=1)
_MULTIPLIERS = odd_constants(32, family=2)


class AnchorRuns(NamedTuple):
    """Runs of windows that share an anchor position, at offsets ``first`` to ``last`` in a text.

    Identical windows have their anchor at the same relative offset, so no run contains duplicates.
    """

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, choices: int
) -> AnchorRuns:
    """Group each text's windows into anchor runs. ``offsets`` delimits the texts in ``data``."""
    n_windows = len(data) - window + 1
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[offsets] = True
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for start in range(0, n_windows, _STRIDE):
        overlap = min(start, 1)
        stop = min(start + _STRIDE, n_windows)
        hashes = _substring_hashes(
            data[start - overlap : stop + window - 1], window - choices + 1
        )
        min_hashes = _sliding_min(hashes, choices)
        is_new_anchor = run_start_mask(min_hashes) | (
            hashes[choices - 1 :] == min_hashes
        )
        positions = np.flatnonzero(is_new_anchor[overlap:] | is_text_start[start:stop])
        starts.append(positions + start)
        anchors.append(min_hashes[positions + overlap])
    first = np.concatenate(starts)
    anchor = np.concatenate(anchors).view(np.int64)
    text_idx = np.searchsorted(offsets, first, "right") - 1
    last = np.minimum(
        np.append(first, n_windows)[1:] - 1, offsets[text_idx + 1] - window
    )
    runs = (text_idx, first - offsets[text_idx], last - offsets[text_idx], anchor)
    return AnchorRuns(*(column[first <= last] for column in runs))


def _doubling_shifts(length: int) -> list[int]:
    """Return the shifts that grow a span from 1 to ``length``, at most doubling it each step."""
    return [
        min(1 << bit, length - (1 << bit)) for bit in range((length - 1).bit_length())
    ]


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    hashes = _BYTE_HASHES.take(data)
    for shift, multiplier in zip(_doubling_shifts(length), _MULTIPLIERS):
        hashes = hashes[:-shift] * multiplier + hashes[shift:]
    return hashes


def _sliding_min(values: np.ndarray, length: int) -> np.ndarray:
    for shift in _doubling_shifts(length):
        values = np.minimum(values[:-shift], values[shift:])
    return values
