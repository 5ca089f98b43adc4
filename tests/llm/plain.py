"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from collections.abc import Callable, Mapping
from itertools import combinations


def brute_force_components(
    items: Mapping, has_edge: Callable
) -> dict[int, tuple[int, int, bool]]:
    """Compare all pairs and map each ID to (degree, minimum ID in its component, is minimum)."""
    degrees = Counter()
    components = {node: {node} for node in items}
    for left, right in combinations(items, 2):
        if has_edge(items[left], items[right]):
            degrees.update((left, right))
            if components[left] is not components[right]:
                merged = components[left] | components[right]
                components.update(dict.fromkeys(merged, merged))
    return {
        node: (degrees[node], min(members), node == min(members))
        for node, members in components.items()
    }


def shingles(text: str | None, length: int = 5) -> set[tuple]:
    words = (text or "").lower().encode().split()
    return {
        tuple(words[i : i + length]) for i in range(max(len(words) - length + 1, 1))
    }


def jaccard_components(texts: Mapping[int, str | None], threshold: float = 0.8) -> dict:
    def is_similar(left: set, right: set) -> bool:
        intersection_size = len(left & right)
        return (
            intersection_size / (len(left) + len(right) - intersection_size)
            >= threshold
        )

    return brute_force_components(
        {doc_id: shingles(text) for doc_id, text in texts.items()}, is_similar
    )


def remove_repeated_substrings(
    texts: Mapping[int, str | None], window: int
) -> dict[int, tuple[list, bytes]]:
    """Remove all repeated byte windows; return each text's merged spans and remaining bytes."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}

    def hash_windows(data: bytes):
        return (
            hash(data[offset : offset + window])
            for offset in range(len(data) - window + 1)
        )

    counts = Counter(
        window_hash for data in encoded.values() for window_hash in hash_windows(data)
    )
    results = {}
    for doc_id, data in encoded.items():
        removal_mask = bytearray(len(data))
        for offset, window_hash in enumerate(hash_windows(data)):
            if counts[window_hash] > 1:
                removal_mask[offset : offset + window] = b"x" * window
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id] = (
            [match.span() for match in re.finditer(b"x+", removal_mask)],
            remaining,
        )
    return results
