"""Test SimHash fingerprints and Hamming distance search against brute-force references."""

import random
import re
import string
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from barspark.llm import simhash
from barspark.runtime.workspace import stage
from tests.llm import plain
from tests.llm.corpora import (
    collect_by_id,
    documents,
    generate_text,
    with_duplicates_and_null_ids,
)

# The seed used by Spark's xxhash64.
SEED = 42


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text):
    votes = [0] * 64
    terms = re.split(
        f"[\\s{re.escape(string.punctuation)}]+", (text or "").lower(), flags=re.ASCII
    )
    for term, frequency in Counter(terms).items():
        length = min(len(term), 12)
        term_hash = xxh64_intdigest(term.encode(), SEED) % 2**56
        rehashed = xxh64_intdigest(term_hash.to_bytes(8, "little"), SEED)
        for bit in range(64):
            votes[bit] += (
                length
                * min(frequency.bit_length(), 4)
                * (1 if rehashed >> bit & 1 else -1)
            )
    return to_signed_int64(sum(1 << bit for bit in range(64) if votes[bit] > 0))


@pytest.fixture(scope="module")
def clustered():
    rng = random.Random(1)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    bit_flips = (rng.sample(range(64), rng.randint(0, 4)) for _ in range(300))
    return [
        to_signed_int64(rng.choice(centres) ^ sum(1 << bit for bit in bits))
        for bits in bit_flips
    ]


def make_fingerprints_df(spark, fingerprints):
    return spark.createDataFrame(
        list(enumerate(fingerprints)), "doc_id long, fingerprint long"
    )


def test_fingerprints_match_weighted_majority_vote(spark):
    texts = [None, "", " ...", "one", "One!", "tie two", "la " * 20 + "lo", "x" * 99]
    texts += [generate_text(1, 300), generate_text(2, 60_000)]
    actual = collect_by_id(
        simhash.compute_fingerprints(
            with_duplicates_and_null_ids(documents(spark, texts))
        )
    )
    assert actual == {
        doc_id: (reference_fingerprint(text),) for doc_id, text in enumerate(texts)
    }
    assert actual[0] == actual[1] == actual[2] == (0,)


@pytest.mark.parametrize(
    ("radius", "blocks", "tile_rows"), [(3, 6, 2048), (3, 4, 5), (5, 7, 20)]
)
def test_finds_each_pair_within_radius_once(
    spark, clustered, radius, blocks, tile_rows
):
    actual_df = simhash.find_hamming_pairs(
        make_fingerprints_df(spark, [*clustered, None]),
        stage,
        radius,
        blocks,
        tile_rows,
    )
    pairs = (
        (*pair, distance(*pair)) for pair in combinations(sorted(set(clustered)), 2)
    )
    assert sorted(actual_df.collect()) == [pair for pair in pairs if pair[2] <= radius]


def test_clustering_counts_duplicates_and_keeps_nulls_as_singletons(spark, clustered):
    fingerprints = [*clustered, *clustered[:1] * 150, None, None]
    expected = plain.brute_force_components(
        dict(enumerate(fingerprints)),
        lambda a, b: None not in (a, b) and distance(a, b) <= 3,
    )
    actual = collect_by_id(
        simhash.cluster_by_hamming(
            with_duplicates_and_null_ids(make_fingerprints_df(spark, fingerprints))
        ).drop("fingerprint")
    )
    assert actual == {doc_id: result[:2] for doc_id, result in expected.items()}
