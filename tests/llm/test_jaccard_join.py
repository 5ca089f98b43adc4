"""Test the Jaccard join against brute force, and Bayesian pruning against its definition."""

import numpy as np
import pyarrow as pa
import pytest

from barspark.llm import minhash
from barspark.llm.jaccard_join import cluster_by_jaccard
from barspark.llm.minhash import JaccardConfig
from tests.llm import plain
from tests.llm.corpora import (
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
    with_duplicates_and_null_ids,
)


@pytest.mark.parametrize(
    "search",
    [
        JaccardConfig(),
        JaccardConfig(block_texts=25),
        JaccardConfig(block_shingles=3_000),
    ],
)
def test_clusters_many_near_duplicates_around_threshold(spark, search, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 70)
    base_text = generate_text(1, 120)
    edit_chain = [generate_text(2, 100)]
    for seed in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], seed))
    texts = (
        [replace_random_words(base_text, seed, 1 + seed % 3) for seed in range(80)]
        + [base_text] * 30
        + edit_chain
    )
    texts += [f"{generate_text(seed, 40)} {base_text}" for seed in range(3, 20)]
    expected = plain.jaccard_components(dict(enumerate(texts)))
    assert (
        collect_by_id(cluster_by_jaccard(documents(spark, texts), search)) == expected
    )


def test_handles_edge_case_texts_and_inclusive_threshold(spark):
    long_text = generate_text(1, 150_000)
    words = [f"w{i}" for i in range(14)]
    texts = [
        " ".join(words),
        " ".join(words[:12]),
        " ".join(words[3:]),
        None,
        "",
        " \n",
        "a b",
    ]
    texts += [
        "A\tB",
        "b a",
        "x" * 9,
        "x" * 10,
        "la " * 9,
        "la " * 90,
        long_text,
        replace_random_words(long_text, 1, 99),
    ]
    actual = collect_by_id(
        cluster_by_jaccard(with_duplicates_and_null_ids(documents(spark, texts)))
    )
    assert actual == plain.jaccard_components(dict(enumerate(texts)))
    assert [actual[doc_id][1] for doc_id in range(9)] == [0, 0, 2, 3, 3, 3, 6, 6, 8]


@pytest.mark.parametrize("compared", [20, 100, 200])
def test_pruning_cutoff_matches_posterior_tolerance(compared):
    config = JaccardConfig()
    similarity = np.linspace(0, 1, 200_001)

    def compute_posterior(matches):
        likelihood = similarity**matches * (1 - similarity) ** (compared - matches)
        return likelihood[similarity >= config.threshold].sum() / likelihood.sum()

    min_matches = config.fewest_matches(compared)
    assert (
        compute_posterior(min_matches - 1)
        < config.tolerance
        <= compute_posterior(min_matches)
    )


@pytest.mark.parametrize(("kept_words", "surviving"), [(84, 300), (44, 0)])
def test_minhash_keeps_similar_pairs_and_prunes_dissimilar_pairs(kept_words, surviving):
    texts = [generate_text(seed, 104) for seed in range(300)]
    truncated = [" ".join(text.split()[:kept_words]) for text in texts]
    signatures = minhash.compute_signatures(
        *minhash.shingle_hashes(pa.array(texts + truncated), 5), 200
    )
    assert (signatures[:300] == signatures[300:]).mean() == pytest.approx(
        (kept_words - 4) / 100, abs=0.01
    )
    left, _ = minhash.prune_candidate_pairs(
        signatures, np.arange(300), np.arange(300, 600), JaccardConfig()
    )
    assert len(left) == surviving
