"""Test block-max search against exhaustive scoring, and the toxicity model on held-out data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from barspark.llm import block_max
from barspark.llm.arrays import lengths_to_offsets
from barspark.llm.toxicity import ToxicityConfig, fit_toxicity, score_toxicity, tf_idf
from tests.llm.corpora import (
    collect_by_id,
    documents,
    generate_text,
    with_duplicates_and_null_ids,
)

# Synthetic insults used as toxic terms in the tests.
INSULTS = ("zorkish", "zorkling", "blargh", "quux", "snarf")


def to_sparse(matrix):
    rows, terms = matrix.nonzero()
    return block_max.Sparse(
        lengths_to_offsets((matrix > 0).sum(axis=1)), terms, matrix[rows, terms]
    )


def to_dense(vectors, n_terms):
    matrix = np.zeros((len(vectors.bounds) - 1, n_terms))
    matrix[vectors.owners(), vectors.terms] = vectors.weights
    return matrix


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def texts():
    """Generate texts where every fifth is toxic and a few non-toxic ones contain a toxic term."""
    rng = random.Random(1)
    extra_terms = (
        ["snarf"] * (n % 23 == 0) if n % 5 else rng.sample(INSULTS, 3)
        for n in range(500)
    )
    return [
        " ".join([generate_text(doc_id, 60), *terms])
        for doc_id, terms in enumerate(extra_terms)
    ]


@pytest.fixture(scope="module")
def model(spark, texts):
    valid_labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    dirty_labels = [(0, 0), (1, None), (2, 7), (None, 1), (9_999, 1)]
    return fit_toxicity(
        with_duplicates_and_null_ids(documents(spark, texts)),
        labels(spark, valid_labels + dirty_labels),
    )


@pytest.mark.parametrize(("block_size", "k"), [(1, 1), (8, 5), (64, 300)])
def test_top_k_search_is_exact_with_ties(block_size, k):
    rng = np.random.default_rng(1)
    weights = rng.integers(1, 4, (346, 30)) * (rng.random((346, 30)) < 0.1)
    examples, queries = weights[:256], weights[256:]
    index = block_max.build_index(to_sparse(examples / 4), block_size)
    neighbours, scores = block_max.search_top_k(index, to_sparse(queries / 4), k)
    for actual_ids, actual_scores, dot_products in zip(
        neighbours, scores, queries @ examples.T / 16
    ):
        expected_ids = [
            i for i in np.argsort(-dot_products, kind="stable")[:k] if dot_products[i]
        ]
        assert actual_ids.tolist() == expected_ids + [-1] * (k - len(expected_ids))
        assert (
            actual_scores[: len(expected_ids)].tolist()
            == dot_products[expected_ids].tolist()
        )


def test_search_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    scored_blocks = []
    original_block_scores = block_max._block_scores

    def spy_block_scores(index, queries, blocks):
        scored_blocks.extend(blocks)
        return original_block_scores(index, queries, blocks)

    monkeypatch.setattr(block_max, "_block_scores", spy_block_scores)
    index = block_max.build_index(
        to_sparse(np.linspace(0.1, 1, 1_000)[:, None]), block_size=10
    )
    assert block_max.search_top_k(index, to_sparse(np.ones((1, 1))), 3)[0].tolist() == [
        [999, 998, 997]
    ]
    assert scored_blocks == [99]


def test_classifies_held_out_documents_with_calibrated_scores(spark, texts, model):
    scores = collect_by_id(
        score_toxicity(documents(spark, texts), model).select("doc_id", "score")
    )
    held_out_scores = np.array([scores[doc_id][0] for doc_id in range(400, 500)])
    assert ((held_out_scores >= 0.5) == (np.arange(100) % 5 == 0)).all()
    assert held_out_scores.mean() == pytest.approx(0.2, abs=0.02)


def test_evidence_lists_nearest_neighbours(spark, texts, model):
    vectors = to_dense(
        tf_idf(pa.array(texts), model.vocabulary, model.idf), len(model.idf) + 1
    )
    for row in score_toxicity(documents(spark, texts), model).collect():
        cosines = vectors[:400] @ vectors[row.doc_id]
        top_cosines = [
            cosine for cosine in sorted(cosines, reverse=True)[:15] if cosine
        ]
        assert [neighbour.cosine for neighbour in row.evidence] == pytest.approx(
            top_cosines
        )
        assert [
            cosines[neighbour.doc_id] for neighbour in row.evidence
        ] == pytest.approx(top_cosines)
        assert all(
            neighbour.toxic == (neighbour.doc_id % 5 == 0) for neighbour in row.evidence
        )


def test_scores_every_dirty_row_on_full_text(spark, model):
    docs_df = with_duplicates_and_null_ids(
        documents(
            spark, [None, "", generate_text(1, 200_000) + " “ZORKED”, blargh!" * 4_000]
        )
    )
    scores = sorted(row.score for row in score_toxicity(docs_df, model).collect())
    assert len(set(scores)) == 2
    assert [score >= 0.5 for score in scores] == [False] * 6 + [True] * 3


def test_model_respects_size_limits(spark, texts):
    labels_df = labels(spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(500)])
    config = ToxicityConfig(max_examples=200, max_postings=50, max_terms=3)
    small_model = fit_toxicity(documents(spark, texts), labels_df, config)
    assert len(small_model.doc_ids) < 200
    assert 47 < len(small_model.index.examples) <= 50
    assert len(small_model.vocabulary) == 3


@pytest.mark.parametrize(
    ("known", "is_toxic"), [([], False), ([(0, 0)], False), ([(0, 1)], True)]
)
def test_handles_empty_or_single_class_labels(spark, known, is_toxic):
    docs_df = documents(spark, ["some text", None])
    scores = score_toxicity(
        docs_df, fit_toxicity(docs_df, labels(spark, known))
    ).collect()
    assert [row.score >= 0.5 for row in scores] == [is_toxic] * 2
