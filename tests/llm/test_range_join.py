"""Test that the range join matches an all-pairs comparison regardless of partitioning."""

import math

import numpy as np
import pytest

from barspark.llm.range_join import cluster_by_cosine, assign_cells
from tests.llm import plain
from tests.llm.corpora import collect_by_id, with_duplicates_and_null_ids


def table(spark, rows):
    rows_with_ids = [(vec_id, *row) for vec_id, row in enumerate(rows)]
    return spark.createDataFrame(
        rows_with_ids, "vec_id long, embedding array<double>, label string"
    )


def normalize_rows(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize(
    ("threshold", "settings"),
    [
        (0.99, {"cell_rows": 10, "tile_rows": 16}),
        (0.93, {"cell_rows": 5, "max_pivots": 2}),
    ],
)
def test_finds_pairs_across_cell_boundaries_and_in_dense_cluster(
    spark, threshold, settings
):
    rng = np.random.default_rng(1)
    dense_cluster = [0, 0, 1] + rng.normal(size=(100, 3)) * rng.choice(
        [0, 0.01, 0.1], (100, 1)
    )
    unit_vectors = normalize_rows(np.vstack([rng.normal(size=(200, 3)), dense_cluster]))
    labels = rng.choice(
        ["hot", "hot", "hot", "cold", "rare"], len(unit_vectors)
    ).tolist()
    rows = list(
        zip(
            (unit_vectors * rng.uniform(0.1, 9, (len(unit_vectors), 1))).tolist(),
            labels,
        )
    )
    expected = plain.brute_force_components(
        dict(enumerate(zip(unit_vectors, labels))),
        lambda a, b: a[1] == b[1] and a[0] @ b[0] >= threshold,
    )
    assert (
        collect_by_id(cluster_by_cosine(table(spark, rows), threshold, **settings))
        == expected
    )


def test_triangle_inequality_prunes_most_cells():
    unit_vectors = normalize_rows(np.random.default_rng(1).normal(size=(2_000, 3)))
    distances = np.linalg.norm(unit_vectors[:, None] - unit_vectors[None, :50], axis=2)
    _, probe_mask = assign_cells(distances, radius=0.05)
    assert probe_mask.sum(axis=1).mean() < 2


def test_invalid_vectors_have_no_matches(spark):
    similar_vectors = [[1.0, 1.0], [1e300, 1e300], [1e-300, 1e-300]]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, math.inf],
    ]
    rows = [
        (vector, "a")
        for vector in similar_vectors + invalid_vectors * 2 + [[1.0, 1.0, 0.0]]
    ]
    rows += [([1.0, 1.0], None)] * 2
    expected = {
        n: (2, 0, n == 0) if n < len(similar_vectors) else (0, n, True)
        for n in range(len(rows))
    }
    assert (
        collect_by_id(
            cluster_by_cosine(
                with_duplicates_and_null_ids(table(spark, rows), "vec_id")
            )
        )
        == expected
    )
