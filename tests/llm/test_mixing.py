"""Test source targets, quota splitting, block permutation and end-to-end source mixing."""

import math
import random
from dataclasses import replace

import numpy as np
import pytest

from barspark.llm.mixing import (
    MixLayout,
    mix_sources,
    feistel_permute,
    split_quotas,
    with_targets,
)
from tests.llm.corpora import collect_by_id, with_duplicates_and_null_ids


@pytest.mark.parametrize(
    ("budget_share", "expected"),
    [(1.0, [30, 360, 610, 0, 0, 0]), (9.0, [30, 360, 2400, 0, 0, 0])],
)
def test_redistributes_excess_budget_from_capped_sources(spark, budget_share, expected):
    rows = [(10, 3.0), (120, 1.0), (800, 1.0), (70, None), (0, 5.0), (None, math.nan)]
    sources_df = spark.createDataFrame(
        [(source_id, *row) for source_id, row in enumerate(rows)],
        "source long, source_size long, weight double",
    )
    actual = collect_by_id(
        with_targets(sources_df, budget_share).select("source", "target")
    )
    assert [actual[source_id][0] for source_id in range(len(rows))] == pytest.approx(
        expected
    )


def test_split_quotas_preserves_totals_and_matches_shuffle_variance(spark):
    quotas = {"a": 60_000, "b": 29_990, "c": 10, "d": 1}
    quotas_df = spark.createDataFrame(list(quotas.items()), "key string, quota long")
    allocations = split_quotas(quotas_df, 300, seed=1).toPandas().sort_values("first")
    for key, group in allocations.groupby("key"):
        assert [*group["first"], quotas[key]] == [0, *group["count"].cumsum()]
    assert sorted(allocations.groupby("shard")["count"].sum()) == [300] * 299 + [301]
    assert allocations[allocations.key == "a"]["count"].var() == pytest.approx(
        300 * 2 / 9, rel=0.25
    )


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1_000])
def test_feistel_permutation_is_bijective_and_key_dependent(size):
    indices = np.arange(size)
    sizes = np.full(size, size)
    first, second = (
        feistel_permute(indices, sizes, np.full(size, key)) for key in (-5, 2**40)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 16 or (first != second).mean() > 0.7


def test_mix_meets_targets_with_balanced_shuffled_shards(spark):
    rng = random.Random(1)
    layout = MixLayout(block_size=50, shard_size=4_000, min_shards=1)
    sources = ["hot", "hot", None, "", "unwanted"]
    rows = [
        (doc_id, rng.choice(sources), rng.randint(1, 40)) for doc_id in range(2_000)
    ]
    rows += [(-1, "hot", None), (-2, "hot", 0), (-3, "long", 1_000)]
    targets = {"hot": 5_000.0, None: 20_000.5, "": 9_000.0, "long": 2_400.0}
    docs_df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    targets_df = spark.createDataFrame(
        [*targets.items(), ("absent", 9.0)], ["source", "target"]
    )

    def run_mix(input_df, mix_layout):
        sampled = mix_sources(input_df, targets_df, mix_layout).toPandas()
        return sampled.sort_values(["shard", "position"], ignore_index=True)

    mix = run_mix(docs_df, layout)
    assert set(mix.source) == set(targets)
    for source, target in targets.items():
        sizes = {
            doc_id: size
            for doc_id, doc_source, size in rows
            if doc_source == source and size
        }
        sampled = mix[mix.doc_id.isin(sizes)]
        epochs = sampled.doc_id.value_counts().reindex(sizes, fill_value=0)
        assert abs(sampled["size"].sum() - target) <= max(sizes.values()) / 2
        assert epochs.max() - epochs.min() <= 1
    assert mix.shard.nunique() == 10
    for _, shard in mix.groupby("shard"):
        assert shard.position.tolist() == list(range(len(shard)))
        assert 0.4 < shard.source.isna().mean() < 0.8
        assert abs(shard.position.corr(shard.doc_id)) < 0.3
    assert mix.equals(run_mix(with_duplicates_and_null_ids(docs_df), layout))
    assert not mix.equals(run_mix(docs_df, replace(layout, seed=1)))
