"""Test that k-d tree shards partition metadata space and stay balanced despite ties and groups."""

import math

import pytest
from pyspark.sql import functions as F

from barspark.llm.kd_shards import assign_shards, categorical_coordinate
from tests.llm.corpora import with_duplicates_and_null_ids


def test_partitions_grid_into_squares_regardless_of_axis_scale(spark):
    grid_df = spark.range(256).selectExpr(
        "id AS doc_id", "id % 16 AS x", "id DIV 16 AS y"
    )
    axes = [F.col("x"), F.col("y") * 1024]
    sharded = assign_shards(
        grid_df, F.lit(10), axes, target_bytes=160, carry=["x", "y"]
    ).toPandas()
    assert sorted(sharded.shard.unique()) == list(range(16))
    for _, shard in sharded.groupby("shard"):
        assert (len(shard), shard.x.nunique(), shard.y.nunique()) == (16, 4, 4)
        assert shard.sort_values("doc_id").slot.tolist() == list(range(16))


def test_splits_at_size_weighted_median(spark):
    df = spark.createDataFrame(
        list(enumerate([1, 2, 3, 4, 10])), "doc_id long, bytes long"
    )
    sharded_df = assign_shards(df, F.col("bytes"), [F.col("doc_id")], shards=2).orderBy(
        "doc_id"
    )
    assert [row.shard for row in sharded_df.collect()] == [0, 0, 0, 0, 1]


def test_colocates_small_groups_and_splits_oversized_group(spark):
    values = [None, math.nan, math.inf, -1e308, 1e308, 0.5]
    rows = [
        (n, 10 + n % 7, values[n % 6], ("a", None)[n % 2], str(n // 2))
        for n in range(400)
    ]
    rows += [(400 + n, 20, 0.5, "a", "copies") for n in range(300)]
    rows += [
        (-1, None, 1.0, "b", None),
        (-2, -5, 1.0, "b", None),
        (-3, 40, 1.0, "b", "largest"),
    ]
    schema = "doc_id long, bytes long, x double, kind string, text string"
    docs_df = spark.createDataFrame(rows, schema)
    axes = [F.col("x"), categorical_coordinate("kind")]
    sharded = assign_shards(
        with_duplicates_and_null_ids(docs_df),
        F.col("bytes"),
        axes,
        shards=7,
        group=F.col("text"),
        carry=["text"],
    ).toPandas()
    assert sorted(sharded.doc_id) == list(range(-3, 700))
    sizes = sharded.groupby("shard")["size"].sum()
    shards_per_group = sharded.groupby("text").shard.nunique()
    assert len(sizes) == 7
    assert (sizes - sizes.mean()).abs().max() <= 40
    assert shards_per_group[shards_per_group > 1].index.tolist() == ["copies"]


def test_target_bytes_and_shards_are_mutually_exclusive(spark):
    with pytest.raises(ValueError, match="either"):
        assign_shards(spark.range(1), F.lit(1), [F.col("id")], target_bytes=1, shards=1)
