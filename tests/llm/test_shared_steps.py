"""Test cumulative offsets, connected components, ID deduplication, word splitting and batching."""

import os
import random
import re
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barspark.llm.batches import (
    build_byte_mask,
    map_batches,
    split_words,
    align_batches_by_key,
)
from barspark.llm.components import find_connected_components
from barspark.llm.offsets import with_offset
from barspark.llm.rows import deduplicate_by_id
from barspark.runtime.workspace import stage
from tests.llm.corpora import collect_by_id


def test_offsets_accumulate_across_partitions_and_reset_per_key(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(600).select(
        "id", F.greatest(F.col("id") % 6, F.lit(3)).alias("key")
    )
    actual = collect_by_id(
        with_offset(df, ["id"], F.col("id") % 7, stage, within=["key"])
    )
    for key in (3, 4, 5):
        ids = [row_id for row_id in range(600) if max(row_id % 6, 3) == key]
        expected = accumulate((row_id % 7 for row_id in ids[:-1]), initial=0)
        assert [actual[row_id][1] for row_id in ids] == list(expected)


def test_connected_components_of_path_and_star_graphs(spark):
    path_nodes = random.Random(1).sample(range(-50, 50), 100)
    edges = [
        *pairwise(path_nodes),
        *((2000, leaf) for leaf in range(1000, 2000)),
        (70, 70),
    ]
    actual = collect_by_id(
        find_connected_components(
            spark.createDataFrame(edges * 2, "a long, b long"), stage
        )
    )
    expected = dict.fromkeys(range(-49, 50), (-50,)) | dict.fromkeys(
        range(1001, 2001), (1000,)
    )
    assert actual == expected


def test_deduplicate_by_id_is_order_independent(spark):
    rows = [(1, "a"), (1, "b"), (1, None), (2, "c"), (None, "d")]
    forward_result, reversed_result = (
        collect_by_id(
            deduplicate_by_id(
                spark.createDataFrame(input_rows, "doc_id long, text string").coalesce(
                    1
                )
            )
        )
        for input_rows in (rows, rows[::-1])
    )
    assert forward_result == reversed_result
    assert forward_result.keys() == {1, 2}


@settings(deadline=None)
@given(st.lists(st.text("ab é\n", max_size=12), max_size=6))
def test_split_words_respects_document_boundaries(texts):
    words = split_words(
        pa.array(["skipped", *texts], pa.string())[1:], ~build_byte_mask(b" \n")
    )
    actual = [
        words.values[start:stop].to_pylist() for start, stop in pairwise(words.bounds)
    ]
    assert actual == [re.findall(r"[^ \n]+", text) for text in texts]


def test_aligned_batches_do_not_split_key_groups():
    keys = np.repeat([1, 2, 3, 4], [1, 9, 2, 1])
    batches = pa.table({"key": keys}).to_batches(max_chunksize=3)
    batch_keys = [
        batch["key"].to_pylist() for batch in align_batches_by_key(batches, "key")
    ]
    assert sum(batch_keys, []) == keys.tolist()
    assert all(previous[-1] != current[0] for previous, current in pairwise(batch_keys))


def test_worker_releases_freed_memory_after_task(spark):
    def get_rss_mb(pid):
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path(f"/proc/{pid}/status").read_text())[
                    1
                ]
            )
            >> 10
        )

    def allocate_200_mb(batches):
        for _ in batches:
            buffers = [pa.repeat(1, 1 << 17) for _ in range(200)]
            yield [os.getpid()], [get_rss_mb(os.getpid())], [len(buffers)]

    memory_df = map_batches(
        spark.range(1).coalesce(1), allocate_200_mb, "pid long, peak long, mb long"
    )
    ((pid, peak_mb, allocated_mb),) = memory_df.collect()
    assert peak_mb - get_rss_mb(pid) > 0.75 * allocated_mb
