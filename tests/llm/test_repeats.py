"""Test BWT merging against a naive suffix sort, and substring deduplication against brute force."""

from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barspark.llm import anchors, bwt, repeats
from barspark.llm.arrays import lengths_to_offsets
from barspark.llm.repeats import SubstringDedupConfig, remove_duplicate_substrings
from tests.llm import plain
from tests.llm.corpora import (
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
    with_duplicates_and_null_ids,
)

SHARDS = st.lists(
    st.lists(st.sampled_from([0, 1, 255]), max_size=60).map(bytes),
    min_size=1,
    max_size=4,
)


def run_remove_repeats(df, config=SubstringDedupConfig()):
    return collect_by_id(
        remove_duplicate_substrings(df, config).select("doc_id", "spans", "kept")
    )


def test_bwt_matches_known_example():
    assert bwt.transform(np.frombuffer(b"banana", np.uint8)) == (b"annbaa", 4)


@settings(deadline=None, max_examples=300)
@given(SHARDS, st.integers(1, 70))
def test_bwt_merge_matches_naive_suffix_sort(shards, depth):
    merged = bwt.merge(
        [bwt.transform(np.frombuffer(text, np.uint8)) for text in shards], depth
    )
    prefixes = [
        text[offset : offset + depth] for text in shards for offset in range(len(text))
    ]
    actual = [prefixes[position] for position in merged.positions]
    assert sorted(merged.positions) == list(range(len(prefixes)))
    assert actual == sorted(prefixes)
    assert merged.common.tolist() == [
        len(commonprefix(pair)) for pair in zip([b"", *actual], actual)
    ]


@pytest.mark.parametrize("choices", [1, 5, 12])
def test_identical_windows_have_same_anchor_and_separate_runs(choices, monkeypatch):
    monkeypatch.setattr(anchors, "_STRIDE", 50)
    lengths = [300, 0, 11, 12, 900]
    data = np.random.default_rng(1).integers(0, 2, 1223, np.uint8)
    offsets = lengths_to_offsets(lengths)
    anchor_by_window, covered_positions = {}, []
    for text_idx, first, last, anchor in zip(
        *anchors.find_anchor_runs(data, offsets, 12, choices)
    ):
        windows = [
            data[offsets[text_idx] + pos :][:12].tobytes()
            for pos in range(first, last + 1)
        ]
        assert len(set(windows)) == len(windows)
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
        covered_positions += [(text_idx, pos) for pos in range(first, last + 1)]
    assert covered_positions == [
        (text_idx, pos)
        for text_idx, size in enumerate(lengths)
        for pos in range(size - 11)
    ]


def test_handles_edge_case_texts_duplicates_and_null_ids(spark):
    unique_texts = [np.random.default_rng(seed).bytes(100).hex() for seed in range(3)]
    long_text = generate_text(1, 60_000)
    texts = [
        None,
        "",
        "tiny",
        "tiny",
        "a" * 200,
        "b" * 201,
        "xy" * 4_000,
        long_text,
        replace_random_words(long_text, 1, 9),
    ]
    texts += [
        f"<{unique_texts[0]}>",
        f"[{unique_texts[0]}]",
        f"<{unique_texts[1][1:]}>",
        f"[{unique_texts[1][1:]}]",
    ]
    texts += [
        unique_texts[2],
        generate_text(2, 50) + unique_texts[2][:100],
        unique_texts[2][100:] + generate_text(3, 50),
    ]
    texts += [generate_text(4, 60)] * 2 + [
        f"{generate_text(4, 40)}!",
        f"{generate_text(5, 40)} and {generate_text(5, 40)}",
    ]
    actual = run_remove_repeats(with_duplicates_and_null_ids(documents(spark, texts)))
    assert actual == plain.remove_repeated_substrings(dict(enumerate(texts)), 200)
    assert [len(actual[doc_id][1]) for doc_id in (4, 5, 9, 11, 13)] == [
        200,
        0,
        2,
        201,
        200,
    ]


def test_frequent_passage_does_not_skew_group_sizes(spark, monkeypatch):
    passage = generate_text(0, 45)
    group_sizes = []
    original_merged_repeats = repeats._merged_repeats

    def record_group_sizes(shards, window):
        sizes_df = shards.groupBy("group").agg(F.sum(F.length("last")))
        group_sizes.extend(size for _, size in sizes_df.collect())
        return original_merged_repeats(shards, window)

    monkeypatch.setattr(repeats, "_merged_repeats", record_group_sizes)
    texts = [
        f"{generate_text(seed, 30)} {passage} {generate_text(1000 + seed, 30)}"
        for seed in range(1, 400)
    ]
    actual = run_remove_repeats(
        documents(spark, texts),
        SubstringDedupConfig(group_bytes=10_000, crowded_above=40),
    )
    assert actual == plain.remove_repeated_substrings(dict(enumerate(texts)), 200)
    assert max(group_sizes) < 200 * len(texts) / 2


def test_short_windows_over_a_small_alphabet(spark):
    rng = np.random.default_rng(2)
    texts = ["".join(rng.choice([*"abc"], rng.integers(0, 200))) for _ in range(30)]
    config = SubstringDedupConfig(window=9, group_bytes=2_000, shards_per_group=3)
    expected = plain.remove_repeated_substrings(dict(enumerate(texts)), config.window)
    assert run_remove_repeats(documents(spark, texts), config) == expected


def test_respects_utf8_boundaries_and_preserves_other_columns(spark):
    docs_df = documents(spark, ["1é repeated é1", "2ĩ repeated è2"]).withColumn(
        "id", F.lit("mine")
    )
    deduped_df = remove_duplicate_substrings(
        docs_df, SubstringDedupConfig(window=10), whole_characters=True
    )
    assert collect_by_id(deduped_df.select("doc_id", "id", "kept")) == {
        0: ("mine", b"11"),
        1: ("mine", b"22"),
    }
