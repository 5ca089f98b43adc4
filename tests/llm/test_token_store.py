"""Test that token IDs round-trip through plane files and match the tokenizers library."""

import io
import os
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barspark.llm import tokenizer
from barspark.llm.plane_file import PlaneLayout, PlaneReader, PlaneWriter
from barspark.llm.token_store import read_tokens, write_tokens
from tests.llm.corpora import (
    collect_by_id,
    documents,
    generate_text,
    with_duplicates_and_null_ids,
)

WHITESPACE_CHARS = " \n\t\r\x1f\x85\xa0\N{EM SPACE}\N{IDEOGRAPHIC SPACE}"
EDGE_CASE_FRAGMENTS = [
    *"aZ7é語😀'.,!|<>\x00",
    *WHITESPACE_CHARS,
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
]
EDGE_CASE_TEXTS = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map(
    "".join
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder(request):
    return tokenizer.Encoder(
        Path(os.environ["TOKENIZER_DIR"], request.param).read_text()
    )


def make_plane_file(layout, *token_ids_per_doc):
    file = io.BytesIO()
    writer = PlaneWriter(file, layout)
    for doc_id, ids in enumerate(token_ids_per_doc):
        writer.append(np.array([doc_id]), np.array([len(ids)]), ids)
    writer.finish()
    return file


@settings(deadline=None, max_examples=1_000)
@example(["\n\n<|endoftext|>", "\n\n", "a"])
@given(st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=4))
def test_piecewise_encoding_matches_full_text_encoding(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == expected
    assert encoder.count(pa.array(texts)).tolist() == list(map(len, expected))


def test_encoding_is_correct_after_full_cache_resets(encoder, monkeypatch):
    monkeypatch.setattr(tokenizer, "_REMEMBERED_IDS", 10)
    for text in (generate_text(1, 50), generate_text(2, 50), generate_text(1, 50)):
        expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(pa.array([text]))[0].tolist() == expected


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("id_bytes", [2, 4])
def test_reads_arbitrary_token_ranges(id_bytes, plane_bits):
    ids = np.random.default_rng(1).integers(0, 256**id_bytes, 100, dtype=np.uint32)
    reader = PlaneReader(
        make_plane_file(PlaneLayout(13, id_bytes, plane_bits), ids[:60], ids[60:])
    )
    assert reader.bounds.tolist() == [0, 60, 100]
    for start, stop in [
        (0, 100),
        (0, 0),
        (13, 26),
        (12, 27),
        (99, 100),
        (100, 100),
        (95, 200),
    ]:
        assert reader.tokens(start, stop).tolist() == ids[start:stop].tolist()


def test_all_zero_planes_add_negligible_size():
    ids = np.random.default_rng(1).integers(0, 8, 80_000, dtype=np.uint32)
    assert (
        len(make_plane_file(PlaneLayout(1 << 16, 4, 1), ids).getvalue())
        < 1.1 * 3 * len(ids) / 8
    )


def test_corruption_is_detected_and_isolated_to_its_chunk():
    ids = np.random.default_rng(1).integers(0, 50_000, 2_000, dtype=np.uint32)
    data = bytearray(make_plane_file(PlaneLayout(1_000, 2, 8), ids).getvalue())
    # Simulate corruption: first a flipped byte, then a truncated file.
    data[100] ^= 0xFF
    reader = PlaneReader(io.BytesIO(data))
    assert reader.tokens(1_000, 2_000).tolist() == ids[1_000:].tolist()
    with pytest.raises(zstandard.ZstdError):
        reader.tokens(0, 1)
    with pytest.raises(ValueError, match="complete"):
        PlaneReader(io.BytesIO(data[:-1]))


def test_dirty_input_produces_contiguous_token_stream_across_files(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = [
        None,
        "",
        generate_text(0, 40_000),
        *(generate_text(seed, 200) for seed in range(40)),
        "same",
        "same",
    ]
    docs_df = with_duplicates_and_null_ids(documents(spark, texts))
    manifest = write_tokens(
        docs_df, str(tmp_path), plane_bits=1, chunk_ids=500, file_ids=2_000
    )
    # Simulate a partial file left by a failed task.
    (tmp_path / "unfinished.planes").write_bytes(b"half a file")
    reference_tokenizer = Tokenizer.from_file(tokenizer.default_tokenizer_path())
    expected = [[*reference_tokenizer.encode(text or "").ids, 0] for text in texts]
    start_offsets = accumulate(map(len, expected), initial=0)
    actual = collect_by_id(
        read_tokens(spark, str(tmp_path)).select("doc_id", "start", "ids")
    )
    assert actual == dict(enumerate(zip(start_offsets, expected)))
    assert manifest.count() > 8
    with pytest.raises(FileExistsError):
        write_tokens(docs_df, str(tmp_path))
