"""Test corpus queries against reference implementations on standard, edge-case and empty data."""

import re
from hashlib import sha256
from itertools import accumulate
from zlib import crc32

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from barspark.llm import queries, queries_sql
from barspark.llm.packing import training_costs
from barspark.llm.tokenizer import default_tokenizer_path
from tests.compare import assert_same_rows
from tests.llm import plain
from tests.llm.corpora import collect_by_id, read_table_rows, read_document_texts
from tests.llm.test_packing import assert_valid_packing

LICENSE_BY_PHRASE = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


@pytest.fixture(scope="module")
def texts(corpus_dir):
    return dict(sorted(read_document_texts(corpus_dir).items()))


@pytest.fixture(scope="module")
def token_ids(texts):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return {doc_id: [*tokenizer.encode(text).ids, 0] for doc_id, text in texts.items()}


def test_token_files(spark, corpus_dir, token_ids):
    offsets = accumulate(map(len, token_ids.values()), initial=0)
    expected = {
        doc_id: (offset, len(ids), crc32(np.array(ids, "<u4")))
        for offset, (doc_id, ids) in zip(offsets, token_ids.items())
    }
    assert collect_by_id(queries.token_files(spark, corpus_dir)) == expected


def test_embedding_duplicates(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{corpus_dir}/embeddings.parquet'"
        )
        expected = connection.sql(queries_sql.EMBEDDING_DUPLICATES).to_arrow_table()
    assert_same_rows(queries.embedding_duplicates(spark, corpus_dir), expected)


def test_shingle_duplicates(spark, corpus_dir, texts):
    assert collect_by_id(
        queries.shingle_duplicates(spark, corpus_dir)
    ) == plain.jaccard_components(texts)


def test_repeated_substrings(spark, corpus_dir, texts):
    expected = {
        doc_id: (size, size - len(remaining), len(spans), sha256(remaining).hexdigest())
        for doc_id, (spans, remaining) in plain.remove_repeated_substrings(
            texts, 200
        ).items()
        for size in [len(texts[doc_id].encode())]
    }
    assert collect_by_id(queries.repeated_substrings(spark, corpus_dir)) == expected


def test_packed_sequences(spark, corpus_dir, token_ids):
    lengths = [(doc_id, len(ids)) for doc_id, ids in token_ids.items()]
    chunks = queries.packed_sequences(spark, corpus_dir).collect()
    assert_valid_packing(chunks, lengths, training_costs())


def test_license_findings(spark, corpus_dir, texts):
    actual = collect_by_id(queries.license_findings(spark, corpus_dir))
    assert actual.keys() == texts.keys()
    for doc_id, (*match_stats, labels, score) in actual.items():
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts[doc_id].encode().lower().decode()
        )
        matches = [
            (pos, label)
            for phrase, label in LICENSE_BY_PHRASE.items()
            for phrase_words in [phrase.split()]
            for pos, word in enumerate(words)
            if word == phrase_words[0]
            and words[pos : pos + len(phrase_words)] == phrase_words
        ]
        positions = sorted(pos for pos, _ in matches) or [None]
        licenses = sorted({name for _, name in matches})
        assert match_stats == [
            len(words),
            len(matches),
            positions[0],
            positions[-1],
            ",".join(licenses),
        ]
        assert set(licenses) <= set(labels.split(","))
        assert 0 < score <= 1 if labels else score == 0


def test_source_mix(spark, corpus_dir, texts):
    source_by_id = {row["doc_id"]: row["source"] for row in read_table_rows(corpus_dir)}
    sorted_sources = sorted(
        set(source_by_id.values()), key=lambda name: (name is None, name)
    )
    mix = (
        queries.source_mix(spark, corpus_dir)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    assert mix["size"].tolist() == [
        len(text.encode().split()) for text in texts.values()
    ]
    by_source = mix.groupby(lambda doc_id: sorted_sources.index(source_by_id[doc_id]))
    sizes = by_source["size"].sum().to_numpy()
    weights = np.arange(len(sorted_sources)) % 3 + 1
    is_capped = np.zeros(len(sorted_sources), bool)
    for _ in sorted_sources:
        budget_per_weight = (sizes.sum() - 3 * sizes[is_capped].sum()) / weights[
            ~is_capped
        ].sum()
        is_capped = weights * budget_per_weight > 3 * sizes
    for (_, group), size, target in zip(
        by_source, sizes, np.minimum(weights * budget_per_weight, 3 * sizes)
    ):
        assert set(group.source_size) == {size}
        assert group.target.tolist() == pytest.approx([target] * len(group))
        assert abs(group.taken.sum() - target) <= group["size"].max() / 2
        assert (group.taken <= 3 * group["size"]).all()


def test_toxicity_scores_of_held_out_documents(spark, market_dir):
    larger_data_dir = market_dir.replace("sf0.01", "sf0.1")
    scores = queries.toxicity_scores(spark, larger_data_dir).toPandas()
    assert scores.held_out.tolist() == [
        crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scores.doc_id
    ]
    assert not set(scores.nearest_doc_id) & set(scores[scores.held_out].doc_id)
    holdout = scores[scores.held_out].merge(
        pd.DataFrame(read_table_rows(larger_data_dir, "labels"))
    )
    assert holdout[holdout.toxic == 1].predicted.mean() > 0.9
    assert holdout[holdout.toxic == 0].predicted.mean() < 0.01
    assert ((holdout.score - holdout.toxic) ** 2).mean() < 0.01


def test_toxicity_scores_cover_every_document(spark, corpus_dir, texts):
    actual = collect_by_id(
        queries.toxicity_scores(spark, corpus_dir).select(
            "doc_id", "score", "predicted"
        )
    )
    assert actual.keys() == texts.keys()
    assert all(
        0 <= score <= 1 and label == (score >= 0.5) for score, label in actual.values()
    )


def test_balanced_shards(spark, corpus_dir, texts):
    actual = queries.balanced_shards(spark, corpus_dir).toPandas().sort_values("doc_id")
    assert actual["size"].tolist() == [
        len(text.encode()) + 16 for text in texts.values()
    ]
    assert actual.text_crc32.tolist() == [
        crc32(text.encode()) for text in texts.values()
    ]
    assert (actual.slot == actual.groupby("shard").cumcount()).all()
    shard_sizes = np.bincount(actual.shard, actual["size"], minlength=40)
    assert len(shard_sizes) == 40
    assert np.abs(shard_sizes - shard_sizes.mean()).max() <= actual["size"].max()


@pytest.mark.parametrize(
    "query",
    [
        queries.token_files,
        queries.embedding_duplicates,
        queries.shingle_duplicates,
        queries.repeated_substrings,
        queries.packed_sequences,
        queries.license_findings,
        queries.source_mix,
        queries.toxicity_scores,
        queries.balanced_shards,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_corpus_dir, query):
    assert query(spark, empty_corpus_dir).collect() == []
