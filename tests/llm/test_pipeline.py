"""Test that each corpus pipeline stage handles its injected cases and preserves other rows."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from barspark.llm.queries import read_corpus_table
from barspark.runtime.workspace import stage
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    replace_random_words,
    generate_text,
    with_duplicates_and_null_ids,
    with_clashing_columns,
    write_corpus,
)
from tests.llm.test_toxicity import INSULTS
from tests.test_physical_plans import get_plan_operators
from tests.test_retries import with_first_attempt_failure

CLEAN_TEXTS = {i: generate_text(i, 100) for i in range(120)}
TOXIC_TEXTS = {
    200
    + i: " ".join([generate_text(200 + i, 80), *random.Random(i).sample(INSULTS, 3)])
    for i in range(40)
}
DUPLICATE_TEXTS = {
    300: CLEAN_TEXTS[0],
    301: replace_random_words(CLEAN_TEXTS[1], 1),
    501: "",
}
SHARED_PASSAGE = generate_text(999, 60)
SHARED_PASSAGE_TEXTS = {
    400: f"{generate_text(400, 70)}1{SHARED_PASSAGE}1",
    401: f"{generate_text(401, 70)}2{SHARED_PASSAGE}2",
    402: SHARED_PASSAGE,
}
SOURCES = ("a", "b", None)
TEXTS = {
    **CLEAN_TEXTS,
    **TOXIC_TEXTS,
    **DUPLICATE_TEXTS,
    **SHARED_PASSAGE_TEXTS,
    500: None,
    502: generate_text(502, 20_000),
}


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    docs = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": SOURCES[doc_id % 3],
            "n_chars": len(text or ""),
        }
        for doc_id, text in TEXTS.items()
    ]
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id in TOXIC_TEXTS)}
        for doc_id in TEXTS
        if doc_id % 4
    ]
    return write_corpus(tmp_path_factory.mktemp("planted"), docs, labels, [])


@pytest.fixture(scope="module")
def outputs(spark, planted_dir):
    """Return the output rows of each stage, keyed by stage name.

    All stages except packing receive duplicate and null-ID rows. Every task that reads a
    stage's input fails on its first attempt.
    """
    docs_df = read_corpus_table(spark, planted_dir, "documents")
    rows_by_stage = {}
    for name, transform in corpus_pipeline.STAGES:
        input_df = (
            docs_df if name == "packing" else with_duplicates_and_null_ids(docs_df)
        )
        input_df = with_clashing_columns(
            with_first_attempt_failure(input_df.select(*DOCUMENT_SCHEMA.names))
        )
        docs_df = stage(transform(spark, input_df, planted_dir))
        assert name == "packing" or docs_df.dtypes == input_df.dtypes
        rows_by_stage[name] = docs_df.drop("odd.name").collect()
    return rows_by_stage


def ids(rows):
    return sorted(row.doc_id for row in rows)


def test_removes_toxic_documents(outputs):
    assert ids(outputs["toxicity"]) == sorted(TEXTS.keys() - TOXIC_TEXTS.keys())


def test_keeps_one_document_per_duplicate_cluster(outputs):
    assert ids(outputs["near_duplicates"]) == sorted(
        TEXTS.keys() - TOXIC_TEXTS.keys() - DUPLICATE_TEXTS.keys()
    )


def test_removes_repeated_substrings(outputs):
    expected = {
        row.doc_id: row.text for row in outputs["near_duplicates"] if row.doc_id != 402
    }
    expected |= {
        doc_id: SHARED_PASSAGE_TEXTS[doc_id].replace(SHARED_PASSAGE, "")
        for doc_id in (400, 401)
    }
    rows = outputs["repeated_substrings"]
    assert {row.doc_id: row.text for row in rows} == expected
    assert all(
        row.n_chars == len(row.text or "") and row.kept == "kept" for row in rows
    )


def test_substring_dedup_uses_one_python_worker_per_task(spark, planted_dir):
    docs_df = read_corpus_table(spark, planted_dir, "documents")
    operators = get_plan_operators(
        corpus_pipeline.cut_repeats(spark, docs_df, planted_dir)
    )
    assert operators.count("ArrowEvalPython") == 1


def test_source_mix_upsamples_and_downsamples_whole_documents(outputs):
    row_counts = Counter(outputs["source_mix"])
    assert set(row_counts) < set(outputs["repeated_substrings"])
    assert max(row_counts.values()) == 3


def test_packs_every_source_mix_row(outputs):
    first_chunks = (row for row in outputs["packing"] if row.doc_offset == 0)
    assert ids(first_chunks) == ids(outputs["source_mix"])


def test_end_to_end_run_matches_stage_by_stage_output(spark, planted_dir, outputs):
    assert sorted(corpus_pipeline.run(spark, planted_dir).collect()) == sorted(
        outputs["packing"]
    )


def test_empty_corpus_returns_no_sequences(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).collect() == []
