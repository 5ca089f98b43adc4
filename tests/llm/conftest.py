"""Shared fixtures for corpus data directories."""

import pytest

from tests.llm.corpora import odd_corpus, write_corpus


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    return odd_corpus(tmp_path_factory.mktemp("odd_corpus"))


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), [], [], [])


@pytest.fixture(scope="session", params=["market_dir", "odd_corpus_dir"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)
