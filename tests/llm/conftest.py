"""Shared corpus fixtures."""

from __future__ import annotations

import pytest

from tests.llm.support import odd_corpus, write_corpus


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"), **odd_corpus())


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(scope="session")
def odd_texts():
    """Map each document ID in the edge-case corpus to its text after deduplication."""
    rows_with_id = [
        row for row in odd_corpus()["documents"] if row["doc_id"] is not None
    ]
    return {
        row["doc_id"]: row["text"] or ""
        for row in sorted(rows_with_id, key=lambda row: row["text"] or "")
    }
