"""Shared fixtures for the corpus operator tests."""

import pytest

from moodtide.llm.queries import PIECE_MODEL, read_corpus_table
from moodtide.llm.token_ids import resolve_tokenizer_path
from tests.helpers import collect_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents


@pytest.fixture(scope="session")
def odd_docs(spark):
    return documents(spark, EDGE_CASE_DOCUMENTS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def sample_rows(spark, sample_dir) -> list[tuple[int, str]]:
    """The ``(doc_id, text)`` pairs of the sample corpus, ordered by ``doc_id``."""
    return [
        (row["doc_id"], row["text"])
        for row in collect_rows(read_corpus_table(spark, sample_dir).orderBy("doc_id"))
    ]


@pytest.fixture(scope="session")
def piece_file():
    return resolve_tokenizer_path(PIECE_MODEL)
