"""Data fixtures for the corpus operator tests."""

import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def corpus_rows(small_dir: str) -> list[tuple]:
    """Return the sample documents plus edge cases, some of which have duplicate IDs."""
    return (
        corpus.read_rows(small_dir, "documents", "doc_id", "text", "lang", "source")
        + corpus.edge_case_rows()
    )


@pytest.fixture(scope="session")
def corpus_dir(
    tmp_path_factory: pytest.TempPathFactory, small_dir: str, corpus_rows: list[tuple]
) -> str:
    labels = corpus.read_rows(small_dir, "labels", "doc_id", "quality")
    edge_case_labels = [(None, 1), (20, None), labels[-1], (10**9, 0)]
    return corpus.write_folder(
        tmp_path_factory.mktemp("corpus [1]"),
        documents=corpus.table(corpus_rows, clashing=True),
        labels=corpus.label_table(labels + edge_case_labels),
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    tables = {"documents": corpus.table([]), "labels": corpus.label_table([])}
    return corpus.write_folder(tmp_path_factory.mktemp("no_corpus"), **tables)
