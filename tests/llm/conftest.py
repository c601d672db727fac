"""Fixtures for the corpus operators."""

import pytest

from embergrid.llm.documents import read_corpus_table


@pytest.fixture(scope="session")
def given_rows(spark, medium_data) -> list[tuple]:
    """Return the sample documents as (doc_id, text) tuples."""
    return [
        tuple(row)
        for row in read_corpus_table(spark, medium_data, "documents")
        .select("doc_id", "text")
        .collect()
    ]
