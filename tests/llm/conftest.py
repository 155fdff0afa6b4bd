"""Small document fixtures for the corpus operator tests."""

import pytest

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df


@pytest.fixture
def documents(spark):
    """Return a factory that builds a DataFrame from (doc_id, text) or (doc_id, text, lang) rows."""
    return lambda rows: make_documents_df(spark, rows)


@pytest.fixture
def odd_documents(documents):
    return documents(EDGE_CASE_DOCUMENTS)
