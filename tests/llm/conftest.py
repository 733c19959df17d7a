import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, with_clashing_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with nulls, duplicate rows and ids, empty and long texts, and clashing columns."""
    return with_clashing_columns(create_documents_df(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_documents_df(spark, [])
