"""Fixtures for the corpus operator tests."""

import pytest

from tests.llm.corpora import edge_case_documents, table


@pytest.fixture
def odd_docs(spark, as_if_large):
    """Return edge-case documents with conflicting column names, using large-table query plans."""
    return table(spark, edge_case_documents(), clashing=True)


@pytest.fixture
def no_docs(spark):
    return table(spark, [])


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain
