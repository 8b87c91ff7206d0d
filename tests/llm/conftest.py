import pytest

from tests.llm.corpus import documents, make_edge_case_rows


@pytest.fixture(scope="session")
def odd_docs(spark):
    return documents(spark, make_edge_case_rows(), clashing=True)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])
