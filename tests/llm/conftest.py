"""Edge-case and empty document fixtures that every operator must handle."""

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents


@pytest.fixture
def odd_docs(spark):
    return documents(spark, EDGE_CASE_TEXTS)


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])
