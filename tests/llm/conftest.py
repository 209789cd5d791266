import pytest
from pyspark.sql import DataFrame

from tests.llm.made_up import EDGE_CASE_TEXTS, documents


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    """The odd texts by their place, then a repeated row and a row without an id."""
    return documents(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (4, EDGE_CASE_TEXTS[4]),
            (None, "a row without an id"),
        ],
    )


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return documents(spark, [])
