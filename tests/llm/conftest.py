"""Shared fixture of edge-case documents for the corpus tests."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.building import EDGE_CASE_TEXTS, documents


@pytest.fixture(scope="session")
def awkward(spark: SparkSession) -> DataFrame:
    """Create one document per entry in `EDGE_CASE_TEXTS`, with IDs starting at 0."""
    return documents(spark, enumerate(EDGE_CASE_TEXTS))
