"""Small tables that the tests of the training-data operators build."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from (doc_id, text) rows, with columns that the operators must ignore."""

    def build(rows):
        frame = spark.createDataFrame(rows, "doc_id long, text string")
        return frame.selectExpr("doc_id", "text", "'x' as ids", "0 as component_id", "1.5 as score")

    return build
