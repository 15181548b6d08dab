"""Small documents tables for the training-data operators."""

import pytest


@pytest.fixture
def documents(spark):
    """Build a documents table from texts; the ids count from 0."""
    def build(texts):
        return spark.createDataFrame(
            [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)],
            "doc_id long, text string, lang string, source string, n_chars long")
    return build
