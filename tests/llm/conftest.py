"""Small tables with odd rows for the tests of the text-preparation operators."""

import pytest


@pytest.fixture(scope="session")
def frame(spark):
    """Build (doc_id, text) rows, with extra columns whose names clash with the operators' own."""
    def build(texts, first=0):
        rows = [(first + i, text, "en", None, len(text or "")) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, ids string, n_words int")
    return build
