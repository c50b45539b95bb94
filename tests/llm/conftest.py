import pytest

from tests.conftest import spark

__all__ = ["spark"]

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Makes a documents table of (doc_id, text[, lang[, source]]) rows."""

    def make(rows, extra=""):
        full = []
        for row in rows:
            doc_id, text, lang, source = (*row, None, None, None)[:4]
            full.append((doc_id, text, lang, source, len(text or "")))
        return spark.createDataFrame(full, DOCUMENTS)

    return make
