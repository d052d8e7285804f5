import pytest

from tests.conftest import spark

__all__ = ["spark"]


@pytest.fixture(scope="session")
def table(spark):
    """Rows as a documents table with columns that other tables could also have; all text is made up for the tests."""
    def make(rows):
        full = [(doc, text, "en", "s", None, 1) for doc, text in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long, block long").repartition(3)

    return make
