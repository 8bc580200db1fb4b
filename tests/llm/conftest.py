import pytest


@pytest.fixture(scope="session")
def docs(spark):
    """Makes a documents table from (id, text) pairs, with columns that operators must not trip over."""
    def make(rows):
        return spark.createDataFrame([(i, text, "x", 1) for i, text in rows], "doc_id long, text string, score string, n_words int")
    return make
