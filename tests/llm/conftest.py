import pytest


@pytest.fixture(scope="session")
def corpus(spark):
    """Documents made up for the tests, odd ones included, with columns whose names the operators also use."""
    from odd_rows import documents

    rows = [(i, t, lang, "pos", i) for i, t, lang in documents()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, token string, row long").repartition(5)
