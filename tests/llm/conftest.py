import pytest


@pytest.fixture
def odd_docs(spark):
    """Made-up documents with nulls, repeats, an empty and a very long text, and
    column names that operators use themselves."""
    long = "A sentence of no harm. " * 20_000
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, long), (5, "Plain words here."), (5, "Plain words here."), (None, "No id at all."), (6, "1234 !!")]
    columns = "doc_id long, text string, lang string, source string, n_chars long, label int, score int, held_out int, count int"
    return spark.createDataFrame([(i, t, "en", None, None, 1, 1, 1, 1) for i, t in rows], columns)
