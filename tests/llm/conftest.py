"""Documents that every operator has to cope with."""

import pytest

SCHEMA = "doc_id long, text string, lang string, row string"


@pytest.fixture()
def odd_docs(spark):
    """Nulls, empty, repeated and very long texts, a repeated row, and a column
    called like an internal one. All texts are made up for the tests."""
    words = "alpha beta gamma delta epsilon zeta eta theta iota kappa lamda mu nu xi omicron pi rho sigma tau"
    rows = [(1, words, "en", "x"), (2, words, None, None), (3, None, "en", "x"), (4, "", "en", "x"),
            (5, " \n\t ", "en", "x"), (6, "ünïcödé €uro 😀 " * 3000, "en", "x"), (7, "a" * 50_000, "en", "x"),
            (7, "a" * 50_000, "en", "x"), (None, "no id " + words.upper(), "en", "x")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
