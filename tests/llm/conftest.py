import pytest

LONG = "word%d" % 7 + " and more" * 40_000


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows: nulls, empty and very long texts, ties, repeated rows, and columns named like results."""
    rows = [
        (1, None, None, None),
        (2, "", "en", "a"),
        (3, " \n\t", "en", None),
        (4, "1234 %%% 5678", None, "a"),
        (5, LONG, "en", "b"),
        (6, LONG + " end", "en", "b"),
        (7, "One two three four five six", "en", "a"),
        (8, "one  two three\nfour five six", "en", "a"),
        (8, "one  two three\nfour five six", "en", "a"),
        (9, "É è ü ñ \U0001f600 mots français", "fr", "c"),
        (10, "x", "fr", "c"),
        (11, "x", "fr", "c"),
        (12, "y" * 50_000, "fr", "c"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    names = ("kept", "size", "shard", "score", "run", "key", "component", "row", "digest")
    return docs.selectExpr("*", *[f"'x' AS `{n}`" for n in names])


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
