import pytest

#: Made-up rows with missing values, repeats, odd white space and a long text.
ODD_TEXTS = [
    (1, "one two three four five six seven eight nine ten eleven", "a"),
    (1, "one two three four five six seven eight nine ten eleven", "a"),
    (2, "one  two three four five six seven eight nine ten\televen ", "a"),
    (3, None, "a"),
    (4, "", "b"),
    (5, " \n\t ", None),
    (None, "a text without an id but with more than ten words in it", "b"),
    (7, "é ü 漢字 🙂 mixed alphabets in one line of text to count", "b"),
    (8, "again and again we say again and again we say again and again we say", "c"),
    (9, " ".join(f"word{i}" for i in range(30_000)), "c"),
]


@pytest.fixture
def odd_docs(spark):
    """Documents with every oddity, and extra columns named like those that operators add."""
    rows = [(d, t, s, 1, "x", 2.0) for d, t, s in ODD_TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int, kept string, bucket double").repartition(3)


@pytest.fixture
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string")
