import os

import pytest


@pytest.fixture(scope="session")
def tables_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


def _words(seed: int, n: int) -> str:
    return " ".join(f"w{(seed * 7919 + i * i * 31 + i) % 9973}" for i in range(n))


@pytest.fixture(scope="session")
def words():
    """Makes n invented words that depend on a seed."""
    return _words


# Columns whose names the operators use themselves.
SCHEMA = "doc_id long, text string, source string, lang string, row string, kept int, node string, size int"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows made up for the tests: nulls in every column, empty and very long texts, repeated rows and clashing names."""
    long_text = "\n".join(f"Line {i} of a very long text ends here, {_words(i, 12)}." for i in range(5000))
    rows = [
        (1, None, "a", None, "r", 1, "n", 5),
        (2, "", "a", "en", None, None, None, None),
        (3, " \n\t \n", None, "en", "r", 0, "n", 5),
        (4, long_text, "b", "en", "r", 1, "n", 5),
        (5, _words(5, 80) + ".", "b", None, "r", 1, "n", 5),
        (5, _words(5, 80) + ".", "b", None, "r", 1, "n", 5),
        (None, _words(6, 80) + ".", None, None, None, None, None, None),
        (None, None, None, None, None, None, None, None),
        (7, "x" * 3000 + " é\U0001f600   |||", "c", "fr", "r", 1, "n", 5),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
