"""Small corpora with odd rows, all made up for the tests."""

import random

import pytest

ODD_SCHEMA = "doc_id long, text string, source string, score double, fingerprint string, key string, position string, n_words string"


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghijklmnop") for _ in range(pick.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Missing values, empty and long texts, copies, repeated rows, and columns with names that operators use."""
    long = prose(1, 20_000)
    texts = [(1, prose(2, 120)), (2, None), (3, ""), (4, " \n\t\n"), (5, long), (6, long), (7, prose(2, 120)),
             (None, prose(3, 80)), (None, None), (8, prose(4, 90)), (8, prose(4, 90)), (9, "é 😀 word"), (10, "x" * 50_000)]
    rows = [(i, t, None if n % 4 == 0 else f"s{n % 2}", 0.5, "f", "k", "p", "n") for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, ODD_SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], ODD_SCHEMA)
