"""Small documents that exercise odd rows, made up for the tests."""

import random

import pytest

SCHEMA = "doc_id long, text string, source string, grp int, key string, keep int, score double"


def make_rows(seed=7, n=60):
    rng = random.Random(seed)
    vocabulary = [f"{c}{i}" for c in "abkÄñ" for i in range(40)]
    sentence = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    shared, line = sentence(45), sentence(12)
    texts = [None, "", " \n\t", "A.", "one two", "word" * 3000]
    for _ in range(n):
        kind, base = rng.random(), sentence(rng.choice([3, 8, 30, 90]))
        if kind < 0.25 and len(texts) > 8:
            words = (rng.choice(texts[6:]) or "x").split(" ")  # a near copy
            for _ in range(rng.choice([0, 1, 1, 3])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            base = " ".join(words)
        elif kind < 0.5:
            base += "\n" + line.replace(" ", "  ", rng.randrange(2)) + "\n" + shared + " " + sentence(5)
        texts.append(base)
    rows = [(i, t, None if i % 9 == 0 else f"s{i % 3}", 1, "k", 2, 0.5) for i, t in enumerate(texts)]
    return rows + [rows[20], rows[20], (None, texts[15], "s1", 1, "k", 2, 0.5), (12, "another text under a used id", None, 1, "k", 2, 0.5)]


@pytest.fixture(scope="session")
def rows():
    return make_rows()


@pytest.fixture(scope="session")
def docs(spark, rows):
    """Nulls, empty and long texts, near copies, repeated rows and ids, and columns with names that operators use."""
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
