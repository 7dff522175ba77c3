"""Small documents, made up for the tests, with nulls, copies and odd texts."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, n_tokens string"


@pytest.fixture(scope="session")
def rows():
    pick = random.Random(5)
    words = [a + b for a in ("ka", "mi", "to", "re", "The", "ß") for b in ("n", "lo", "s.", "'s", "é")]
    texts = [" ".join(pick.choices(words, k=pick.randint(1, 90))) for _ in range(60)]
    texts += [texts[3], texts[3], texts[4] + " end", "x" + texts[5] + texts[6], "ab" * 300, "", None, " \n\t ", "1 2", "é"]
    texts += ["Released under the MIT License.\n" + texts[7], "a\n\na\n \nb\na", "  two  spaces\n\n", "<|endoftext|> now"]
    return [(i, text, "other") for i, text in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id").checkpoint()


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
