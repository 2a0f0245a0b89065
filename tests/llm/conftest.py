"""Small made-up documents for the tests of corpus operators."""

from __future__ import annotations

import os
import random

import pytest


@pytest.fixture(scope="session")
def odd_documents() -> list[tuple[int, str | None]]:
    """Made-up texts over few words, with copies, a null, empty and blank texts, and one long text."""
    draw = random.Random(5)
    words = ["a", "b", "Über", "ça", "x1", "\U0001f600", "don't", "end."]
    texts = [" ".join(draw.choices(words, k=draw.randrange(1, 40))) for _ in range(30)]
    texts += [texts[3], texts[3], texts[4] + " more", None, "", " \n\t ", "a", "a", "aaaaaaaaaaaaaaaaaaaaaaaa"]
    texts.append("  ".join(draw.choices(words, k=3000)) + "\r\n" + texts[5])
    numbers = list(range(10, 10 + len(texts)))
    draw.shuffle(numbers)
    return list(zip(numbers, texts))


@pytest.fixture(scope="session")
def documents(spark, odd_documents):
    """The same texts as a table, with more columns whose names operators might use themselves."""
    rows = [(i, text, "en", "kept", 1) for i, text in odd_documents]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string, n_words int").repartition(3)


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.where("false")


@pytest.fixture(scope="session")
def vocabularies() -> str:
    return os.environ["TOKENIZER_DIR"]
