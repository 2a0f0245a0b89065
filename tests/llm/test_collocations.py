"""Phrases, against counts of all phrases in dictionaries."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from matchlab.llm import collocations


def brute_force(texts, least, kept=2000, longest=4):
    counts, sizes = {}, Counter()
    for language, text in texts:
        language = "und" if language is None else language
        found = counts.setdefault(language, Counter())
        lowered = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[language] += len(words)
            found.update(tuple(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    rows = []
    for language, found in counts.items():
        frequent = {phrase: a for phrase, a in found.items() if len(phrase) > 1 and a >= least}
        scored = []
        for phrase, a in frequent.items():
            cuts = [(2000000 * a // (found[phrase[:k]] + found[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            longer = [b for other, b in frequent.items() if len(other) > len(phrase) and any(
                other[i:i + len(phrase)] == phrase for i in range(len(other)))]
            if all(100 * b < 80 * a for b in longer):
                scored.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        rows += [(language, rank, phrase.decode(), -a, left, right, sizes[language], -score)
                 for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:kept], 1)]
    return sorted(rows)


@pytest.fixture(scope="module")
def talk():
    """Made-up sentences over few words, some of them with control characters, in two languages and none."""
    draw = random.Random(8)
    words = ["the", "The", "cup", "final", "cup\x01", "\x00", "été", "away", "the\x08x", "\U0001f600"]
    return [(draw.choice(["en", "en", "fr", None, "und"]), "".join(
        draw.choice(words) + draw.choice([" ", " ", "  ", "\t", ", ", ".", "\r\n", "! "]) for _ in range(draw.randrange(60))))
        for _ in range(120)] + [("en", None), ("de", ""), ("de", " .\n"), (None, None)]


@pytest.mark.parametrize("least,kept,shard_bytes", [(3, 2000, 8 << 20), (5, 7, 300), (1, 2000, 50)])
def test_phrases(spark, talk, least, kept, shard_bytes, monkeypatch):
    monkeypatch.setattr(collocations, "SHARD_BYTES", shard_bytes)
    df = spark.createDataFrame([(*row, 1, 2) for row in talk], "lang string, text string, n int, a int").repartition(3)
    found = collocations.find_phrases(df, least=least, kept=kept)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == brute_force(talk, least, kept)


def test_a_long_text_is_split_at_its_marks(spark, monkeypatch):
    monkeypatch.setattr(collocations, "SHARD_BYTES", 40)
    text = "one two three, four five one two. " * 30
    df = spark.createDataFrame([("en", text)], "lang string, text string")
    assert sorted(map(tuple, collocations.find_phrases(df, least=10).collect())) == brute_force([("en", text)], 10)


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    big = 6_000_000_000_000
    counts = spark.createDataFrame([("en", "a", big + 1), ("en", "b", big + 2), ("en", "a\tb", big)], "lang string, path string, count long")
    sizes = spark.createDataFrame([("en", 9 * big)], "lang string, n long")
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: (counts, sizes))
    row = collocations.find_phrases(counts).first()
    assert (row.phrase, row.score) == ("a b", 2_000_000 * big // (2 * big + 3))


def test_no_documents(no_documents):
    assert collocations.find_phrases(no_documents).count() == 0
