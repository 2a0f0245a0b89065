"""Importance resampling, against the same sums over dictionaries."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from matchlab.llm import resampling


def features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10000 for run in runs]


def brute_force(texts, target, longest=1, least_words=20, percent=10):
    corpus, wanted = Counter(), Counter()
    for _, text in texts:
        corpus.update(features(text, longest)[1])
    for text in target:
        wanted.update(features(text, longest)[1])
    S, T, rows = corpus.total(), wanted.total(), {}
    for i, text in texts:
        n_words, found = features(text, longest)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (S + 10000) / ((corpus[b] + 1) * (T + 10000)))) for b in found)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n_words]
    fit = sorted((i for i in rows if rows[i][4] >= least_words), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(fit[:percent * len(fit) // 100], 1):
        rows[i][3] = rank
    return {i: tuple(row[:4]) for i, row in rows.items()}


@pytest.mark.parametrize("longest,percent", [(1, 10), (3, 50)])
def test_draw(spark, documents, odd_documents, longest, percent):
    target = ["a b x1 Über", None, "", "x1 x1 end"]
    table = spark.createDataFrame([(text,) for text in target], "text string")
    drawn = resampling.resample(documents, table, longest=longest, least_words=5, percent=percent)
    assert drawn.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    got = {row[0]: tuple(row[1:]) for row in drawn.collect()}
    assert got == brute_force(odd_documents, target, longest, 5, percent)
    assert sum(row[3] is not None for row in got.values()) > 1


def test_long_texts_are_split_in_pieces(monkeypatch):
    text = " ".join(random.Random(3).choices(["Äh", "b", "cc-x", "D"], k=300))
    whole = resampling.pieces
    monkeypatch.setattr(resampling, "pieces", lambda text, separators: whole(text, separators, 5))
    n_words, buckets = resampling.Features(3).of(text.encode())
    assert (n_words, sorted(buckets.tolist())) == (features(text, 3)[0], sorted(features(text, 3)[1]))


def test_rows_without_ids_and_none(spark, no_documents):
    text = "one two " * 20
    df = spark.createDataFrame([(None, text), (1, text), (1, text), (2, None)], "doc_id long, text string")
    rows = resampling.resample(df, df.limit(0), percent=100).collect()
    assert sorted(row["rank"] for row in rows if row["rank"]) == [1, 2]
    assert [row["score"] for row in rows if row["doc_id"] is None] == [None]
    assert resampling.resample(no_documents, df).count() == 0
