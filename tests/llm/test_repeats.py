"""Removal of repeated windows and strings, against versions that compare everything."""

from __future__ import annotations

import random
import re
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from matchlab.llm import repeats
from matchlab.llm.byte_repeats import remove_repeated_bytes
from matchlab.llm.word_windows import remove_repeated_windows


def windows_by_brute_force(rows, width):
    words = {i: re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode()) for i, text in rows}
    seen, result = set(), {}
    for i in sorted(words):
        own = [tuple(words[i][at:at + width]) for at in range(len(words[i]) - width + 1)]
        gone = {at + k for at, window in enumerate(own) if window in seen for k in range(width)}
        kept = b" ".join(word for at, word in enumerate(words[i]) if at not in gone)
        result[i] = (len(words[i]), len(gone), kept.decode())
        seen.update(own)
    return result


def bytes_by_brute_force(rows, width):
    seen, result = set(), {}
    for i, text in sorted(rows):
        data, gone = (text or "").encode(), set()
        for at in range(len(data) - width + 1):
            if data[at:at + width] in seen:
                gone.update(range(at, at + width))
            seen.add(data[at:at + width])
        spans = sum(at - 1 not in gone for at in gone)
        result[i] = (len(data), len(gone), spans, bytes(b for at, b in enumerate(data) if at not in gone))
    return result


@pytest.mark.parametrize("width", [1, 3, 50])
def test_repeated_windows(documents, odd_documents, width):
    got = {row.doc_id: (row.n_words, row.n_removed, row.kept_text) for row in remove_repeated_windows(documents, width).collect()}
    assert got == windows_by_brute_force(odd_documents, width)


@pytest.mark.parametrize("width, gram", [(12, 5), (100, 32)])
def test_repeated_bytes(documents, odd_documents, width, gram):
    rows = remove_repeated_bytes(documents, width, gram).collect()
    got = {row.doc_id: (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) for row in rows}
    assert got == bytes_by_brute_force(odd_documents, width)
    assert {row.lang for row in rows} == {"en"}


def test_many_differing_runs_in_one_stretch(spark):
    draw = random.Random(11)
    passage, *others = ["".join(draw.choices("abcdefghijklmnop", k=120)) for _ in range(21)]
    texts = {i: before + passage + after for i, before, after in zip([10, *range(50, 59)], others[:10], others[10:])}
    texts[70] = texts[10]
    stretches = [[10], [70, *range(50, 59)]]  # the second one starts with a copy of the first
    rows = spark.sparkContext.parallelize(stretches, 2).flatMap(lambda ids: [(i, texts[i]) for i in ids])
    cut = remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = {row.doc_id: (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) for row in cut}
    assert got == bytes_by_brute_force(texts.items(), 100)


def test_a_bucket_gets_one_item_for_each_key_of_a_stretch():
    table, docs = mock.MagicMock(), np.arange(1000)
    repeats.occurred_before(table, "text", lambda part: (np.full(1000, 7, np.uint64), docs, docs), 5, within_documents=True)
    settle_stretches = table.mapInArrow.call_args.args[0]
    rows = [row for batch in settle_stretches(iter([pa.record_batch({"text": ["x"]})])) for row in batch.to_pylist()]
    sizes = [len(value) for row in rows if row["bucket"] >= 0 for name, value in row.items() if name != "bucket" and value]
    assert sum(sizes) == 8 + 16  # the key, its document and its place


def test_rows_without_an_id_stay_whole(spark):
    rows = spark.createDataFrame([(None, "a b c a b c"), (1, "a b c a b c"), (None, None)], "doc_id long, text string")
    assert sorted(row.n_removed for row in remove_repeated_windows(rows, 3).collect()) == [0, 0, 0]
    assert sorted((row.doc_id or 0, row.n_removed) for row in remove_repeated_bytes(rows, 5, 2).collect()) == [(0, 0), (0, 0), (1, 5)]


def test_empty_tables(no_documents):
    assert remove_repeated_windows(no_documents).count() == 0
    assert remove_repeated_bytes(no_documents).count() == 0
