"""Tokenisation against the libraries that the vocabularies are made for, and exact round trips."""

from __future__ import annotations

import base64
import os

import numpy as np
import pytest

from matchlab.llm.byte_pairs import PRE_TOKENS, decode_ids, encode_texts
from matchlab.llm.token_files import WaveletMatrix, read_token_files, write_token_files

MORE = [(1, "  two  spaces\n\n and\ttabs   hard"), (2, "I'll say we're 12345 <|endoftext|> naïve 東京 ́"), (3, "x" * 5000)]


def test_byte_pairs_equal_the_library_and_decode(spark, odd_documents, vocabularies):
    import tiktoken

    path = os.path.join(vocabularies, "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
    texts = dict(odd_documents + MORE)
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for row in decode_ids(encode_texts(rows, path), path).collect():
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row.decoded).decode() == text


def test_token_files_hold_every_document_in_order(spark, odd_documents, vocabularies, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(vocabularies, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    texts = dict(odd_documents + MORE)
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    write_token_files(rows, path, str(tmp_path / "files"))
    read = sorted(read_token_files(spark, str(tmp_path / "files")).collect())
    assert [row.doc_id for row in read] == sorted(texts)
    start = 0
    for row in read:
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert (row.start, ids) == (start, library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [2])
        start += len(ids)


def test_no_documents_make_no_files(spark, no_documents, vocabularies, tmp_path):
    write_token_files(no_documents, os.path.join(vocabularies, "word_bpe_49k.json"), str(tmp_path / "files"))
    assert read_token_files(spark, str(tmp_path / "files")).count() == 0


@pytest.mark.parametrize("n", [1, 511, 512, 2000])
def test_wavelet_matrix(n):
    values = np.random.default_rng(n).integers(0, 40, n).astype(np.uint16)
    built = WaveletMatrix.build(values, 6)
    matrix = WaveletMatrix(n, [p.tobytes() for p in built.planes], [c.tobytes() for c in built.counts])
    assert matrix.values().tolist() == values.tolist()
    assert [matrix[i] for i in range(0, n, 7)] == values[::7].tolist()
    places = np.flatnonzero(values == values[0]).tolist()
    assert [matrix.find(int(values[0]), k) for k in range(len(places))] == places
    assert matrix.count(int(values[0]), 1, n) == len(places) - 1
    assert matrix.count(63) == matrix.count(64) == 0
    with pytest.raises(IndexError):
        matrix.find(int(values[0]), len(places))
