"""Fingerprints and their components, against comparisons of all pairs."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
import xxhash

from matchlab.llm import fingerprints


def plain_fingerprint(text):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").translate(
        dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def least_reachable(prints):
    """The least id that steps of at most four bits lead to, for pairs of id and fingerprint."""
    least = {i: i for i, _ in prints}
    linked = [(i, j) for (i, a), (j, b) in itertools.combinations(prints, 2) if (a ^ b).bit_count() <= 4]
    changed = True
    while changed:
        changed = False
        for i, j in linked:
            if least[i] != least[j]:
                least[i] = least[j] = min(least[i], least[j])
                changed = True
    return least


def test_components_of_texts(spark, documents, odd_documents):
    got = {row.doc_id: (row.fingerprint, row.component_id) for row in fingerprints.find_components(documents).collect()}
    prints = [(i, plain_fingerprint(text)) for i, text in odd_documents]
    least = least_reachable(prints)
    assert got == {i: (f"{x:016x}", least[i]) for i, x in prints}


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    text = " ".join(random.Random(3).choices(["Äh", "b", "cc", "D"], k=500))
    whole = fingerprints.pieces
    monkeypatch.setattr(fingerprints, "pieces", lambda text, separators: whole(text, separators, 7))
    assert fingerprints.fingerprint(text.encode()) == plain_fingerprint(text)


def test_one_mask_spares_any_positions_within_the_radius():
    draw = random.Random(1)
    masks = fingerprints.covering_masks(range(64))
    for _ in range(3000):
        differing = sum(1 << bit for bit in draw.sample(range(64), 4))
        assert any(not mask & differing for mask in masks)
    assert all(28 <= mask.bit_count() <= 36 for mask in masks)


@pytest.mark.parametrize("crowded", [1024, 5])
def test_links_between_fingerprints(spark, crowded, monkeypatch):
    monkeypatch.setattr(fingerprints, "CROWDED", crowded)
    draw = random.Random(2)
    prints = {draw.getrandbits(64) for _ in range(50)} | {0, (1 << 64) - 1}
    for start in list(prints)[:6]:
        for _ in range(40):  # a dense group, whose members often agree on all bits of a mask
            start ^= sum(1 << bit for bit in draw.sample(range(64), draw.randrange(1, 7)))
            prints.add(start)
    prints = sorted(prints)
    table = spark.createDataFrame([(x - (1 << 64) if x >> 63 else x,) for x in prints], "print long")
    links = [(row["print"] % (1 << 64), row["root"] % (1 << 64)) for row in fingerprints.link_fingerprints(table).collect()]
    assert all((a ^ b).bit_count() > 0 for a, b in links)
    least = {x: x for x in prints}
    for _ in prints:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    assert least == least_reachable([(x, x) for x in prints])


def test_roots():
    prints = np.array([0, 0b11111, 0b1, 1 << 40, (1 << 20) - 1], np.uint64)
    assert fingerprints.roots(prints).tolist() == [0, 0, 0, 0, 4]


def test_rows_without_ids_and_none(spark, no_documents):
    df = spark.createDataFrame([(None, "a"), (None, "b c d e f"), (7, "a")], "doc_id long, text string")
    assert sorted((row.doc_id or 0, row.component_id or 0) for row in fingerprints.find_components(df).collect()) == [(0, 0), (0, 7), (7, 7)]
    assert fingerprints.find_components(no_documents).count() == 0
