"""The similarity join and the vector search, against comparisons of all pairs."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from matchlab.llm import near_duplicates, vector_search


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts):
    """Each text's class, and its number of links."""
    sets = {i: shingles(text) for i, text in texts}
    linked = {i: [j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) - 1e-9]
              for i in sets}
    least = {i: i for i in sets}
    for _ in sets:
        least = {i: min([least[i], *[least[j] for j in linked[i]]]) for i in sets}
    return {i: (least[i], len(linked[i])) for i in sets}


@pytest.fixture(scope="module")
def near_copies():
    """Made-up texts with chains of near copies, in which a word changes at each step."""
    draw = random.Random(9)
    words = [f"w{i}" for i in range(200)]
    texts = []
    for _ in range(12):
        text = draw.choices(words, k=draw.randrange(40, 120))
        for _ in range(draw.choice([1, 2, 3, 12])):
            texts.append(" ".join(text))
            text = [*text]
            text[draw.randrange(len(text))] = draw.choice(words)
    texts += [texts[0], texts[1], "one two", "one two", "one", "", None, " "]
    return list(enumerate(texts, 1))


@pytest.mark.parametrize("block", [256, 4])
def test_links_and_classes(spark, near_copies, block, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    docs = spark.createDataFrame(near_copies, "doc_id long, text string").repartition(3)
    got = {row.doc_id: (row.class_id, row.n_links) for row in near_duplicates.find_groups(docs).collect()}
    assert got == brute_force(near_copies)


def test_one_text_of_each_class_stays(spark, near_copies):
    rows = [(i, text, "mine") for i, text in near_copies] + [(1, near_copies[0][1], "mine"), (None, near_copies[0][1], "mine")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, stays string")
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    ids = [row.doc_id for row in kept.collect()]
    assert sorted(i for i in ids if i) == sorted({least for least, _ in brute_force(near_copies).values()})
    assert ids.count(None) == 1
    assert near_duplicates.keep_one_of_each(docs.where("false")).count() == 0


def test_prefixes_shorten_until_the_recall():
    assert near_duplicates.fewest_labels(0.8, 0.5) > near_duplicates.fewest_labels(0.8, 0.9995) >= 1
    # of texts that each tree finds with a chance of 0.26, sixteen trees miss one in 130
    chance = [math.comb(16, trees) * 0.262 ** trees * 0.738 ** (16 - trees) for trees in range(17)]
    found = [round(1e6 * share) for share in (1 - chance[0], chance[1], chance[2])]
    assert near_duplicates.reached_recall(*found) == pytest.approx(1 - chance[0], abs=1e-3)
    assert near_duplicates.reached_recall(5, 0, 0) < near_duplicates.RECALL < near_duplicates.reached_recall(5000, 0, 0)


@pytest.mark.parametrize("rows_at_once", [1, 7, 400])
def test_nodes_of_sorted_tries(rows_at_once):
    draw = random.Random(2)
    rows = sorted((draw.randrange(3), np.array(draw.choices([1, 2], k=near_duplicates.LABELS), np.uint16).tobytes(), word)
                  for word in range(400))
    found, expected = Counter(), Counter()
    for at in range(0, len(rows), rows_at_once):
        tree, signature, words = zip(*rows[at:at + rows_at_once])
        batch = pa.record_batch({"tree": pa.array(tree, pa.int32()), "signature": pa.array(signature, pa.binary()), "words": pa.array(words)})
        for nodes in near_duplicates.trie_nodes(batch, 2):
            for node in nodes.to_pylist():
                found[node["depth"], node["tree"], node["prefix"]] += node["n"]
    for tree, signature, _ in rows:
        for depth in range(2, near_duplicates.LABELS + 1):
            expected[depth, tree, signature[:2 * depth]] += 1
    assert {node: n for node, n in found.items() if n > 1} == {node: n for node, n in expected.items() if n > 1}


def test_long_prefixes_do_for_texts_that_hardly_differ(spark):
    """Enough near copies, each found by most trees, end the search before the shortest prefix; none is lost."""
    words = F.transform(F.sequence(F.lit(0), F.lit(299)), lambda at: F.concat_ws("-", F.floor(F.col("id") / 2), at))
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", words, F.col("id") % 2).alias("text"))
    groups = near_duplicates.find_groups(docs)
    assert groups.where("n_links = 1 and class_id = doc_id - doc_id % 2").count() == 3000


def test_nearest_vectors(spark):
    random_numbers = np.random.default_rng(4)
    vectors = random_numbers.normal(size=(3000, 24)).astype(np.float32)
    vectors[100:160] = vectors[100]  # copies tie
    rows = [(i, vector.tolist(), 0) for i, vector in enumerate(vectors)]
    odd = [(9001, None, 0), (9002, [0.0] * 24, 0), (9003, [float("nan")] * 24, 0), (9004, [None] * 24, 0), (9005, [], 0), (9000, [1.0], 0),
           (None, [1.0] * 24, 0), rows[7]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, rank int")
    found = {}
    for row in vector_search.nearest(df, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row["rank"], row.vec_id, row.score))
    exact = vectors.astype(np.float64) @ vectors.astype(np.float64).T
    np.fill_diagonal(exact, -np.inf)
    assert sorted(found) == list(range(0, 3000, 20))
    hits = 0
    for query, hit in found.items():
        assert [rank for rank, _, _ in hit] == list(range(1, 11))
        assert [i for _, i, _ in hit] == [i for _, i, _ in sorted(hit, key=lambda x: (-x[2], x[1]))]
        assert np.allclose([s for _, _, s in hit], [exact[query, i] for _, i, _ in hit])
        hits += len({i for _, i, _ in hit} & set(np.argsort(-exact[query], kind="stable")[:10].tolist()))
    assert hits >= 0.9 * 10 * len(found)
    assert [i for _, i, _ in found[100]] == list(range(101, 111))


def test_few_vectors_and_none(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [3.0, 1.0]), (2, [-1.0, 0.0])], "vec_id long, embedding array<double>")
    rows = vector_search.nearest(df, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [tuple(row) for row in rows] == [(0, 1, 1, 3.0), (0, 2, 2, -1.0)]
    assert vector_search.nearest(df.where("false"), F.col("vec_id") == 0).count() == 0
