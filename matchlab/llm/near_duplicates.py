"""Join of similar texts by a forest of sorted MinHash signatures.

A text is the set of its shingles (runs of consecutive words).  Each of several trees files it under a
signature of labels, which are least hashes of the set.  Sorted signatures form a prefix trie, whose nodes
hold the texts that share their first labels.  Matched prefixes start at full length and are shortened until
the groups found in few trees suggest that hardly any was missed in all of them.  Texts that share a node of
that depth are then compared exactly, shingle by shingle.

Texts of the same words form one class, which is filed once.  Crowded nodes are compared in
blocks, and what leaves a block are counts and one connection for each text, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from matchlab import storage
from matchlab.llm import hashing
from matchlab.llm.batches import slices, with_python_column
from matchlab.operators.components import connected_components

SHINGLE = 5
SIMILARITY = 0.8

TREES = 16
LABELS = 6
RECALL = 0.9995

#: Texts of one node that are compared at once.
BLOCK = 256

#: Shingles that texts have in common are compared so many at a time.
_STRIPE = 4096

#: Words are the longest runs of bytes other than these: ASCII white space.
_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False

_MULTIPLIERS = np.random.default_rng(7).integers(1 << 62, 1 << 63, TREES * LABELS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def fewest_labels(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """Labels to which prefixes are shortened at most: even the least similar texts then meet with the recall asked for."""
    matched = LABELS
    while matched > 1 and 1 - (1 - similarity ** matched) ** TREES < recall:
        matched -= 1
    return matched


def reached_recall(groups: int, once: int, twice: int) -> float:
    """The estimated share of all groups of similar texts that some tree has found.

    Chao's estimate of what was never seen, from the groups seen by one tree and by two.  Both numbers are
    raised by one, so that a few groups alone never count as proof.
    """
    missed = (TREES - 1) / TREES * (once + 1) ** 2 / (2 * (twice + 1))
    return groups / (groups + missed)


def _shingles(texts: list[bytes | None], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All shingles' hashes, where each text's start, and a hash of each text's words (0 without words).

    A text of fewer words than a shingle is one shingle.
    """
    block, edges = hashing.join_texts(texts)
    starts, ends = hashing.word_edges(block, _IS_WORD)
    words = hashing.word_hashes(block, starts, ends)[0]
    first = np.searchsorted(starts, edges)
    n_words = np.diff(first)
    n = np.where(n_words, np.maximum(n_words - width + 1, 1), 0)
    edge = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(edge[-1]) + np.repeat(first[:-1] - edge[:-1], n)
    shingles = hashing.span_hashes(words, at, np.minimum(at + width, np.repeat(first[1:], n)))
    return shingles, edge, np.where(n_words, hashing.span_hashes(words, first[:-1], first[1:]), 0)


def _signatures(shingles: np.ndarray, edge: np.ndarray) -> np.ndarray:
    """The labels of each text with shingles, by tree."""
    starts = edge[:-1][np.diff(edge) > 0]
    labels = np.zeros((len(starts), TREES * LABELS), np.uint16)
    for label in range(TREES * LABELS if len(starts) else 0):
        labels[:, label] = hashing.mix(np.minimum.reduceat(shingles * _MULTIPLIERS[label], starts)).astype(np.uint16)
    return labels.reshape(-1, TREES, LABELS)


def _prefix_keys(signatures: list[bytes], matched: int) -> np.ndarray:
    """One hash of the matched labels for each text and tree."""
    labels = np.frombuffer(b"".join(signatures), np.uint16).reshape(-1, TREES, LABELS).astype(np.uint64)
    keys = np.zeros(labels.shape[:2], np.uint64)
    for label in range(matched):
        keys = hashing.mix(keys * np.uint64(0x9E3779B97F4A7C15) + labels[:, :, label] + np.uint64(1))
    return keys


def trie_nodes(batch: pa.RecordBatch, fewest: int) -> Iterator[pa.RecordBatch]:
    """Nodes of the tries over sorted rows of ``tree``, ``signature`` and ``words``, at each depth from ``fewest``.

    Nodes of a single text are left out, but for the first and last ones, which may go on in other batches.
    """
    labels = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint16).reshape(-1, LABELS)
    tree, texts = batch["tree"].to_numpy(), hashing.mix(batch["words"].to_numpy().view(np.uint64))
    shared = np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(1)
    shared[tree[1:] != tree[:-1]] = 0
    for depth in range(fewest, LABELS + 1 if len(labels) else 0):
        starts = np.append(0, np.flatnonzero(shared < depth) + 1)
        n = np.diff(starts, append=len(labels))
        told = n > 1
        told[[0, -1]] = True
        who = np.bitwise_xor.reduceat(texts, starts)[told].view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(told.sum(), depth, np.int32)), pa.array(tree[starts[told]]),
             pa.array([prefix.tobytes() for prefix in labels[starts[told], :depth]], pa.binary()), pa.array(n[told]), pa.array(who)],
            ["depth", "tree", "prefix", "n", "who"])


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many members each two sets of distinct numbers share."""
    members = np.concatenate(sets)
    owners = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    order = np.argsort(members, kind="stable")
    members, owners = members[order], owners[order]
    starts = np.flatnonzero(np.concatenate([[True], members[1:] != members[:-1]])) if len(members) else np.zeros(0, int)
    count = np.diff(starts, append=len(members))
    column = np.repeat(np.cumsum(count > 1) - 1, count)
    shared = np.repeat(count > 1, count)
    column, owners = column[shared], owners[shared]
    common = np.zeros((len(sets), len(sets)))
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, _STRIPE):
        part = slice(*np.searchsorted(column, [begin, begin + _STRIPE]))
        stripe = np.zeros((len(sets), _STRIPE), np.float32)
        stripe[owners[part], column[part] - begin] = 1
        common += stripe @ stripe.T
    common[np.diag_indices(len(sets))] = list(map(len, sets))
    return common


def _whole_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """The rows of sorted batches, cut only where ``column`` changes."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        values = batch[column].to_numpy()
        changes = np.flatnonzero(values[1:] != values[:-1]) + 1
        if held and values[0] != held[-1][column][-1].as_py():
            yield pa.Table.from_batches(held)
            held = []
        if len(changes):
            yield pa.Table.from_batches([*held, batch.slice(0, changes[-1])])
            held, batch = [], batch.slice(changes[-1])
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _components(linked: np.ndarray) -> np.ndarray:
    """The first member of each one's component."""
    root = np.arange(len(linked))
    while True:
        least = np.minimum(root, np.where(linked, root, len(root)).min(1))
        least = least[least]
        if (least == root).all():
            return root
        root = least


def _compare(rows: dict[str, np.ndarray], sets: list[np.ndarray], similarity: float) -> tuple[np.ndarray, ...]:
    """Texts of one block with a link: their class, its links with texts not met in an earlier tree, and their root."""
    sizes = np.array(list(map(len, sets)))
    common = common_shingles(sets)
    linked = common >= similarity * (sizes[:, None] + sizes - common) - 1e-9
    np.fill_diagonal(linked, False)
    if rows["own"].any():  # two blocks of one node: only pairs between them
        linked &= rows["own"][:, None] != rows["own"]
    root = _components(linked)
    for tree in range(rows["tree"][0]):
        keys = rows["keys"][:, tree]
        if linked.any():
            linked &= keys[:, None] != keys
    some = (root != np.arange(len(root))) | np.isin(np.arange(len(root)), root[root != np.arange(len(root))])
    return rows["words"][some], (linked @ rows["copies"])[some], rows["words"][root][some]


def find_groups(df: DataFrame, similarity: float = SIMILARITY, width: int = SHINGLE, recall: float = RECALL,
                key: str = "doc_id", column: str = "text") -> DataFrame:
    """One row for each row of ``df``: ``key``, ``words``, ``class_id``, ``class_words``, ``n_links``.

    ``words`` is a hash of the text's words, and ``class_words`` that of the text with the class's id.  ``class_id`` is the least id among the texts connected by
    links, each between two texts of at least the given Jaccard similarity, and ``n_links`` counts the other
    rows that a text is linked to, copies included.  A text without words is only linked to itself: its
    ``words`` is null and its class is its own id.  So is a row without an id, whose class is null.  Rows
    that share an id are linked like any others.
    """
    folder = storage.run_dir(df.sparkSession, "near-duplicates")
    fewest = fewest_labels(similarity, recall)
    texts = df.select(F.col(key).cast("long").alias("doc_id"), F.col(column).cast("binary").alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", hashing.HASHED_BYTES):
            shingles, edge, words = _shingles(part.column(1).to_pylist(), width)
            full = np.diff(edge) > 0
            signatures = np.full(len(full), None, object)
            signatures[full] = [labels.tobytes() for labels in _signatures(shingles, edge)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(words.view(np.int64), mask=~full), pa.array(signatures, pa.binary())],
                ["doc_id", "words", "signatures"])

    signed = storage.write_table(texts.mapInArrow(sign, "doc_id long, words long, signatures binary"), f"{folder}/signed")
    classes = storage.write_table(signed.where("doc_id is not null and words is not null").groupBy("words").agg(
        F.min("doc_id").alias("least_id"), F.count(F.lit(1)).alias("copies"), F.min("signatures").alias("signatures")), f"{folder}/classes")

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from trie_nodes(batch, fewest)

    filed = classes.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))).select(
        "words", "tree", F.col("signatures").substr(F.col("tree") * (2 * LABELS) + 1, F.lit(2 * LABELS)).alias("signature"))
    # sorted by ranges, so that the tasks share even a node of most texts
    nodes = storage.write_table(
        filed.repartitionByRange("tree", "signature", "words").sortWithinPartitions("tree", "signature").mapInArrow(
            grow, "depth int, tree int, prefix binary, n long, who long").groupBy("depth", "tree", "prefix").agg(
            F.sum("n").alias("n"), F.bit_xor("who").alias("who")).where("n > 1"), f"{folder}/nodes")
    # nodes of the same texts in several trees are compared once, in the first of these trees
    groups = nodes.groupBy("depth", "n", "who").agg(F.count(F.lit(1)).alias("trees"), F.min(F.struct("tree", "prefix")).alias("node"))
    seen = {row.depth: row[1:] for row in groups.groupBy("depth").agg(
        F.count(F.lit(1)), F.count_if(F.col("trees") == 1), F.count_if(F.col("trees") == 2)).collect()}
    matched = LABELS
    while matched > fewest and reached_recall(*seen.get(matched, (0, 0, 0))) < recall:
        matched -= 1
    chosen = groups.where(F.col("depth") == matched).select("node.*", "n")
    met = storage.write_table(filed.select("words", "tree", F.substring("signature", 1, 2 * matched).alias("prefix")).join(
        chosen, ["tree", "prefix"]), f"{folder}/met")

    wanted = met.select("words").distinct().join(classes, "words").select("least_id", F.col("words").alias("wanted"), "copies", "signatures")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", hashing.HASHED_BYTES):
            shingles, edge, words = _shingles(part.column(0).to_pylist(), width)
            sets = [np.unique(shingles[a:b]).tobytes() for a, b in zip(edge[:-1], edge[1:])]
            right = words.view(np.int64) == part.column(1).to_numpy()  # rows may share an id
            keys = _prefix_keys(part.column(3).to_pylist(), matched).view(np.int64)
            keys = pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * TREES, keys.ravel())
            yield pa.RecordBatch.from_arrays([*part.columns[1:3], keys, pa.array(sets, pa.binary())],
                                             ["words", "copies", "keys", "shingles"]).filter(pa.array(right))

    sets = texts.join(wanted, texts["doc_id"] == wanted["least_id"]).select("text", "wanted", "copies", "signatures").mapInArrow(
        gather, "words long, copies long, keys array<long>, shingles binary")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("words", F.lit(1)), blocks).cast("int")
    blocked = met.withColumns({"blocks": blocks, "own": own}).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    units = blocked.select("words", "tree", F.when(F.col("own") < F.col("other"), 1).when(F.col("own") > F.col("other"), 2).otherwise(0).alias("own"), F.xxhash64(
        "tree", "prefix", F.least("own", "other"), F.greatest("own", "other")).alias("unit"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "unit"):
            unit = table["unit"].to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], unit[1:] != unit[:-1]]))
            found = []
            for start, end in zip(starts, [*starts[1:], len(unit)]):
                part = table.slice(start, end - start)
                rows = {name: part[name].to_numpy() for name in ("words", "tree", "own", "copies")}
                _, first = np.unique(rows["words"], return_index=True)
                if len(first) > 1:
                    rows = {name: values[first] for name, values in rows.items()}
                    rows["keys"] = np.array(part["keys"].take(first).to_pylist())
                    members = [np.frombuffer(x, np.uint64) for x in part["shingles"].take(first).to_pylist()]
                    found.append(_compare(rows, members, similarity))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*found)],
                                                 ["words", "links", "root"])

    links = storage.write_table(
        units.join(sets, "words").repartition("unit").sortWithinPartitions("unit").mapInArrow(
            compare, "words long, links long, root long"), f"{folder}/links")
    counts = links.groupBy("words").agg(F.sum("links").alias("links"))
    grouped = classes.select("words", "least_id", "copies").join(counts, "words", "left").join(
        connected_components(links, "words", "root").withColumnRenamed("node", "words"), "words", "left").withColumn(
        "component", F.coalesce("component", "words"))
    least = grouped.groupBy("component").agg(F.min(F.struct("least_id", "words")).alias("first")).select(
        "component", F.col("first.least_id").alias("class_id"), F.col("first.words").alias("class_words"))
    told = storage.write_table(grouped.join(least, "component").select(
        "words", "class_id", "class_words", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), f"{folder}/told")
    return signed.select("doc_id", "words").join(told, "words", "left").select(
        F.col("doc_id").alias(key), "words", F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id")).alias("class_id"),
        "class_words",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias("n_links"))


def keep_one_of_each(df: DataFrame, key: str = "doc_id", column: str = "text", **how) -> DataFrame:
    """The rows of ``df`` without near duplicates: of each class, the text with the least id stays.

    Rows without an id, and texts without words, are only compared with exact copies of the same id.
    """
    columns = df.columns  # numbered meanwhile, so that no name clashes
    key, column = [f"own{columns.index(name)}" for name in (key, column)]
    df = df.toDF(*[f"own{i}" for i in range(len(columns))])

    def hash_words():
        return lambda texts: _shingles([text.encode() if text else b"" for text in texts], SHINGLE)[2].view(np.int64).tolist()

    groups = find_groups(df, key=key, column=column, **how)
    stay = groups.where((F.col(key) == F.col("class_id")) & (F.col("words") == F.col("class_words"))).select(
        F.col(key).alias("stays"), F.col("words").alias("stay_words")).distinct()
    marked = with_python_column(df, column, "words", LongType(), hash_words)
    alone = F.col(key).isNull() | (F.col("words") == 0)
    kept = marked.join(stay, (F.col(key) == F.col("stays")) & (F.col("words") == F.col("stay_words")), "left").where(
        alone | F.col("stays").isNotNull())
    return kept.dropDuplicates([key, "words"]).select(*df.columns).toDF(*columns)
