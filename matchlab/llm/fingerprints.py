"""Near duplicates by fingerprints of 64 bits, found with covering bit masks.

A text's fingerprint has each bit that is set in over half of the hashes of its word shingles, so similar
texts differ in few bits.  Fingerprints are filed in several tables, each under the bits that one mask
leaves.  The masks come from a linear code: every bit position has a vector of ``radius + 1`` bits, every
table another one, and a mask keeps the positions whose vector has an odd product with the table's.  Up to
``radius`` vectors always leave one table's vector at right angles to all of them, so two fingerprints
within the radius agree on all bits of some mask.  No pair is missed, whatever its differing bits.

Equal fingerprints are filed once.  A crowded place of a table is split by masks over the bits that its
own mask leaves out, so that what is compared at once has a fixed bound.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlab import storage
from matchlab.llm.batches import pieces, slices
from matchlab.operators.components import connected_components

SHINGLE = 4
RADIUS = 4
SEED = 42

#: Fingerprints in one place of a table from which on the place is split.
CROWDED = 1024

_WHITE = re.compile(rb"[\x20\x09-\x0D]")


def shingle_hashes(text: bytes, width: int = SHINGLE) -> Iterator[np.ndarray]:
    """XXH64 of every ``width`` consecutive words, A to Z lower-cased; fewer words are hashed together."""
    words: list[bytes] = []
    hashed = False
    for piece in pieces(text, _WHITE):
        words += piece.lower().split()
        if len(words) < width:
            continue
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = np.concatenate([[0], ends[:len(words) - width]]).tolist()
        yield np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, (ends[width - 1:] - 1).tolist())], np.uint64)
        words, hashed = words[len(words) - width + 1:], True
    if words and not hashed:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(words), SEED)], np.uint64)


def fingerprint(text: bytes | None, width: int = SHINGLE) -> int:
    """The bits set in over half of a text's shingle hashes; 0 for a text without words."""
    n, ones = 0, np.zeros(64, np.int64)
    for hashes in shingle_hashes(text or b"", width):
        n += len(hashes)
        ones += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def covering_masks(positions: Sequence[int], radius: int = RADIUS) -> list[int]:
    """Masks over bit positions, of which one at least is free of any ``radius`` of the positions."""
    n = (1 << radius + 1) - 1
    return [sum(1 << bit for i, bit in enumerate(positions) if (i % n + 1 & table).bit_count() % 2) for table in range(1, n + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _masked(masks: list[int]) -> Column:
    return F.array(*[F.col("print").bitwiseAND(F.lit(_signed(mask)).cast("long")) for mask in masks])


def roots(prints: np.ndarray, radius: int = RADIUS) -> np.ndarray:
    """For each fingerprint, the index of the first one that links within the radius lead to."""
    root = np.arange(len(prints))
    while True:
        least = root.copy()
        for start in range(0, len(prints), 256):
            near = np.bitwise_count(prints[start:start + 256, None] ^ prints) <= radius
            least[start:start + 256] = np.where(near, root, len(root)).min(1)
        least = np.minimum(root, least)
        least = least[least]
        if (least == root).all():
            return root
        root = least


def _links(places: DataFrame, by: list[str], radius: int) -> DataFrame:
    """``print`` and ``root`` for fingerprints that lie within the radius of others in their place."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
            prints = batch.column(0)
            ends, values = prints.offsets.to_numpy(), prints.values.to_numpy()
            for start, end in zip(ends[:-1], ends[1:]):
                members = values[start:end]
                root = roots(members.view(np.uint64), radius)
                linked = root != np.arange(len(root))
                found.append((members[linked], members[root[linked]]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["print", "root"])

    return places.groupBy(*by).agg(F.collect_list("print").alias("prints")).select("prints").mapInArrow(
        link, "print long, root long")


def _shared(filed: DataFrame, by: list[str]) -> DataFrame:
    """What shares its place with others, and how many there are in it, ``n``."""
    return filed.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(*by))).where("n > 1")


def link_fingerprints(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Connections between the distinct numbers of column ``print``: ``print``, ``root``.

    Two fingerprints are connected, directly or over others, exactly if a chain of fingerprints leads from
    one to the other in steps of at most ``radius`` differing bits.
    """
    folder = storage.run_dir(prints.sparkSession, "fingerprints")
    masks = covering_masks(range(64), radius)
    filed = prints.select("print", F.posexplode(_masked(masks)).alias("table", "place"))
    met = storage.write_table(_shared(filed, ["table", "place"]), f"{folder}/met")
    finer = [covering_masks([bit for bit in range(64) if not mask >> bit & 1], radius) for mask in masks]
    split = F.array(*[F.array(*[F.lit(_signed(mask)).cast("long") for mask in row]) for row in finer])
    crowded = met.where(F.col("n") > CROWDED).select("print", "table", "place", F.posexplode(F.get(split, "table")).alias("part", "mask"))
    crowded = crowded.withColumn("rest", F.col("print").bitwiseAND(F.col("mask"))).drop("mask")
    keys = ["table", "place", "part", "rest"]
    links = _links(met.where(F.col("n") <= CROWDED), ["table", "place"], radius).unionAll(_links(_shared(crowded, keys), keys, radius))
    return storage.write_table(links.distinct(), f"{folder}/links")


def find_components(df: DataFrame, width: int = SHINGLE, radius: int = RADIUS, key: str = "doc_id",
                    column: str = "text") -> DataFrame:
    """One row for each row of ``df``: ``key``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Texts are linked if their fingerprints differ in at most ``radius`` bits, and ``component_id`` is the
    least id that links lead to.  Texts without words, null ones too, have the fingerprint 0 and are linked
    like any others.  Rows without an id link others, but have a null component if all rows that they are
    linked to lack an id too.  An empty table gives no rows.
    """
    folder = storage.run_dir(df.sparkSession, "fingerprints")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", 1 << 20):
            prints = [fingerprint(text.as_py(), width) for text in part.column(1)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))], ["id", "print"])

    signed = storage.write_table(df.select(F.col(key).cast("long").alias("id"), F.col(column).cast("binary").alias("text")).mapInArrow(
        sign, "id long, print long"), f"{folder}/signed")
    distinct = storage.write_table(signed.groupBy("print").agg(F.min("id").alias("least_id")), f"{folder}/distinct")
    components = connected_components(link_fingerprints(distinct, radius), "print", "root").withColumnRenamed("node", "print")
    grouped = distinct.join(components, "print", "left").withColumn("component", F.coalesce("component", "print"))
    least = grouped.groupBy("component").agg(F.min("least_id").alias("component_id"))
    told = storage.write_table(grouped.join(least, "component").select("print", "component_id"), f"{folder}/told")
    return signed.join(told, "print").select(
        F.col("id").alias(key), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
