"""Find which items of a corpus occurred before, in an earlier document.

An item is anything with a 64-bit key and a whole number that locates it within its document.  Each
task first settles the repeats within its own stretch of the corpus, so a key sends one item for
each stretch, however often it occurs.  These items are packed by ranges of keys ("buckets") of a
bounded size, and each bucket is settled by one sort.  What a task has settled itself passes the
buckets by, in groups of documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from matchlab.llm import hashing
from matchlab.llm.batches import slices, with_python_column

#: Text that one bucket stands for, and items that a task gathers before it settles them.
BUCKET_BYTES = 4 << 20
STRETCH_ITEMS = 750_000

Items = tuple[np.ndarray, np.ndarray, np.ndarray]


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers with the bytes of each significance together, so that small ones compress."""
    return values.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()


def pack(docs: np.ndarray, places: np.ndarray) -> bytes:
    """Pairs of a document and a place, as differences; the first place in a document is kept as it is."""
    steps = np.diff(docs, prepend=0)
    new = steps != 0
    new[:1] = True
    return _pack(np.concatenate([steps, np.where(new, places, np.diff(places, prepend=0))]))


def unpack(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of all the given packs."""
    docs, places = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for data in packed:
        if data:
            values = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.int64).ravel()
            steps, moves = np.split(values, 2)
            starts = np.flatnonzero(steps)
            starts = starts if len(starts) and starts[0] == 0 else np.concatenate([[0], starts])
            sums = np.cumsum(moves)
            docs.append(np.cumsum(steps))
            places.append(sums - np.repeat(sums[starts] - moves[starts], np.diff(starts, append=len(steps))))
    return np.concatenate(docs), np.concatenate(places)


def earliest(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items have a key that a smaller document has too, and the first item of each key.

    The first item is the one listed first among those of the key's smallest document.
    """
    if not len(keys):
        return np.zeros(0, bool), np.zeros(0, np.int64)
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    if len(starts) == len(keys):
        return np.zeros(len(keys), bool), np.arange(len(keys))
    group = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(keys)))
    docs = docs[order]
    later = docs > np.minimum.reduceat(docs, starts)[group]
    kept = np.flatnonzero(~later)
    first = kept[np.concatenate([[True], group[kept][1:] != group[kept][:-1]])]
    seen = np.empty(len(keys), bool)
    seen[order] = later
    return seen, np.sort(order[first])


def bucket_count(df: DataFrame, column: str) -> int:
    """Buckets for all text of ``column``, so that each holds about the same at any size of the corpus."""
    total = df.select(F.sum(F.octet_length(column))).first()[0] or 0
    return 1 + total // BUCKET_BYTES


def split_by_bucket(bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The positions of each bucket's items, in their order."""
    order = np.argsort(bucket, kind="stable")
    numbers, starts = np.unique(bucket[order], return_index=True)
    for number, start, end in zip(numbers.tolist(), starts, np.append(starts[1:], len(order))):
        yield number, order[start:end]


def replies(buckets: int, **found: tuple[np.ndarray, np.ndarray]) -> pa.Table:
    """Documents and places that a bucket has settled, packed for the groups that documents are gathered in."""
    rows: dict[int, dict[str, bytes]] = {}
    for name, (docs, places) in found.items():
        order = np.lexsort((places, docs))
        docs, places = docs[order], places[order]
        group = (hashing.mix(docs.astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)
        for number, items in split_by_bucket(group):
            rows.setdefault(number, {})[name] = pack(docs[items], places[items])
    return pa.table({"part": pa.array(rows.keys(), pa.int64()),
                     **{name: pa.array([row.get(name) for row in rows.values()], pa.binary()) for name in found}})


def pass_by(settled: pa.Table, width: int) -> list[tuple]:
    """Replies as rows of a table of buckets with ``width`` other columns, numbered below zero."""
    return [(~part, *[None] * width, *packs) for part, *packs in zip(*[c.to_pylist() for c in settled.columns])]


def passed_by(rows: pa.Table, *names: str) -> pa.Table | None:
    """The replies that :func:`pass_by` made rows of, or null for the rows of a bucket."""
    number = rows["bucket"][0].as_py()
    if number >= 0:
        return None
    return pa.table({"part": pa.array([~number] * len(rows), pa.int64()), **{name: rows[name] for name in names}})


def collect_replies(df: DataFrame, *names: str) -> DataFrame:
    """One row for each document with places: ``doc_id`` and the places under each name."""

    def collect(rows: pa.Table) -> pa.Table:
        pairs = [unpack(rows[name].to_pylist()) for name in names]
        distinct = np.unique(np.concatenate([docs for docs, _ in pairs]))
        lists = []
        for docs, places in pairs:
            order = np.argsort(docs, kind="stable")
            ends = np.searchsorted(docs[order], distinct, "right")
            lists.append(pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()),
                                                  pa.array(places[order])))
        return pa.Table.from_arrays([pa.array(distinct), *lists], ["doc_id", *names])

    return df.groupBy("part").applyInArrow(collect, "doc_id long, " + ", ".join(f"{n} array<long>" for n in names))


def compress_texts(df: DataFrame, column: str) -> DataFrame:
    """Replace a text column by its zstd frames, for a shuffle of whole texts."""

    def build():
        import zstandard

        compress = zstandard.ZstdCompressor(level=3).compress
        return lambda texts: [None if text is None else compress(text) for text in texts]

    return with_python_column(df.withColumn(column, F.col(column).cast("binary")), column, "frame",
                              BinaryType(), build).drop(column)


def text_bytes(frames: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of compressed texts."""
    import zstandard

    expand = zstandard.ZstdDecompressor().decompress
    return [None if frame is None else expand(frame) for frame in frames.to_pylist()]


def gather(batches: Iterator[pa.RecordBatch], column: str,
           find_items: Callable[[pa.RecordBatch], tuple[np.ndarray, ...]]) -> Iterator[list[np.ndarray]]:
    """Items of many texts together, about STRETCH_ITEMS at a time."""
    held, n = [], 0
    for part in slices(batches, column, hashing.HASHED_BYTES):
        held.append(find_items(part))
        n += len(held[-1][0])
        if n >= STRETCH_ITEMS:
            yield [np.concatenate(x) for x in zip(*held)]
            held, n = [], 0
    if held:
        yield [np.concatenate(x) for x in zip(*held)]


def occurred_before(df: DataFrame, column: str, find_items: Callable[[pa.RecordBatch], Items], buckets: int,
                    within_documents: bool) -> DataFrame:
    """The places of items whose key occurs in a smaller document: ``doc_id``, ``places``.

    ``find_items`` gives keys, document ids and places of the items in a batch of ``df``, in the
    order of their places.  With ``within_documents``, all but the first item of a key in its
    smallest document are reported too.  Otherwise only the first of a document's equal items is
    sure to be reported; the caller finds its twins.
    """

    def settle_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, docs, places in gather(batches, column, find_items):
            seen, first = earliest(keys, docs)
            if within_documents:
                seen[:] = True
                seen[first] = False
            bucket = (keys % np.uint64(buckets)).astype(np.int64)
            rows = pass_by(replies(buckets, places=(docs[seen], places[seen])), 2)
            for number, items in split_by_bucket(bucket[first]):
                mine = first[items]
                rows.append((number, keys[mine].tobytes(), pack(docs[mine], places[mine]), None))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows), [pa.int64(), *[pa.binary()] * 3])],
                    ["bucket", "keys", "items", "places"])

    def settle_bucket(rows: pa.Table) -> pa.Table:
        if (settled := passed_by(rows, "places")) is not None:
            return settled
        keys = np.frombuffer(b"".join(rows["keys"].to_pylist()), np.uint64)
        docs, places = unpack(rows["items"].to_pylist())
        seen, _ = earliest(keys, docs)
        return replies(buckets, places=(docs[seen], places[seen]))

    packed = df.mapInArrow(settle_stretches, "bucket long, keys binary, items binary, places binary")
    found = packed.groupBy("bucket").applyInArrow(settle_bucket, "part long, places binary")
    return collect_replies(found, "places")
