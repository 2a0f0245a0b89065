"""Removal of repeated byte strings by hashed buckets of the corpus's suffixes.

Suffixes that start with the same q-gram form an initial bucket.  Its refined buckets hold the suffixes
that share all bytes up to the length of a repeat.  They are named by hashes of these bytes, combined from
those of shorter stretches, so each document names the buckets of its own suffixes alone, and only the
sort by bucket takes a shuffle.

Suffixes that can't matter leave early.  Every string of the repeat length picks one of its q-grams,
the one of the smallest hash.  Neighbouring strings mostly pick the same one and form a run.  Where
the picked q-gram's bucket holds nothing else, the run is unique; where a whole run of an earlier
document is equal, the run is repeated.  Only suffixes of the other runs are refined and sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from matchlab import storage
from matchlab.llm import hashing, repeats
from matchlab.llm.batches import slices

#: Distinct runs that one stretch of the corpus compares for one q-gram; with more, all are refined.
COMPARED_RUNS = 8

#: A run is kept as one number: its first start, then the number of its starts less one in so many bits.
_RUN_BITS = 16


def _pieces(texts: list[bytes | None], overlap: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Texts cut to bounded pieces that overlap by ``overlap`` bytes; each piece's text and offset."""
    pieces, rows, offsets = [], [], []
    for row, text in enumerate(texts):
        for offset in range(0, max(1, len(text or b"") - overlap), hashing.HASHED_BYTES):
            pieces.append((text or b"")[offset:offset + hashing.HASHED_BYTES + overlap])
            rows.append(row)
            offsets.append(offset)
    return pieces, np.array(rows, np.int64), np.array(offsets, np.int64)


def picked_positions(values: np.ndarray, width: int) -> np.ndarray:
    """For every ``width`` consecutive values, the position of the least; the first one of a tie.

    The last seven bits of the values don't count.
    """
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    low = np.uint64(127)
    rows = -(-len(values) // width) + 1
    table = np.full(rows * width, ~np.uint64(0), np.uint64)
    table[:len(values)] = values
    table = table.reshape(rows, width)
    table &= ~low
    table |= np.arange(width, dtype=np.uint64)
    here = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()[:n]
    following = np.minimum.accumulate(table, axis=1).ravel()[width - 1:width - 1 + n]
    is_here = (here & ~low) <= (following & ~low)
    start = np.arange(n)
    start += np.where(is_here, 0, width - 1)
    return start // width * width + (np.where(is_here, here, following) & low).astype(np.int64)


def _runs(texts: list[bytes | None], ids: np.ndarray, width: int, gram: int) -> tuple[np.ndarray, ...]:
    """All runs of the texts: the picked q-gram's bucket, the hash of all their bytes, document and place."""
    pieces, rows, offsets = _pieces(texts, width - 1)
    block, edges = hashing.join_texts(pieces)
    sums = hashing.byte_sums(block)
    buckets = hashing.all_gram_hashes(sums, gram)
    picked = picked_positions(buckets, width - gram + 1)
    piece = np.repeat(np.arange(len(pieces)), np.diff(edges))[:len(picked)]
    inside = np.arange(len(picked)) + width < edges[piece + 1]  # each piece is followed by one more byte
    changes = np.flatnonzero((picked[1:] != picked[:-1]) | (piece[1:] != piece[:-1]) | (inside[1:] != inside[:-1])) + 1
    starts = np.concatenate([[0], changes]) if len(picked) else changes
    ends = np.append(changes, len(picked)) if len(picked) else changes
    starts, ends = starts[inside[starts]], ends[inside[starts]]
    place = (starts - edges[piece[starts]] + offsets[piece[starts]] << _RUN_BITS) + ends - starts - 1
    return (buckets[picked[starts]], hashing.stretch_hashes(sums, starts, ends + width - 1),
            ids[rows[piece[starts]]], place)


def _expand(places: np.ndarray) -> np.ndarray:
    """All starts of the given runs."""
    first, count = places >> _RUN_BITS, (places & (1 << _RUN_BITS) - 1) + 1
    return np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)


def _classify_runs(texts: DataFrame, width: int, gram: int, buckets: int) -> DataFrame:
    """Of each document, the runs that are ``repeated`` and those ``shared`` in part: arrays of places."""

    def settle_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def find(part: pa.RecordBatch) -> tuple[np.ndarray, ...]:
            return _runs(part.column(1).cast(pa.binary()).to_pylist(), part.column(0).to_numpy(), width, gram)

        for grams, runs, docs, places in repeats.gather(batches, "text", find):
            repeated = np.ones(len(runs), bool)
            repeated[repeats.earliest(runs, docs)[1]] = False
            first = np.flatnonzero(~repeated)
            _, at, group, count = np.unique(grams[first], return_index=True, return_inverse=True, return_counts=True)
            shared = np.zeros(len(runs), bool)
            shared[first] = count[group] > COMPARED_RUNS
            sent = ~repeated & ~shared
            sent[first[at]] = True  # of many runs, one tells the other stretches
            rows = repeats.pass_by(repeats.replies(buckets, repeated=(docs[repeated], places[repeated]),
                                                   shared=(docs[shared], places[shared])), 4)
            sent = np.flatnonzero(sent)
            for number, items in repeats.split_by_bucket((grams[sent] % np.uint64(buckets)).astype(np.int64)):
                mine = sent[items]
                rows.append((number, grams[mine].tobytes(), runs[mine].tobytes(), np.packbits(shared[mine]).tobytes(),
                             repeats.pack(docs[mine], places[mine]), None, None))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows), [pa.int64(), *[pa.binary()] * 6])], names)

    def settle_bucket(rows: pa.Table) -> pa.Table:
        if (settled := repeats.passed_by(rows, "repeated", "shared")) is not None:
            return settled
        grams, runs = (np.frombuffer(b"".join(rows[c].to_pylist()), np.uint64) for c in ("grams", "runs"))
        many = np.concatenate([np.unpackbits(np.frombuffer(bits, np.uint8), count=len(g) // 8) for bits, g in
                               zip(rows["many"].to_pylist(), rows["grams"].to_pylist())]).astype(bool)
        docs, places = repeats.unpack(rows["items"].to_pylist())
        repeated, _ = repeats.earliest(runs, docs)
        _, group = np.unique(grams, return_inverse=True)
        # equal runs of one document id stay apart, which only refines more than is needed
        mixed = np.bincount(group, weights=~repeated) > 1
        mixed[group[many]] = True  # a repeated run still tells of the others in its stretch
        shared = np.flatnonzero(mixed[group] & ~repeated & ~many)
        return repeats.replies(buckets, repeated=(docs[repeated], places[repeated]), shared=(docs[shared], places[shared]))

    names = ["bucket", "grams", "runs", "many", "items", "repeated", "shared"]
    packed = texts.mapInArrow(settle_stretches, "bucket long, " + ", ".join(f"{name} binary" for name in names[1:]))
    found = packed.groupBy("bucket").applyInArrow(settle_bucket, "part long, repeated binary, shared binary")
    return repeats.collect_replies(found, "repeated", "shared")


def refined_buckets(sums: np.ndarray, starts: np.ndarray, width: int, gram: int) -> np.ndarray:
    """Names of the buckets that hold the suffixes at ``starts`` once ``width`` bytes are compared."""
    if width <= gram:
        return hashing.stretch_hashes(sums, starts, starts + width)
    half = max(gram, -(-width // 2))
    pointed = refined_buckets(sums, np.concatenate([starts, starts + width - half]), half, gram)
    own, later = pointed[:len(starts)], pointed[len(starts):]
    return hashing.mix(own * np.uint64(0x9E3779B97F4A7C15) + later)


def remove_repeated_bytes(df: DataFrame, width: int = 100, gram: int = 32, key: str = "doc_id",
                          column: str = "text") -> DataFrame:
    """Cut every byte covered by a ``width``-byte string that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or further ahead in the same one; the two may
    overlap.  Strings are judged on the input and never cross documents.  Returns all columns but the
    text, and ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept`` (the UTF-8 bytes left),
    which replace existing columns of these names.  A null
    text is empty.  Rows without an id are returned whole and repeat nothing; ids must be unique, and
    rows that share one and hold the same text lose no more than that text would alone.
    """
    if not 0 < gram <= width <= gram + 127:
        raise ValueError("the q-gram must be shorter than a repeat, by at most 127 bytes")
    spark = df.sparkSession
    added = ("n_bytes", "n_removed", "n_spans", "kept")
    others = [c for c in df.columns if c not in (key, column, *added)]
    rest = F.struct(*[F.col(f"`{c}`") for c in others]) if others else F.lit(0)
    texts = df.select(F.col(key).cast("long").alias("doc_id"), F.col(column).alias("text"), rest.alias("rest"))
    usable = texts.where("doc_id is not null and text is not null").select("doc_id", "text")
    buckets = repeats.bucket_count(texts, "text")
    runs = storage.write_table(_classify_runs(usable, width, gram, buckets), storage.run_dir(spark, "byte-runs"))

    def suffixes(part: pa.RecordBatch) -> repeats.Items:
        keys, docs, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for doc, text, shared in zip(part.column(0), repeats.text_bytes(part.column(1)), part.column(2)):
            starts = np.sort(_expand(shared.values.to_numpy()))
            text = np.frombuffer(text, np.uint8)
            while len(starts):  # a few megabytes of a long text at a time
                now, starts = np.split(starts, [np.searchsorted(starts, starts[0] + hashing.HASHED_BYTES)])
                sums = hashing.byte_sums(text[now[0]:now[-1] + width])
                keys.append(refined_buckets(sums, now - now[0], width, gram))
                docs.append(np.full(len(now), doc.as_py()))
                places.append(now)
        return np.concatenate(keys), np.concatenate(docs), np.concatenate(places)

    whole = repeats.compress_texts(texts, "text")
    with_shared = whole.drop("rest").join(runs.where(F.size("shared") > 0), "doc_id").select("doc_id", "frame", "shared")
    found = repeats.occurred_before(with_shared, "frame", suffixes, buckets, within_documents=True)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "frame", hashing.HASHED_BYTES):
            rows = []
            for text, repeated, places in zip(repeats.text_bytes(part.column(2)), *part.columns[3:]):
                text = np.frombuffer(text or b"", np.uint8)
                change = np.zeros(len(text) + 1, np.int32)
                if repeated.is_valid:
                    whole = repeated.values.to_numpy()
                    first = whole >> _RUN_BITS
                    np.add.at(change, first, 1)
                    np.subtract.at(change, first + (whole & (1 << _RUN_BITS) - 1) + width, 1)
                if places.is_valid:
                    np.add.at(change, places.values.to_numpy(), 1)
                    np.subtract.at(change, places.values.to_numpy() + width, 1)
                removed = np.cumsum(change)[:-1] > 0
                spans = np.count_nonzero(np.diff(removed.astype(np.int8), prepend=0) == 1)
                rows.append((len(text), int(removed.sum()), int(spans), text[~removed].tobytes()))
            yield pa.RecordBatch.from_arrays([*part.columns[:2], *[pa.array(x, t) for x, t in zip(
                zip(*rows), [pa.int64(), pa.int64(), pa.int64(), pa.binary()])]], schema.names)

    schema = StructType([StructField("doc_id", LongType()), texts.schema["rest"],
                         *[StructField(name, LongType()) for name in added[:3]], StructField("kept", BinaryType())])
    return (whole.join(runs.select("doc_id", "repeated"), "doc_id", "left").join(found, "doc_id", "left")
            .select("doc_id", "rest", "frame", "repeated", "places").mapInArrow(cut, schema)
            .select(F.col("doc_id").alias(key), *[F.col("rest")[c].alias(c) for c in others], *added))
