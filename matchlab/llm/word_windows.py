"""Removal of repeated passages, judged by windows of consecutive words.

Every window of a fixed number of words gets a Rabin-Karp hash, and the hashes of all documents are
counted together.  A window that also starts in a document with a smaller id is repeated; repeated
windows that overlap or touch merge into one removed interval.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from matchlab.llm import hashing, repeats
from matchlab.llm.batches import slices

#: Words are the longest runs of bytes other than these: ASCII white space.
_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False


def _words(texts: list[bytes | None]) -> tuple[np.ndarray, ...]:
    """The joined texts, starts, ends and hashes of all words, and the position of each text's first word."""
    block, edges = hashing.join_texts(texts)
    starts, ends = hashing.word_edges(block, _IS_WORD)
    return block, starts, ends, hashing.word_hashes(block, starts, ends)[0], np.searchsorted(starts, edges)


def remove_repeated_windows(df: DataFrame, width: int = 50, key: str = "doc_id", column: str = "text") -> DataFrame:
    """Cut every word covered by a repeated window out of the whole texts.

    Returns ``key``, ``n_words``, ``n_removed`` and ``kept_text`` (the words left, joined by one
    space).  Windows are judged on the input, not on what is left, and never cross documents.  A null
    text has no words.  Rows without an id keep their words and repeat nothing; rows that share an id
    are taken as copies of one document and don't repeat each other.
    """
    texts = df.select(F.col(key).cast("long").alias("doc_id"), F.col(column).alias("text"))

    def windows(part: pa.RecordBatch) -> repeats.Items:
        _, _, _, hashes, first = _words(part.column(1).cast(pa.binary()).to_pylist())
        n = np.maximum(np.diff(first) - width + 1, 0)
        place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        at = place + np.repeat(first[:-1], n)
        return hashing.window_hashes(hashes, width)[at], np.repeat(part.column(0).to_numpy(), n), place

    found = repeats.occurred_before(texts.where("doc_id is not null and text is not null"), "text", windows,
                                    repeats.bucket_count(texts, "text"), within_documents=False)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "frame", hashing.HASHED_BYTES // 2):
            raw = repeats.text_bytes(part.column(1))
            block, starts, ends, hashes, first = _words(raw)
            covered = np.zeros(len(starts) + 1, np.int64)
            keys = None
            for row, places in enumerate(part.column(2)):
                if places.is_valid:
                    keys = hashing.window_hashes(hashes, width) if keys is None else keys
                    own = keys[first[row]:first[row + 1] - width + 1]
                    repeated = first[row] + np.flatnonzero(np.isin(own, own[places.values.to_numpy()]))
                    covered[repeated] += 1
                    covered[repeated + width] -= 1
            removed = np.cumsum(covered)[:-1] > 0
            kept = []
            for row, text in enumerate(raw):
                mine = slice(first[row], first[row + 1])
                stay = np.flatnonzero(~removed[mine]) + first[row]
                kept.append(b" ".join([block[a:b].tobytes() for a, b in zip(starts[stay], ends[stay])]))
            n_removed = np.concatenate([[0], np.cumsum(removed)])[first]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(np.diff(first)), pa.array(np.diff(n_removed)),
                 pa.array(kept, pa.binary()).cast(pa.string())], schema.names)

    schema = StructType([StructField(key, LongType()), StructField("n_words", LongType()),
                         StructField("n_removed", LongType()), StructField("kept_text", StringType())])
    whole = repeats.compress_texts(texts, "text")
    return whole.join(found, "doc_id", "left").select("doc_id", "frame", "places").mapInArrow(cut, schema)
