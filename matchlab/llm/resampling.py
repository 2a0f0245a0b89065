"""Draw the documents that resemble a target corpus most, by importance resampling.

Words and short runs of words are hashed to a fixed number of buckets.  The corpus and the target each
have a histogram over the buckets, and a bucket's gain is the logarithm of the ratio of its smoothed
shares.  A document weighs as much as the gains of its features add up to, and random noise (Gumbel's,
seeded by the id) turns the highest weights into a draw without replacement.

Words come from a regular-expression pre-tokeniser that is not trained.  All arithmetic behind the
weights is in whole numbers, so partitions and their order don't matter.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlab import storage
from matchlab.llm.batches import pieces, slices

#: Lower-case ASCII letters, digits and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024

_BREAK = re.compile(rb"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")

#: Features whose buckets a task remembers before it starts anew.
_REMEMBERED = 500_000


class _Buckets(dict):
    """The bucket of every feature seen so far."""

    def __missing__(self, feature: str) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        bucket = self[feature] = zlib.crc32(feature.encode()) % BUCKETS
        return bucket


class Features:
    """Splits whole texts into words and hashes all runs of up to ``longest`` words."""

    def __init__(self, longest: int):
        from tokenizers import PreTokenizedString, Regex
        from tokenizers.pre_tokenizers import Split

        self.longest, self.buckets, self.text = longest, _Buckets(), PreTokenizedString
        self.split = Split(Regex(WORD), "removed", invert=True)

    def words(self, text: bytes) -> list[tuple[str, tuple[int, int]]]:
        """Each word with the offsets of its bytes, A to Z lower-cased."""
        pre = self.text(text.lower().decode())
        self.split.pre_tokenize(pre)
        return [(word, span) for word, span, _ in pre.get_splits("original", "byte")]

    def of(self, text: bytes | None) -> tuple[int, np.ndarray]:
        """How many words a text has, and the buckets of its features, repeats included."""
        n, found, carried = 0, [], []
        for piece in pieces(text or b"", _BREAK):
            words = self.words(piece)
            n += len(words)
            found.append(np.array([self.buckets[word] for word, _ in words], np.uint16))
            if self.longest > 1:
                found.append(self._runs(piece.lower(), [span for _, span in words], carried))
        return n, np.concatenate(found)

    def _runs(self, text: bytes, spans: list[tuple[int, int]], carried: list[bytes]) -> np.ndarray:
        """Buckets of the runs of two words or more that end in this piece; ``carried`` keeps the last words."""
        words = carried + [text[start:end] for start, end in spans]
        runs = [zlib.crc32(b" ".join(words[end - length:end])) % BUCKETS for end in range(len(carried) + 1, len(words) + 1)
                for length in range(2, min(self.longest, end) + 1)]
        carried[:] = words[-self.longest + 1:]
        return np.array(runs, np.uint16)


def hash_features(df: DataFrame, longest: int, key: Column, column: str) -> DataFrame:
    """``id`` (the value of ``key``), ``n_words`` and the packed ``buckets`` of every text; a null text has no words."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features(longest)
        for part in slices(batches, "text"):
            counts, buckets = zip(*[features.of(text.as_py()) for text in part.column(1)])
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(counts, pa.int64()), pa.array(
                [x.tobytes() for x in buckets], pa.binary())], ["id", "n_words", "buckets"])

    texts = df.select(key.alias("id"), F.col(column).cast("binary").alias("text"))
    return texts.mapInArrow(hashed, f"id {texts.schema['id'].dataType.simpleString()}, n_words long, buckets binary")


def histogram(hashed: DataFrame) -> np.ndarray:
    """Features in each bucket; one short row for each bucket and task reaches the sum."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for part in slices(batches, "buckets"):
            total += np.bincount(np.frombuffer(b"".join(part.column(0).to_pylist()), np.uint16), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])

    total = np.zeros(BUCKETS, np.int64)
    for row in hashed.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm by which a bucket is more frequent in the target, rounded down."""
    S, T = float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (S + BUCKETS) / ((s + 1) * (T + BUCKETS))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def resample(df: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, longest: int = 1,
             seed: int = SEED, key: str = "doc_id", column: str = "text", target_column: str = "text") -> DataFrame:
    """Every row's ``key``, ``n_features``, ``weight``, ``score`` and its ``rank`` in the draw.

    Of the rows with at least ``least_words`` words, the given percentage with the highest scores is drawn, ties to
    the smaller id; all others have a null rank.  Texts without words weigh 0.  Rows without an id have no
    score and are never drawn; rows that share an id are drawn one by one.  An empty target, or table, is fine.
    """
    folder = storage.run_dir(df.sparkSession, "resampling")
    hashed = storage.write_table(hash_features(df, longest, F.col(key), column), f"{folder}/features")
    gains = bucket_gains(histogram(hashed), histogram(hash_features(target, longest, F.lit(0), target_column)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "buckets"):
            packed = part.column(2).to_pylist()
            ends = np.cumsum([0, *[len(x) // 2 for x in packed]])
            sums = np.concatenate([[0], np.cumsum(gains[np.frombuffer(b"".join(packed), np.uint16)])])
            yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(np.diff(ends)), pa.array(np.diff(sums[ends]))],
                                             ["id", "n_words", "n_features", "weight"])

    kind = hashed.schema["id"].dataType.simpleString()
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log((drawn + F.lit(0.5)) / F.lit(4294967296.0))))
    weighed = storage.write_table(
        hashed.mapInArrow(weigh, f"id {kind}, n_words long, n_features long, weight long").withColumns({
            "score": F.col("weight") + noise, "fit": (F.col("n_words") >= least_words) & F.col("id").isNotNull()}), f"{folder}/weights")
    n_drawn = percent * weighed.where("fit").count() // 100

    # rows in the order of the draw, numbered within each task, and then from task to task
    ordered = weighed.repartitionByRange(F.desc("fit"), F.desc("score"), F.asc("id")).sortWithinPartitions(
        F.desc("fit"), F.desc("score"), F.asc("id")).withColumn("at", F.monotonically_increasing_id())
    numbered = storage.write_table(ordered.select(
        "*", F.shiftright("at", 33).alias("task"), (F.col("at").bitwiseAND((1 << 33) - 1) + 1).alias("number")), f"{folder}/order")
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)  # one row for each task
    before = numbered.groupBy("task").count().select("task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    place = F.col("before") + F.col("number")
    return numbered.join(F.broadcast(before), "task").select(
        F.col("id").alias(key), "n_features", "weight", "score",
        F.when(F.col("fit") & (place <= n_drawn), place).alias("rank"))
