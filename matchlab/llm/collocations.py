"""Phrases whose words occur together far more often than apart, for each language.

The counts of all phrases form a weighted acyclic automaton: a path of words from its root is a phrase, and
the weight on the path says how often the phrase occurs.  It is built in shards.  Every place in a text adds
one path, the words that follow from there, so the weight of a phrase is the sum over all paths that begin
with it.  Each shard sorts and counts its paths; Spark unites the shards by ranges of the sorted paths, and one
pass over a range adds up the weights at every prefix.  A range may end inside any prefix, so a frequent word
is no burden on one task: what touches the edge of a batch is added up afterwards.

Only frequent phrases are wanted, and every part of a frequent phrase is frequent.  A first pass counts words
and word pairs in a table of fixed size by their hashes, and paths end where the table shows a pair to be
rare.  Pairs that share a cell are only ever counted too high, so no frequent phrase is lost.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlab import storage
from matchlab.llm import hashing
from matchlab.llm.batches import pieces, slices

LONGEST = 4
LEAST_COUNT = 30
KEPT = 2000

#: Cells of the first pass, a byte each.
CELL_BITS = 24

#: Text that is sorted and counted as one shard.
SHARD_BYTES = 8 << 20

#: Cells of one row, on the way from the tasks to their sum.
_ROW_CELLS = 1 << 16

#: White space and punctuation become a space and a line feed, and phrases don't cross the latter.
_PLAIN = bytes.maketrans(b"\t.,;:!?\n\v\f\r", b" " + b"\n" * 10)
_BREAKS = np.zeros(256, bool)
_BREAKS[ord("\n")] = True
_IS_WORD = np.ones(256, bool)
_IS_WORD[[ord(" "), ord("\n")]] = False

#: Words of a path are joined by tabs.  Control characters that would sort before a tab are written as two
#: characters, the first of which no word has, so paths with a common beginning always lie side by side.
_CONTROLS = {bytes([i]): b"!%d" % i for i in range(9)}
_HAS_CONTROL = re.compile(b"[\x00-\x08]").search

_BREAK = re.compile(rb"[.,;:!?\n-\r]")


def _unescaped(path: Column) -> Column:
    text = F.translate(path, "\t", " ")
    for control, written in _CONTROLS.items():
        text = F.replace(text, F.lit(written.decode()), F.lit(control.decode()))
    return text


class Shard:
    """The words of some texts in one language: ``ids`` into the sorted ``words``, and where phrases may go on."""

    def __init__(self, texts: list[bytes | None]):
        block = b"\n".join([text or b"" for text in texts]).lower().translate(_PLAIN)
        if _HAS_CONTROL(block):
            for control, written in _CONTROLS.items():
                block = block.replace(control, written)
        block = np.frombuffer(block, np.uint8)
        starts, ends = hashing.word_edges(block, _IS_WORD)
        lengths = np.concatenate([[0], np.cumsum(ends - starts)])
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(lengths), pa.py_buffer(block[_IS_WORD[block]])])
        coded = words.dictionary_encode()
        order = pc.sort_indices(coded.dictionary).to_numpy()
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        self.words = coded.dictionary.take(pa.array(order))
        self.ids = rank[coded.indices.to_numpy()]
        breaks = np.concatenate([[0], np.cumsum(_BREAKS[block])])
        self.joined = breaks[starts[1:]] == breaks[ends[:-1]]  # word i and the next one

    def cells(self, language: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The cell of each distinct word, and of the pair that each word forms with the next one."""
        salt = np.frombuffer(language + b" ", np.uint8)
        ends = np.frombuffer(self.words.buffers()[1], np.int64)[self.words.offset:self.words.offset + len(self.words) + 1]
        text = np.frombuffer(self.words.buffers()[2] or b"", np.uint8)
        words = hashing.word_hashes(text, ends[:-1], ends[1:])[0] if len(self.words) else np.zeros(0, np.uint64)
        words = hashing.mix(words + hashing.stretch_hashes(hashing.byte_sums(salt), np.array([0]), np.array([len(salt)])))
        each = words[self.ids]
        shift = np.uint64(64 - CELL_BITS)
        return words >> shift, hashing.mix(each[:-1] * np.uint64(0x9E3779B97F4A7C15) + each[1:]) >> shift

    def paths(self, language: bytes, frequent: np.ndarray | None, longest: int) -> tuple[pa.Array, np.ndarray]:
        """The distinct paths, sorted, and how many places begin with each; rare words begin none."""
        n = len(self.ids)
        begins, goes_on = np.ones(n, bool), self.joined.copy()
        if frequent is not None and n:
            words, pairs = self.cells(language)
            begins, goes_on = frequent[words][self.ids], goes_on & frequent[pairs]
        steps = [self.ids[begins]]
        at, open_ = np.flatnonzero(begins), np.ones(int(begins.sum()), bool)
        goes_on = np.concatenate([goes_on, np.zeros(min(n, 1) + longest, bool)])
        ids = np.concatenate([self.ids, np.zeros(longest, np.int64)])
        for step in range(1, longest):
            open_ = open_ & goes_on[at + step - 1]
            steps.append(np.where(open_, ids[at + step], -1))
        order = np.lexsort(steps[::-1])
        steps = [step[order] for step in steps]
        new = np.ones(len(order), bool)
        if len(order):
            new[1:] = np.any([step[1:] != step[:-1] for step in steps], axis=0)
        first = np.flatnonzero(new)
        path = self.words.take(pa.array(steps[0][first]))
        for step in steps[1:]:
            after = step[first]
            more = self.words.take(pa.array(np.maximum(after, 0), mask=after < 0))
            path = pc.coalesce(pc.binary_join_element_wise(path, more, pa.scalar(b"\t", pa.large_binary())), path)
        return path, np.diff(first, append=len(order))


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Shard]]:
    """A shard for each language of every slice of (lang, text)."""
    for part in slices(batches, "text", SHARD_BYTES):
        languages = part.column(0).dictionary_encode()
        for i, language in enumerate(languages.dictionary.to_pylist()):
            texts = part.column(1).filter(pc.equal(languages.indices, i)).to_pylist()
            if len(texts) == 1:  # perhaps a very long one
                for piece in pieces(texts[0] or b"", _BREAK, SHARD_BYTES):
                    yield language, Shard([piece])
            else:
                yield language, Shard(texts)


def frequent_cells(texts: DataFrame, least: int) -> np.ndarray:
    """Whether the words and pairs that share a cell occur ``least`` times together; a table of fixed size."""
    least = min(least, 255)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << CELL_BITS, np.uint8)
        for language, shard in _by_language(batches):
            words, pairs = shard.cells(language.encode())
            found, counts = np.unique(np.concatenate([words[shard.ids], pairs[shard.joined]]), return_counts=True)
            total[found] = np.minimum(total[found] + counts, least)
        for row, start in enumerate(range(0, len(total), _ROW_CELLS)):
            yield pa.RecordBatch.from_arrays([pa.array([row], pa.int32()), pa.array([total[start:start + _ROW_CELLS].tobytes()])], ["row", "cells"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, cells in zip(batch.column(0).to_pylist(), batch.column(1)):
                cells = np.frombuffer(cells.as_buffer(), np.uint8)
                sums[row] = np.minimum(sums.get(row, np.uint16(0)) + cells.astype(np.uint16), least).astype(np.uint16)
        for row, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([row], pa.int32()), pa.array([np.packbits(total >= least).tobytes()])], ["row", "cells"])

    counted = texts.mapInArrow(count, "row int, cells binary").repartition("row").mapInArrow(add, "row int, cells binary")
    frequent = np.zeros(1 << CELL_BITS, bool)
    for row in counted.collect():  # 2 MB, whatever the size of the corpus
        bits = np.unpackbits(np.frombuffer(row["cells"], np.uint8)).astype(bool)
        frequent[row["row"] * _ROW_CELLS:row["row"] * _ROW_CELLS + len(bits)] = bits[:len(frequent)]
    return frequent


def _prefix_weights(batch: pa.RecordBatch, longest: int, least: int) -> tuple[list, list, list]:
    """Languages, paths and weights of the prefixes of sorted paths.

    A prefix with less than ``least`` is left out, unless it may go on beyond the batch.
    """
    weights = batch.column(2).to_numpy()
    split = pc.split_pattern(batch.column(1), "\t")
    depth = pc.list_value_length(split).to_numpy()
    words = split.flatten().dictionary_encode().indices.to_numpy()
    first = np.concatenate([[0], np.cumsum(depth)[:-1]])
    language = batch.column(0).dictionary_encode().indices.to_numpy()
    new = np.concatenate([[True], language[1:] != language[:-1]])
    found = [], [], []
    for length in range(1, longest + 1):
        step = np.where(depth >= length, words[np.minimum(first + length - 1, len(words) - 1)], -1)
        new = new | np.concatenate([[True], step[1:] != step[:-1]])
        starts = np.flatnonzero(new)
        total = np.add.reduceat(weights, starts)
        wanted = total >= least
        wanted[[0, -1]] = True
        wanted &= depth[starts] >= length
        rows = pa.array(starts[wanted])
        found[0].extend(batch.column(0).take(rows).to_pylist())
        found[1].extend("\t".join(path[:length]) for path in split.take(rows).to_pylist())
        found[2].extend(total[wanted].tolist())
    return found


def count_phrases(df: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, language: str = "lang",
                  column: str = "text") -> tuple[DataFrame, DataFrame]:
    """``lang``, ``path`` and ``count`` of all phrases of up to ``longest`` words that occur ``least`` times, and ``lang``, ``n``."""
    folder = storage.run_dir(df.sparkSession, "collocations")
    texts = df.select(F.coalesce(F.col(language).cast("string"), F.lit("und")).alias("lang"), F.col(column).cast("binary").alias("text"))
    frequent = df.sparkSession.sparkContext.broadcast(np.packbits(frequent_cells(texts, least)))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.unpackbits(frequent.value).astype(bool)
        for lang, shard in _by_language(batches):
            paths, weights = shard.paths(lang.encode(), cells, longest)
            paths = pa.concat_arrays([pa.array([b""], pa.large_binary()), paths])  # the root weighs as much as all words
            weights = np.concatenate([[len(shard.ids)], weights])
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(weights)), paths.cast(pa.binary()).cast(pa.string()), pa.array(weights)],
                                             ["lang", "path", "weight"])

    texts.mapInArrow(build, "lang string, path string, weight long").write.option("compression", "zstd").parquet(f"{folder}/shards")
    shards = df.sparkSession.read.parquet(f"{folder}/shards")

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, _prefix_weights(batch, longest, least), [pa.string(), pa.string(), pa.int64()])),
                                                 ["lang", "path", "count"])

    ranges = shards.where("path <> ''").repartitionByRange("lang", "path").sortWithinPartitions("lang", "path")
    united = ranges.mapInArrow(unite, "lang string, path string, count long").groupBy("lang", "path").agg(F.sum("count").alias("count"))
    sizes = shards.where("path = ''").groupBy("lang").agg(F.sum("weight").alias("n"))
    return storage.write_table(united.where(F.col("count") >= least), f"{folder}/counts"), sizes


def find_phrases(df: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, kept: int = KEPT, covered: int = 80,
                 language: str = "lang", column: str = "text") -> DataFrame:
    """The best phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Words are what white space and the marks ``.,;:!?`` leave, A to Z lower-cased; phrases don't cross the marks
    or line ends.  ``a`` is how often a phrase of two words or more occurs, ``l`` and ``r`` how often the parts do
    at the cut where they hold together least, ``n`` the words of the language, and ``score`` is
    2,000,000 a / (l + r), rounded down.  A phrase goes if a longer one that contains it occurs at least
    ``covered`` per cent as often.  Null texts have no words; a null language is called ``und``.
    """
    counts, sizes = count_phrases(df, longest, least, language, column)
    words = F.split("path", "\t")
    phrases = counts.select("lang", "path", F.col("count").alias("a"), words.alias("words")).where(F.size("words") > 1)

    def part(start: Column | int, length: Column | int) -> Column:
        return F.array_join(F.slice("words", start, length), "\t")

    cuts = phrases.select("lang", "path", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")).select(
        "lang", "path", "a", "cut", part(1, F.col("cut")).alias("left"), part(F.col("cut") + 1, F.size("words") - F.col("cut")).alias("right"))
    left = counts.select("lang", F.col("path").alias("left"), F.col("count").alias("l"))
    right = counts.select("lang", F.col("path").alias("right"), F.col("count").alias("r"))
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).groupBy("lang", "path", "a").agg(
        F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("least")).select("lang", "path", "a", "least.*")

    lengths = F.sequence(F.lit(2), F.size("words") - 1)
    inner = phrases.where(F.size("words") > 2).select("lang", "a", "words", F.explode(lengths).alias("length")).select(
        "lang", "a", "words", "length", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)).alias("start")).select(
        "lang", "a", part(F.col("start"), F.col("length")).alias("path"))
    longer = inner.groupBy("lang", "path").agg(F.max("a").alias("longer"))
    left_over = scored.join(longer, ["lang", "path"], "left").where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * covered))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = left_over.withColumn("phrase", _unescaped(F.col("path"))).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= kept)
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
