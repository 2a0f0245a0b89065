"""Token ids of a corpus, stored as wavelet matrices.

Documents are tokenised in ascending order of their id, each followed by the end id, and stored in
blocks.  A block is one row of a zstd-compressed Parquet file, one file for each shard: the ids of
its documents and a wavelet matrix of their tokens.  The matrix keeps one bit of every token in each
of its planes, with running counts of the ones, so a reader can fetch any token, count a token
within a range or find its occurrences without unpacking the block.

Null texts hold the end id alone.  Null document ids come first.  An empty table gives no blocks.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlab.llm.batches import slices

#: A block is closed at the first document that brings it to so many tokens.
BLOCK_TOKENS = 1 << 21

#: Tokenised words that a task remembers before it starts anew.
REMEMBERED = 500_000

#: So many blocks' starts, of 16 bytes each, are sent to every task that reads blocks.
BROADCAST_BLOCKS = 1_000_000

#: Bits between two running counts of a plane.
STRIDE = 512

_FILES = ("shard int, block int, n_tokens long, n_planes int, doc_ids array<long>, doc_tokens array<long>, "
          "planes array<binary>, counts array<binary>")


class WaveletMatrix:
    """A sequence of whole numbers as bit planes, the highest bit first.

    In each plane, the numbers stand in the order that all planes above left them in: those with a 0
    first, then those with a 1, otherwise unmoved.
    """

    def __init__(self, n: int, planes: list[bytes], counts: list[bytes]):
        self.n = n
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.counts = [np.frombuffer(c, "<u4") for c in counts]
        self.zeros = [n - self._ones(k, n) for k in range(len(planes))]

    @staticmethod
    def build(values: np.ndarray, n_planes: int) -> WaveletMatrix:
        planes, counts = [], []
        for bit in range(n_planes - 1, -1, -1):
            ones = (values >> bit & 1).astype(bool)
            packed = np.packbits(ones)
            whole = np.zeros(-(-len(ones) // STRIDE) * STRIDE // 8, np.uint8)
            whole[:len(packed)] = packed
            per_stride = np.bitwise_count(whole).reshape(-1, STRIDE // 8).sum(1)
            planes.append(packed.tobytes())
            counts.append(np.concatenate([[0], np.cumsum(per_stride)]).astype("<u4").tobytes())
            values = np.concatenate([values[~ones], values[ones]])
        return WaveletMatrix(len(values), planes, counts)

    def _ones(self, plane: int, end: int) -> int:
        """Ones before position ``end`` of a plane."""
        start = end // STRIDE
        bits = np.unpackbits(self.planes[plane][start * STRIDE // 8:-(-end // 8)])
        return int(self.counts[plane][start]) + int(bits[:end - start * STRIDE].sum())

    def _bit(self, plane: int, i: int) -> int:
        return int(self.planes[plane][i >> 3]) >> (7 - (i & 7)) & 1

    def __getitem__(self, i: int) -> int:
        value = 0
        for k, zeros in enumerate(self.zeros):
            bit = self._bit(k, i)
            value = value << 1 | bit
            i = zeros + self._ones(k, i) if bit else i - self._ones(k, i)
        return value

    def _range(self, value: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` in a range stand below the last plane."""
        for k, zeros in enumerate(self.zeros):
            before, until = self._ones(k, start), self._ones(k, end)
            one = value >> (len(self.zeros) - 1 - k) & 1
            start, end = (zeros + before, zeros + until) if one else (start - before, end - until)
        return start, end

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """Occurrences of ``value`` from ``start`` to before ``end``."""
        if value >> len(self.planes):
            return 0
        first, last = self._range(value, start, self.n if end is None else end)
        return last - first

    def find(self, value: int, k: int) -> int:
        """Position of the occurrence number ``k`` of ``value``, from 0."""
        if not 0 <= k < self.count(value):
            raise IndexError(f"{value} does not occur {k + 1} times")
        i = self._range(value, 0, self.n)[0] + k
        for plane in range(len(self.planes) - 1, -1, -1):
            one = i >= self.zeros[plane]
            i = self._select(plane, one, i - self.zeros[plane] if one else i)
        return i

    def _select(self, plane: int, one: bool, k: int) -> int:
        """Position of the one or zero number ``k`` of a plane, from 0."""
        before = self.counts[plane].astype(np.int64)
        if not one:
            before = np.arange(len(before)) * STRIDE - before
        start = int(np.searchsorted(before, k, "right")) - 1
        bits = np.unpackbits(self.planes[plane][start * STRIDE // 8:(start + 1) * STRIDE // 8])
        return start * STRIDE + int(np.flatnonzero(bits == one)[k - int(before[start])])

    def values(self) -> np.ndarray:
        """The whole sequence, from the lowest plane up."""
        values = np.zeros(self.n, np.uint32)
        for bit, (plane, zeros) in enumerate(zip(self.planes[::-1], self.zeros[::-1])):
            ones = np.unpackbits(plane, count=self.n).astype(bool)
            above = np.empty_like(values)
            above[~ones] = values[:zeros]
            above[ones] = values[zeros:] | np.uint32(1 << bit)
            values = above
        return values


#: Bytes with A to Z in lower case and line ends as spaces, and which of them are ASCII letters or digits, and marks.
_PLAIN_BYTES = np.arange(256, dtype=np.uint8)
_PLAIN_BYTES[ord("A"):ord("Z") + 1] += 32
_PLAIN_BYTES[ord("\n")] = ord(" ")
_ALPHANUMERIC = np.array([chr(b).isascii() and chr(b).isalnum() for b in range(256)])
_MARK = np.array([0x21 <= b <= 0x7E and not chr(b).isalnum() and chr(b) != "'" for b in range(256)])


def _parted(texts: pa.Array) -> pa.Array:
    """The texts in lower case, with a space before each mark that follows a letter or digit.

    The tokenizer splits there anyway, so the ids stay the same, and far fewer words are distinct.
    """
    texts = pc.fill_null(texts, "")
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    block = _PLAIN_BYTES[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]]
    marks = np.flatnonzero(_ALPHANUMERIC[block[:-1]] & _MARK[block[1:]]) + 1
    ends -= ends[0]
    return pa.Array.from_buffers(pa.large_string(), len(texts), [
        None, pa.py_buffer(ends + np.searchsorted(marks, ends)), pa.py_buffer(np.insert(block, marks, ord(" ")))])


class WordTokenizer:
    """Token ids of whole texts, for tokenizers that drop white space and never join words across it.

    Each distinct word is tokenised once.  The names of special tokens are ordinary text.
    """

    #: Letters and the marks behind them are two pre-tokens, which normalisation only lower-cases.
    _PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)").fullmatch

    #: The model reads bytes as characters; those without a printable Latin-1 character come after them, in order.
    _SHIFTED = {b: 0x100 + i for i, b in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])}

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {"": b""}
        self.parts: dict[str, bytes] = {"": b""}

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            written = part if part.isascii() else part.encode().decode("latin-1").translate(self._SHIFTED)
            ids = self.parts[part] = np.array([t.id for t in self.model.tokenize(written)], "<u4").tobytes()
        return ids

    def _word(self, word: str) -> bytes:
        if plain := self._PLAIN(word):
            return self._part(plain[1].lower()) + self._part(plain[2])
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, one text after another, and the number of ids of each."""
        words = pc.split_pattern(_parted(texts), " ")
        distinct = pc.dictionary_encode(words.flatten())
        if len(self.known) > REMEMBERED:
            self.known, self.parts = {"": b""}, {"": b""}
        packed = []
        for word in distinct.dictionary.to_pylist():
            ids = self.known.get(word)
            if ids is None:
                ids = self.known[word] = self._word(word)
            packed.append(ids)
        ids = pa.array(packed, pa.large_binary()).take(distinct.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64)[ids.offset:ids.offset + len(ids) + 1] // 4
        tokens = np.frombuffer(ids.buffers()[2] or b"", "<u4")[ends[0]:ends[-1]] if len(ids) else np.zeros(0, "<u4")
        edges = np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy())])
        return tokens, np.diff(ends[edges])


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a worker, so that words known to one task are known to the next."""
    return WordTokenizer(path)


def _with_end(tokens: np.ndarray, lengths: np.ndarray, end_id: int) -> np.ndarray:
    return np.insert(tokens, np.cumsum(lengths), end_id)


def write_token_files(df: DataFrame, tokenizer_path: str, folder: str, end_id: int = 2,
                      key: str = "doc_id", column: str = "text") -> None:
    """Tokenise every whole text and write the blocks to ``folder``, which must not exist yet."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokenizer, shard, number = _tokenizer(tokenizer_path), TaskContext.get().partitionId(), 0
        planes = max(tokenizer.tokenizer.get_vocab_size(with_added_tokens=True) - 1, end_id).bit_length()
        kind = np.uint16 if planes <= 16 else np.uint32
        held, ids, lengths = [], [], []

        def close() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.concatenate(held), planes)
            row = [shard, number, matrix.n, planes, ids, np.concatenate(lengths),
                   [p.tobytes() for p in matrix.planes], [c.tobytes() for c in matrix.counts]]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)], names)

        for part in slices(batches, column):
            tokens, counts = tokenizer.encode(part.column(1))
            held.append(_with_end(tokens, counts, end_id).astype(kind))
            ids += part.column(0).to_pylist()
            lengths.append(counts + 1)
            if sum(map(len, held)) >= BLOCK_TOKENS:
                yield close()
                held, ids, lengths, number = [], [], [], number + 1
        if ids:
            yield close()

    names = [field.split()[0] for field in _FILES.split(", ")]
    types = [pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()),
             pa.list_(pa.binary()), pa.list_(pa.binary())]
    ordered = df.select(F.col(key).cast("long"), column).repartitionByRange(key).sortWithinPartitions(key)
    ordered.mapInArrow(blocks, _FILES).write.option("compression", "zstd").parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents back: ``doc_id``, ``start`` (tokens of all documents before it) and packed ``token_ids``."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                values = WaveletMatrix(row["n_tokens"], row["planes"], row["counts"]).values().astype("<u4", copy=False)
                ends = np.cumsum([0, *row["doc_tokens"]])
                packed = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1,
                                               [None, pa.py_buffer(ends * 4), pa.py_buffer(values)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["first"] + ends[:-1]), packed.cast(pa.binary())],
                    ["doc_id", "start", "token_ids"])

    files = spark.read.schema(_FILES).parquet(folder)
    # one short row for each block, so this order needs no split
    before = Window.orderBy("shard", "block").rowsBetween(Window.unboundedPreceding, -1)
    first = files.select("shard", "block", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first"))
    if files.count() <= BROADCAST_BLOCKS:  # else the blocks themselves are shuffled
        first = F.broadcast(first)
    return files.join(first, ["shard", "block"]).mapInArrow(documents, "doc_id long, start long, token_ids binary")
