"""Byte-level BPE on a sentencepiece model built from a rank file.

A rank file lists every token's bytes with its rank.  The model is serialised straight from that
list: each token becomes a piece in which every byte is written as one printable character, scored
by its negative rank, so the best-scored merge is the one of the lowest rank.  Normalisation is the
identity.  Texts are first split into pre-tokens by the tokenizer's pattern; each is encoded alone.

Token ids are kept packed, as little-endian unsigned 32-bit integers in one binary value per text.
A null text encodes like an empty one, to no ids.  Null ids decode to no bytes.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType

from matchlab.llm.batches import with_python_column

#: The split pattern that the rank files were made with.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A space between two white-space characters can't start a piece of text that is split alone.
_INNER_SPACE = re.compile(r"\s (?:\s|\Z)")

#: Encoded pieces of text that a task remembers before it starts anew.
REMEMBERED = 300_000


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, in the order of their ranks, which must run from 0 without a gap."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    tokens = sorted(ranks, key=ranks.get)
    if [ranks[t] for t in tokens] != list(range(len(tokens))):
        raise ValueError(f"the ranks in {path} do not run from 0 without a gap")
    return tokens


def byte_characters() -> str:
    """One printable, non-space character for each byte, at the byte's position."""
    return "".join(chr(b) if 0x21 <= b <= 0x7E else chr(0x100 + b) for b in range(256))


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    return bytes([*out, n])


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _message(field: int, value: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(value)) + value


def serialise_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the tokens' ranks.

    One more piece, the unknown one that the library demands, follows the tokens; texts never reach
    it, as every single byte is a token.
    """
    missing = {bytes([b]) for b in range(256)} - set(tokens)
    if missing:
        raise ValueError(f"{len(missing)} single bytes have no rank")
    characters = byte_characters()
    written = [token.decode("latin-1").translate(characters) for token in tokens]
    pieces = [_message(1, _message(1, piece.encode()) + _varint(2 << 3 | 5) + struct.pack("<f", -rank))
              for rank, piece in enumerate(written)]
    unknown = _message(1, _message(1, b"<unk>") + _number(3, 2))
    trainer = (_number(3, 2) + _number(4, len(tokens) + 1) + _number(40, len(tokens))  # BPE, size, unknown id
               + b"".join(_number(field, (1 << 64) - 1) for field in (41, 42, 43)))  # no begin, end, padding
    normaliser = _message(1, b"identity") + b"".join(_number(field, 0) for field in (3, 4, 5))  # spaces as they are
    return b"".join(pieces) + unknown + _message(2, trainer) + _message(3, normaliser)


class Encoder:
    """Encodes whole texts; remembers the packed ids of pieces of text seen before."""

    def __init__(self, tokens: list[bytes], model: bytes):
        import regex
        import sentencepiece

        self.split = regex.compile(PRE_TOKENS).findall
        self.merge = sentencepiece.SentencePieceProcessor(model_proto=model).encode
        self.characters = byte_characters()
        self.packed = {token: struct.pack("<I", rank) for rank, token in enumerate(tokens)}
        self.known: dict[str, bytes] = {}

    def _learn(self, pieces: set[str]) -> None:
        """Encode new pieces, each of their pre-tokens alone.  A pre-token that is itself a token stays whole."""
        split = [[pre_token.encode() for pre_token in self.split(piece)] for piece in pieces]
        ids = dict.fromkeys(raw for raws in split for raw in raws)
        merged = [raw for raw in ids if raw not in self.packed]
        ids |= {raw: self.packed[raw] for raw in ids.keys() & self.packed.keys()}
        written = [raw.decode("latin-1").translate(self.characters) for raw in merged]
        ids |= {raw: struct.pack(f"<{len(x)}I", *x) for raw, x in zip(merged, self.merge(written, num_threads=1))}
        if len(self.known) + len(pieces) > REMEMBERED:
            self.known = {}
        self.known |= {piece: b"".join([ids[raw] for raw in raws]) for piece, raws in zip(pieces, split)}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The packed ids of each text.

        Pre-tokens start before a space, never behind it, so a text can be cut there and pieces seen
        before be looked up.  Texts with a space inside a run of white space are not cut.
        """
        cut = []
        for text in texts:
            if not text or _INNER_SPACE.search(text):
                cut.append([text] if text else [])
            else:
                first, *rest = text.split(" ")
                cut.append([first, *[" " + word for word in rest]])
        asked = set().union(*cut)
        if not asked <= self.known.keys():
            self._learn(asked if len(self.known) + len(asked) > REMEMBERED else asked - self.known.keys())
        known = self.known
        return [b"".join([known[piece] for piece in pieces]) for pieces in cut]


def encode_texts(df: DataFrame, ranks_path: str, column: str = "text", name: str = "token_ids") -> DataFrame:
    """Append the packed token ids of each whole text in ``column``."""
    tokens = read_ranks(ranks_path)
    model = serialise_model(tokens)

    def build():
        return Encoder(tokens, model).encode

    return with_python_column(df, column, name, BinaryType(), build)


def decode_ids(df: DataFrame, ranks_path: str, column: str = "token_ids", name: str = "decoded") -> DataFrame:
    """Append the bytes that the packed token ids in ``column`` stand for."""
    tokens = read_ranks(ranks_path)

    def join(packed: Iterable[bytes | None]) -> list[bytes]:
        return [b"".join([tokens[i] for i in np.frombuffer(ids or b"", "<u4").tolist()]) for ids in packed]

    return with_python_column(df, column, name, BinaryType(), lambda: join)
