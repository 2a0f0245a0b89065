"""Rolling hashes of words and byte strings, computed for whole blocks of text at once.

All hashes are polynomials modulo 2^64 over random values of the bytes, in the manner of Rabin and
Karp: with running sums over a block, the hash of any stretch is one difference and one product.
Equal strings always have equal hashes.  Different ones hardly ever share one by chance, but some can be made
to: two strings of a thousand or more bytes, of two letters in Thue-Morse order, one with the letters swapped.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_WORD_BASE = 0xD6E8FEB86659FD93
_WORD_INVERSE = pow(_WORD_BASE, -1, 1 << 64)

#: A random value for each byte.
BYTE_VALUES = np.random.default_rng(20_240_501).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Text hashed at once; the running sums take eight bytes for each of its bytes, several times over.
HASHED_BYTES = 1 << 20

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2^64, kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = max(n, 1 << 16)
        known = np.full(size, base, np.uint64)
        known[0] = 1
        known = _powers[base] = np.multiply.accumulate(known)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of all bits over all bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xA0761D6478BD642F)
    x ^= x >> np.uint64(32)
    return x


def running_sums(values: np.ndarray, base: int) -> np.ndarray:
    """Sums of ``values[i] * base**i`` before each position, one more than there are values."""
    sums = np.empty(len(values) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(values * powers(base, len(values)), out=sums[1:])
    return sums


def byte_sums(block: np.ndarray) -> np.ndarray:
    """Running sums over the bytes of a block, for :func:`stretch_hashes`."""
    return running_sums(BYTE_VALUES[block], _BASE)


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte strings from ``starts`` to before ``ends``."""
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts])


def all_gram_hashes(sums: np.ndarray, width: int) -> np.ndarray:
    """Hashes of the ``width`` bytes from every position that has so many."""
    n = max(0, len(sums) - width)
    return mix((sums[width:] - sums[:n]) * powers(_INVERSE, len(sums))[:n])


def word_edges(block: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of bytes for which the table ``is_word`` holds."""
    inside = np.zeros(len(block) + 2, np.int8)
    inside[1:-1] = is_word[block]
    change = np.diff(inside)
    return np.flatnonzero(change == 1), np.flatnonzero(change == -1)


def word_hashes(block: np.ndarray, starts: np.ndarray, *ends: np.ndarray) -> list[np.ndarray]:
    """Hashes of the bytes from ``starts`` to before each of the given ``ends``, the farthest ends first.

    A long block is hashed in pieces that end between words.
    """
    hashes = [np.empty(len(starts), np.uint64) for _ in ends]
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends[0], starts[i] + 2 * HASHED_BYTES, "right")))
        base = starts[i]
        sums = byte_sums(block[base:ends[0][j - 1]])
        for found, end in zip(hashes, ends):
            found[i:j] = stretch_hashes(sums, starts[i:j] - base, end[i:j] - base)
        i = j
    return hashes


def span_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the words from each of ``starts`` to before its end, given the hashes of all words."""
    sums = running_sums(words, _WORD_BASE)
    return mix((sums[ends] - sums[starts]) * powers(_WORD_INVERSE, len(words) + 1)[starts])


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every ``width`` consecutive words, given the hashes of the words."""
    n = max(0, len(words) - width + 1)
    sums = running_sums(words, _WORD_BASE)
    return mix((sums[width:] - sums[:n]) * powers(_WORD_INVERSE, len(sums))[:n]) if n else np.zeros(0, np.uint64)


def join_texts(texts: list[bytes | None], separator: bytes = b" ") -> tuple[np.ndarray, np.ndarray]:
    """One block of all texts, each followed by the separator, and where each text starts in it.

    The second array has one more entry, the length of the block.
    """
    texts = [text or b"" for text in texts]
    block = np.frombuffer(separator.join([*texts, b""]), np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + len(separator)
    return block, np.concatenate([[0], np.cumsum(lengths)])
