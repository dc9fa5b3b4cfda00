"""Words of whole texts as NumPy arrays, read straight from Arrow string buffers.

A word is a maximal run of bytes other than space and the control characters
tab to carriage return. None of these bytes occurs inside a multi-byte UTF-8
character, so words can be found and hashed on the encoded text without a
Python object per word. Texts are handled in blocks of about ``BLOCK_BYTES``
(at least one text each), which bounds the memory of a task whatever the size
of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15 | 1
_powers: dict[int, np.ndarray] = {}

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def fold(text: np.ndarray) -> np.ndarray:
    """Lower case for A-Z and accented Latin capitals; ß as ss, which is its capital form."""
    out = LOWER[text]
    at = np.flatnonzero(text[:-1] == 0xC3)
    after = text[at + 1]
    out[at + 1] = np.where((after >= 0x80) & (after < 0x9F), after | 32, after)
    sharp = at[after == 0x9F]
    out[sharp] = out[sharp + 1] = ord("s")
    return out


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finalizer (splitmix64): every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, kept per process."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = 1 << max(10, (n - 1).bit_length())
        out = np.full(size, base, np.uint64)
        out[0] = 1
        have = _powers[base] = np.multiply.accumulate(out)
    return have[:n]


@dataclass
class Words:
    """Words of a block of texts: byte span, hash, and each text's first word."""

    data: np.ndarray  #: bytes of the block
    start: np.ndarray  #: first byte of each word
    end: np.ndarray  #: byte after each word
    hash: np.ndarray  #: 64-bit hash of each word
    first: np.ndarray  #: index of each text's first word, and the number of words at the end


def string_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string array; a null text is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    if not pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    off = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw, off


def blocks(off: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts whose bytes add up to about ``size``; one text at least."""
    a = 0
    while a < len(off) - 1:
        b = max(a + 1, int(np.searchsorted(off, off[a] + size, "right")) - 1)
        yield a, b
        a = b


def block_words(data: np.ndarray, off: np.ndarray, lower: bool = False) -> Words:
    """Words of the texts ``data[off[i]:off[i + 1]]``; ``lower`` folds A-Z first."""
    base, n = int(off[0]), int(off[-1] - off[0])
    data, off = data[base : base + n], off - base
    if lower:
        data = LOWER[data]
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~SPACE[data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    cut = off[1:-1]
    cut = cut[(cut > 0) & (cut < n)]  # a word never runs from one text into the next
    begins[cut] = inside[cut + 1]
    ends[cut - 1] = inside[cut]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(data * powers(_BASE, n + 1)[:n], out=total[1:])
    inverse = pow(_BASE, -1, 1 << 64)
    h = (total[end] - total[start]) * powers(inverse, n + 1)[start]
    return Words(data, start, end, mix(h + (end - start).astype(np.uint64)), np.searchsorted(start, off))


def text_blocks(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, int, Words]]:
    """``(first text, end, words)`` for each block of a string array."""
    data, off = string_bytes(texts)
    for a, b in blocks(off):
        yield a, b, block_words(data, off[a : b + 1], lower)


def window_hashes(word_hash: np.ndarray, size: int, seed: int = 0xD6E8FEB86659FD93) -> np.ndarray:
    """Hash of each run of ``size`` words, by the position of its first word.

    Runs may cross from one text into the next; callers keep those that don't.
    """
    n = len(word_hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out *= np.uint64(seed | 1)
        out += word_hash[i : i + n]
    return mix(out)


def inside(first: np.ndarray, size: int) -> np.ndarray:
    """Positions at which a run of ``size`` words stays in one text."""
    n = np.diff(first)
    runs = np.maximum(n - size + 1, 0)
    return ranges(first[:-1], runs)


def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """``start[i] .. start[i] + length[i] - 1`` for every i, one after another."""
    total = int(length.sum())
    if not total:
        return np.zeros(0, np.int64)
    before = np.cumsum(length) - length
    return np.repeat(np.asarray(start, np.int64) - before, length) + np.arange(total)
