"""Whole texts of an Arrow batch as numpy arrays of words and hashes.

A word is a run of bytes outside ``[\\x20\\x09-\\x0D]``; UTF-8 never has those bytes inside
another character, so words can be found on the encoded bytes.  Hashes are 64-bit polynomials
with random odd bases, followed by a mixing step.  They are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that are turned into arrays at once; one longer text is taken alone.
SLAB_BYTES = 1 << 20

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = 0xD6E8FEB86659FD93
_random = np.random.Generator(np.random.PCG64(20240701))
_BYTES = _random.integers(1, _MASK, 256, dtype=np.uint64)
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]
# Every byte's class; 0 is white space.  Words are runs of any other class, pieces runs of one class.
WORDS = np.ones(256, np.uint8)
WORDS[[32, 9, 10, 11, 12, 13]] = 0
PIECES = WORDS * 3
PIECES[48:58] = 2
PIECES[65:91] = PIECES[97:123] = PIECES[128:] = 1
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def _base_powers(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse up to ``n``, kept for the next call."""
    if len(_powers[0]) < n:
        size = max(n, SLAB_BYTES + 1)
        for i, base in enumerate((_BASE, _INVERSE)):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            _powers[i] = np.multiply.accumulate(p)
    return _powers


class Words:
    """The words of some documents: byte span and hash of each word, and each document's range of words."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, fold_case: bool = False, classes: np.ndarray = WORDS):
        """``data``: UTF-8 bytes; ``offsets``: where each document starts in them, and the end."""
        self.data, self.offsets = data, offsets
        kind = classes[data]
        change = np.ones(len(data) + 1, bool)
        change[1:-1] = kind[1:] != kind[:-1]
        change[offsets] = True
        first, last = change[:-1] & (kind > 0), change[1:] & (kind > 0)
        self.starts = np.flatnonzero(first)
        self.ends = np.flatnonzero(last) + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        power, inverse = _base_powers(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_FOLDED if fold_case else _BYTES)[data] * power[: len(data)], out=sums[1:])
        self.hashes = mix((sums[self.ends] - sums[self.starts]) * inverse[self.starts])
        self.counts = np.diff(self.bounds)

    def runs(self, length: int) -> np.ndarray:
        """Hash of the ``length`` words from each word on; past a document's end it means nothing."""
        h = np.zeros(len(self.hashes), np.uint64)
        factor = 1
        for i in range(min(length, len(h))):
            h[: len(h) - i] += self.hashes[i:] * np.uint64(factor)
            factor = factor * _STEP & _MASK
        return mix(h)

    def rows(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def left(self) -> np.ndarray:
        """How many words its document has from each word on, itself included."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.starts))


def shingles(words: Words, length: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words and their documents; a shorter document is one run."""
    full = words.left() >= length
    rows = words.rows()
    hashes = words.runs(length)
    short = np.flatnonzero((words.counts > 0) & (words.counts < length))
    if not len(short):
        return hashes[full], rows[full]
    for d in short:
        lo, hi = words.bounds[d], words.bounds[d + 1]
        h = int(hi - lo)
        for w in words.hashes[lo:hi].tolist():
            h = (h * _STEP + w) & _MASK
        hashes[lo], full[lo] = mix(np.array([h], np.uint64))[0], True
    return hashes[full], rows[full]


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8), offsets


def ranges(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Cut rows that begin at ``offsets`` (with their end) into ranges of about ``size``."""
    lo = 0
    while lo < len(offsets) - 1:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + size, "right")) - 1)
        yield lo, hi
        lo = hi


def row_ranges(texts: pa.Array, size: int = SLAB_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a column of texts into row ranges of about ``size`` bytes."""
    return ranges(_buffers(texts)[1], size) if len(texts) else iter(())


def slabs(texts: pa.Array, fold_case: bool = False, size: int = SLAB_BYTES, classes: np.ndarray = WORDS) -> Iterator[tuple[int, int, Words]]:
    """The words of each row range of about ``size`` bytes; null counts as empty."""
    if not len(texts):
        return
    data, offsets = _buffers(texts)
    for lo, hi in ranges(offsets, size):
        yield lo, hi, Words(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo], fold_case, classes)
