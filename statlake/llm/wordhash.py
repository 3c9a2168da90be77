"""Vectorised word and word-window hashes over Arrow text columns.

Texts arrive as Arrow batches; a batch is cut into pieces of a few megabytes
of text (never inside a text) and each piece is hashed with a handful of
NumPy passes.  A word's hash is a polynomial over its bytes taken from one
running prefix sum modulo 2^64, so any slice costs O(1); windows of words
reuse the same trick over word hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
CHUNK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2^64, grown on demand."""

    def __init__(self, base: np.uint64):
        self.base = base
        self.inverse = np.uint64(pow(int(base), -1, 1 << 64))
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = max(n, 2 * len(self.up))
            self.up, self.down = (
                np.concatenate([np.ones(1, np.uint64),
                                np.multiply.accumulate(np.full(size - 1, b, np.uint64))])
                for b in (self.base, self.inverse))
        return self.up[:n], self.down[:n]


_BYTE_POWERS, _WORD_POWERS = _Powers(_BASE), _Powers(_STEP)
_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def byte_set(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


def lower_ascii() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


class ByteHashes:
    """Hashes of any slices of one byte array, each in constant time."""

    def __init__(self, data: np.ndarray):
        up, self.down = _BYTE_POWERS.upto(len(data) + 1)
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * up[:-1], out=self.total[1:])

    def slices(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.total[end] - self.total[start]) * self.down[start])

    def windows(self, size: int) -> np.ndarray:
        """The hash of the ``size`` bytes from every position that has as many."""
        return mix((self.total[size:] - self.total[:-size]) * self.down[:len(self.total) - size])


@dataclass
class Words:
    """Words of consecutive texts: hashes, owning row and byte range."""

    data: np.ndarray
    hashes: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all windows of ``size`` words of one text, with the index
        of each window's first word."""
        return windows(self.hashes, self.row, size)


def windows(hashes: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    first = np.flatnonzero(row[:n] == row[size - 1:])
    up, down = _WORD_POWERS.upto(len(hashes))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up)])
    return mix((total[first + size] - total[first]) * down[first]), first


def text_chunks(column: pa.Array | pa.ChunkedArray,
                limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of runs of whole texts of about ``limit``
    bytes; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray,
               fold: np.ndarray | None = None) -> Words:
    """Words (maximal runs of non-separator bytes inside one text) of a chunk."""
    inside = ~separators[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    row = np.searchsorted(offsets, start, "right") - 1
    up, down = _BYTE_POWERS.upto(len(data) + 1)
    codes = _BYTE_CODES if fold is None else _BYTE_CODES[fold]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * up[:-1], out=total[1:])
    return Words(data, mix((total[end] - total[start]) * down[start]), row, start, end)
