"""Vectorised splitting and hashing of text columns inside Arrow tasks.

Texts arrive as Arrow string columns. They are worked on in chunks of whole texts
of about two megabytes (one longer text makes a chunk of its own), so memory
follows the longest text, never the partition.

Words are runs of characters other than space and the controls 0x09 to 0x0D.
Spans are compared by a 64-bit polynomial hash of their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20

IS_WORD_BYTE = np.ones(256, dtype=bool)
IS_WORD_BYTE[[0x20, *range(0x09, 0x0E)]] = False

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class _Powers:
    """Powers of the hash base and their inverses, grown on demand and kept by the worker."""

    def __init__(self):
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def reserve(self, n: int) -> None:
        if len(self.up) < n:
            n = max(n, CHUNK_BYTES + 1)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(n, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))


_POWERS = _Powers()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class SpanHasher:
    """Hashes any span of a sequence of 64-bit values in constant time."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        _POWERS.reserve(n + 1)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values * _POWERS.up[:n], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * _POWERS.down[start])


@dataclass
class Words:
    """Words of a chunk in text order: row of their text, and byte span."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray


@dataclass
class TextChunk:
    """Whole texts as one byte array; text i is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a per-byte flag over each text."""
        sums = np.zeros(len(flags) + 1, dtype=np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]

    def words(self, word_bytes: np.ndarray = IS_WORD_BYTE) -> Words:
        """Runs of the flagged bytes, each within one text."""
        inside = word_bytes[self.data]
        filled = self.bounds[:-1][self.bounds[:-1] < self.bounds[1:]]
        before = np.empty_like(inside)
        before[1:] = inside[:-1]
        before[filled] = False
        start = np.flatnonzero(inside & ~before)
        after = np.empty_like(inside)
        after[:-1] = inside[1:]
        after[filled - 1] = False  # the last byte of the text before; index -1 is the last text's
        end = np.flatnonzero(inside & ~after) + 1
        return Words(np.searchsorted(self.bounds, start, side="right") - 1, start, end)

    def hasher(self) -> SpanHasher:
        return SpanHasher(_BYTE_VALUES[self.data])


def string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; nulls count as empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if offsets is None or not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    bounds = np.frombuffer(offsets, dtype=width)[column.offset: column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8), bounds


def chunk_rows(bounds: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges holding about ``limit`` bytes each, one row at least."""
    i, n = 0, len(bounds) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + limit, side="right")) - 1)
        yield i, min(j, n)
        i = j


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[TextChunk]:
    """The texts of a column in order, as chunks."""
    data, bounds = string_buffers(column)
    for i, j in chunk_rows(bounds, limit):
        yield TextChunk(data[bounds[i]: bounds[j]], bounds[i: j + 1] - bounds[i])


def repeated(keys: np.ndarray) -> np.ndarray:
    """Flags the values that occur more than once."""
    order = np.sort(keys)
    twice = np.unique(order[1:][order[1:] == order[:-1]])
    if not len(twice):
        return np.zeros(len(keys), dtype=bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def windows(row: np.ndarray, size: int) -> np.ndarray:
    """Positions at which ``size`` consecutive items of one row start."""
    if len(row) < size:
        return np.zeros(0, dtype=np.int64)
    return np.flatnonzero(row[size - 1:] == row[: len(row) - size + 1])
