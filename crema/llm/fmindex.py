"""A compressed FM-index over integer sequences, searched for many patterns at once.

The Burrows-Wheeler transform of the sequences is kept in a wavelet tree, level by level:
one bit for each symbol and level, plus a count for every 64 bits. A backward search step
asks the tree for two ranks, whatever the length of the text.

Suffixes are sorted by their first ``DEPTH`` symbols only, which is enough for patterns up
to that length: the border of a pattern's interval depends on no more.
"""

from __future__ import annotations

import numpy as np

DEPTH = 64


class WaveletTree:
    """Ranks of symbols in a sequence."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.levels = []
        n = len(symbols)
        for shift in reversed(range(max(1, int(size - 1).bit_length()))):
            bits = (symbols >> shift) & 1
            words = np.zeros((n >> 6) + 1, dtype=np.uint64)
            packed = np.packbits(bits.astype(np.uint8), bitorder="little")
            words.view(np.uint8)[: len(packed)] = packed
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int32)[:-1]]).astype(np.int32)
            self.levels.append((shift, words, before, n - int(bits.sum())))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])
        self.first = self._down(np.arange(size), np.zeros(size, dtype=np.int64))

    def _down(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Follow positions to the lowest level, along each one's symbol."""
        for shift, words, before, zeros in self.levels:
            word = at >> 6
            mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(words[word] & mask)
            at = np.where((symbols >> shift) & 1, zeros + ones, at - ones)
        return at

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its position."""
        return self._down(symbols, at) - self.first[symbols]


class FMIndex:
    """Index of a text of symbols from 0 to ``size - 1``."""

    def __init__(self, text: np.ndarray, size: int):
        self.length = len(text)
        rank, reach = text.astype(np.int64), 1
        order = np.argsort(rank, kind="stable")
        while True:
            ordered = rank[order]
            rank = np.empty_like(rank)
            rank[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
            if reach >= DEPTH or rank[order[-1]] == len(text) - 1:
                break
            rank = rank * len(text) + np.roll(rank, -reach)
            order = np.argsort(rank, kind="stable")
            reach *= 2
        self.tree = WaveletTree(text[order - 1].astype(np.int64), size)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=size))])

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of patterns with one more symbol in front; ``[0, length)`` is that of the empty pattern."""
        both = self.tree.rank(np.concatenate([symbols, symbols]), np.concatenate([low, high]))
        start = self.smaller[symbols]
        return start + both[: len(symbols)], start + both[len(symbols):]


def repeated_spans(index: FMIndex, text: np.ndarray, begin: np.ndarray, end: np.ndarray,
                   least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Matching statistics of streamed sequences, as spans that occur twice or more in the index.

    Sequence i is ``text[begin[i]:end[i]]``. From each end position the match is extended to
    the left for as long as it occurs twice (and up to ``DEPTH``); those of ``least`` symbols or
    more are reported as sequence, first and end position in ``text``. Together they cover
    exactly the windows of ``least`` symbols that occur twice.
    """
    which = np.flatnonzero(end - begin >= least)
    stop = end[which]
    at, low, high = stop.copy(), np.zeros(len(which), np.int64), np.full(len(which), index.length, np.int64)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    while len(which):
        can = (at > begin[which]) & (stop - at < DEPTH)
        new_low, new_high = index.extend(text[np.where(can, at - 1, at - (at == len(text)))], low, high)
        grows = can & (new_high - new_low >= 2)
        at, low, high = at - grows, np.where(grows, new_low, low), np.where(grows, new_high, high)
        over = np.flatnonzero(~grows)
        if not len(over):
            continue
        hit = over[stop[over] - at[over] >= least]
        found.append((which[hit], at[hit], stop[hit]))
        # Later windows start before this match, and end before its end.
        stop[over] = np.minimum(stop[over] - 1, at[over] + least - 1)
        at[over], low[over], high[over] = stop[over], 0, index.length
        left = stop - begin[which] >= least
        if not left.all():
            which, stop, at, low, high = which[left], stop[left], at[left], low[left], high[left]
    if not found:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(x) for x in zip(*found))
