"""Vectorised splitting of texts into the pre-tokens of byte-level BPE.

The split pattern of the supported tokenizers is

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

It only asks of each character whether it is a letter, a number, white space or
something else, so its matches follow from where that class changes. The classes are
taken from the tokenizer library itself, as Unicode versions differ between libraries.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SPACE, LETTER, NUMBER, OTHER = range(4)

#: Characters that are looked up at once.
PIECE = 1 << 18


def character_classes(matched: Callable[[str, str], str]) -> np.ndarray:
    """Class of every code point; ``matched(pattern, text)`` joins the matches of a pattern in a text."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    classes = np.full(0x110000, OTHER, dtype=np.uint8)
    for kind, pattern in ((SPACE, r"\s"), (LETTER, r"\p{L}"), (NUMBER, r"\p{N}")):
        classes[np.frombuffer(matched(pattern, every).encode("utf-32-le"), dtype=np.uint32)] = kind
    return classes


class Pretokens:
    """The pre-tokens of some texts, in order; token i is ``text[start[i]:end[i]]`` of the joined texts."""

    def __init__(self, texts: list[str], classes: np.ndarray):
        self.text = "".join(texts)
        self.points = np.frombuffer(self.text.encode("utf-32-le"), dtype=np.uint32)
        self.bounds = np.concatenate([[0], np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))])
        self.start = self._starts(classes)
        self.end = np.append(self.start[1:], len(self.points))[: len(self.start)]

    def _starts(self, classes: np.ndarray) -> np.ndarray:
        points, n = self.points, len(self.points)
        if not n:
            return np.zeros(0, dtype=np.int64)
        kind = np.empty(n, dtype=classes.dtype)
        for i in range(0, n, PIECE):  # an index array takes eight bytes a character
            kind[i: i + PIECE] = classes[points[i: i + PIECE]]
        first = np.zeros(n + 1, dtype=bool)  # where a text starts; and the end of the last
        first[self.bounds] = True
        start = first[:n].copy()
        start[1:] |= kind[1:] != kind[:-1]
        # The last white space before a word stands alone, or joins the word if it is a blank.
        after_space = np.flatnonzero((kind[1:] != SPACE) & (kind[:-1] == SPACE) & ~first[1:n]) + 1
        start[after_space - 1] = True
        start[after_space[points[after_space - 1] == 0x20]] = False
        # Contractions: an apostrophe that starts a token takes one or two letters with it.
        quote = np.flatnonzero((points[:-1] == 0x27) & start[:-1] & ~first[1:n])
        next1 = points[quote + 1]
        one = np.isin(next1, [ord(c) for c in "stmd"])
        inside = quote + 2 < n
        next2 = np.where(inside & ~first[np.minimum(quote + 2, n)], points[np.minimum(quote + 2, n - 1)], 0)
        two = np.zeros(len(quote), dtype=bool)
        for a, b in ("re", "ve", "ll"):
            two |= (next1 == ord(a)) & (next2 == ord(b))
        start[quote[one | two] + 1] = False
        rest = np.concatenate([quote[one] + 2, quote[two] + 3])
        start[rest[rest < n]] = True
        return np.flatnonzero(start)

    def coded(self) -> tuple[np.ndarray, list[str]]:
        """The number of each token's word, and the distinct words; words are compared as strings."""
        width = np.ones(len(self.points), np.uint8)
        for limit in (0x80, 0x800, 0x10000):
            width += self.points >= limit
        at = np.zeros(len(self.start) + 1, np.int64)
        if len(self.start):
            np.cumsum(np.add.reduceat(width, self.start, dtype=np.int64), out=at[1:])
        data = self.text.encode()
        words = pa.Array.from_buffers(pa.large_string(), len(self.start), [
            None, pa.py_buffer(at), pa.py_buffer(data)]).dictionary_encode()
        return words.indices.to_numpy().astype(np.int64), words.dictionary.to_pylist()

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each token."""
        number, words = self.coded()
        return np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words), np.uint64, len(words))[number]

    def strings(self, tokens: np.ndarray) -> list[str]:
        """The text of some tokens."""
        return [self.text[a:b] for a, b in zip(self.start[tokens].tolist(), self.end[tokens].tolist())]

    def text_of(self) -> np.ndarray:
        """The row of each token's text."""
        return np.searchsorted(self.bounds, self.start, side="right") - 1
