"""Token counts without shuffling pre-tokens: two tables of word lengths in every task.

The first table holds the token counts of the corpus' frequent pre-tokens; it has a
fixed size and is broadcast. A pre-token missing there is looked up in the worker's own
table, and encoded by the tokenizer library only if that lacks it too. Both tables only
save time: whatever they hold, counts are those of the library.

Null texts count as empty, and an empty text has no tokens. A text that contains a
special token's string is counted by the library as a whole.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, pre_tokenizers

from crema.llm.pretokens import Pretokens, character_classes
from crema.llm.textarrays import chunk_rows, string_buffers

#: Entries of the broadcast table, and candidates that a task reports for it.
FREQUENT_WORDS = 50_000
WORDS_OF_TASK = 8_000


class LengthTable:
    """A hash table of fixed size from word hashes to lengths; a newer entry replaces an older one in its slot."""

    def __init__(self, bits: int):
        self.mask = np.uint64((1 << bits) - 1)
        self.keys = np.zeros(1 << bits, dtype=np.uint64)
        self.lengths = np.zeros(1 << bits, dtype=np.int32)

    def put(self, keys: np.ndarray, lengths: np.ndarray) -> None:
        slots = keys & self.mask
        self.keys[slots] = keys
        self.lengths[slots] = lengths

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Lengths; 0 where a word is missing, as no word has fewer than one token."""
        slots = keys & self.mask
        return np.where(self.keys[slots] == keys, self.lengths[slots], 0)


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> tuple[Tokenizer, LengthTable]:
    """A worker's tokenizer and its table of words met so far."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core already
    return Tokenizer.from_str(definition), LengthTable(21)


def _lengths(tokenizer: Tokenizer, words: list[str]) -> np.ndarray:
    found = tokenizer.encode_batch_fast(words, add_special_tokens=False)
    return np.fromiter(map(len, found), np.int32, len(words))


def read_definition(path: str) -> str:
    """The content of a tokenizer's ``.json`` file, if its words can be counted one by one."""
    with open(path, encoding="utf-8") as f:
        text = f.read()
    definition = json.loads(text)
    splitter = definition["pre_tokenizer"] or {}
    if definition["normalizer"] or splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space"):
        raise ValueError(f"{path}: only byte-level BPE without normalizer or prefix space is supported")
    return text


def letter_classes() -> np.ndarray:
    """Character classes as the tokenizer library's patterns see them."""
    return character_classes(lambda pattern, text: "".join(
        word for word, _ in pre_tokenizers.Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(text)))


def _pretokens(column: pa.Array, classes: np.ndarray) -> Iterator[tuple[int, int, Pretokens]]:
    _, bounds = string_buffers(column)
    for i, j in chunk_rows(bounds):
        yield i, j, Pretokens([t or "" for t in column.slice(i, j - i).to_pylist()], classes)


def frequent_words(docs: DataFrame, classes, size: int = FREQUENT_WORDS) -> list[str]:
    """The most frequent pre-tokens of all documents, rarest first.

    Every task counts all its texts and reports its most frequent words, so what is
    shuffled and collected has a bound for each task and for the result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for _, _, tokens in _pretokens(batch.column(0), classes.value):
                _, where, times = np.unique(tokens.hashes(), return_index=True, return_counts=True)
                top = np.argsort(-times, kind="stable")[:WORDS_OF_TASK]
                for word, n in zip(tokens.strings(where[top]), times[top].tolist()):
                    seen[word] += n
                if len(seen) > 20 * WORDS_OF_TASK:
                    seen = Counter(dict(seen.most_common(10 * WORDS_OF_TASK)))
        best = seen.most_common(WORDS_OF_TASK)
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in best], pa.string()),
                                          pa.array([n for _, n in best], pa.int64())], ["word", "n"])

    top = (docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "word").limit(size).collect())
    return [r.word for r in reversed(top)]


def count_tokens(docs: DataFrame, definition: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document's whole text, and whether it has more than ``limit`` tokens.

    ``definition`` is the content of the tokenizer's file.
    """
    share = docs.sparkSession.sparkContext.broadcast
    classes, definition = share(letter_classes()), share(definition)
    words = frequent_words(docs, classes)
    table = LengthTable(18)
    if words:
        tokenizer, _ = _tokenizer(definition.value)
        own = Pretokens(words, classes.value)
        table.put(own.hashes(), _lengths(tokenizer, words))
    frequent = share(table)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, met = _tokenizer(definition.value)
        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        for batch in batches:
            totals = []
            for i, j, tokens in _pretokens(batch.column(1), classes.value):
                hashes = tokens.hashes()
                lengths = frequent.value.get(hashes)
                missing = np.flatnonzero(lengths == 0)
                if len(missing):
                    keys, where, back = np.unique(hashes[missing], return_index=True, return_inverse=True)
                    own = met.get(keys)
                    new = np.flatnonzero(own == 0)
                    if len(new):
                        own[new] = _lengths(tokenizer, tokens.strings(missing[where[new]]))
                        met.put(keys[new], own[new])
                    lengths[missing] = own[back]
                total = np.bincount(tokens.text_of(), weights=lengths, minlength=j - i).astype(np.int64)
                if any(s in tokens.text for s in special):
                    for k, text in enumerate(batch.column(1).slice(i, j - i).to_pylist()):
                        if text and any(s in text for s in special):
                            total[k] = len(tokenizer.encode(text, add_special_tokens=False))
                totals.append(total)
            if totals:
                total = np.concatenate(totals)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.diff(string_buffers(batch.column(1))[1])), pa.array(total),
                     pa.array(total > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
