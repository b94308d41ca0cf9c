"""Aligns the tokens of two tokenizers, and counts which tokens go together in a corpus.

Both tokenizers cut the same bytes. A group is a run of bytes that starts and ends where tokens of both
end, with no such place inside, so it holds the tokens that belong together. Groups are found by pointer jumping: every
token points to the token overlapping it that reaches farthest to the right; then all tokens at once take over
their target's pointer, until nothing changes. Each token now points to the last token of its group, however long
the group is, after as many steps as the length has binary digits.

Tokens of a group are linked. :func:`align_tokens` gives the groups of every document, and :func:`score_links` compares its
links with those of the whole corpus: the documents are handled in blocks, and only the different links of a block,
with the number of its documents that have them, are shuffled.

A space is put before every text. Null and empty texts have no tokens; nor has a text that one of the tokenizers
does not give back byte by byte. Keys may repeat or be missing, and special tokens in a text are plain text.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crema.llm.bytebpe import gather, pack, unpack
from crema.llm.pretokens import Pretokens
from crema.llm.textarrays import chunk_rows, string_buffers
from crema.llm.tokencounts import letter_classes

BLOCK_BYTES = 2 << 20
REMEMBERED_WORDS = 400_000
LINKS_AT_ONCE = 4_000_000
#: Ids of either tokenizer take this many bits of a link's number.
ID_BITS = 20


@dataclass
class Vocabulary:
    """A tokenizer applied to one word at a time, with the bytes of all its tokens.

    Words seen before are remembered with their ids: ``ids_of[first[i]:first[i + 1]]`` are those of word i.
    """

    encode: Callable[[list[str]], list[list[int]]]
    data: np.ndarray
    bounds: np.ndarray
    words: pa.Array
    ids_of: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, encode: Callable, tokens: list[bytes]) -> Vocabulary:
        return cls(encode, np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)]), *cls._nothing())

    @staticmethod
    def _nothing() -> tuple[pa.Array, np.ndarray, np.ndarray]:
        return pa.array([], pa.large_string()), np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _learn(self, words: pa.Array) -> None:
        found = self.encode(words.to_pylist())
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
        ids = np.fromiter(chain.from_iterable(found), np.int32, ends[-1] if len(ends) else 0)
        self.words = pa.concat_arrays([self.words, words])
        self.first = np.concatenate([self.first, self.first[-1] + ends])
        self.ids_of = np.concatenate([self.ids_of, ids])

    def ids(self, text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that follow each other in a text, and where those of each word start."""
        offsets = np.append(starts, len(text)).astype(np.int64)
        coded = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(text)]).dictionary_encode()
        words = coded.dictionary
        place = pc.index_in(words, value_set=self.words)
        if len(self.words) + place.null_count > REMEMBERED_WORDS:
            self.words, self.ids_of, self.first = self._nothing()
            place = pa.nulls(len(words), pa.int32())
        new, place = place.is_null(), np.array(place.fill_null(0))
        place[np.array(new)] = np.arange(len(self.words), len(self.words) + new.true_count)
        self._learn(words.filter(new))
        ids, ends = gather(self.ids_of, self.first, place[coded.indices.to_numpy()])
        return ids.astype(np.int64), np.concatenate([[0], ends])


@lru_cache(maxsize=2)
def byte_level(definition: str) -> Vocabulary:
    """A byte-level BPE tokenizer from the content of its ``.json`` file."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core already
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    # Printable bytes stand for themselves; the others follow from U+0100 on.
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
    vocabulary = tokenizer.get_vocab()
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        tokens[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else b""
    return Vocabulary.of(lambda words: [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)], tokens)


@lru_cache(maxsize=2)
def pieces(model: bytes) -> Vocabulary:
    """A tokenizer of word pieces from the content of its ``.model`` file; words are given with the space before them."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [processor.id_to_piece(i) for i in range(len(processor))]
    if any("▁" in name.lstrip("▁") for name in names):
        raise ValueError("pieces that reach over a space are not supported")
    tokens = [bytes([int(name[3:5], 16)]) if processor.is_byte(i) else name.replace("▁", " ").encode()
              for i, name in enumerate(names)]
    space = [processor.piece_to_id("▁")]  # the library adds no space to an empty text
    return Vocabulary.of(lambda words: [ids or space for ids in processor.encode([w[1:] for w in words], num_threads=1)], tokens)


@lru_cache(maxsize=1)
def _decimals(largest: int) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all ids in decimal, each followed by one of three signs or none."""
    items = [f"{i}{sign}".encode() for i in range(largest) for sign in (",", "|", ";", "")]
    return np.frombuffer(b"".join(items), np.uint8), np.cumsum([0, *map(len, items)])


def group_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the group of every token, from where the tokens of both sides end."""
    over_a, over_b = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    own = np.arange(len(ends_a))
    shared = ends_b[np.minimum(over_a, len(ends_b) - 1)] == ends_a if len(ends_b) else np.zeros(0, bool)
    target = np.concatenate([np.where(shared, own, len(ends_a) + over_a), over_b])
    while True:
        further = target[target]
        if np.array_equal(further, target):
            break
        target = further
    number = np.cumsum(shared) - 1
    return number[target[: len(ends_a)]], number[target[len(ends_a):]]


def _distinct(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different ids of every group, and how often each occurs there."""
    found, times = np.unique(group << ID_BITS | ids, return_counts=True)
    return found >> ID_BITS, found & ((1 << ID_BITS) - 1), times


def links(doc: np.ndarray, group_a: np.ndarray, ids_a: np.ndarray, group_b: np.ndarray, ids_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different links of each document, as ``document, a, b`` in one number, and how often each occurs.

    ``doc`` has the document of every group.
    """
    group, a, times = _distinct(group_a, ids_a)
    group_b, b, times_b = _distinct(group_b, ids_b)
    first = np.searchsorted(group_b, np.arange(len(doc) + 1))
    partners = np.diff(first)[group]
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    total = np.cumsum(partners)
    cuts = np.flatnonzero(np.diff(total // LINKS_AT_ONCE)) + 1
    for i, j in zip([0, *cuts.tolist()], [*cuts.tolist(), len(group)]):
        n = partners[i:j]
        mine = np.repeat(np.arange(i, j), n)
        other = np.arange(len(mine)) + np.repeat(first[group[i:j]] - np.cumsum(n) + n, n)
        found.append(_summed(doc[group[mine]] << 2 * ID_BITS | a[mine] << ID_BITS | b[other], times[mine] * times_b[other]))
    return found[1] if len(found) == 2 else _summed(*map(np.concatenate, zip(*found)))


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order, each with the sum of its values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(values[order], first) if len(first) else values[:0]


def _tokenize(texts: list[str], classes: np.ndarray, a: Vocabulary, b: Vocabulary):
    """Ids of both tokenizers for the texts that both give back, and how many tokens each text has."""
    tokens = Pretokens([" " + t if t else "" for t in texts], classes)
    points, data = tokens.points, np.frombuffer(tokens.text.encode(), np.uint8)
    at = np.concatenate([[0], np.cumsum(1 + (points >= 0x80).astype(np.int8) + (points >= 0x800) + (points >= 0x10000))])
    space = points == 0x20
    starts = space.copy()
    starts[1:] &= ~space[:-1]
    filled = tokens.bounds[:-1][np.diff(tokens.bounds) > 0]
    starts[filled] = True
    good, sides = np.diff(tokens.bounds) > 0, []
    for own, start in ((a, tokens.start), (b, np.flatnonzero(starts))):
        ids, firsts = own.ids(data, at[start])
        bounds = firsts[np.searchsorted(start, tokens.bounds)]  # first id of every text
        joined, ends = gather(own.data, own.bounds, ids)
        ends = np.concatenate([[0], ends])
        if not np.array_equal(joined, data):
            for i in np.flatnonzero(good).tolist():
                good[i] = np.array_equal(joined[ends[bounds[i]]: ends[bounds[i + 1]]], data[at[tokens.bounds[i]]: at[tokens.bounds[i + 1]]])
        sides.append((ids, np.diff(ends), np.diff(bounds)))
    chosen = []
    for ids, sizes, count in sides:
        keep = np.repeat(good, count)
        chosen.append((ids[keep], np.cumsum(sizes[keep]), np.where(good, count, 0)))
    return chosen


def _group_texts(groups: int, group_a, ids_a, group_b, ids_b, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Groups written as ``a,a|b;a|b,b``, and where the text of each document starts; ``ends`` has its tokens' ends."""
    last_a = np.append(group_a[1:] != group_a[:-1], True)[: len(group_a)]
    last_b = np.append(group_b[1:] != group_b[:-1], True)[: len(group_b)]
    items = np.empty(len(ids_a) + len(ids_b), np.int64)
    # A token's place: all tokens of earlier groups, then side a before side b.
    items[np.arange(len(ids_a)) + np.searchsorted(group_b, group_a)] = ids_a * 4 + last_a
    items[np.arange(len(ids_b)) + np.searchsorted(group_a, group_b, side="right")] = ids_b * 4 + 2 * last_b
    items[ends[ends > 0] - 1] |= 3  # nothing follows the last token
    text, places = gather(*_decimals(1 << 16 if items.max(initial=0) < 4 << 16 else 1 << ID_BITS), items)
    return text, np.concatenate([[0], places])[np.concatenate([[0], ends])]


def align_tokens(docs: DataFrame, a: str, b: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its numbers of tokens, groups and links and its ``groups``, written as ``a,a|b;a|b,b``.

    ``a`` is the content of a byte-level tokenizer's file, ``b`` that of a word piece model. ``block`` and ``row`` name the
    document for :func:`score_links`; the first document of a block also holds the block's ``links``.
    """
    share = docs.sparkSession.sparkContext.broadcast
    classes, a, b = share(letter_classes()), share(a), share(b)
    pair = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("docs", pa.int32())])
    kept = pa.struct([("pairs", pa.list_(pair)), ("numbers", pa.binary()), ("times", pa.binary()), ("sizes", pa.list_(pa.int32()))])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, block = TaskContext.get().partitionId(), 0
        own_a, own_b = byte_level(a.value), pieces(b.value)
        for batch in batches:
            _, bounds = string_buffers(batch.column(1))
            for i, j in chunk_rows(bounds, BLOCK_BYTES):
                (ids_a, ends_a, n_a), (ids_b, ends_b, n_b) = _tokenize(
                    batch.column(1).slice(i, j - i).to_pylist(), classes.value, own_a, own_b)
                group_a, group_b = group_ends(ends_a, ends_b)
                groups = int(group_a[-1]) + 1 if len(group_a) else 0
                size_a, size_b = np.bincount(group_a, minlength=groups), np.bincount(group_b, minlength=groups)
                doc = np.zeros(groups, np.int64)
                doc[group_a] = np.repeat(np.arange(j - i), n_a)
                found, times = links(doc, group_a, ids_a, group_b, ids_b)
                number = found & ((1 << 2 * ID_BITS) - 1)
                pairs, place, in_docs = np.unique(number, return_inverse=True, return_counts=True)
                text, at = _group_texts(groups, group_a, ids_a, group_b, ids_b, np.cumsum(n_a + n_b))
                own = pa.StructArray.from_arrays(
                    [pa.array(x.astype(np.int32)) for x in (pairs >> ID_BITS, pairs & ((1 << ID_BITS) - 1), in_docs)], fields=list(pair))
                sizes = np.bincount(found >> 2 * ID_BITS, minlength=j - i)
                block_links = pa.StructArray.from_arrays(
                    [pa.ListArray.from_arrays([0, len(own)], own), pa.array([pack(place)]), pa.array([pack(times)]),
                     pa.array([sizes.astype(np.int32)])], fields=list(kept))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(i, j - i), pa.array([f"{task}-{block}"] * (j - i)), pa.array(np.arange(j - i, dtype=np.int32)),
                    pa.array(n_a), pa.array(n_b), pa.array(np.bincount(doc, minlength=j - i)),
                    pa.array(np.bincount(doc, weights=size_a * size_b, minlength=j - i).astype(np.int64)),
                    pa.Array.from_buffers(pa.string(), j - i, [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(text)]),
                    pa.concat_arrays([block_links, pa.nulls(j - i - 1, kept)])],
                    [key, "block", "row", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])
                block += 1

    return docs.select(key, text).mapInArrow(align, (
        f"`{key}` {docs.schema[key].dataType.simpleString()}, block string, row int, n_a bigint, n_b bigint, n_groups bigint, "
        "n_links bigint, groups string, links struct<pairs: array<struct<a: int, b: int, docs: int>>, numbers: binary, "
        "times: binary, sizes: array<int>>"))


def link_counts(aligned: DataFrame) -> DataFrame:
    """Every link of the corpus: ids ``a`` and ``b``, the number of documents with it (``n``), and whether no other link of ``a`` has more."""
    pairs = aligned.where("links IS NOT NULL").select(F.explode("links.pairs").alias("p")).select("p.*")
    # The window holds at most one row for every id of b.
    most = F.max("n").over(Window.partitionBy("a"))
    return pairs.groupBy("a", "b").agg(F.sum("docs").alias("n")).withColumn("best", F.col("n") == most)


def score_links(aligned: DataFrame) -> DataFrame:
    """For each ``block`` and ``row`` of stored alignments: ``n_best`` links that are their first token's commonest, and ``count_sum``.

    ``count_sum`` adds up, over the document's links, how many documents of the corpus have the link.
    """
    blocks = aligned.where("links IS NOT NULL").select("block", "links")
    own = blocks.select(F.col("block").alias("own"), F.posexplode("links.pairs").alias("number", "p"))
    counts = own.select("own", "number", "p.a", "p.b").join(link_counts(aligned), ["a", "b"]).select("own", "number", "n", "best")

    def score(block: pa.Table, known: pa.Table) -> pa.Table:
        kept = block.column("links")[0]
        sizes = np.array(kept["sizes"].as_py(), np.int64)
        number, times = unpack(kept["numbers"].as_py()), unpack(kept["times"].as_py()).astype(np.int64)
        n, best = np.zeros(known.num_rows, np.int64), np.zeros(known.num_rows, np.int64)
        at = known.column("number").to_numpy()
        n[at], best[at] = known.column("n").to_numpy(), known.column("best").to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes)])
        sums = [np.concatenate([[0], np.cumsum(times * x[number])]) for x in (best, n)]
        return pa.table({"block": [block.column("block")[0].as_py()] * len(sizes), "row": pa.array(np.arange(len(sizes), dtype=np.int32)),
                         "n_best": np.diff(sums[0][ends]), "count_sum": np.diff(sums[1][ends])})

    return (blocks.groupBy("block").cogroup(counts.groupBy("own"))
            .applyInArrow(score, "block string, row int, n_best bigint, count_sum bigint"))
