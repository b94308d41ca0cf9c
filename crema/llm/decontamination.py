"""Finds passages of test items in training documents with a positional inverted index.

1. :func:`build_index` stores the documents' words as an index. Each shard covers some
   megabytes of whole documents and lists, for every word in them, all its places.
2. :func:`find_passages` cuts the test items into phrases and sends them to every shard.
   There, each phrase starts from its rarest word: that word's places, moved by its offset in
   the phrase, are where the phrase could start. They are then intersected with the
   places of the next rarer words until every word has been found at its own offset.

No document is shuffled. Test items go out in blocks of limited size, however many there are;
the stored index is read once for each block. Words are compared as strings, not by hash.

A word is a run of letters and digits: every character outside ASCII, 0-9 and a-z, after
lower-casing A-Z. Null and empty texts have no words. Rows with equal or null keys are
documents of their own. An item without words matches nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from crema.llm.bytebpe import gather, pack, unpack
from crema.llm.storage import store
from crema.llm.textarrays import TextChunk, text_chunks

SHARD_BYTES = 8 << 20
#: Test items sent to the shards at once, in bytes of text, and places compared at once.
BLOCK_BYTES = 4 << 20
PLACES_AT_ONCE = 2_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _words(chunk: TextChunk) -> tuple[pa.Array, np.ndarray]:
    """The words of some texts in order, and how many each text has."""
    chunk = TextChunk(_LOWER[chunk.data], chunk.bounds)
    found = chunk.words(_IN_WORD)
    letters = chunk.data[_IN_WORD[chunk.data]]
    ends = np.cumsum([0, *(found.end - found.start)], dtype=np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(found.start), [None, pa.py_buffer(ends), pa.py_buffer(letters)])
    return words, np.bincount(found.row, minlength=len(chunk))


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Store the index of all documents: a row for each shard.

    ``terms`` are its distinct words, ``frequency`` says how often each occurs, ``places`` holds their places
    (packed, word by word), and ``keys`` and ``sizes`` list the documents with their numbers of words.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, shard = TaskContext.get().partitionId(), 0
        for batch in batches:
            at = 0
            for chunk in text_chunks(batch.column(1), SHARD_BYTES):
                words, sizes = _words(chunk)
                coded = words.dictionary_encode()
                codes = coded.indices.to_numpy(zero_copy_only=False)
                places = np.argsort(codes, kind="stable").astype(np.uint32)
                keys = batch.column(0).slice(at, len(chunk))
                yield pa.RecordBatch.from_arrays([
                    pa.array([f"{task}-{shard}"]), pa.ListArray.from_arrays([0, len(keys)], keys),
                    pa.array([sizes.astype(np.int32)]), pa.array([coded.dictionary.to_pylist()], pa.list_(pa.binary())),
                    pa.array([np.bincount(codes, minlength=len(coded.dictionary)).astype(np.int32)], pa.list_(pa.int32())),
                    pa.array([pack(np.diff(places, prepend=np.uint32(0)))])],
                    ["shard", "keys", "sizes", "terms", "frequency", "places"])
                at, shard = at + len(chunk), shard + 1

    kind = docs.schema[key].dataType.simpleString()
    return store(docs.select(key, text).mapInArrow(
        index, f"shard string, keys array<{kind}>, sizes array<int>, terms array<binary>, frequency array<int>, places binary"),
        "positional-index")


class Phrases:
    """Phrases of some test items: all runs of ``size`` words, or the whole of a shorter item."""

    def __init__(self, ids: list, texts: list[str | None], size: int):
        words, counts = [], []
        for chunk in text_chunks(pa.array(texts, pa.large_string())):
            own, sizes = _words(chunk)
            words.append(own)
            counts.append(sizes)
        coded = pa.chunked_array(words or [pa.array([], pa.large_binary())]).combine_chunks().dictionary_encode()
        self.ids, self.size = ids, size
        self.terms, self.codes = coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False)
        sizes = np.concatenate(counts) if counts else np.zeros(0, np.int64)
        phrases = np.where(sizes > size, sizes - size + 1, np.minimum(sizes, 1))
        self.item = np.repeat(np.arange(len(sizes)), phrases)
        before = np.cumsum(phrases) - phrases
        self.start = np.repeat(np.cumsum(sizes) - sizes - before, phrases) + np.arange(len(self.item))
        self.length = np.minimum(sizes, size)[self.item]

    def search(self, shard: pa.RecordBatch, sizes: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Item, first and last place of every occurrence in a shard; its documents lie ``gap`` places apart."""
        terms = shard.column("terms").flatten()
        frequency = shard.column("frequency").flatten().to_numpy().astype(np.int64)
        none = np.zeros(0, np.int64)
        if not len(terms) or not len(self.codes):
            return none, none, none
        # A phrase can only occur where all its words do.
        known = pc.fill_null(pc.index_in(pa.array(self.terms, terms.type), value_set=terms), -1)
        codes = known.to_numpy(zero_copy_only=False).astype(np.int64)[self.codes]
        missing = np.cumsum([0, *(codes < 0)])
        here = np.flatnonzero(missing[self.start + self.length] == missing[self.start])
        places = np.cumsum(unpack(shard.column("places")[0].as_py()), dtype=np.uint32).astype(np.int64)
        places += self.gap(slack) * np.repeat(np.arange(len(sizes)), sizes)[places]
        ends = np.cumsum(frequency)
        width = max(int(places.max(initial=0)) + self.gap(slack), 1)
        index = np.repeat(np.arange(len(frequency)), frequency) * width + places  # ascending
        found = [(none, none, none)]
        offset = np.arange(self.size)
        for here in self._parts(here, codes, frequency):
            inside = offset < self.length[here, None]
            words = codes[np.where(inside, self.start[here, None] + offset, 0)]
            order = np.argsort(np.where(inside, frequency[words], np.iinfo(np.int64).max), axis=1, kind="stable")
            row, first = np.arange(len(here)), order[:, 0]
            rare = words[row, first]
            times = frequency[rare]
            place, _ = gather(places, np.append(0, ends), rare)
            phrase = np.repeat(np.repeat(row, times), 2 * slack + 1)
            begin = (place[:, None] + np.arange(-slack, slack + 1)).ravel() - first[phrase]
            low, high = begin.copy(), begin.copy()
            for k in range(0 if slack else 1, self.size):
                own = order[phrase, k]
                checked, free = own < self.length[here][phrase], np.where(own > 0, slack, 0)
                base = words[phrase, own] * width
                at = np.searchsorted(index, base + np.maximum(begin + own - free, 0))
                spot = index[np.minimum(at, len(index) - 1)] - base
                good = ~checked | ((at < len(index)) & (spot >= 0) & (spot <= begin + own + free))
                low, high = np.where(checked, np.minimum(low, spot), low), np.where(checked, np.maximum(high, spot), high)
                phrase, begin, low, high = phrase[good], begin[good], low[good], high[good]
            found.append((self.item[here[phrase]], low, high))
        return tuple(map(np.concatenate, zip(*found)))

    def gap(self, slack: int) -> int:
        """Places left free after each document, so that no phrase reaches into the next."""
        return self.size + 2 * slack + 1

    def _parts(self, here: np.ndarray, codes: np.ndarray, frequency: np.ndarray) -> Iterator[np.ndarray]:
        """Cut phrases into parts whose rarest words have a limited number of places together."""
        for chosen in np.array_split(here, len(here) * self.size // PLACES_AT_ONCE + 1):
            if not len(chosen):
                continue
            offset = np.minimum(np.arange(self.size), self.length[chosen, None] - 1)
            times = np.cumsum(frequency[codes[self.start[chosen, None] + offset]].min(axis=1))
            yield from np.split(chosen, np.flatnonzero(np.diff(times // PLACES_AT_ONCE)) + 1)


def _passages(shard: pa.RecordBatch, sizes: np.ndarray, phrases: Phrases, slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, item, start and end (in words of the document) of every passage; overlapping phrases become one."""
    item, low, high = phrases.search(shard, sizes, slack)
    starts = np.cumsum(sizes) - sizes + phrases.gap(slack) * np.arange(len(sizes))
    doc = np.searchsorted(starts, low, side="right") - 1
    order = np.lexsort((high, low, item, doc))
    doc, item, low, high = doc[order], item[order], low[order], high[order]
    if not len(doc):
        return doc, item, low, high
    group = np.cumsum(np.append(True, (doc[1:] != doc[:-1]) | (item[1:] != item[:-1])))
    span = int(high.max()) + 2
    reach = np.maximum.accumulate(high + group * span)  # furthest end so far within the group
    new = np.append(True, low[1:] + group[1:] * span > reach[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(doc)) - 1
    doc, item = doc[first], item[first]
    return doc, item, low[first] - starts[doc], reach[last] - group[last] * span + 1 - starts[doc]


def _blocks(items: DataFrame) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of the test items, some megabytes at a time."""
    ids, texts, size = [], [], 0
    for row in items.toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "")
        if size >= BLOCK_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def find_passages(index: DataFrame, items: DataFrame, size: int, slack: int = 0, key: str = "doc_id",
                  item: str = "item_id", text: str = "text") -> DataFrame:
    """One row per indexed document: its key, ``n_words`` and the ``passages`` it shares with test items.

    A passage is an item's id with the first word and the word after the last (from 0). It is made of phrases of
    ``size`` consecutive words of the item; an item of fewer words is one phrase. With ``slack`` above 0, near
    matches count too: each word may stand up to that many places from where it would, counted from the first.
    """
    share = index.sparkSession.sparkContext.broadcast
    keys, ids = index.schema["keys"].dataType.elementType, items.schema[item].dataType
    passage = f"array<struct<{item}: {ids.simpleString()}, start: bigint, end: bigint>>"
    def search(phrases):
        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    shard = batch.slice(i, 1)
                    sizes = shard.column("sizes").flatten().to_numpy().astype(np.int64)
                    doc, found, start, end = _passages(shard, sizes, phrases.value, slack)
                    rows = len(sizes)
                    bounds = np.searchsorted(doc, np.arange(rows + 1)).astype(np.int32)
                    names = pa.array([phrases.value.ids[k] for k in found.tolist()], kind)
                    spans = pa.StructArray.from_arrays([names, pa.array(start, pa.int64()), pa.array(end, pa.int64())],
                                                       [item, "start", "end"])
                    yield pa.RecordBatch.from_arrays([
                        pa.array([shard.column("shard")[0].as_py()] * rows, pa.string()), pa.array(np.arange(rows, dtype=np.int32)),
                        shard.column("keys").flatten(), pa.array(sizes),
                        pa.ListArray.from_arrays(pa.array(bounds), spans)], ["shard", "row", key, "n_words", "passages"])

        return task

    kind = to_arrow_type(ids)
    columns = f"shard string, row int, `{key}` {keys.simpleString()}, n_words bigint, passages {passage}"
    blocks = _blocks(items.select(item, text))
    parts = [index.mapInArrow(search(share(Phrases(*block, size))), columns) for block in blocks]
    if not parts:
        parts = [index.mapInArrow(search(share(Phrases([], [], size))), columns)]
    if len(parts) == 1:
        return parts[0].drop("shard", "row")
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    return every.groupBy("shard", "row").agg(
        F.first(key).alias(key), F.first("n_words").alias("n_words"),
        F.flatten(F.collect_list("passages")).alias("passages")).drop("shard", "row")


def words_covered(passages: Column) -> Column:
    """How many words of a document lie in at least one of its passages."""
    spans = F.array_sort(F.transform(passages, lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end"))))
    zero = F.struct(F.lit(0).cast("long").alias("covered"), F.lit(0).cast("long").alias("reach"))
    return F.aggregate(spans, zero, lambda done, p: F.struct(
        (done["covered"] + F.greatest(p["end"] - F.greatest(p["start"], done["reach"]), F.lit(0))).alias("covered"),
        F.greatest(done["reach"], p["end"]).alias("reach")), lambda done: done["covered"])
