"""Remove passages that repeat word for word, within a text or across texts.

A window is a run of consecutive words. Every word covered by a window that also starts
elsewhere goes. Windows are compared with compressed FM-indexes, one for each shard:

1. Of the short word sequences (grams) in a window, the one with the smallest hash stands
   for it. Equal windows have equal grams, so only they can be repeats of each other.
   Neighbouring windows mostly share their gram and make up a passage.
2. Passages whose gram occurs once are done: they hold no repeat. Equal passages are put
   together with their number, so thousands of copies weigh no more than two.
3. The rest is dealt out to shards by gram. A shard's index holds its passages (those with
   copies twice); its passages are then streamed through backward search, and the matches
   of a window's length or more are reported.
4. Reported spans go back to every text that holds the passage.

Where so many different passages share a gram that they would overfill a shard, they are cut
into single windows, each named by a hash of all its words; these spread over the shards.

Each window lies in exactly one passage, so an index counts every place once. A document
is known by its id and a hash of its text; rows equal in both are copies of each other. A
null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crema.llm.fmindex import FMIndex, repeated_spans
from crema.llm.storage import store
from crema.llm.textarrays import SpanHasher, TextChunk, text_chunks, windows

GRAM = 8
#: Windows of a passage, at most: longer runs (one word again and again) are cut.
PASSAGE = 64
#: Words of a shard, about.
SHARD_WORDS = 1_000_000


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest of each ``size`` neighbouring values."""
    reach = 1
    while 2 * reach <= size:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = size - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def chunk_passages(chunk: TextChunk, window: int) -> dict[str, np.ndarray]:
    """Passages of a chunk: text row, gram, hash of the words, first word in the text, number of
    windows, and whether the gram occurs again within the passage."""
    words = chunk.words()
    at = windows(words.row, window)
    if not len(at):
        return {c: np.zeros(0, np.int64) for c in ("row", "gram", "words", "start", "n", "inside")}
    hasher = SpanHasher(chunk.hasher()(words.start, words.end) | np.uint64(1))
    first = np.arange(len(words.row) - GRAM + 1)
    grams = hasher(first, first + GRAM)
    own = _least(grams, window - GRAM + 1)[at]
    row = words.row[at]
    begins = np.concatenate([[True], (own[1:] != own[:-1]) | (row[1:] != row[:-1])])
    run_start = np.flatnonzero(begins)
    place = np.arange(len(at)) - run_start[np.cumsum(begins) - 1]
    start = np.flatnonzero(place % PASSAGE == 0)
    n = np.diff(np.append(start, len(at)))
    begin, gram = at[start], own[start]
    left = np.full(len(start), -1)
    right = left.copy()
    for k in range(window - GRAM + 1):
        left = np.where((left < 0) & (grams[begin + k] == gram), begin + k, left)
        right = np.where(grams[begin + n - 1 + k] == gram, begin + n - 1 + k, right)
    text_start = np.searchsorted(words.row, row[start])
    return {"row": row[start], "gram": gram.view(np.int64), "words": hasher(begin, begin + n + window - 1).view(np.int64),
            "start": begin - text_start, "n": n, "inside": (left != right) | (n > window - GRAM + 1)}


def _passages(docs: DataFrame, window: int) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for chunk in text_chunks(batch.column(2)):
                p = chunk_passages(chunk, window)
                rows = pa.array(p["row"] + at)
                at += len(chunk)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(p["gram"]), pa.array(p["words"]),
                     pa.array(p["start"].astype(np.int32)), pa.array(p["n"].astype(np.int32)), pa.array(p["inside"] > 0)],
                    ["doc", "version", "gram", "words", "start", "n", "inside"])

    return docs.select("doc", "version", "text").mapInArrow(
        read, "doc long, version long, gram long, words long, start int, n int, inside boolean")


def _cut(window: int):
    """Task: texts of the passages that represent their copies."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for chunk in text_chunks(batch.column(0)):
                wanted = batch.column(1).slice(at, len(chunk))
                at += len(chunk)
                words = chunk.words()
                first = np.searchsorted(words.row, np.repeat(np.arange(len(chunk)), np.diff(wanted.offsets.to_numpy())))
                p = {f.name: wanted.flatten().field(i).to_numpy(zero_copy_only=False) for i, f in enumerate(wanted.type.value_type)}
                begin = words.start[first + p["start"]]
                end = words.end[first + p["start"] + p["n"] + window - 2]
                data = chunk.data.tobytes()
                texts = [data[a:b] for a, b in zip(begin.tolist(), end.tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(p["gram"]), pa.array(p["words"]), pa.array(p["copies"]),
                                                  pa.array(texts, pa.binary()).cast(pa.string())],
                                                 ["gram", "words", "copies", "text"])

    return cut


def _single_windows(window: int):
    """Task: every window of the wanted passages as a passage of its own, with its own hash as gram."""

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for chunk in text_chunks(batch.column(2)):
                wanted = batch.column(3).slice(at, len(chunk))
                text = np.repeat(np.arange(len(chunk)), np.diff(wanted.offsets.to_numpy()))
                first, n = (wanted.flatten().field(i).to_numpy() for i in range(2))
                which = np.repeat(np.arange(len(n)), n)
                start = first[which] + np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
                words = chunk.words()
                begin = np.searchsorted(words.row, text)[which] + start
                hasher = SpanHasher(chunk.hasher()(words.start, words.end) | np.uint64(1))
                name = pa.array(hasher(begin, begin + window).view(np.int64))
                rows = pa.array(text[which] + at)
                at += len(chunk)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), name, name, pa.array(start.astype(np.int32)),
                     pa.array(np.ones(len(start), np.int32))], ["doc", "version", "gram", "words", "start", "n"])

    return single


def _search(window: int):
    """Group task: index a shard's passages, then stream them through it."""

    def search(shard: pa.Table) -> pa.Table:
        symbols, sizes = [], []
        for chunk in text_chunks(shard["text"].combine_chunks()):
            words = chunk.words()
            symbols.append(chunk.hasher()(words.start, words.end))
            sizes.append(np.bincount(words.row, minlength=len(chunk)))
        names, symbol = np.unique(np.concatenate(symbols), return_inverse=True)
        size = np.concatenate(sizes)
        # Each passage ends with symbol 0, which no word has; passages with copies come again at the end.
        end = np.cumsum(size + 1) - 1
        begin = end - size
        text = np.zeros(int(end[-1]) + 1, dtype=np.int64)
        text[np.arange(len(symbol)) + np.repeat(np.arange(len(size)), size)] = symbol + 1
        twice = np.repeat(shard["copies"].to_numpy() > 1, size + 1)
        index = FMIndex(np.concatenate([text, text[twice]]), len(names) + 1)
        which, first, last = repeated_spans(index, text, begin, end, window)
        return pa.table({"gram": shard["gram"].take(which), "words": shard["words"].take(which),
                         "first": pa.array((first - begin[which]).astype(np.int32)),
                         "last": pa.array((last - begin[which]).astype(np.int32))})

    return search


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task: drop the marked words, joining the others with one blank."""
    for batch in batches:
        at = 0
        for chunk in text_chunks(batch.column(1)):
            spans = batch.column(2).slice(at, len(chunk))
            keys = batch.column(0).slice(at, len(chunk))
            at += len(chunk)
            words = chunk.words()
            marks = np.zeros(len(words.row) + 1, dtype=np.int64)
            counts = np.diff(spans.offsets.to_numpy()) if len(spans) else np.zeros(0, np.int64)
            counts = np.where(spans.is_valid().to_numpy(zero_copy_only=False), counts, 0)
            first = np.searchsorted(words.row, np.repeat(np.arange(len(chunk)), counts))
            flat = spans.flatten()
            np.add.at(marks, first + flat.field(0).to_numpy(), 1)
            np.add.at(marks, first + flat.field(1).to_numpy(), -1)
            kept = np.cumsum(marks[:-1]) == 0
            start, end, row = words.start[kept], words.end[kept], words.row[kept]
            sizes = end - start + 1
            ends = np.cumsum(sizes)
            places = np.repeat(start - ends + sizes, sizes)
            places += np.arange(len(places))
            data = chunk.data[np.minimum(places, len(chunk.data) - 1)] if len(places) else chunk.data[:0]
            data[ends - 1] = 0x20
            n_kept = np.bincount(row, minlength=len(chunk))
            bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(n_kept)])]
            blob = data.tobytes()
            texts = [blob[a: max(a, b - 1)] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            n_words = np.bincount(words.row, minlength=len(chunk))
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array(n_words), pa.array(n_words - n_kept), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"])


def _distinct(passages: DataFrame) -> DataFrame:
    """Different passages, with their number of copies and the first place that holds one."""
    return passages.groupBy("gram", "words").agg(F.count(F.lit(1)).alias("copies"), F.min(
        F.struct("doc", "version", "start", "n")).alias("at"))


def remove_repeats(docs: DataFrame, window: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` of every document.

    ``window`` is the length of a repeat in words, from ``GRAM`` to the index depth.
    """
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc"),
                        F.xxhash64("text").alias("version"), "text")
    key = ["doc", "version"]
    passages = store(_passages(keyed, window), "passages")
    shared = passages.groupBy("gram").agg(F.count(F.lit(1)).alias("places"), F.max("inside").alias("again"))
    hits = store(passages.drop("inside").join(shared.where("places > 1 OR again").select("gram"), "gram"), "hits")

    distinct = store(_distinct(hits), "distinct")
    crowded = store(distinct.groupBy("gram").agg(F.sum(F.col("at.n") + window).alias("size"))
                    .where(F.col("size") > SHARD_WORDS).select("gram"), "crowded")
    if not crowded.isEmpty():
        spans = hits.join(crowded, "gram", "left_semi").groupBy(*key).agg(F.collect_set(F.struct("start", "n")).alias("wanted"))
        single = store(keyed.join(spans, key).select("doc", "version", "text", "wanted").mapInArrow(
            _single_windows(window), "doc long, version long, gram long, words long, start int, n int"), "windows")
        repeated = store(_distinct(single).where("copies > 1"), "repeated")
        hits = hits.join(crowded, "gram", "left_anti").unionByName(single.join(repeated.select("gram"), "gram", "left_semi"))
        distinct = distinct.join(crowded, "gram", "left_anti").unionByName(repeated)
    size = distinct.agg(F.sum(F.col("at.n") + window)).first()[0] or 0
    wanted = distinct.groupBy("at.doc", "at.version").agg(F.collect_list(F.struct(
        "gram", "words", "copies", "at.start", "at.n")).alias("wanted"))
    texts = keyed.join(wanted, key).select("text", "wanted").mapInArrow(
        _cut(window), "gram long, words long, copies long, text string")
    spans = (texts.withColumn("shard", F.pmod("gram", F.lit(max(1, ceil(size / SHARD_WORDS))))).groupBy("shard")
             .applyInArrow(_search(window), "gram long, words long, first int, last int"))

    marks = (hits.join(store(spans, "spans"), ["gram", "words"]).groupBy(*key).agg(F.collect_set(F.struct(
        (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last"))).alias("marks")))
    marked = keyed.join(marks, key, "left").select(
        F.when(F.col("doc") > -(1 << 63), F.col("doc")).alias("doc_id"), "text", "marks")
    return marked.mapInArrow(_remove, "doc_id long, n_words long, n_removed long, kept_text string")
