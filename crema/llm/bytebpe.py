"""Byte-level BPE encoding and decoding with each distinct word encoded once.

1. Texts are split into pre-tokens. A block of some megabytes of texts becomes a list
   of its distinct words and, for every position, the number of the word there.
2. The words of all blocks are dealt out by hash, so that equal words meet in one
   task, which encodes each of them once.
3. The ids return to their block and take the places of the words.

Only word lists, ids and word numbers are shuffled, packed and compressed; a word that
is everywhere costs one entry a block. A block is named by its content: if an input
gave other rows when a lost task is repeated, the job would fail instead of mixing ids.

Ids are binary columns of little-endian unsigned 32-bit integers. Null texts count as
empty, an empty text has no ids, and repeated keys give one row each.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from crema.llm.pretokens import PATTERN, Pretokens, character_classes
from crema.llm.textarrays import chunk_rows, string_buffers

BLOCK_BYTES = 8 << 20
#: Words whose ids a task remembers; when full it starts anew.
REMEMBERED_WORDS = 1_000_000


def read_ranks(path: str) -> bytes:
    """The content of a ``.tiktoken`` rank file (a megabyte or so, whatever the input)."""
    with open(path, "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def tokenizer(ranks: bytes) -> tiktoken.Encoding:
    """The encoder of a rank file, made once a worker."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


@lru_cache(maxsize=2)
def token_bytes(ranks: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The token-byte table: all tokens' bytes in one array, and where each id starts."""
    table = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, ranks.splitlines())}
    tokens = [table.get(i, b"") for i in range(max(table) + 1)]
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)])


def letter_classes() -> np.ndarray:
    """Character classes as this library's patterns see them."""
    single = {bytes([i]): i for i in range(256)}

    def matched(pattern: str, text: str) -> str:
        found = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single, special_tokens={})
        return bytes(found.encode_ordinary(text)).decode()

    return character_classes(matched)


def pack(values: np.ndarray) -> bytes:
    """Compress unsigned 32-bit integers, their bytes grouped by place."""
    return zstandard.compress(np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes(), 3)


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def gather(data: np.ndarray, bounds: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the pieces ``data[bounds[i]:bounds[i + 1]]`` of the given items; also where each one ends."""
    sizes = (bounds[1:] - bounds[:-1])[items]
    ends = np.cumsum(sizes)
    places = np.repeat(bounds[items] - ends + sizes, sizes)
    places += np.arange(len(places))
    return data[places], ends


def _binary_rows(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Rows ``data[bounds[i]:bounds[i + 1]]`` of a byte array as a binary column, without copying."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1,
                                 [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])


def _block(keys: pa.Array, texts: pa.Array, classes: np.ndarray) -> tuple[str, pa.Array, np.ndarray, bytes, list[str]]:
    """Name, keys, tokens of each text, packed word numbers and distinct words of one block."""
    tokens = Pretokens([t or "" for t in texts.to_pylist()], classes)
    number, distinct = tokens.coded()
    order = np.argsort(-np.bincount(number, minlength=len(distinct)), kind="stable")  # frequent words get small numbers
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    numbers, words = pack(rank[number]), [distinct[k] for k in order.tolist()]
    name = xxhash.xxh3_128_hexdigest(numbers + "\0".join([*words, str(keys.to_pylist())]).encode())
    return name, keys, np.bincount(tokens.text_of(), minlength=len(texts)), numbers, words


def _blocks(batches: Iterator[pa.RecordBatch], classes: np.ndarray) -> Iterator[tuple[str, pa.Array, np.ndarray, bytes, list[str]]]:
    """The blocks of some texts; what one needed in between is freed before the next."""
    for batch in batches:
        _, bounds = string_buffers(batch.column(1))
        for i, j in chunk_rows(bounds, BLOCK_BYTES):
            yield _block(batch.column(0).slice(i, j - i), batch.column(1).slice(i, j - i), classes)


def _number(classes):
    """Task: texts to blocks of word numbers."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, keys, sizes, numbers, _ in _blocks(batches, classes.value):
            yield pa.RecordBatch.from_arrays(
                [pa.array([name]), pa.ListArray.from_arrays([0, len(keys)], keys), pa.array([sizes.astype(np.int32)]),
                 pa.array([numbers])], ["block", "keys", "sizes", "numbers"])

    return number


def _deal(classes, parts: int):
    """Task: texts to the distinct words of each block, cut by word hash."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, _, _, _, words in _blocks(batches, classes.value):
            texts = [w.encode() for w in words]
            part = np.fromiter((xxhash.xxh3_64_intdigest(t) % parts for t in texts), np.int64, len(texts))
            order = np.argsort(part, kind="stable")
            cuts = np.flatnonzero(np.diff(part[order], prepend=-1))
            for own in np.split(order, cuts[1:]):
                if len(own):
                    chosen = [texts[k] for k in own.tolist()]
                    yield pa.RecordBatch.from_pydict({
                        "part": pa.array([part[own[0]]], pa.int32()), "block": [name], "numbers": [pack(own)],
                        "sizes": [pack(np.fromiter(map(len, chosen), np.int64, len(chosen)))],
                        "words": [zstandard.compress(b"".join(chosen), 3)]})

    return deal


def _encode(ranks):
    """Task: ids of each distinct word of its share, returned to all blocks that hold it."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(ranks.value)
        known: dict[bytes, bytes] = {}
        for batch in batches:
            for row in batch.select(["block", "numbers", "sizes", "words"]).to_pylist():
                text, ids, at = zstandard.decompress(row["words"]), [], 0
                for size in unpack(row["sizes"]).tolist():
                    word = text[at: at + size]
                    at += size
                    found = known.get(word)
                    if found is None:
                        if len(known) >= REMEMBERED_WORDS:
                            known.clear()
                        found = np.array(encoder.encode_ordinary(word.decode()), "<u4").tobytes()
                        known[word] = found
                    ids.append(found)
                yield pa.RecordBatch.from_pydict({
                    "block": [row["block"]], "numbers": [row["numbers"]],
                    "sizes": [pack(np.fromiter(map(len, ids), np.int64, len(ids)) // 4)],
                    "ids": [pack(np.frombuffer(b"".join(ids), "<u4"))]})

    return encode


def _assemble(key: str, ranks):
    """Group task: put the ids of a block's words in the words' places; with ``ranks``, decode them too."""

    def assemble(blocks: pa.Table, words: pa.Table) -> pa.Table:
        lists = [[unpack(x) for x in words[c].to_pylist()] for c in ("numbers", "sizes", "ids")]
        number, size, ids = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in lists)
        starts = np.cumsum(size, dtype=np.int64) - size
        known = int(number.max()) + 1 if len(number) else 0
        start, length = np.zeros(known, np.int64), np.zeros(known, np.int64)
        start[number], length[number] = starts, size
        parts = []
        for block in blocks.to_pylist():
            places = unpack(block["numbers"]).astype(np.int64)
            if len(places) and int(places.max()) >= known:
                raise RuntimeError("the input gave other rows when read again; store it before encoding")
            sizes = length[places]
            ends = np.cumsum(sizes)
            at = np.repeat(start[places] - ends + sizes, sizes)
            at += np.arange(len(at))
            last = np.cumsum([0, *block["sizes"]])
            bounds, own = np.concatenate([[0], ends])[last], ids[at]
            columns = {key: pa.array(block["keys"], pa.int64()),
                       "ids": _binary_rows(own.astype("<u4").view(np.uint8), bounds * 4)}
            if ranks is not None:
                columns["decoded"] = _decode(own, bounds, ranks.value)
            parts.append(pa.table(columns))
        return pa.concat_tables(parts)

    return assemble


def _decode(ids: np.ndarray, bounds: np.ndarray, ranks: bytes) -> pa.Array:
    """Join ids with the token-byte table, by position; row i has the ids ``bounds[i]`` to ``bounds[i + 1]``."""
    text, ends = gather(*token_bytes(ranks), ids.astype(np.int64))
    return _binary_rows(text, np.concatenate([[0], ends])[bounds])


def encode_documents(docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text",
                     decode: bool = False) -> DataFrame:
    """One row per document: its key (a bigint) and the token ids of its whole text.

    ``ranks`` is the content of a rank file. ``docs`` must give the same rows in the same
    order when a task is repeated, as tables and stored results do. With ``decode``, the
    bytes that the ids stand for are added as :func:`decode_documents` would.
    """
    spark = docs.sparkSession
    share = spark.sparkContext.broadcast
    texts, classes, ranks = docs.select(F.col(key).cast("long"), F.col(text)), share(letter_classes()), share(ranks)
    blocks = texts.mapInArrow(_number(classes), "block string, keys array<bigint>, sizes array<int>, numbers binary")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = (texts.mapInArrow(_deal(classes, parts), "part int, block string, numbers binary, sizes binary, words binary")
           .repartition(parts, "part")
           .mapInArrow(_encode(ranks), "block string, numbers binary, sizes binary, ids binary"))
    return (blocks.groupBy("block").cogroup(ids.groupBy("block"))
            .applyInArrow(_assemble(key, ranks if decode else None), f"{key} long, ids binary" + ", decoded binary" * decode))


def decode_documents(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``decoded``, the bytes that a row's ``ids`` stand for; null ids give null.

    The token-byte table has a row for each id of the vocabulary, so it goes to every
    task, where ids are joined with it by position.
    """
    table = encoded.sparkSession.sparkContext.broadcast(ranks)
    place = encoded.columns.index("ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in chunk_rows(np.arange(batch.num_rows + 1), 256):
                rows = batch.slice(i, j - i)
                lists = [x or b"" for x in rows.column(place).to_pylist()]
                bounds = np.cumsum([0, *(len(x) // 4 for x in lists)])
                column = _decode(np.frombuffer(b"".join(lists), "<u4"), bounds, table.value)
                column = pc.if_else(rows.column(place).is_valid(), column, pa.scalar(None, pa.binary()))
                yield pa.RecordBatch.from_arrays([*rows.columns, column], [*rows.schema.names, "decoded"])

    return encoded.mapInArrow(decode, StructType([*encoded.schema, StructField("decoded", BinaryType())]))
