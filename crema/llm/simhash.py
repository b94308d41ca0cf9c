"""SimHash near-duplicates found with deletion-variant signatures.

A text's fingerprint has 64 bits: a bit is set if more than half of the hashes of its
word shingles have it set. Two texts are linked when their fingerprints differ in few
bits. To find links without comparing all pairs, fingerprints are cut into so few
segments that two linked ones agree in a segment up to one bit. Each segment is indexed
once for every bit with that bit blanked out, so the two meet in an equality join, which
verifies the distance.

Equal fingerprints are one node from the start. In a signature shared by many nodes,
nodes are not compared pair by pair: see :func:`links`.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crema.llm.components import connected_components
from crema.llm.storage import store
from crema.llm.textarrays import TextChunk, text_chunks, windows

HASH_SEED = 42
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"): ord("Z") + 1] += 32


def _shingle_hashes(chunk: TextChunk, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text row and XXH64 of every shingle: ``size`` words, or all words of a shorter text, joined by blanks."""
    words = chunk.words()
    n = len(words.row)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    # Each word with one blank after it.
    sizes = words.end - words.start + 1
    ends = np.cumsum(sizes)
    at = np.repeat(words.start - ends + sizes, sizes)
    at += np.arange(len(at))
    text = _LOWER[chunk.data[np.minimum(at, len(chunk.data) - 1)]]
    text[ends - 1] = 0x20
    starts = ends - sizes
    first = windows(words.row, size)
    last = first + size - 1
    counts = np.bincount(words.row, minlength=len(chunk))
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        from_word = np.searchsorted(words.row, short)
        first = np.concatenate([first, from_word])
        last = np.concatenate([last, from_word + counts[short] - 1])
    blob, digest = text.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(blob[a:b], HASH_SEED) for a, b in zip(starts[first].tolist(), (ends[last] - 1).tolist())),
                         np.uint64, len(first))
    return words.row[first], hashes


def chunk_fingerprints(chunk: TextChunk, size: int) -> np.ndarray:
    """The fingerprint of each text of a chunk; 0 for a text without words."""
    row, hashes = _shingle_hashes(chunk, size)
    total = np.bincount(row, minlength=len(chunk))
    prints = np.zeros(len(chunk), dtype=np.uint64)
    for bit in range(64):
        ones = np.bincount(row, weights=(hashes >> np.uint64(bit)) & np.uint64(1), minlength=len(chunk))
        prints |= (2 * ones > total).astype(np.uint64) << np.uint64(bit)
    return prints


def fingerprints(docs: DataFrame, shingle_words: int, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Keys (longs) and fingerprint (a signed long) of every document; a null text has fingerprint 0."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [chunk_fingerprints(chunk, shingle_words) for chunk in text_chunks(batch.column(len(keys)))]
            if prints:
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(np.concatenate(prints).view(np.int64))],
                                                 [*keys, "fingerprint"])

    return docs.select(*(F.col(k).cast("long").alias(k) for k in keys), "text").mapInArrow(
        read, ", ".join(f"{k} long" for k in (*keys, "fingerprint")))


def _signed(bits: int) -> int:
    """A 64-bit mask as Spark's long."""
    return bits - (1 << 64) if bits >> 63 else bits



#: Nodes that share a signature are compared pair by pair up to this number.
CROWD = 64


def links(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect all nodes whose fingerprints differ in ``max_distance`` bits or fewer.

    ``nodes`` has distinct ``fingerprint`` values and their ``node`` id. With
    ``max_distance // 2 + 1`` segments, two linked fingerprints differ in one bit at most
    within some segment, and so share the signature that blanks out this bit.

    Where more than :data:`CROWD` nodes share a signature, all of them are indexed again
    with every choice of ``max_distance`` bits blanked out. Those that then agree are
    linked to each other, and they are ``2 ** max_distance`` at most; so the work grows
    with the nodes, not with their pairs, and no link is lost.
    """
    segments = max_distance // 2 + 1
    cuts = [64 * k // segments for k in range(segments + 1)]
    masks = [_signed(sum(1 << b for b in range(lo, hi) if b != blank))
             for lo, hi in zip(cuts, cuts[1:]) for blank in range(lo, hi)]
    signature = F.posexplode(F.array(*map(F.lit, masks))).alias("mask", "bits")
    variants = (nodes.select("node", "fingerprint", signature)
                .select("node", "fingerprint", "mask", F.col("bits").bitwiseAND(F.col("fingerprint")).alias("value")))
    sharing = F.count(F.lit(1)).over(Window.partitionBy("mask", "value"))
    shared = store(variants.withColumn("n", sharing).where("n > 1"), "signatures")

    few = shared.where(F.col("n") <= CROWD)
    left = few.select("mask", "value", F.col("node").alias("a"), F.col("fingerprint").alias("f"))
    right = few.select("mask", "value", F.col("node").alias("b"), F.col("fingerprint").alias("g"))
    near = F.bit_count(F.col("f").bitwiseXOR(F.col("g"))) <= max_distance
    pairs = left.join(right, (left["mask"] == right["mask"]) & (left["value"] == right["value"])
                      & (F.col("a") < F.col("b")) & near).select("a", "b")

    blanks = F.array(*(F.lit(_signed((1 << 64) - 1 - sum(1 << b for b in chosen)))
                       for chosen in combinations(range(64), max_distance)))
    cliques = (shared.where(F.col("n") > CROWD).select("node", "fingerprint").distinct()
               .select("node", "fingerprint", F.explode(blanks).alias("bits"))
               .groupBy("bits", F.col("bits").bitwiseAND(F.col("fingerprint")).alias("value"))
               .agg(F.min("node").alias("a"), F.collect_set("node").alias("others")).where(F.size("others") > 1)
               .select("a", F.explode("others").alias("b")))
    return pairs.union(cliques)


def near_duplicates(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` that links lead to, a document's own
    included. Texts without words share fingerprint 0 and are linked like any others. A
    row without ``doc_id`` links nothing, but has the component of an equal fingerprint.
    """
    prints = store(fingerprints(docs, shingle_words), "fingerprints")
    nodes = store(prints.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "nodes")
    found = connected_components(links(nodes, max_distance))
    named = nodes.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Keep one document of each group, the one with the smallest ``doc_id``, with all its columns.

    A document is known by its id and a hash of its text, so different texts under one id
    are told apart, and those without an id are compared too; they come last in a group.
    Of rows equal in both one stays.
    """
    version = F.xxhash64("text")
    prints = fingerprints(docs.select("doc_id", version.alias("version"), "text"), shingle_words, ("doc_id", "version"))
    place = F.struct(F.isnull("doc_id").alias("no_id"), F.col("doc_id").alias("__id"), F.col("version").alias("__version"), "__rows")
    nodes = store(prints.groupBy("fingerprint", "doc_id", "version").agg(F.count(F.lit(1)).alias("__rows"))
                  .groupBy("fingerprint").agg(F.min(place).alias("first")).withColumn("node", F.col("fingerprint")), "nodes")
    found = connected_components(links(nodes, max_distance))
    first = store(nodes.join(found, "node", "left").groupBy(F.coalesce("component", "node").alias("group"))
                  .agg(F.min("first").alias("first")).select("first.__id", "first.__version", "first.__rows"), "first")
    kept = docs.join(first, F.col("doc_id").eqNullSafe(F.col("__id")) & (version == F.col("__version")))
    return kept.where("__rows = 1").union(kept.where("__rows > 1").dropDuplicates(["__id", "__version"])).select(*docs.columns)
