"""Toxicity by multiple-instance learning.

Labels say whether a document is toxic, not which sentence makes it so. Every sentence
gets a probability from its words (logistic, hashed words); a document is toxic if any
sentence is, so its probability is the noisy-or of theirs. Fitting this to the
documents' labels teaches the sentence model, which then also tells where the offence is.

A sentence ends at ``.``, ``!``, ``?`` or a line break. A text without words, null texts
included, has no sentence and scores 0. Without any labelled document all scores are 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crema.llm.textarrays import TextChunk, text_chunks

#: Labelled documents used for fitting, at most; those with the smallest hash of their id.
LABELLED_DOCUMENTS = 12_000
FEATURE_BITS = 20
#: A word must occur in so many of them to count.
LEAST_DOCUMENTS = 5

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"): ord("Z") + 1] += 32
_LETTER = ((_LOWER >= ord("a")) & (_LOWER <= ord("z"))) | (_LOWER >= 0x80) | (_LOWER == ord("'"))
_STOP = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])


class Sentences:
    """Words of a chunk as feature numbers, with their sentence, and the text of each sentence."""

    def __init__(self, chunk: TextChunk):
        lowered = TextChunk(_LOWER[chunk.data], chunk.bounds)
        words = lowered.words(_LETTER)
        self.feature = (lowered.hasher()(words.start, words.end) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
        breaks = _STOP[chunk.data].astype(np.int64)
        breaks[chunk.bounds[:-1][chunk.bounds[:-1] < len(breaks)]] += 1  # a text starts a sentence
        names, first, self.sentence = np.unique(np.cumsum(breaks)[words.start], return_index=True, return_inverse=True)
        self.text = words.row[first]
        self.start = words.start[first]
        self.end = words.end[np.append(first[1:], len(words.row))[: len(first)] - 1]


def _softplus(z: np.ndarray) -> np.ndarray:
    return np.logaddexp(0.0, z)


def fit_noisy_or(feature: np.ndarray, sentence: np.ndarray, text: np.ndarray, toxic: np.ndarray,
                 rounds: int = 150, shrink: float = 1.0) -> np.ndarray:
    """Word weights, followed by the bias, that make the noisy-or of sentences fit the labels.

    ``feature`` and ``sentence`` have an entry for each word, ``text`` one for each sentence
    and ``toxic`` one for each text. Gradient ascent on the log-likelihood (Adam), with an
    absolute penalty that keeps words of a few documents near zero.
    """
    pairs = np.unique(np.stack([text[sentence], feature]), axis=1)
    common = np.bincount(pairs[1], minlength=1 << FEATURE_BITS) >= LEAST_DOCUMENTS
    used = np.flatnonzero(common)
    number = np.cumsum(common) - 1
    keep = common[feature]
    feature, sentence = number[feature[keep]], sentence[keep]
    weights = np.zeros(len(used) + 1)
    weights[-1] = -5.0
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for turn in range(1, rounds + 1):
        z = np.bincount(sentence, weights=weights[feature], minlength=len(text)) + weights[-1]
        clean = np.minimum(-np.bincount(text, weights=_softplus(z), minlength=len(toxic)), -1e-9)
        pull = np.where(toxic, np.exp(clean) / -np.expm1(clean), -1.0)
        slope = pull[text] * np.exp(-_softplus(-z))
        gradient = np.append(np.bincount(feature, weights=slope[sentence], minlength=len(used)), slope.sum())
        gradient[:-1] -= shrink * np.sign(weights[:-1])
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient**2 - square)
        weights += 0.1 * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
    result = np.zeros((1 << FEATURE_BITS) + 1, dtype=np.float32)
    result[used], result[-1] = weights[:-1], weights[-1]
    return result


def train(docs: DataFrame, labels: DataFrame, most: int = LABELLED_DOCUMENTS) -> np.ndarray | None:
    """Weights learnt from at most ``most`` rows of ``labels`` (``doc_id``, ``toxic``); None without any.

    The bound holds the model's fitting to one task of known size, whatever the corpus.
    """
    chosen = (labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row a chunk: its words' features and sentences, packed."""
        for batch in batches:
            toxic, at = batch.column(0).to_numpy(zero_copy_only=False), 0
            for chunk in text_chunks(batch.column(1)):
                s = Sentences(chunk)
                parts = (s.feature, s.sentence, s.text, toxic[at: at + len(chunk)])
                at += len(chunk)
                yield pa.RecordBatch.from_arrays([pa.array([p.astype("<i4").tobytes()]) for p in parts], list("abcd"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns, sentences, texts = ([], [], [], []), 0, 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                a, b, c, d = (np.frombuffer(x, "<i4").astype(np.int64) for x in row)
                for column, part in zip(columns, (a, b + sentences, c + texts, d)):
                    column.append(part)
                sentences, texts = sentences + len(c), texts + len(d)
        if texts:
            feature, sentence, text, toxic = map(np.concatenate, columns)
            yield pa.RecordBatch.from_arrays([pa.array([fit_noisy_or(feature, sentence, text, toxic > 0).tobytes()])], ["w"])

    packed = "a binary, b binary, c binary, d binary"
    found = rows.mapInArrow(features, packed).repartition(1).mapInArrow(fit, "w binary").collect()
    return np.frombuffer(found[0].w, np.float32) if found else None


def score(docs: DataFrame, weights: np.ndarray | None) -> DataFrame:
    """``doc_id``, ``score`` and ``offending`` of every document.

    ``offending`` lists the sentences more likely toxic than not: byte span within the
    UTF-8 text, and probability.
    """
    model = docs.sparkSession.sparkContext.broadcast(weights)
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = model.value
        for batch in batches:
            scores, counts, spans = [], [], []
            for chunk in text_chunks(batch.column(1)):
                if weights is None:
                    scores.append(np.zeros(len(chunk)))
                    counts.append(np.zeros(len(chunk), np.int64))
                    continue
                s = Sentences(chunk)
                z = np.bincount(s.sentence, weights=weights[s.feature], minlength=len(s.text)) + float(weights[-1])
                scores.append(-np.expm1(-np.bincount(s.text, weights=_softplus(z), minlength=len(chunk))))
                bad = np.flatnonzero(z > 0)
                counts.append(np.bincount(s.text[bad], minlength=len(chunk)))
                base = chunk.bounds[s.text[bad]]
                spans.append((s.start[bad] - base, s.end[bad] - base, np.exp(-_softplus(-z[bad]))))
            if not scores:
                continue
            start, end, p = map(np.concatenate, zip(*spans)) if spans else (np.zeros(0),) * 3
            rows = pa.StructArray.from_arrays([pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)), pa.array(p)],
                                              fields=list(span))
            ends = np.cumsum(np.concatenate([[0], *counts])).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores)),
                                              pa.ListArray.from_arrays(pa.array(ends), rows)], ["doc_id", "score", "offending"])

    return docs.select("doc_id", "text").mapInArrow(
        read, "doc_id long, score double, offending array<struct<start int, end int, score double>>")


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, chosen by id, from which nothing is learnt."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))
