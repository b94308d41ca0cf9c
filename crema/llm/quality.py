"""Quality rules as a short-circuit cascade.

Every rule looks at the texts that the rules before it let pass. A sample of the
documents tells what each rule costs per text and how many texts it rejects; rules
then run in falling order of rejections per cost. The order changes the time taken,
never the verdict: a text is kept when no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crema.llm.textarrays import TextChunk, repeated, text_chunks, windows

SAMPLE_DOCUMENTS = 2000

_SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
_UPPER = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
_LOWER = np.isin(np.arange(256), np.arange(ord("a"), ord("z") + 1))
_LETTER = _UPPER | _LOWER | (np.arange(256) >= 0x80)


class Measures:
    """Counts of each text of a chunk, worked out when a rule first asks for them."""

    def __init__(self, chunk: TextChunk):
        self.chunk = chunk

    def __getattr__(self, name: str):
        if name.startswith("_") or not hasattr(type(self), f"_{name}"):
            raise AttributeError(name)
        value = getattr(self, f"_{name}")()
        setattr(self, name, value)
        return value

    def _words(self):
        return self.chunk.words()

    def _hasher(self):
        return self.chunk.hasher()

    def _n_words(self) -> np.ndarray:
        return np.bincount(self.words.row, minlength=len(self.chunk))

    def _word_chars(self) -> np.ndarray:
        """Code points in words: bytes of words that don't continue a character."""
        first = np.zeros(len(self.chunk.data) + 1, dtype=np.int64)
        np.cumsum((self.chunk.data & 0xC0) != 0x80, out=first[1:])
        chars = first[self.words.end] - first[self.words.start]
        return np.bincount(self.words.row, weights=chars, minlength=len(self.chunk)).astype(np.int64)

    def _n_symbols(self) -> np.ndarray:
        return self.chunk.per_text(_SYMBOLS[self.chunk.data])

    def _lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Text row and hash of every line that holds a word."""
        breaks = np.flatnonzero(self.chunk.data == 0x0A)
        bounds = self.chunk.bounds
        start = np.sort(np.concatenate([bounds[:-1], breaks + 1]))
        end = np.sort(np.concatenate([breaks, bounds[1:]]))
        filled = np.searchsorted(self.words.start, end) > np.searchsorted(self.words.start, start)
        start, end = start[filled], end[filled]
        return np.searchsorted(bounds, start, side="right") - 1, self.hasher(start, end)

    def _n_lines(self) -> np.ndarray:
        return np.bincount(self.lines[0], minlength=len(self.chunk))

    def _n_dup_lines(self) -> np.ndarray:
        row, line = self.lines
        order = np.lexsort((line, row))
        row, line = row[order], line[order]
        again = np.flatnonzero((row[1:] == row[:-1]) & (line[1:] == line[:-1])) + 1
        return np.bincount(row[again], minlength=len(self.chunk))

    def _n_repeat_words(self) -> np.ndarray:
        """Words within three-word windows that the text holds more than once."""
        words = self.words
        at = windows(words.row, 3)
        word = self.hasher(words.start, words.end)
        with np.errstate(over="ignore"):
            key = (word[at] * np.uint64(3) + word[at + 1]) * np.uint64(0x2545F4914F6CDD1D) + word[at + 2]
            key = key * np.uint64(0x9E3779B97F4A7C15) + words.row[at].astype(np.uint64)
        at = at[repeated(key)]
        covered = np.zeros(len(words.row), dtype=bool)
        for k in range(3):
            covered[at + k] = True
        return np.bincount(words.row[covered], minlength=len(self.chunk))

    def _upper(self) -> np.ndarray:
        return self.chunk.per_text(_UPPER[self.chunk.data])

    def _lower(self) -> np.ndarray:
        return self.chunk.per_text(_LOWER[self.chunk.data])

    def _n_letters(self) -> np.ndarray:
        return self.chunk.per_text(_LETTER[self.chunk.data])

    def _in_capitals(self) -> np.ndarray:
        """Texts with more capitals than small letters from A to Z, if the capitals are over half of the letters of all scripts."""
        found, bounds = self.upper > self.lower, self.chunk.bounds
        for i in np.flatnonzero(found):
            text = self.chunk.data[bounds[i]: bounds[i + 1]].tobytes().decode()
            found[i] = 2 * self.upper[i] > sum(map(str.isalpha, text))
        return found

    def _n_word_bytes(self) -> np.ndarray:
        return np.bincount(self.words.row, weights=self.words.end - self.words.start, minlength=len(self.chunk))


@dataclass(frozen=True)
class Rule:
    """A named test; ``rejects`` flags the texts of a chunk that fail it."""

    name: str
    rejects: Callable[[Measures], np.ndarray]


BASE_RULES = (
    Rule("too_short", lambda m: m.n_words < 50),
    Rule("repeats_itself", lambda m: 100 * m.n_repeat_words > 50 * m.n_words),
)
#: What else marks machine output, lists and noise; ordinary prose stays far from each bound.
RULES = (
    *BASE_RULES,
    Rule("many_symbols", lambda m: 10 * m.n_symbols > m.n_words),
    Rule("repeated_lines", lambda m: 2 * m.n_dup_lines > m.n_lines),
    Rule("all_capitals", lambda m: m.in_capitals),
    Rule("few_letters", lambda m: 2 * m.n_letters < m.n_word_bytes),
)


def _take(chunk: TextChunk, keep: np.ndarray) -> TextChunk:
    """The chosen texts of a chunk."""
    sizes = np.diff(chunk.bounds)
    return TextChunk(chunk.data[np.repeat(keep, sizes)], np.concatenate([[0], np.cumsum(sizes[keep])]))


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample: int = SAMPLE_DOCUMENTS) -> tuple[Rule, ...]:
    """Rules by falling rejections per second, measured on at most ``sample`` documents.

    Each rule is timed on its own, with nothing worked out before. Rules that reject
    nothing in the sample come last, cheapest first.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cost, gain = np.zeros(len(rules)), np.zeros(len(rules))
        for batch in batches:
            for chunk in text_chunks(batch.column(0)):
                for k, rule in enumerate(rules):
                    began = time.perf_counter()
                    gain[k] += rule.rejects(Measures(chunk)).sum()
                    cost[k] += time.perf_counter() - began
        yield pa.RecordBatch.from_pydict({"rule": np.arange(len(rules)), "cost": cost, "gain": gain})

    # Rows are drawn where they lie, so that hardly more than the sample is moved, however many tasks there are.
    share = 1.5 * sample / max(docs.count(), 1)
    drawn = docs.select("text").where(F.rand(7) < share).limit(sample)
    seen = (drawn.mapInArrow(measure, "rule long, cost double, gain double")
            .groupBy("rule").agg(F.sum("cost").alias("cost"), F.sum("gain").alias("gain")).collect())
    found = {r.rule: (r.gain / max(r.cost, 1e-9), -r.cost) for r in seen}
    return tuple(rules[k] for k in sorted(range(len(rules)), key=lambda k: found.get(k, (0.0, 0.0)), reverse=True))


def cascade(measures: Measures, rules: tuple[Rule, ...], alive: np.ndarray | None = None) -> np.ndarray:
    """Flags the texts that pass all rules, of those flagged in ``alive`` (all by default).

    Once under half of the bytes are left, the rest is cut out, so that later rules
    read only that; before, counts made by earlier rules are used again.
    """
    rows = np.arange(len(measures.chunk))
    alive = np.ones(len(rows), dtype=bool) if alive is None else alive.copy()
    kept = np.zeros(len(rows), dtype=bool)
    for rule in rules:
        if not alive.any():
            return kept
        if 2 * np.diff(measures.chunk.bounds)[alive].sum() < len(measures.chunk.data):
            measures, rows, alive = Measures(_take(measures.chunk, alive)), rows[alive], alive[alive]
        alive &= ~rule.rejects(measures)
    kept[rows[alive]] = True
    return kept


def filter_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that every rule lets pass, with all their columns.

    A null text counts as empty and is rejected as too short.
    """
    ordered = order_rules(docs, rules)
    place = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flags = [cascade(Measures(chunk), ordered) for chunk in text_chunks(batch.column(place))]
            if flags:
                yield batch.filter(pa.array(np.concatenate(flags)))

    return docs.mapInArrow(keep, docs.schema)


def quality_report(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Counts and verdict of every document; a null text has no words and fails.

    The two base rules are judged from the counts, which the report shows for every
    text; only texts that pass them go through the other rules.
    """
    others = tuple(r for r in order_rules(docs, rules) if r not in BASE_RULES)
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts: dict[str, list] = {c: [] for c in (*counts, "base_failed", "kept")}
            for chunk in text_chunks(batch.column(1)):
                m = Measures(chunk)
                for c in counts:
                    parts[c].append(getattr(m, c))
                failed = np.logical_or.reduce([r.rejects(m) for r in BASE_RULES])
                parts["base_failed"].append(failed)
                parts["kept"].append(cascade(m, others, ~failed))
            if parts["kept"]:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *(pa.array(np.concatenate(v)) for v in parts.values())], ["doc_id", *parts])

    return docs.select("doc_id", "text").mapInArrow(
        measure, "doc_id long, " + ", ".join(f"{c} long" for c in counts) + ", base_failed boolean, kept boolean")

