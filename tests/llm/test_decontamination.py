"""Passages of test items found through the index, against a plain search."""

import random
import re

import pytest
from helpers_llm import in_order

from crema.llm import decontamination as dc

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEMS = [(1, "the cat sat on the mat and the cat sat on the mat again"), (2, "Two words!"), (3, None), (4, "..."),
         (1, "another item with the id one"), (5, "the the the the the the"), (None, "漢字 é-x² mañana")]


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def made_up_texts():
    """Invented texts full of frequent words, with items quoted in them."""
    rng = random.Random(3)
    few = "the cat sat on mat and again two words item".split()
    texts = [" ".join(rng.choices(few, k=rng.randrange(60))) for _ in range(40)]
    texts += ["x THE CAT, sat on: the mat and the dog", "two", "two-words; Two words", "end 漢字, É-x² 漢字 é x² mañana"]
    return texts + [None, "", " \n", texts[3], "the " * 500]


def expected(text, size, slack):
    """Ids of items found in a text, and the words that they cover."""
    own, items, covered = words(text), set(), set()
    for item, phrase in ITEMS:
        phrase = words(phrase)
        for k in range(max(len(phrase) - size, 0) + 1 if phrase else 0):
            part = phrase[k: k + size]
            for start in [p for p, w in enumerate(own) if w == part[0]]:
                near = [start]
                for j, w in enumerate(part[1:], start + 1):
                    near += [p for p in range(max(j - slack, 0), min(j + slack + 1, len(own))) if own[p] == w][:1]
                if len(near) == len(part):
                    items.add(item)
                    covered |= set(range(min(near), max(near) + 1))
    return items, covered


@pytest.mark.parametrize("block", [1, 1 << 20])
@pytest.mark.parametrize("slack", [0, 1])
def test_passages_equal_a_plain_search(spark, monkeypatch, block, slack):
    monkeypatch.setattr(dc, "BLOCK_BYTES", block)
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = dc.find_passages(dc.build_index(docs), items, 5, slack)
    rows = found.withColumn("covered", dc.words_covered(found.passages)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids, covered = expected(texts[r.doc_id], 5, slack)
        assert r.n_words == len(words(texts[r.doc_id]))
        assert ({p.item_id for p in r.passages}, r.covered) == (ids, len(covered)), texts[r.doc_id]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, shard string")
    items = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(7, "a b"), (7, "a b"), (None, None)], "doc_id long, text string")
    full = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert dc.find_passages(dc.build_index(docs), full, 2).count() == 0
    assert in_order(dc.find_passages(dc.build_index(some), items, 2).collect()) == [(None, 0, []), (7, 2, []), (7, 2, [])]
