"""Groups and links of two tokenizers' tokens, against a plain merge of the two lists."""

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from helpers_llm import in_order
from tokenizers import Tokenizer

from crema.llm import alignment
from crema.llm.storage import store


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


def plain_groups(a, b):
    """Groups of two lists of (id, size) that cover the same bytes."""
    groups, own, at = [], ([], []), [0, 0]
    a, b = list(a), list(b)
    while a or b:
        side = 0 if a and at[0] <= at[1] else 1
        token, size = (a, b)[side].pop(0)
        own[side].append(token)
        at[side] += size
        if at[0] == at[1]:
            groups.append(own)
            own = ([], [])
    return groups


def test_alignment_equals_a_plain_merge(spark, docs, texts, files):
    library_a, library_b = Tokenizer.from_str(files[0]), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    library_a.encode_special_tokens = True
    sizes_a, sizes_b = (np.diff(v.bounds) for v in (alignment.byte_level(files[0]), alignment.pieces(files[1])))
    extra = [(100, "one ▁ sign that is read as a space"), (101, "a   b \n\n  c\t" * 50), (102, "x" * 3000), (103, "漢字é" * 400)]
    docs = docs.select("doc_id", "text").union(spark.createDataFrame(extra, "doc_id long, text string")).coalesce(2)
    found, counts = [], Counter()
    for key, text in [*texts, *extra]:
        a = library_a.encode(" " + text, add_special_tokens=False).ids if text and key != 100 else []
        b = library_b.encode(text) if text and key != 100 else []
        groups = plain_groups([(i, sizes_a[i]) for i in a], [(i, sizes_b[i]) for i in b])
        pairs = Counter((x, y) for g in groups for x in g[0] for y in g[1])
        counts.update(pairs.keys())
        found.append((key, len(a), len(b), groups, pairs))
    most = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    expected = [(key, a, b, len(groups), sum(pairs.values()),
                 ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups),
                 sum(n for p, n in pairs.items() if counts[p] == most[p[0]]), sum(n * counts[p] for p, n in pairs.items()))
                for key, a, b, groups, pairs in found]
    aligned = store(alignment.align_tokens(docs, *files), "alignment-test")
    scored = aligned.drop("links").join(alignment.score_links(aligned), ["block", "row"])
    assert in_order(scored.drop("block", "row").collect()) == in_order(expected)


def test_many_links_are_made_in_parts(monkeypatch):
    rng = np.random.default_rng(1)
    group_a, group_b = np.sort(rng.integers(0, 9, 80)), np.sort(rng.integers(0, 9, 70))
    ids_a, ids_b, doc = rng.integers(0, 5, 80), rng.integers(0, 5, 70), np.arange(9) // 4
    expected = Counter((int(doc[g]) << 40 | int(a) << 20 | int(b)) for g, a in zip(group_a, ids_a) for h, b in zip(group_b, ids_b) if g == h)
    for limit in (7, 10_000):
        monkeypatch.setattr(alignment, "LINKS_AT_ONCE", limit)
        keys, times = alignment.links(doc, group_a, ids_a, group_b, ids_b)
        assert dict(zip(keys.tolist(), times.tolist())) == expected


def test_empty_table(spark, files):
    aligned = store(alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string, block string"), *files), "alignment-test")
    assert aligned.count() == 0 and alignment.score_links(aligned).count() == 0


def test_words_are_encoded_once_until_too_many_are_remembered(monkeypatch):
    asked = []

    def encode(words):
        asked.extend(words)
        return [[len(w), int(w)] for w in words]

    def ids(vocabulary, words):
        text = "".join(words).encode()
        starts = np.cumsum([0, *map(len, words)])[:-1]
        found, firsts = vocabulary.ids(np.frombuffer(text, np.uint8), starts)
        assert firsts.tolist() == list(range(0, 2 * len(words) + 1, 2))
        return found.tolist()

    words = [str(i) for i in range(120_000)]
    expected = [x for w in words for x in (len(w), int(w))]
    vocabulary = alignment.Vocabulary.of(encode, [b"x"])
    assert ids(vocabulary, words) == ids(vocabulary, words) == expected
    assert len(asked) == len(words)
    assert ids(vocabulary, ["7", "120000", "7"]) == [1, 7, 6, 120_000, 1, 7]
    assert asked[len(words):] == ["120000"]
    monkeypatch.setattr(alignment, "REMEMBERED_WORDS", 3)
    for some in (["5", "6"], ["6", "7", "5"], ["8", "5"], []):
        assert ids(vocabulary, some) == [x for w in some for x in (1, int(w))]
    assert len(vocabulary.words) <= 3
