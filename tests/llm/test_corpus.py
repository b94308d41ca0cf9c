"""Operators that compare or weigh documents, against plain Python versions; and empty tables."""

import os
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from helpers_llm import in_order
from pyspark.sql import functions as F

from crema.llm import bytebpe, components, maintext, mixing, quality, secrets, simhash, substrings, tokencounts, topk, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.mark.parametrize("size, shard_words", [(35, 1_000_000), (12, 1_000_000), (12, 60)])
def test_repeated_passages(docs, texts, monkeypatch, size, shard_words):
    monkeypatch.setattr(substrings, "SHARD_WORDS", shard_words)  # a small one makes grams overfill their shard
    words = [WORD.findall(t) for _, t in texts]
    seen = Counter(tuple(w[i: i + size]) for w in words for i in range(len(w) - size + 1))
    expected = []
    for (key, _), w in zip(texts, words):
        gone = {i + k for i in range(len(w) - size + 1) if seen[tuple(w[i: i + size])] > 1 for k in range(size)}
        expected.append((key, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    assert in_order(substrings.remove_repeats(docs, size).collect()) == in_order(expected)


def fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i: i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(docs, texts):
    found = simhash.near_duplicates(docs, 3, 2).collect()
    assert in_order((r.doc_id, r.fingerprint % (1 << 64)) for r in found) == in_order((i, fingerprint(t)) for i, t in texts)
    assert {r.component_id for r in found if r.doc_id in (0, 1, 2)} == {0}
    kept = simhash.drop_near_duplicates(docs, 3, 2)
    assert kept.columns == docs.columns
    groups = {r.component_id for r in found if r.doc_id is not None}
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(groups)


def test_duplicates_are_told_by_id_and_text(spark):
    # Made-up texts of different words; some share an id, some have none.
    text = {k: " ".join(f"{k}{i}" for i in range(60)) for k in "abcd"}
    rows = [(1, text["a"]), (1, text["b"]), (2, text["b"]), (None, text["c"]), (None, text["c"]), (None, text["a"]),
            (3, text["d"]), (3, text["d"]), (None, text["d"])]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 2).collect()
    assert in_order(kept) == in_order([(1, text["a"]), (1, text["b"]), (None, text["c"]), (3, text["d"])])


@pytest.mark.parametrize("crowd", [64, 2])
@pytest.mark.parametrize("distance", [1, 2])
def test_links_connect_all_near_fingerprints(spark, monkeypatch, crowd, distance):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rng = np.random.default_rng(3)
    values = set()
    for base in rng.integers(0, 2**63, 12).tolist():
        for _ in range(12):
            values.add(base ^ sum(1 << int(b) for b in set(rng.integers(0, 64, rng.integers(0, 4)))))
    values = sorted(values)
    group = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= distance:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    expected = {i: min(j for j, h in enumerate(group) if h == g) for i, g in enumerate(group)}
    signed = [(i, v - (1 << 64) if v >> 63 else v) for i, v in enumerate(values)]
    nodes = spark.createDataFrame(signed, "node long, fingerprint long")
    found = {r.node: r.component for r in components.connected_components(simhash.links(nodes, distance)).collect()}
    assert {i: found.get(i, i) for i in expected} == expected


def test_components_of_a_long_chain(spark):
    chain = spark.range(300).selectExpr("id AS a", "id + 1 AS b")
    assert {r.component for r in components.connected_components(chain).collect()} == {0}


def test_top_products(spark):
    rng = np.random.default_rng(5)
    items = np.floor(rng.normal(size=(400, 8)) * rng.choice([3, 50, 400], 400)[:, None])
    items[7] = items[8]  # a tie
    rows = [(i, v.tolist()) for i, v in enumerate(items)]
    odd = [(900, None), (901, [1.0, None] + [0.0] * 6), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (904, [5.0])]
    vectors = spark.createDataFrame(rows + odd, "id long, items array<double>")
    found = topk.top_products(vectors, "id % 20 = 0", 5).collect()
    expected = []
    for q in range(0, 400, 20):
        score = items @ items[q]
        best = [i for i in np.lexsort((np.arange(400), -score)) if i != q][:5]
        expected += [(q, n + 1, int(i), int(score[i])) for n, i in enumerate(best)]
    assert in_order(found) == expected


def test_vectors_with_repeated_or_missing_ids(spark, monkeypatch):
    monkeypatch.setattr(topk, "VECTORS", 7)
    monkeypatch.setattr(topk, "QUERIES", 2)
    monkeypatch.setattr(topk, "LONGEST", 5)
    rng = np.random.default_rng(9)
    items = rng.integers(-40, 40, (60, 4)).astype(float)
    ids = [int(i) if i < 25 else None for i in rng.integers(0, 30, 60)]
    ids[:4], items[1], items[3] = [20, 20, None, None], items[0], items[2]  # equal rows
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, items)], "id long, items array<double>")
    expected = []
    for row, asked in enumerate(ids):
        if asked is not None and asked % 5 == 0:
            score = items @ items[row]
            others = sorted((-int(score[i]), ids[i] is None, ids[i] or 0) for i in range(60) if i != row)[:3]
            expected += [(asked, n + 1, None if missing else i, -s) for n, (s, missing, i) in enumerate(others)]
    assert in_order(topk.top_products(vectors, "id % 5 = 0", 3).collect()) == in_order(expected)


def test_mix_reaches_targets(spark):
    rng = np.random.default_rng(2)
    rows = [(i, "w " * int(rng.integers(1, 60)), [None, "a", "b", "c"][min(3, i % 6)]) for i in range(3000)]
    plan = mixing.plan_mix(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    found = [(r.source, r.mix) for r in plan.collect()]
    sizes, taken, targets = Counter(), Counter(), {}
    for source, mix in found:
        sizes[source] += mix["size"]
        taken[source] += mix["size"] * mix["copies"]
        targets[source] = mix["target"]
        assert mix["copies"] in (0, 1, 2)
    # Shares by weight (3, 1, 2 and 3 for null, which comes last); what is over twice a size is shared again.
    left, weights, expected = 1.5 * sum(sizes.values()), dict(zip(("a", "b", "c", None), (3, 1, 2, 3))), {}
    while over := [s for s in weights if left * weights[s] / sum(weights.values()) > 2 * sizes[s]]:
        for s in over:
            expected[s] = 2 * sizes[s]
        left -= sum(expected[s] for s in over)
        weights = {s: w for s, w in weights.items() if s not in over}
    expected |= {s: left * w / sum(weights.values()) for s, w in weights.items()}
    assert targets == pytest.approx(expected)
    assert all(abs(taken[s] / targets[s] - 1) < 0.02 for s in sizes)
    assert sorted(map(str, found)) == sorted(map(str, [(r.source, r.mix) for r in plan.repartition(5).collect()]))


def test_mix_keeps_columns(docs):
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() > 0


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    folder = os.environ["TOKENIZER_DIR"]
    definition = tokencounts.read_definition(os.path.join(folder, "byte_bpe_50k.json"))
    ranks = bytebpe.read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    vectors = spark.createDataFrame([], "id long, items array<double>")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    weights = toxicity.train(none, none.selectExpr("doc_id", "1 AS toxic"))
    assert weights is None
    for result in (quality.quality_report(none), quality.filter_documents(none), bytebpe.encode_documents(none, ranks, decode=True),
                   tokencounts.count_tokens(none, definition), substrings.remove_repeats(none, 35), simhash.near_duplicates(none, 3, 2),
                   mixing.mix_documents(none), toxicity.score(none, weights), topk.top_products(vectors, "true", 5),
                   secrets.find_secrets(none, secrets.train(secrets.samples(none, strings=5))), maintext.extract_main_text(pages)):
        assert result.count() == 0
    assert {r.score for r in toxicity.score(docs, None).collect()} == {0.0}


def test_mixing_keeps_a_column_of_the_same_name(docs):
    named = docs.withColumn("mix", F.col("doc_id") * 2)
    mixed = mixing.mix_documents(named)
    assert mixed.columns == named.columns and mixed.where("mix <> doc_id * 2").isEmpty()
    assert mixing.plan_mix(named).where("mix.size IS NULL").isEmpty()
