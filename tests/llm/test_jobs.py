"""Jobs over a folder of tables, and the preparation of a whole corpus. All texts are made up for the tests."""

import math
import random

from helpers_llm import in_order

import corpus_pipeline
from crema.llm import queries

WORDS = ("the of and to in is that it was for on are with as they be at one have this from by hot but some what there we can out other "
         "were all your when up use word how said each she which their time will way about many then them would write like so these her "
         "long make thing see him two has look more day could go come did my sound no most number who over know water than call first").split()


def prose(seed):
    """Ten sentences of common words."""
    chosen = random.Random(seed)
    return " ".join(" ".join(chosen.choices(WORDS, k=12)).capitalize() + "." for _ in range(10))


def test_a_corpus_is_cleaned_mixed_and_encoded(spark, tmp_path):
    secret = "password = Zk81mQx77Lp0vT"  # made up for the test
    texts = {i: prose(i) for i in range(30)}
    texts |= {3: f"{prose(3)} {secret}", 100: prose(0), 101: "too short", 102: None, 103: "again and again " * 60}
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    kept = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r.doc_id for r in kept}
    assert len(ids & {0, 100}) == 1 and ids - {0, 100} == set(range(1, 30))
    for r in kept:
        assert r.n_tokens == len(r.ids) // 4 > 0
        if r.doc_id == 3:
            assert "Zk81mQx77Lp0vT" not in r.text and r.text.startswith(prose(3))
        else:
            assert r.text == texts[r.doc_id]


def test_products_of_embeddings_in_steps(spark, tmp_path):
    """Components are rounded down to 1/256, and every fiftieth vector asks."""
    chosen = random.Random(4)
    vectors = {i: [round(chosen.uniform(-1, 1), 3) for _ in range(4)] for i in range(120)}
    rows = [*vectors.items(), (200, None), (250, [1.0, float("nan"), 0.0, 0.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    steps = {i: [math.floor(x * 256) for x in v] for i, v in vectors.items()}
    expected = []
    for q in (0, 50, 100):
        scores = sorted((-sum(a * b for a, b in zip(steps[q], v)), i) for i, v in steps.items() if i != q)[:5]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert in_order(queries.top_inner_products(spark, str(tmp_path)).collect()) == expected


def test_secrets_are_counted_by_kind(spark, tmp_path):
    key, token = "AKIA" + "QX7Z" * 4, "0123456789abcdef" * 2  # made up for the test
    texts = {1: token, 2: f"{token} {key} {token}", 3: f'token = "{token}" and {key}, {key}', 4: f"é password: {'Zk81' * 4}", 5: None, 6: "none"}
    rows = list(texts.items())
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.secret_spans(spark, str(tmp_path)).select("doc_id", "n_assign", "n_access", "n_hex").collect()
    assert in_order(found) == [(1, 0, 0, 1), (2, 0, 1, 2), (3, 1, 2, 1), (4, 1, 0, 0), (5, 0, 0, 0), (6, 0, 0, 0)]
