"""Jobs over a folder of tables: each applies one operator to a whole table.

Where a result would hold every document's text or ids, the job returns its SHA-256, so
that two runs can be compared by their results. Tokenizer files are read from ``tokenizers``,
by default the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crema.llm import alignment, bytebpe, decontamination, maintext, mixing, quality, secrets, simhash, substrings, tokencounts, topk, toxicity
from crema.llm.storage import store
from crema.session import configure

#: Words of a repeated passage; words of a shingle and differing bits of linked fingerprints.
REPEAT_WORDS = 35
SHINGLE_WORDS, MAX_DISTANCE = 3, 2
#: Words of a passage that training documents must not share with test items.
LEAKED_WORDS = 10


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer_file(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page, without menus, notices, adverts and comments."""
    return maintext.extract_main_text(_table(spark, folder, "pages"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts that describe every document's text, and whether the quality rules keep it."""
    return quality.quality_report(_table(spark, folder, "documents"))


def bpe_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document and decode it again: number of tokens, and digests of ids and bytes."""
    ranks = bytebpe.read_ranks(_tokenizer_file(tokenizers, "byte_bpe_50k.tiktoken"))
    return bytebpe.encode_documents(_table(spark, folder, "documents"), ranks, decode=True).select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that belong to a repeated passage, and a digest of what is left."""
    found = substrings.remove_repeats(_table(spark, folder, "documents"), REPEAT_WORDS)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding with all others, in 1/256 steps."""
    step = F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * 256).cast("double")))
    vectors = _table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), step.alias("items"))
    return topk.top_products(vectors, "id % 50 = 0", 5)


def token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    definition = tokencounts.read_definition(_tokenizer_file(tokenizers, "byte_bpe_50k.json"))
    return tokencounts.count_tokens(_table(spark, folder, "documents"), definition, 1024)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    plan = mixing.plan_mix(_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return plan.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                       (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: known forms counted and digested, and all spans."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.train(secrets.samples(docs)))

    def number(kind: int) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")

    counts = [number(kind).alias(f"n_{name[0]}") for kind, name in enumerate(secrets.KNOWN)]
    return found.select("doc_id", *counts, F.sha2(secrets.span_list(F.col("known")), 256).alias("base_sha256"),
                        secrets.span_list(F.col("found")).alias("spans"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic, learnt from labels outside the held-out fifth."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    weights = toxicity.train(docs, labels.where(~toxicity.held_out(F.col("doc_id"))))
    return toxicity.score(docs, weights).select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document, and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_DISTANCE)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat a passage of a test item, and a digest of these items' ids."""
    index = decontamination.build_index(_table(spark, folder, "documents"))
    found = decontamination.find_passages(index, _table(spark, folder, "benchmark"), LEAKED_WORDS)
    items = F.array_sort(F.array_distinct(F.transform("passages", lambda p: p["item_id"].cast("string"))))
    hit = decontamination.words_covered(F.col("passages"))
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers go together in every document, and how common its links are in all of them."""
    with open(_tokenizer_file(tokenizers, "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    with open(_tokenizer_file(tokenizers, "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    aligned = alignment.align_tokens(_table(spark, folder, "documents"), definition, model)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = store(aligned.withColumn("groups_sha256", digest).drop("groups"), "alignment")
    return aligned.drop("links").join(alignment.score_links(aligned), ["block", "row"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
