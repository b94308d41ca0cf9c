"""Prepare a training corpus from the ``documents`` table.

Every stage takes what the one before kept, as a stored table, and returns it cleaned,
thinned out or mixed; the last one turns it into token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crema.llm import bytebpe, mixing, quality, secrets, simhash
from crema.llm.queries import MAX_DISTANCE, SHINGLE_WORDS
from crema.llm.storage import store
from crema.session import configure


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return quality.filter_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, SHINGLE_WORDS, MAX_DISTANCE)


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a placeholder; ``n_chars`` follows the text."""
    cleaned = secrets.redact(docs, secrets.train(secrets.samples(docs)))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out or repeat documents until the sources have their weights."""
    return mixing.mix_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    ranks = bytebpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    decoded = bytebpe.encode_documents(docs, ranks, decode=True)
    return decoded.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), "ids",
                          F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("secret scans", secret_scans),
    ("source mix", source_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take ``documents`` through all stages; each result is stored and read again."""
    docs = configure(spark).read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
