"""Exact top-k inner products with norm-bucketed retrieval.

Vectors are grouped by length. A query's products with the longest vectors give a first
threshold: its result can only hold products of at least that. For a bucket of vectors,
threshold over (query length times longest vector) is the cosine that a vector must reach:

* above 1, the bucket is skipped before its vectors are sent anywhere;
* if high, coordinate pruning: where the query is largest, a vector's share of its own
  length must lie in a narrow interval;
* else length pruning: only vectors long enough for the threshold are left.

What is left is verified with exact products. Buckets are cut into blocks of bounded
size, queries too, so memory is bounded even if all vectors have one length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crema.llm.storage import store

#: Rows of a block, and of the longest vectors that give the first threshold. A vector is sent once for each block
#: of queries that may need it, so blocks of queries are as large as those of vectors.
VECTORS, QUERIES, LONGEST = 8192, 8192, 4096
#: Length classes for each doubling of the length.
CLASSES = 4
#: Local cosine threshold from which coordinates prune better than lengths, and coordinates looked at.
COORDINATE_FROM, FOCUS = 0.4, 3
_SAFE = float(1 << 53)
_LONG = (1 << 63) - 1
_FOUND = pa.schema([(name, pa.int64()) for name in ("query", "row", "vec_id", "score")])


def products(query: np.ndarray, vectors: np.ndarray, length: float, longest: float) -> np.ndarray:
    """Exact integer products, held to the range of a long."""
    if length * longest < _SAFE:
        return (vectors @ query).astype(np.int64)
    exact = [sum(int(a) * int(b) for a, b in zip(v, query)) for v in vectors.tolist()]
    return np.array([max(-_LONG - 1, min(_LONG, x)) for x in exact], dtype=np.int64)


def candidates(query: np.ndarray, length: float, vectors: np.ndarray, lengths: np.ndarray, threshold: float) -> np.ndarray:
    """Rows of ``vectors`` (longest first) whose product with the query may reach the threshold."""
    everything = np.arange(len(vectors))
    if not threshold > 0 or not length:
        return everything
    needed = threshold / (length * max(lengths[0], 1e-300)) * (1 - 1e-9)
    if needed > 1:
        return everything[:0]
    if needed < COORDINATE_FROM:
        return everything[: np.searchsorted(-lengths, -threshold / length * (1 - 1e-9), side="right")]
    left = everything[lengths > 0]
    for c in np.argsort(-np.abs(query))[:FOCUS]:
        share = query[c] / length
        slack = np.sqrt(max(0.0, (1 - needed**2) * (1 - share**2))) + 1e-6
        own = vectors[left, c] / lengths[left]
        left = left[(own >= share * needed - slack) if share > 0 else (own <= share * needed + slack)]
    return left


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return np.concatenate([c.flatten().to_numpy() for c in column.chunks]).reshape(rows, -1)


def _search(k: int):
    """Group task: the best products of each query of a block with the vectors of a block."""

    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found: tuple[list, list, list] = ([], [], [])
        if len(queries) and len(vectors):
            lengths = vectors["length"].to_numpy()
            order = np.argsort(-lengths, kind="stable")
            lengths, items = lengths[order], _matrix(vectors["items"], len(order))[order]
            numbers, unnamed = vectors["row"].to_numpy()[order], vectors["id"].is_null().to_numpy()[order]
            ids = vectors["id"].fill_null(0).to_numpy()[order]
            for query, length, own, threshold in zip(_matrix(queries["items"], len(queries)), queries["length"].to_pylist(),
                                                     queries["row"].to_pylist(), queries["threshold"].to_pylist()):
                near = candidates(query, length, items, lengths, -np.inf if threshold is None else threshold)
                near = near[numbers[near] != own]
                score = products(query, items[near], length, lengths[0])
                best = np.lexsort((numbers[near], ids[near], unnamed[near], -score))[:k]
                found[0].append(np.full(len(best), own))
                found[1].append(near[best])
                found[2].append(score[best])
        asked, near, score = (np.concatenate(x).astype(np.int64) if x else np.zeros(0, np.int64) for x in found)
        if not len(near):
            return _FOUND.empty_table()
        return pa.table([asked, numbers[near], pa.array(ids[near], mask=unnamed[near]), score], schema=_FOUND)

    return search


def _blocks(df: DataFrame, by: list[str], size: int) -> DataFrame:
    """Cut the rows of each group into blocks of about ``size``, by hash of the row's number."""
    groups = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.max("length").alias("longest"))
    groups = groups.withColumn("blocks", F.ceil(F.col("n") / size))
    return df.join(groups.drop("n"), by).withColumn("block", F.pmod(F.xxhash64("row"), F.col("blocks")))


def _best(found: DataFrame, k: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"), "row"))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def top_products(vectors: DataFrame, asked: str | Column, k: int) -> DataFrame:
    """For each vector that meets the condition ``asked``, the ``k`` others with the largest inner product.

    ``vectors`` has ``id`` and ``items``, an array of whole numbers as doubles. Ties go to
    the smaller id, a missing id comes last. Every row is a vector of its own: rows that
    share an id, or have none, find each other, and each asks for itself. Null arrays, and
    those that hold a null or a value that isn't finite, take no part; vectors of another
    dimension than a query aren't compared with it. Returns ``query_id``, ``rank``,
    ``vec_id`` and ``score``; products beyond the range of a long are held to it.
    """
    finite = F.forall("items", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = vectors.where(F.col("items").isNotNull() & finite).select(
        F.monotonically_increasing_id().alias("row"), F.col("id").cast("long").alias("id"), "items",
        F.coalesce(F.expr(asked) if isinstance(asked, str) else asked, F.lit(False)).alias("asked"), F.size("items").alias("dim"),
        F.sqrt(F.aggregate("items", F.lit(0.0), lambda a, x: a + x * x)).alias("length"))

    schema = "query long, row long, vec_id long, score long"
    usable = usable.withColumn("class", F.floor(F.log2(F.greatest("length", F.lit(1.0))) * CLASSES))
    vectors = store(_blocks(usable, ["dim", "class"], VECTORS), "vectors")
    queries = vectors.where("asked").select("row", "id", "items", "dim", "length")
    queries = store(_blocks(queries, ["dim"], QUERIES).drop("longest"), "queries")

    longest = vectors.orderBy(F.desc("length"), "row").limit(LONGEST)
    near = (queries.withColumn("threshold", F.lit(None).cast("double")).groupBy("dim", "block")
            .cogroup(_for_each_block(longest, queries).groupBy("dim", "query_block")).applyInArrow(_search(k), schema))
    first = near.groupBy("query").agg(F.when(F.count("score") >= k, F.min("score")).cast("double").alias("threshold"))
    queries = store(queries.join(first, F.col("row") == F.col("query"), "left").drop("query"), "queries")

    # Pairs of blocks in which some query may still find something.
    groups = vectors.select("dim", "class", "longest", "blocks").distinct()
    reach = queries.groupBy("dim", F.col("block").alias("query_block")).agg(
        F.min(F.coalesce(F.col("threshold"), F.lit(float("-inf"))) / F.greatest("length", F.lit(1e-300))).alias("needed"))
    pairs = (reach.join(groups, "dim").where(F.col("needed") * (1 - 1e-9) <= F.col("longest"))
             .select("dim", "class", "query_block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("vector_block")))
    asking = pairs.join(queries.withColumnRenamed("block", "query_block"), ["dim", "query_block"])
    searched = pairs.join(vectors.withColumnRenamed("block", "vector_block").select(
        "dim", "class", "vector_block", "row", "id", "items", "length"), ["dim", "class", "vector_block"])
    keys = ["dim", "class", "query_block", "vector_block"]
    found = (asking.select(*keys, "row", "items", "length", "threshold").groupBy(*keys)
             .cogroup(searched.select(*(F.col(c).alias(f"{c}_") for c in keys), "row", "id", "items", "length")
                      .groupBy(*(f"{c}_" for c in keys))).applyInArrow(_search(k), schema))
    named = queries.select(F.col("row").alias("query"), F.col("id").alias("query_id"))
    return _best(found, k).join(named, "query").select("query_id", "rank", "vec_id", "score")


def _for_each_block(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """Vectors once for each block of queries of their dimension."""
    blocks = queries.select("dim", F.col("block").alias("query_block")).distinct()
    return vectors.select("dim", "row", "id", "items", "length").join(blocks, "dim")

