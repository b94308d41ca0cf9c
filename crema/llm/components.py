"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crema.llm.storage import store


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for each node with an edge.

    ``edges`` has two long columns, ``a`` and ``b``. In every round each node joins the
    neighbour (or itself) that comes first in a random order of that round, and edges
    are renamed accordingly, until none is left. The order keeps long chains from taking
    one round a link; on average a fixed share of the nodes goes in each round. Every
    round is stored, so a lost executor costs a round at most.
    """
    edges = store(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                  "edges")
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = nodes.withColumn("component", F.col("node"))
    turn = 0
    while not edges.isEmpty():
        turn += 1
        def order(c: str, turn: int = turn) -> Column:
            return F.struct(F.xxhash64(F.col(c), F.lit(turn)).alias("place"), F.col(c).alias("node"))

        both = edges.union(edges.select("b", "a"))
        joins = store(both.groupBy("a").agg(F.min(order("b")).alias("next"))
                      .select(F.col("a").alias("old"), F.least("next", order("a"))["node"].alias("new")), "joins")
        labels = store(labels.join(joins, F.col("component") == F.col("old"), "left")
                       .select("node", F.coalesce("new", "component").alias("component")), "labels")
        ends = edges.join(joins.select(F.col("old").alias("a"), F.col("new").alias("c")), "a").join(
            joins.select(F.col("old").alias("b"), F.col("new").alias("d")), "b")
        edges = store(ends.where("c <> d").select(F.least("c", "d").alias("a"), F.greatest("c", "d").alias("b")).distinct(),
                      "edges")
    smallest = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    return labels.join(smallest, "component").select("node", F.col("smallest").alias("component"))
