"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.storage import stored


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Every node hands its least neighbour, or itself, to its larger neighbours."""
    both = edges.union(edges.select("other", "node"))
    least = _least_neighbour(both).withColumn("least", F.least("node", "least"))
    return both.join(least, "node").filter("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node links its smaller neighbours, and itself, to the least of them."""
    moved = edges.join(_least_neighbour(edges), "node").filter("other > least").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return moved.union(_least_neighbour(edges)).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it can reach.

    ``edges`` has the columns node and other, in either order.  Nodes that are
    the smallest of their component do not appear.  Each round shortens all
    paths; the graph is done when every node points at its smallest one.
    """
    edges = stored(edges.filter("node <> other").select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct())
    before = None
    while True:
        edges = stored(_small_star(_large_star(edges)))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other") % (1 << 40))).first()
        if now == before:
            return edges.withColumnRenamed("other", "component")
        before = now
