"""Connected components of graphs that do not fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.llm.texts import written


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them and itself.

    ``edges`` has (a, b).  With ``larger_only`` the neighbours above the node move, else those below and
    the node itself.  The smallest neighbour is an aggregate, so a node with very many stays spread out.
    """
    if larger_only:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    moved = edges.join(smallest, F.col("a") == F.col("node")).withColumn("least", F.least("least", "a"))
    if larger_only:
        links = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        links = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            smallest.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return links.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b) but the roots: root is its component's smallest node.

    Turns between moving larger and smaller neighbours until every node hangs on its root, which takes
    about the logarithm of the longest path in rounds.  Nodes are integers; loops are ignored.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    edges = written(edges.distinct(), "component-edges")
    state = None
    while True:
        edges = written(_to_smallest(_to_smallest(edges, True), False), "components")
        # A changed link changes the sum of hashes, but for a chance of 2 ** -64 a round.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
