"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlake.llm.staging import staged


def _attach_to_smallest(edges: DataFrame) -> DataFrame:
    """Every larger neighbour of a node is linked to the node's smallest neighbour instead."""
    ends = edges.select(F.col("low").alias("node"), F.col("high").alias("other")).unionByName(
        edges.select(F.col("high").alias("node"), F.col("low").alias("other"))
    )
    nearest = staged(ends.groupBy("node").agg(F.least("node", F.min("other")).alias("least")), "nearest")
    return edges.join(nearest, edges.low == nearest.node).select("high", F.col("least").alias("low")).distinct()


def _attach_smaller(edges: DataFrame) -> DataFrame:
    """A node and its smaller neighbours are all linked to the smallest of them."""
    nearest = staged(edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least")), "nearest")
    moved = edges.join(nearest, edges.high == nearest.node).select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.filter("high <> low").unionByName(nearest.select(F.col("node").alias("high"), F.col("least").alias("low"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for each node of ``edges`` (a, b) but the roots; a root is the smallest
    node of its component.

    Alternates the two linking steps above until the edges are stars. Minima are combined
    before the shuffle, and the joins have staged inputs, so Spark can split a busy node.
    """
    edges = staged(
        edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).filter("high <> low").distinct(), "edges"
    )
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == seen or state[0] == 0:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        seen = state
        edges = staged(_attach_smaller(_attach_to_smallest(edges)), "edges")
