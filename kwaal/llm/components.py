"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwaal.llm.shared import written


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: columns ``node`` and ``root``.

    ``links`` has two columns of one orderable type, a link in each row, in any
    direction, repeats and self-links allowed. ``root`` is the smallest node of
    the component. Nodes without a link to another node are not returned.

    Every round hangs each node's larger neighbours, then its smaller ones,
    below its smallest neighbour, until every component is one star; the number
    of rounds grows with the logarithm of the longest chain. Links stay linear
    in number, and a node with very many links is split by the join, not
    gathered.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = written(
        links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(), "links"
    )
    state = _summary(edges)
    while True:
        edges = written(_hang_smaller(_hang_larger(edges)), "links")
        now = _summary(edges)
        if now == state:
            return edges
        state = now


def _summary(edges: DataFrame) -> tuple:
    h = F.xxhash64("node", "root").cast("decimal(20,0)")
    return tuple(edges.agg(F.count("*"), F.sum(h)).first())


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Each node's larger neighbours move below the smallest node next to it."""
    both = edges.select("node", F.col("root").alias("near")).union(
        edges.select(F.col("root").alias("node"), F.col("node").alias("near"))
    )
    least = both.groupBy("node").agg(F.min("near").alias("least")).select("node", F.least("node", "least").alias("root"))
    moved = both.where(F.col("near") > F.col("node")).join(least, "node")
    return moved.select(F.col("near").alias("node"), "root").distinct()


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours move below the smallest of them."""
    least = edges.groupBy("node").agg(F.min("root").alias("least"))
    moved = edges.join(least, "node").where(F.col("root") != F.col("least"))
    return least.select("node", F.col("least").alias("root")).union(moved.select(F.col("root").alias("node"), F.col("least").alias("root"))).distinct()
