"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node of ``links (a, b)`` with the smallest node that it can reach.

    Alternates two steps until the links stop changing: every node hands its
    larger neighbours to its smallest one, then its smaller ones. Both are a
    ``min`` per node followed by a join, so a node with very many links is
    summed before it is shuffled, and paths shrink by a factor each round.
    Returns (node, component) for the nodes that have a link to another node.
    """
    edges = cut_lineage(_oriented(links))
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
        before = state
        edges = cut_lineage(_to_smallest(_to_smallest(edges, larger=True), larger=False))


def _oriented(links: DataFrame) -> DataFrame:
    """Each link once, from the larger node ``a`` to the smaller node ``b``."""
    return (links.where("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest node around it."""
    around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = around.join(least, "a")
    if larger:
        return _oriented(moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
    return _oriented(moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
                     .unionByName(least.select("a", F.col("m").alias("b"))))
