"""Connected components of a graph held in Spark tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b: long) with its component's smallest node.

    Alternates two rewritings until nothing changes: every larger neighbour of a
    node is linked to the node's smallest neighbour, then every smaller one is.
    Both keep components whole and turn them into stars within a number of
    rounds that grows with the logarithm of their size.  Each round groups and
    joins links by node, combined before the shuffle, and is written out.

    Returns (node, component).  Nodes without links are not in the result.
    """
    def towards_smallest(edges: DataFrame, larger: bool) -> DataFrame:
        # edges: (a, b) with a > b.
        seen = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
        least = seen.groupBy("a").agg(F.min("b").alias("least")).select(
            F.col("a").alias("node"), F.least("a", "least").alias("least"))
        if larger:
            # A node's larger neighbours are the a of its edges as b.
            moved = edges.join(least, edges.b == least.node).select("a", F.col("least").alias("b"))
        else:
            moved = edges.join(least, edges.a == least.node).select(F.col("b").alias("a"), F.col("least").alias("b"))
            moved = moved.unionAll(least.select(F.col("node").alias("a"), F.col("least").alias("b")))
        return moved.where("a != b").distinct()

    def sign(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a != b").distinct(), "links")
    before, now = None, sign(edges)
    while before != now:
        edges = saved(towards_smallest(towards_smallest(edges, True), False), "links")
        before, now = now, sign(edges)
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionAll(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))


def merged_components(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Components (node, component) after more ``links`` (a, b) between their nodes.

    Only one link for each pair of components is followed.  Nodes that are new in
    ``links`` are components of their own until then."""
    def end(name: str) -> DataFrame:
        return groups.select(F.col("node").alias(name), F.col("component").alias(f"{name}_component"))

    between = (links.join(end("a"), "a", "left").join(end("b"), "b", "left")
               .select(F.coalesce("a_component", "a").alias("a"), F.coalesce("b_component", "b").alias("b")).distinct())
    joined = connected_components(between)
    renamed = joined.select(F.col("node").alias("component"), F.col("component").alias("new"))
    return (groups.join(renamed, "component", "left").select("node", F.coalesce("new", "component").alias("component"))
            .unionAll(joined.join(groups, "node", "left_anti")))
