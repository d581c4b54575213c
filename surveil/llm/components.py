"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveil.llm.staging import staged


def _toward_least(edges: DataFrame) -> DataFrame:
    """Hang every neighbour of a node on the least node around it."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return edges.join(least, "a")


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node hangs on one centre that hangs on nothing."""
    roles = edges.select(F.col("a").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    roles = roles.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
    return roles.where("hangs > 0 and hangs + holds > 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """Label the nodes of undirected links ``(a, b)`` of longs with the least
    node of their component.

    Alternates between hanging larger neighbours and hanging smaller
    neighbours of each node on its least neighbour, until only stars are left.
    Every step is linear in the links and is written before the next one, so
    long chains need few steps and a lost executor repeats only one.  Returns
    ``(node, component)`` for all nodes that have a link to another node.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = staged(edges, "links")  # every step reads them several times
    while not _all_stars(edges):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _toward_least(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        hung = _toward_least(large)
        small = hung.select(F.col("b").alias("a"), F.col("m").alias("b")).union(hung.select("a", F.col("m").alias("b")))
        edges = staged(small.where("a != b").distinct(), "components")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def joined_components(reached: DataFrame, links: DataFrame) -> DataFrame:
    """The components of ``reached`` after more links have joined some of them.

    Only the links between components are followed, so few new links cost
    little however large the components are.
    """
    across = links
    for end in ("a", "b"):
        label = reached.select(F.col("node").alias(end), "component")
        across = across.join(label, end, "left").withColumn(end, F.coalesce("component", end)).drop("component")
    merged = components(across)
    if merged.isEmpty():
        return reached
    target = merged.select(F.col("node").alias("component"), F.col("component").alias("into"))
    moved = reached.join(target, "component", "left").select("node", F.coalesce("into", "component").alias("component"))
    return staged(moved.union(merged).distinct(), "joined_components")
