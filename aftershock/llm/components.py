"""Connected components of large graphs with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftershock.session import persist_table


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: ``node, component``.

    ``edges`` has columns ``a`` and ``b`` of one orderable type. This is a
    distributed union-find: every round hooks a node's neighbours onto the
    smallest node around it (once for larger neighbours, once for smaller ones),
    so trees get flatter until each component is a star around its smallest
    node. Rounds grow with the logarithm of a component's width. Each round is
    written to the shared folder, so a lost executor repeats one round at most.

    Only nodes with an edge to another node are returned; null nodes, loops and
    repeated edges are ignored.
    """
    links = persist_table(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                          .filter("a is not null and b is not null and a <> b").distinct(), "links")

    def unfinished() -> bool:
        """Whether any node has two smaller neighbours, or one below and one above it."""
        ends = links.select(F.col("a").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")).unionByName(
            links.select(F.col("b").alias("node"), F.lit(0).alias("below"), F.lit(1).alias("above")))
        found = ends.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
        return not found.filter("below + above > 1").isEmpty()

    while unfinished():
        # Larger neighbours, and the node itself, move to the smallest node around it.
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("_min")).withColumn("_min", F.least("_min", "a"))
        large = (both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("_min").alias("b")).distinct())
        # Then each node's smaller neighbours move to the smallest of them.
        lowest = large.groupBy("a").agg(F.min("b").alias("_min"))
        small = large.join(lowest, "a")
        moved = small.select("a", F.col("_min").alias("b")).unionByName(
            small.filter("b <> _min").select(F.col("b").alias("a"), F.col("_min").alias("b"))).distinct()
        links = persist_table(moved, "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
