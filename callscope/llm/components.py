"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.sources.sinks import stage


def _stars(links: DataFrame, larger_only: bool) -> DataFrame:
    """Point each node's neighbours at the smallest value around the node:
    the larger neighbours (large star) or the smaller ones and the node
    itself (small star)."""
    if larger_only:
        around = links.select("a", "b").union(links.select("b", "a"))
    else:
        around = links.select(F.greatest("a", "b").alias("a"),
                              F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.min("b").alias("m")).select(
        "a", F.least("a", "m").alias("m"))
    moved = around.join(least, "a")
    if larger_only:
        moved = moved.where(F.col("b") > F.col("a")).select("b", "m")
    else:
        moved = moved.select("b", "m").union(least.select("a", "m"))
    return (moved.toDF("a", "b").where(F.col("a") != F.col("b")).distinct())


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b).

    The component is its smallest node.  A node without links has no row.
    Each step halves the distance to the smallest node, so the number of
    steps grows with the logarithm of the longest chain; each step's links
    are written to the shared folder, and only two sums reach the driver.
    """
    links = stage(links.where(F.col("a") != F.col("b"))
                  .select(F.greatest("a", "b").alias("a"),
                          F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = tuple(links.agg(
            F.count(F.lit(1)),
            F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            break
        before = state
        links = stage(_stars(_stars(links, True), False), "links")
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select("b", "b").distinct()
    return nodes.union(roots)
