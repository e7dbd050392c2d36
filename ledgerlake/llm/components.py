"""Connected components of very large link tables, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b): root is the component's least node.

    Each round hangs neighbours on the least node around them, first among larger
    neighbours, then among smaller ones, until every component is a star. Links are only
    ever aggregated and joined, so a hub's links spread over many tasks."""
    edges = stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _all_stars(edges):
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = stored(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(small.unionAll(least.select("a", F.col("m").alias("b"))).distinct(), "links")
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(roots)


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node hangs on one node that hangs on none."""
    ends = edges.groupBy("a").agg(F.count(F.lit(1)).alias("n"))
    if not ends.filter("n > 1").isEmpty():
        return False
    return edges.select(F.col("b").alias("a")).distinct().join(ends, "a", "left_semi").isEmpty()
