"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shelfwise.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a and b); root is the component's smallest node.

    Alternates two steps until nothing changes: every node passes its smallest
    neighbour to its larger neighbours, then to its smaller ones. Each step
    keeps components whole and at most one link per node in the end, so a hub
    with a large share of all links is only ever aggregated, never collected.
    Nulls and links from a node to itself are ignored.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = (both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .distinct())
        smallest = links.groupBy("a").agg(F.min("b").alias("m"))
        inner = links.join(smallest, "a")
        links = stored(inner.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .unionByName(smallest.select("a", F.col("m").alias("b"))).distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = now
