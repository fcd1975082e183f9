"""Connected components of a graph kept in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageflow.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of each node that has a link.

    `links` has the long columns `a` and `b`; the result `node` and `root`.
    Links are replaced by links to the smallest neighbour, first towards larger
    neighbours, then towards smaller ones, until every node hangs on the
    smallest node of its component (Kiveris et al., "Connected Components in
    MapReduce and Beyond"). Each pass is stored, so the plan stays short.
    """
    edges = stored(links.filter("a <> b")
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        outward = (both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                   .filter("a <> b").distinct())
        least = outward.groupBy("a").agg(F.min("b").alias("m"))
        inward = (outward.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                  .union(least.select("a", F.col("m").alias("b"))).filter("a <> b").distinct())
        edges = stored(inward, "links")
        # Both passes keep the components; a pass that changes no link has reached stars.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .union(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()))
