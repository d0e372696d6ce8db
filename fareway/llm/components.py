"""Connected components of a graph that lies distributed in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """One row per linked node: node and component, the component's smallest node.

    ``links`` has two columns of longs, a and b. Alternating large-star and small-star steps
    rewire each node to the smallest neighbour until every component is a star, after a
    number of steps that grows with the logarithm of its size. Each step is written, so a
    lost executor never repeats earlier ones. Loops and repeated links are harmless. Links
    that already join most nodes to their smallest one, as the result of an earlier call
    does, need the fewest steps.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
    state = None
    while True:
        both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        # Repeats that arise here are only removed with those of the next step, in one shuffle.
        large = both.where("v > u").join(nearest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").union(
            smallest.select("u", F.col("m").alias("v"))).distinct()
        edges = stored(small, "components")
        # Equal sums of hashes over equal numbers of links mean that no link has moved.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(stars.select(F.col("component").alias("node"), "component").distinct())
