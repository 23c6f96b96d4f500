"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.storage import settled


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: columns ``node`` and ``root``.

    ``edges`` has two columns of one orderable type, in any direction and with
    any repeats; self-links and nulls count for nothing. Nodes without a link
    do not occur in the result.

    Large-star and small-star steps alternate until nothing changes: each node
    hands its larger, then its smaller neighbours to the smallest of them, so
    that the rounds grow with the logarithm of the longest chain. Minima are
    aggregated before the shuffle and joined back, so no task gathers the
    neighbours of a hub.
    """
    a, b = (F.col(c) for c in edges.columns)
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    links = settled(links.where((a != b)).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                links.select("v", "v").distinct())
        before = state
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = settled(small.union(least).distinct(), "links")
