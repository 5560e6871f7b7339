"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """(node, component) for each node with links (a, b); a component is named by its smallest node.

    Alternates large-star and small-star steps, which hang nodes on the smallest neighbour, until every
    component is a star. Each step is a few joins and groupings over the links that are left; a hub's
    links spread over tasks.
    """
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
    stars = stars.distinct().checkpoint()
    before = None
    while True:
        both = stars.union(stars.select(F.col("to"), F.col("node")))
        hubs = both.groupBy("node").agg(F.least(F.min("to"), "node").alias("hub"))
        large = both.join(hubs, "node").where("to > node").select(F.col("to").alias("node"), F.col("hub").alias("to")).distinct()
        hubs = large.groupBy("node").agg(F.min("to").alias("hub"))
        small = large.join(hubs, "node").select(F.col("to").alias("node"), F.col("hub").alias("to")).where("node <> to")
        stars = small.union(hubs).distinct().checkpoint()
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return stars.select("node", F.col("to").alias("component")).union(stars.select("to", "to").distinct())
