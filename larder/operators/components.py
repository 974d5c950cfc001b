"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Links are small next to the texts they come from, so they need fewer tasks.
LINKS_PER_TASK = 100_000


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: columns ``id`` and ``component``.

    ``links`` has the columns ``a`` and ``b``. Each round moves every
    neighbour of an id to the smallest id around it, which takes a logarithmic
    number of rounds even for long chains. A hot id costs no task more than
    its share: its smallest neighbour is found by a partial aggregate.
    """
    edges = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint())
    tasks = 1 + edges.count() // LINKS_PER_TASK
    edges, before = edges.coalesce(tasks), None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").coalesce(tasks)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = (
            small.union(least.select("a", F.col("m").alias("b"))).where("a <> b").coalesce(tasks)
            .distinct().coalesce(tasks).checkpoint())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = now
