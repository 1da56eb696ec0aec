"""Connected components of a link table, as repeated joins and minimums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node.

    links: columns a and b, of one type; direction, repeats, loops and rows with a null do
    not matter. Returns node, component, one row per node that has a link to another.

    Each round first points every node's larger neighbours at its smallest neighbour, then
    does the same for the smaller ones, until no link changes. Rounds grow with the
    logarithm of the longest chain; a node with many links is never gathered in one task,
    since only minimums are taken by node.
    """
    links = links.select("a", "b").where("a <> b")
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("least"))
        larger = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        links = larger.distinct()
        smallest = links.groupBy("a").agg(F.min("b").alias("least"))
        smaller = links.join(smallest, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(smaller.union(smallest.select("a", F.col("least").alias("b"))).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before = now
