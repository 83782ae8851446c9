"""Connected components of a table of links, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagcast.llm.store import saved


def _towards_minimum(links: DataFrame, every_neighbour: bool) -> DataFrame:
    """Link nodes to the smallest node near them.

    With ``every_neighbour`` each node passes its smallest neighbour (or itself) to its larger
    neighbours; without it, to its smaller neighbours and itself.
    """
    both = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if every_neighbour:
        both = both.unionByName(links.select(F.col("b").alias("u"), F.col("a").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    joined = both.join(least, "u")
    if every_neighbour:
        out = joined.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        out = joined.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
            least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return out.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it is connected to) of every node that has a smaller one.

    ``links`` has two id columns ``a`` and ``b``.  Each round replaces the links by ones to
    smaller nodes (large-star and small-star steps), which keeps what is connected and ends
    with one link from every node to its component's smallest.
    """
    links = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a > b").distinct(), "components")
    mark = None
    while True:
        count = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if count == mark or not count[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark = count
        links = saved(_towards_minimum(_towards_minimum(links, True), False), "components")
