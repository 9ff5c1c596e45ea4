"""Connected components of a table of links, by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in `links` (a, b): the smallest id that it is linked to in any number of steps.

    Each round links every neighbour of a node that is larger than it to the node's smallest
    neighbour, then every neighbour that is smaller, until each component is a star around its
    smallest id. Chains shorten at least by half, so long ones need few rounds. Only a count and a
    checksum of the links return to the driver.
    """
    links = (links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).filter("a > b")
        links = _to_smallest(large, up=False).filter("a > b").distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
    stars = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("id"), "component").distinct())


def _to_smallest(links: DataFrame, up: bool = True) -> DataFrame:
    """Link the neighbours b of each a to the smallest id among a and its neighbours.

    up: only neighbours above a move, a itself stays linked through its own turn. Otherwise all
    neighbours are below a, and a moves too.
    """
    least = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = links.join(least, "a")
    if up:
        return moved.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    return moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
