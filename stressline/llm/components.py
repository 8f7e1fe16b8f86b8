"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stressline.llm.storage import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Every larger neighbour of a node moves to the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """A node and its smaller neighbours move to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component_id) for every node that has a link, component_id being the smallest node
    that links reach.

    ``links`` has two bigint columns ``a`` and ``b``; direction, repeats and self-links don't matter.
    Each round is two aggregations and joins on node ids, so a node with very many links is
    pre-aggregated and never gathered; the number of rounds grows with the logarithm of the nodes.
    Only a count and a checksum reach the driver.
    """
    links = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    seen = None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component_id")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component_id")).distinct()
            )
        seen = mark
        links = stored(_small_star(_large_star(links)))
