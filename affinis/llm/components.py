"""Connected components of a link table of any size, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinis.llm.work import cut_lineage


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
    return (both.join(least, "high").where("low > high")
            .select(F.col("low").alias("high"), F.col("least").alias("low")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = (edges.join(least, "high").where("low > least")
             .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return moved.unionByName(least.select("high", F.col("least").alias("low")))


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and component, the smallest node reachable, for all nodes in ``links``.

    ``links`` has two columns of one ordered type; direction, repeats and
    self-links don't matter, and a link with a null end is ignored.  Only
    minima are aggregated, so a node with very many links needs no more memory
    than another, and rounds grow with the logarithm of the longest chain.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(
        a.isNotNull() & b.isNotNull())
    alone = edges.where("high = low").select("high", "low")
    edges = cut_lineage(edges.where("high <> low").distinct())
    state = None
    while True:
        seen = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
        edges = cut_lineage(_small_star(_large_star(edges)).distinct())
    roots = edges.select(F.col("low").alias("high"), "low").unionByName(alone)
    return (edges.unionByName(roots).groupBy(F.col("high").alias("node"))
            .agg(F.min("low").alias("component")))
