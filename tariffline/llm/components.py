"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffline.llm.batches import kept


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its
    smallest node.

    Links are rewired towards ever smaller neighbours until each component is a
    star around its smallest node.  Only minima are gathered by node, and each
    round is kept, so neither a node with many links nor a lost executor hurts.
    """
    edges = kept(links.where("a != b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    state = None
    while (new := _state(edges)) != state:
        state = new
        edges = kept(_to_lowest(_to_lower(edges)))
    stars = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())


def _state(edges: DataFrame) -> tuple:
    """Equal for equal tables of links."""
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first())


def _to_lower(edges: DataFrame) -> DataFrame:
    """Link each node's higher neighbours to its lowest neighbour or itself."""
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("high").alias("other")))
    lowest = both.groupBy("node").agg(F.min("other").alias("lowest"))
    return (both.where("other > node").join(lowest, "node")
            .select(F.col("other").alias("high"), F.least("lowest", "node").alias("low")).distinct())


def _to_lowest(edges: DataFrame) -> DataFrame:
    """Link each node and its lower neighbours to the lowest of them."""
    lowest = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    moved = edges.join(lowest, "high").where("low > lowest").select(
        F.col("low").alias("high"), F.col("lowest").alias("low"))
    return moved.unionByName(lowest.select("high", F.col("lowest").alias("low"))).distinct()
