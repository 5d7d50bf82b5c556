"""Connected components of a graph whose edges are rows of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.llm.storage import stored


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Tie neighbours of each node to the smallest of them; ``larger_only``: those above the node, else the node too."""
    smallest = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    tied = edges.join(smallest, "a")
    moved = tied.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")) if larger_only else tied.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(smallest.where("a <> low"))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id it is linked with over any number of steps) for every id in ``links``.

    ``links`` has two columns of one type, an undirected link in each row. A distributed
    union-find: links are tied to ever smaller ids from above and from below in turn until
    every component is a star around its smallest one. Steps grow with the logarithm of
    the components' length. Links of an id with itself give it a component of its own.
    """
    first, second = links.columns
    pairs = links.select(F.col(first).alias("a"), F.col(second).alias("b")).dropna()
    alone = pairs.where("a = b").select(F.col("a").alias("id"), F.col("a").alias("component"))
    edges, seen = stored(pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state[0] == 0 or state == seen:
            break
        seen = state
        upper = _to_smallest(edges.union(edges.select("b", "a")), larger_only=True)
        edges = stored(_to_smallest(upper.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), larger_only=False), "components")
    linked = edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select(F.col("b").alias("id"), F.col("b").alias("component")))
    return linked.union(alone).groupBy("id").agg(F.min("component").alias("component"))
