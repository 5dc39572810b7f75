"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import saved


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Give every node that has a link the smallest node it can reach: columns ``node, root``.

    Alternates two contractions until nothing changes. The first hangs each
    node's larger neighbours on its smallest neighbour, the second does the same
    with its smaller ones, so a chain shrinks to a star in a logarithmic number
    of steps. Each step is a partial aggregation and a join that Spark can split
    when one node has very many links. Links with a null end and links of a node
    to itself are ignored.
    """
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    edges = saved(edges.filter(f"{a} is not null and {b} is not null and high != low").distinct())
    state = _state(edges)
    while True:
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("m"))
        hung = both.filter("other > node").join(smallest, "node").select(F.col("other").alias("high"), F.col("m").alias("low"))
        edges = hung.distinct()

        lowest = edges.groupBy("high").agg(F.min("low").alias("m"))
        moved = edges.join(lowest, "high").filter("low != m").select(F.col("low").alias("high"), F.col("m").alias("low"))
        edges = saved(moved.union(lowest.select("high", F.col("m").alias("low"))).distinct())
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
    return roots.union(edges.select("low", "low").distinct())


def _state(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum of the links."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first())
