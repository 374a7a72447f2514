"""Connected components of graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``id`` and ``component_id`` (the smallest id reachable) of every node with an edge to another node.

    Alternates the large-star and small-star steps: every node points its larger, then its smaller,
    neighbours to the least neighbour, until the graph is a set of stars. Both steps are an aggregate
    with map-side combining and a join that adaptive execution can split, so a hub with very
    many neighbours is never gathered in one task. Self-loops, repeated edges and nulls have no effect.
    """
    hi, lo = F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    graph = edges.where(F.col(a) != F.col(b)).select(hi, lo).distinct().checkpoint()
    seen = None
    while True:
        both = graph.unionByName(graph.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u != v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        turned = large.join(least, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        graph = turned.select("e.u", "e.v").where("u != v").distinct().checkpoint()
        state = graph.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
    nodes = graph.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
    return nodes.unionByName(graph.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct())
