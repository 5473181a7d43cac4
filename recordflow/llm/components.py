"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.sources.tables import ensure_checkpoint_dir


def _to_smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour, or to itself if it is smaller."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")))


def _to_smallest_below(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return (edges.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(least.select("a", F.col("least").alias("b"))))


def connected_components(edges: DataFrame) -> DataFrame:
    """From edges ``(a, b)``, rows ``(node, component)``: the smallest node that each can reach.

    Only nodes with an edge to another node are returned. Edges may repeat and stand in either
    direction; null ends and loops are ignored. Each round links neighbourhoods to their smallest
    node until only stars are left, which takes about the logarithm of the longest path. Rounds
    are cut by a checkpoint in the shared checkpoint folder.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = (edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    digest = F.struct(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"))
    before = edges.agg(digest).first()[0]
    while before[0]:
        edges = _to_smallest_below(_to_smallest_neighbour(edges)).distinct().checkpoint()
        now = edges.agg(digest).first()[0]
        if now == before:
            break
        before = now
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(members.select(F.col("component").alias("node"), "component").distinct())
