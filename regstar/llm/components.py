"""Connected components over an edge table that never leaves the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regstar.llm.staging import staged


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest one around it."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    return (
        both.filter("b > a").join(least, "a")
        .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    return (
        edges.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        .union(least.select("a", F.col("m").alias("b"))).distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph with their smallest reachable node.

    ``edges`` has two columns of node ids.  Null ends and self-links are
    ignored, repeated links count once.  Returns ``node, component`` for every
    node that has a link and isn't itself the smallest of its component.

    Alternates star contractions until every node points at its root.  Each
    round is a grouped minimum (combined before the shuffle) and a join, so a
    node with very many links needs no list of them in one place.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    now = staged(
        edges.filter(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(),
        "components",
    )
    seen = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        now = staged(_small_star(_large_star(now)), "components")
