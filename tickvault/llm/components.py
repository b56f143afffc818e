"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.session import shared_dir

#: Nodes with at least this share of all edges are joined by broadcast; there are at most 2 / ``HOT`` of them.
HOT = 1 / 10_000


def _with_least(edges: DataFrame, least: DataFrame, total: int) -> DataFrame:
    """``edges`` with ``m``, the smallest neighbour of their node ``a``.

    ``least`` has a row for each such node: ``a``, ``m`` and its number of edges ``n``.  The
    edges of a node that has very many are spread over all tasks by their other end."""
    large = F.col("n") >= HOT * total
    hot = F.broadcast(least.where(large).select(F.col("a").alias("hot"), F.col("m").alias("hot_m")))
    others = least.where(~large).select(F.col("a").alias("key"), F.col("m").alias("other_m"))
    found = edges.join(hot, F.col("a") == F.col("hot"), "left")
    return (found.withColumn("key", F.when(F.col("hot").isNull(), F.col("a")).otherwise(F.col("b"))).join(others, "key", "left")
            .select("a", "b", F.coalesce("hot_m", "other_m").alias("m")))


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (``a``, ``b``: bigint).

    Returns ``node`` and ``component`` for every node.  Rounds of hooking each node's
    neighbours onto its smallest neighbour end in stars; their number grows with the
    logarithm of the graph's size.  Smallest neighbours are found with partial
    aggregates and joined apart for the largest stars, so that a node with many
    neighbours is no bottleneck.
    """
    shared_dir(edges.sparkSession)  # checkpoints go there
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    last, total = None, edges.count()
    while True:
        # Larger neighbours move to the smallest one.
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n")).select("a", F.least("a", "m").alias("m"), "n")
        edges = (_with_least(edges.select(F.col("b").alias("a"), F.col("a").alias("b")), least, total)
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct().checkpoint())
        # Smaller neighbours and the node itself move to the smallest one.
        least = edges.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n"))
        edges = (_with_least(edges, least, total)
                 .select(F.explode(F.array(F.struct("b", "m"), F.struct(F.col("a").alias("b"), "m"))).alias("e"))
                 .select(F.col("e.b").alias("a"), F.col("e.m").alias("b")).where("a <> b").distinct().checkpoint())
        total, _ = state = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == last:
            break
        last = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
