"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.sources.staging import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges(a, b)``; a component is its smallest node.

    Large-star and small-star steps in turn hang all nodes on ever smaller
    ones until each component is a star.  Every step is a minimum, combined
    before the shuffle, and a join on single edges, so no neighbourhood is
    ever gathered.  Nodes may be numbers or texts.  Edges may repeat; nulls and loops join nothing, but a
    loop's node is returned.
    """
    edges = edges.dropna()
    loops = edges.where("a = b").select(F.col("a").alias("node")).distinct()
    edges = stage(_downward(edges.where("a != b")), "edges")
    state = _fingerprint(edges)
    while True:
        edges = stage(_small_star(_large_star(edges)), "edges")
        before, state = state, _fingerprint(edges)
        if before == state:
            break
    hung = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = edges.select(F.col("b").alias("node")).union(loops).distinct()
    roots = roots.withColumn("component", F.col("node"))
    return hung.union(roots).groupBy("node").agg(F.min("component").alias("component"))


def _downward(edges: DataFrame) -> DataFrame:
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node around it."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    # A node without a smaller neighbour is itself the smallest around it.
    up = edges.select(F.col("b").alias("node"), F.col("a").alias("other"))
    moved = up.join(lowest.withColumnRenamed("a", "node"), "node", "left")
    return _downward(moved.select(F.col("other").alias("a"), F.coalesce("low", "node").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
    return _downward(moved.union(lowest.select("a", F.col("low").alias("b"))))
