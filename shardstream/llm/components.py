"""Connected components of a large graph, by alternating star joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardstream.functions.order import materialize_slices


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Tie each node's neighbours (the larger ones, or the smaller and itself) to its smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else edges
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    tied = both.join(least, "a")
    if large:
        tied = tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        tied = tied.select("b", "least").unionByName(least.select(F.col("a").alias("b"), "least")).toDF("a", "b")
    return tied.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """For the links ``a``, ``b`` (longs), each linked ``node`` and the smallest node of its component, ``root``.

    Each round keeps the components and shortens the paths in them, so a few
    rounds do for any graph. Only counts reach the driver. Links of a node to
    itself and links with a null are ignored.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    mark = None
    while True:
        edges = materialize_slices(_star(_star(edges, large=True), large=False))
        new = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if new == mark:
            break
        mark = new
    return edges.toDF("node", "root").unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
