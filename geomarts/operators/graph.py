"""Connected components of graphs of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.session import store


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and an order-free hash of an edge table, to see whether a round changed it."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node on an edge.

    Each round re-hangs the neighbours of every node on the smallest node it
    knows, first the larger neighbours, then the smaller ones. Both steps keep
    the components and shorten every path, so the edges become one star per
    component after a number of rounds that grows with the logarithm of the
    longest path; the loop ends when a round changes nothing. A round groups
    by node with partial minima and joins them back, so a node with very many
    neighbours is never gathered in one place. Self-loops and edges with a
    null end only contribute their non-null nodes.
    """
    pairs = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).distinct().transform(store)
    alone = pairs.where(F.col("a").eqNullSafe(F.col("b")) | F.col("a").isNull() | F.col("b").isNull())
    alone = alone.select(F.coalesce("a", "b").alias("node")).where(F.col("node").isNotNull()).distinct()
    stars = (
        pairs.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .distinct()
    )
    before, now = None, _fingerprint(stars)
    while now[0] and now != before:
        both = stars.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
            stars.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
        )
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        hung = (
            both.where(F.col("v") > F.col("u"))
            .join(least, "u")
            .select(F.col("v").alias("hi"), F.col("m").alias("lo"))
            .distinct()
        )
        root = hung.groupBy("hi").agg(F.min("lo").alias("m"))
        stars = (
            hung.join(root, "hi")
            .select(F.when(F.col("lo") == F.col("m"), F.col("hi")).otherwise(F.col("lo")).alias("hi"), F.col("m").alias("lo"))
            .distinct()
            .transform(store)
        )
        before, now = now, _fingerprint(stars)
    roots = stars.select(F.col("lo").alias("node")).distinct()
    found = stars.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
    lonely = alone.join(found, "node", "left_anti").select("node", F.col("node").alias("component"))
    return found.unionByName(lonely)
