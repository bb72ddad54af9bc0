"""Connected components of a pair graph, by alternating large-star and small-star steps.

Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in
MapReduce and Beyond" (SoCC 2014). Each step is one grouped minimum and one
join; the number of rounds grows with the logarithm of the component size, not
its diameter. Each round's edges are written as a reliable checkpoint to the
session's shared checkpoint folder, so lineage stays short and a lost executor
only costs the current round.

A large cluster soon hangs on one centre. Minima are combined before they are
shuffled, and they are stored before the neighbours are joined with them: the
join then reads two plain shuffles, of which adaptive execution splits a centre's
neighbours over as many tasks as they fill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearcopy.sources.workspace import checkpoint_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    adjacent = _both_ways(edges)
    lowest = adjacent.groupBy("u").agg(F.min("v").alias("_m")).select("u", F.least("u", "_m").alias("_m")).checkpoint()
    return (
        adjacent.where(F.col("v") > F.col("u"))
        .join(lowest, "u")
        .select(F.col("v").alias("u"), F.col("_m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    lowest = oriented.groupBy("u").agg(F.min("v").alias("_m")).checkpoint()
    neighbours = oriented.join(lowest, "u").where(F.col("v") != F.col("_m"))
    moved = neighbours.select(F.col("v").alias("u"), F.col("_m").alias("v"))
    own = lowest.select("u", F.col("_m").alias("v"))
    return moved.unionByName(own).distinct()


def _digest(edges: DataFrame) -> tuple:
    """Number and order-free hash of a set of edges; equal when a round changed nothing."""
    return tuple(edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))"), F.expr("bit_xor(xxhash64(v, u))")).first())


def connected_components(pairs: DataFrame) -> DataFrame:
    """``id, component, size`` for every node of a component of two or more nodes.

    ``pairs`` has ``id_a, id_b`` edges. ``component`` is the smallest id in the
    component and ``size`` its node count; nodes without edges have no row.
    """
    checkpoint_dir(pairs.sparkSession)
    edges = pairs.select(F.col("id_a").alias("u"), F.col("id_b").alias("v")).where(
        F.col("u") != F.col("v")
    )
    edges = edges.distinct().checkpoint()
    before, now = None, _digest(edges)
    while now != before:
        edges = _small_star(_large_star(edges)).checkpoint()
        before, now = now, _digest(edges)
    labels = edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
    roots = labels.select(F.col("component").alias("id"), "component").distinct()
    nodes = labels.unionByName(roots)
    sizes = nodes.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return nodes.join(sizes, "component").select("id", "component", F.col("size").cast("long"))
