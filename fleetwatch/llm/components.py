"""Connected components of a graph that no single machine needs to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node around it.

    ``larger`` moves the neighbours above the node, else those below it.  Edges
    come and go as (a, b) with a > b.
    """
    around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
                               ) if larger else edges
    least = around.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    linked = around.join(least, "a")
    if larger:
        moved = linked.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = linked.select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
            F.struct("a", F.col("m").alias("b")))).alias("e")).select("e.*")
    return moved.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); root is the smallest node reachable.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014), until every node hangs on its root.
    The number of steps grows with the logarithm of the number of nodes.  Edges may
    repeat, point either way or join a node to itself.
    """
    now = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .where("a > b").distinct(), "component_edges")
    state = None
    while True:
        after = now.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("bigint")),
                        F.bit_xor(F.xxhash64("a", "b"))).first()
        if after == state:
            break
        state = after
        now = stored(_stars(_stars(now, True), False), "component_edges")
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
