"""Connected components of a large undirected graph.

Alternates the "large-star" and "small-star" steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014).  Each step is a
grouped ``min`` and a join, so nothing is collected per component, and the
number of rounds grows with the logarithm of the node count rather than
with the length of the longest chain.  Every round's edges are checkpointed
to the shared folder, which cuts the lineage and makes the loop restartable
after an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    d = _both_ways(edges)
    m = d.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (d.where(F.col("v") > F.col("u")).join(m, "u")
             .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    d = _both_ways(edges).where(F.col("v") < F.col("u"))
    m = d.groupBy("u").agg(F.min("v").alias("m"))
    linked = d.join(m, "u")
    out = (linked.where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(m.select("u", F.col("m").alias("v"))))
    return out.distinct()


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as (larger, smaller) pairs without self-loops or repeats."""
    return (edges.where(F.col("u") != F.col("v"))
                 .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has a ``node`` column; ``edges`` has ``src`` and ``dst`` (nodes
    named only by an edge are included).  Returns (node, component).
    """
    e = _canonical(edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))
                        .where(F.col("u").isNotNull() & F.col("v").isNotNull())).checkpoint()
    while True:
        nxt = _canonical(_small_star(_canonical(_large_star(e)))).checkpoint()
        changed = nxt.subtract(e).limit(1).count() + e.subtract(nxt).limit(1).count()
        e = nxt
        if changed == 0:
            break
    # Converged edges form one star per component around its smallest node.
    every = (nodes.select("node")
                  .unionByName(edges.select(F.col("src").alias("node")))
                  .unionByName(edges.select(F.col("dst").alias("node")))
                  .where(F.col("node").isNotNull()).distinct())
    parent = e.groupBy("u").agg(F.min("v").alias("root"))
    labelled = every.join(parent, every["node"] == parent["u"], "left")
    return labelled.select("node", F.coalesce("root", "node").alias("component"))
