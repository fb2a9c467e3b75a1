"""Connected components of the frequent tag-pair graph.

Edges are the tag pairs above a volume floor; every tag in an edge is a node.  The
components are found with the alternating large-star / small-star rounds of Kiveris et
al., "Connected Components in Map Reduce and Beyond" (SoCC 2014): each round is a
group-by on a node and a join back, and the number of rounds grows with the logarithm
of the component size, not with its diameter.  At convergence every node points to
the smallest node of its component.

Each round's minimum-neighbour table holds one row per node and is joined back to the
edges with the skew-safe lookup join, so a hub tag with many neighbours is split
rather than sent to one task.  The edge table is checkpointed after every round
(a reliable checkpoint in the session's checkpoint folder, never a local one): the
lookup join reads its input in several branches, so an uncut lineage would grow
several-fold per round.  Convergence is checked on the checkpointed tables: the edge
set is unchanged when its size is and no new edge appears.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.operators.joins import lookup_join
from forumlens.session import ensure_checkpoint_dir


def _both_directions(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node of u's neighbourhood."""
    both = _both_directions(edges)
    mins = both.groupBy("u").agg(F.min("v").alias("_m")).select(
        F.col("u").alias("_node"), F.least(F.col("u"), F.col("_m")).alias("m")
    )
    joined = lookup_join(both, mins, "u", "_node")
    return joined.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    directed = edges.select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    ).where(F.col("u") != F.col("v"))
    mins = directed.groupBy("u").agg(F.min("v").alias("m")).withColumnRenamed("u", "_node")
    joined = lookup_join(directed, mins, "u", "_node")
    moved = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).where(
        F.col("u") != F.col("v")
    )
    anchors = mins.select(F.col("_node").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(anchors).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Edges ``(u, v)`` of strings -> ``tag, component`` (smallest tag of its component)."""
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    current = (
        edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
        .checkpoint()
    )
    size = current.count()
    unchanged = False
    while not unchanged:
        nxt = _small_star(_large_star(current)).checkpoint()
        nxt_size = nxt.count()
        unchanged = nxt_size == size and nxt.join(current, ["u", "v"], "left_anti").isEmpty()
        current, size = nxt, nxt_size
    nodes = _both_directions(current).select(F.col("u").alias("tag")).distinct()
    parent = current.groupBy("u").agg(F.min("v").alias("component"))
    return (
        nodes.join(parent, nodes["tag"] == parent["u"], "left")
        .select("tag", F.coalesce(F.col("component"), F.col("tag")).alias("component"))
    )


def tag_pair_components(pair_counts: DataFrame, min_pair: int = 50) -> DataFrame:
    """Components of the graph of tag pairs with at least ``min_pair`` questions."""
    edges = pair_counts.where(F.col("questions") >= min_pair).select(
        F.col("t1").alias("u"), F.col("t2").alias("v")
    )
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select("tag", "component", "component_size").orderBy("tag")
