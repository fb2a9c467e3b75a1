"""Connected groups of linked rows, found with joins and group-bys only.

Each round links every node to the smallest node next to it, first from the larger neighbours
of a node and then from the smaller ones (Kiveris et al., "Connected Components in Map Reduce
and Beyond", SoCC 2014), until each group is a star around its smallest node.  A star takes one
round and a chain of n nodes about log n.  Tables between rounds are reliable checkpoints.

All joins are merge joins: no table of nodes passes through the driver, whatever its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.session import ensure_checkpoint_dir


def _to_smallest(links: DataFrame) -> DataFrame:
    """``links`` as (a, b), each with the smallest b of its a as ``least``."""
    return links.join(links.groupBy("a").agg(F.min("b").alias("least")).hint("merge"), "a")


def linked_groups(links: DataFrame) -> DataFrame:
    """``links`` of two long columns a, b -> one row (node, root) per linked node.

    Nodes share a root, the smallest of them, exactly if a chain of links joins them.  Links may
    repeat and run either way; a link from a node to itself and links with a null end have no effect.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while not _are_stars(links):
        both = links.unionAll(links.select("b", "a"))
        links = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct().checkpoint()
        ends = F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b"))))
        links = _to_smallest(links).select(ends.alias("link")).select("link.*").where("a != b").distinct().checkpoint()
    roots = links.select("b").distinct()
    return links.unionAll(roots.select("b", "b")).toDF("node", "root")


def _are_stars(links: DataFrame) -> bool:
    """Whether each node is linked to one smaller node at most, and then to no larger one."""
    uses = links.select(F.col("a").alias("node"), F.lit(2).alias("use")).unionAll(links.select("b", F.lit(1)).distinct())
    return uses.groupBy("node").agg(F.sum("use").alias("uses")).where("uses > 2").isEmpty()
