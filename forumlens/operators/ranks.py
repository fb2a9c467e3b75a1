"""Running totals and exact medians that need no group in one task.

Rows are sorted over all tasks by range.  Each range adds up its own rows, and the totals of
the ranges before it, one number per group and range, are added on top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.session import ensure_checkpoint_dir


def running_totals(df: DataFrame, by: list[str], order: str, value: str, out: str) -> DataFrame:
    """``df`` with ``out``: the sum of ``value`` over the group's rows up to this one.

    Rows of equal ``order`` count together.  Group columns must not be NULL.
    """
    ensure_checkpoint_dir(df.sparkSession)
    placed = df.orderBy(*by, order).withColumn("_range", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy(*by, "_range").agg(F.sum(value).alias("_sum")).select(
        *by, "_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before")
    )
    within = F.sum(value).over(Window.partitionBy(*by, "_range").orderBy(order))
    totals = placed.withColumn("_within", within).join(ranges, [*by, "_range"])
    return totals.select(*df.columns, (F.col("_before") + F.col("_within")).alias(out))


def exact_medians(rows: DataFrame, group: str, value: str) -> DataFrame:
    """Per group: ``n`` and ``middle``, the sum of its two middle values (twice the middle one).

    The sum keeps integers exact.  NULL values don't count.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    sizes = counts.groupBy(group).agg(F.sum("_n").alias("n"))
    placed = running_totals(counts, [group], value, "_n", "_upto").join(sizes, group)
    at = lambda place: F.min(F.when(F.col("_upto") > place, F.col(value)))
    return placed.groupBy(group, "n").agg((at(F.expr("(n - 1) div 2")) + at(F.expr("n div 2"))).alias("middle"))
