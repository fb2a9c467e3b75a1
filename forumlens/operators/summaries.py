"""Leaderboards and read-outs of the reports: top-k lists, baselines, lifts and bests.

Top-k reads use ``row_number`` over a window filtered to ``rank <= k``; Spark plans that
with a partial per-task group limit before the shuffle (``WindowGroupLimit``), so each
board's final task sees at most k rows per upstream task, never the whole candidate
list.  Ties always break on the label in binary order, so the boards are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.functions.rounding import ratio, round_ratio
from forumlens.operators.breakdowns import breakdown_counts, bucket_rates

# Board metrics and the decimals each is ranked and shown at.
BOARD_METRICS = {"avg_answers_per_q": 3, "approved_rate": 4}
DIRECTIONS = ("top", "bottom")


def leaderboards(counts: DataFrame, k: int = 5) -> DataFrame:
    """Top and bottom ``k`` labels by answers per question and by approved rate.

    ``counts`` has ``label, questions, total_answers, accepted_questions`` (already
    above the volume floor).  Ranking uses the rounded metric; NULL metrics are left out.
    """
    values = F.array(
        F.struct(
            F.lit("avg_answers_per_q").alias("metric"),
            round_ratio(F.col("total_answers"), F.col("questions"), 3).alias("value"),
        ),
        F.struct(
            F.lit("approved_rate").alias("metric"),
            round_ratio(F.col("accepted_questions"), F.col("questions"), 4).alias("value"),
        ),
    )
    directions = F.array(*[F.lit(d) for d in DIRECTIONS])
    long = (
        counts.select("label", "questions", F.inline(values))
        .where(F.col("value").isNotNull())
        .select("*", F.explode(directions).alias("direction"))
    )
    order_value = F.when(F.col("direction") == "top", -F.col("value")).otherwise(F.col("value"))
    w = Window.partitionBy("metric", "direction").orderBy(order_value.asc(), F.col("label").asc())
    ranked = long.withColumn("rank", F.row_number().over(w).cast("long")).where(
        F.col("rank") <= k
    )
    return ranked.select("metric", "direction", "rank", "label", "questions", "value").orderBy(
        "metric", "direction", "rank"
    )


def volume_leaders(counts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` labels with the most total answers, with their rounded approved rate."""
    candidates = counts.where(F.col("total_answers").isNotNull())
    w = Window.orderBy(F.col("total_answers").desc(), F.col("label").asc())
    ranked = candidates.withColumn("rank", F.row_number().over(w).cast("long")).where(
        F.col("rank") <= k
    )
    return ranked.select(
        "rank",
        "label",
        "total_answers",
        "questions",
        round_ratio(F.col("accepted_questions"), F.col("questions"), 4).alias("approved_rate"),
    ).orderBy("rank")


def baseline_rates(features: DataFrame) -> DataFrame:
    """One row: number of feature rows and their unrounded answer and acceptance rates."""
    return features.agg(
        F.count(F.lit(1)).alias("questions"),
        ratio(F.count_if("got_answer"), F.count("got_answer")).alias("answer_rate"),
        ratio(F.count_if("got_accepted"), F.count("got_accepted")).alias("accepted_rate"),
    )


def top_correlations(correlations: DataFrame, k: int = 4) -> DataFrame:
    """The ``k`` features with the largest |corr_with_accepted| (rounded coefficients)."""
    candidates = correlations.where(F.col("corr_with_accepted").isNotNull())
    w = Window.orderBy(F.abs("corr_with_accepted").desc(), F.col("feature").asc())
    ranked = candidates.withColumn("rank", F.row_number().over(w).cast("long")).where(
        F.col("rank") <= k
    )
    return ranked.select("rank", "feature", "corr_with_answer", "corr_with_accepted").orderBy(
        "rank"
    )


def unrounded_breakdowns(features: DataFrame, dimensions: list[str] | None = None) -> DataFrame:
    """The breakdown rows with unrounded rates, the input of lift and best-bucket reads."""
    return bucket_rates(breakdown_counts(features, dimensions), ["dimension", "bucket"], None)


def bucket_lift(
    breakdowns: DataFrame, dimension: str = "has_code", base: str | None = "false"
) -> DataFrame:
    """Each bucket's rates as a difference from, and a ratio to, the ``base`` bucket.

    ``breakdowns`` holds unrounded rates.  Empty when the base bucket is absent.  The
    base is one row, so it is broadcast to the dimension's buckets.
    """
    rows = breakdowns.where(F.col("dimension") == dimension)
    base_row = rows.where(F.col("bucket").eqNullSafe(F.lit(base))).select(
        F.col("answer_rate").alias("_base_answer"), F.col("accepted_rate").alias("_base_accepted")
    )
    joined = rows.join(F.broadcast(base_row), how="inner")

    def lift(rate: str, base_rate: str):
        diff = F.col(rate) - F.col(base_rate)
        ratio_ = F.when(F.col(base_rate) != 0, F.col(rate) / F.col(base_rate))
        return diff, ratio_

    answer_diff, answer_ratio = lift("answer_rate", "_base_answer")
    accepted_diff, accepted_ratio = lift("accepted_rate", "_base_accepted")
    return joined.select(
        "dimension",
        "bucket",
        "n",
        "answer_rate",
        "accepted_rate",
        answer_diff.alias("answer_diff"),
        answer_ratio.alias("answer_ratio"),
        accepted_diff.alias("accepted_diff"),
        accepted_ratio.alias("accepted_ratio"),
    ).orderBy("bucket")


def best_buckets(breakdowns: DataFrame, metric: str = "accepted_rate") -> DataFrame:
    """Per dimension, the bucket with the largest unrounded ``metric``.

    Ties go to the smaller label (a NULL label is smallest).  A dimension has at most a
    few dozen buckets, so the window partitions stay tiny.
    """
    if metric not in ("accepted_rate", "answer_rate"):
        raise ValueError(f"unknown metric {metric!r}")
    candidates = breakdowns.where(F.col(metric).isNotNull())
    w = Window.partitionBy("dimension").orderBy(
        F.col(metric).desc(), F.col("bucket").asc_nulls_first()
    )
    best = candidates.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    return best.select("dimension", "bucket", "n", F.col(metric).alias("value")).orderBy(
        "dimension"
    )

