"""Approximate distinct counts and quantiles with mergeable sketches.

Both use Spark's built-in sketch aggregates: HyperLogLog++ for distinct askers and the
Greenwald-Khanna summary behind ``percentile_approx`` for quantiles.  Each task builds a
sketch of its rows and only the sketches are shuffled and merged, so memory per group
is fixed however many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.text import tag_tokens, year_of
from forumlens.operators.periods import latest_year

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_askers_per_tag(
    questions: DataFrame, min_questions: int = 200, max_year: int | None = None
) -> DataFrame:
    """Per latest-year token with enough questions: exact count, estimated distinct askers.

    Tokens are counted first, so that the many rare ones never get a sketch.
    """
    distinct_q = (
        latest_year(questions, max_year)
        .where(F.col("tags").isNotNull())
        .select("id", "tags", "owner_user_id")
        .distinct()
    )
    per_token = distinct_q.select(
        F.explode(F.array_distinct(tag_tokens(F.col("tags")))).alias("label"), "owner_user_id"
    )
    counts = per_token.groupBy("label").agg(F.count(F.lit(1)).alias("questions"))
    frequent = counts.where(F.col("questions") >= min_questions)
    sketched = per_token.join(frequent.select("label"), "label", "left_semi").groupBy("label").agg(
        F.approx_count_distinct("owner_user_id", DISTINCT_RSD).alias("estimate")
    )
    return frequent.join(sketched, "label").select(
        "label",
        "questions",
        # The number of distinct askers cannot exceed the number of questions.
        F.least(F.col("estimate"), F.col("questions")).alias("distinct_askers"),
    )


def approx_view_quantiles_by_year(questions: DataFrame) -> DataFrame:
    """Per posting year: question count and approximate 50th, 90th, 99th view percentiles."""
    distinct_q = (
        questions.where(F.col("creation_date").isNotNull() & F.col("view_count").isNotNull())
        .select("id", year_of(F.col("creation_date")).alias("yr"), "view_count")
        .distinct()
    )
    per_year = distinct_q.groupBy("yr").agg(
        F.count(F.lit(1)).alias("questions"),
        F.percentile_approx("view_count", list(QUANTILES), QUANTILE_ACCURACY).alias("q"),
    )
    return per_year.select(
        "yr",
        "questions",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    ).orderBy("yr")
