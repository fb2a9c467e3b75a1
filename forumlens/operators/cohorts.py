"""Year-over-year series of sole-tag cohorts and of every tag.

The window of years is counted back from the latest year of the whole table, before any
tag filter.  A cohort-year with no questions has no row, so the year-over-year change
is taken against the previous existing row, which may lie several years back.  Deltas
subtract unrounded rates and round the exact difference.

The window function runs on the aggregated series, partitioned by tag, so each
partition holds at most ``years`` rows however many questions a tag has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.functions.rounding import rate_difference, ratio, round_ratio
from forumlens.functions.text import tag_tokens, year_of
from forumlens.operators.periods import trailing_years


def _yearly_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("tag", "yr").agg(
        F.count(F.lit(1)).alias("questions"),
        F.sum("answer_count").alias("total_answers"),
        F.count_if("accepted").alias("accepted_questions"),
    )


def cohort_counts(
    questions: DataFrame, tags=("python", "dbt"), years: int = 10, max_year: int | None = None
) -> DataFrame:
    """Integer counts per (sole tag, year) in the trailing window."""
    window = trailing_years(questions, years, max_year)
    rows = (
        window.where(F.col("tags").isin(list(tags)))
        .select(
            "id",
            F.col("tags").alias("tag"),
            year_of(F.col("creation_date")).alias("yr"),
            "answer_count",
            F.col("accepted_answer_id").isNotNull().alias("accepted"),
        )
        .distinct()
    )
    return _yearly_counts(rows)


def cohort_yearly(
    questions: DataFrame, tags=("python", "dbt"), years: int = 10, max_year: int | None = None
) -> DataFrame:
    """Per (sole tag, year): questions, total answers and both unrounded rates."""
    counts = cohort_counts(questions, tags, years, max_year)
    return counts.select(
        "tag",
        "yr",
        "questions",
        "total_answers",
        ratio(F.col("total_answers"), F.col("questions")).alias("answers_per_question"),
        ratio(F.col("accepted_questions"), F.col("questions")).alias("approved_rate"),
    )


def yoy_report(counts: DataFrame, digits: int | None = 4) -> DataFrame:
    """Rates and their change since the tag's previous existing row.

    Rounded to ``digits`` places after the subtraction, or unrounded when ``digits``
    is None.
    """
    w = Window.partitionBy("tag").orderBy("yr")
    prev_total = F.lag("total_answers").over(w)
    prev_q = F.lag("questions").over(w)
    prev_acc = F.lag("accepted_questions").over(w)
    apq_num, apq_den = rate_difference(
        F.col("total_answers"), F.col("questions"), prev_total, prev_q
    )
    acc_num, acc_den = rate_difference(
        F.col("accepted_questions"), F.col("questions"), prev_acc, prev_q
    )
    if digits is None:
        apq = ratio(F.col("total_answers"), F.col("questions"))
        acc = ratio(F.col("accepted_questions"), F.col("questions"))
        return counts.select(
            "tag",
            F.col("yr").cast("long").alias("yr"),
            "questions",
            apq.alias("answers_per_question"),
            acc.alias("approved_rate"),
            (apq - ratio(prev_total, prev_q)).alias("apq_yoy_delta"),
            (acc - ratio(prev_acc, prev_q)).alias("approved_yoy_delta"),
        ).orderBy("tag", "yr")
    return counts.select(
        "tag",
        F.col("yr").cast("long").alias("yr"),
        "questions",
        round_ratio(F.col("total_answers"), F.col("questions"), digits).alias(
            "answers_per_question"
        ),
        round_ratio(F.col("accepted_questions"), F.col("questions"), digits).alias(
            "approved_rate"
        ),
        round_ratio(apq_num, apq_den, digits).alias("apq_yoy_delta"),
        round_ratio(acc_num, acc_den, digits).alias("approved_yoy_delta"),
    ).orderBy("tag", "yr")


def cohort_yoy(
    questions: DataFrame,
    tags=("python", "dbt"),
    years: int = 10,
    max_year: int | None = None,
    digits: int | None = 4,
) -> DataFrame:
    """Year-over-year report of the sole-tag cohorts, sorted by tag and year."""
    return yoy_report(cohort_counts(questions, tags, years, max_year), digits)


def tag_yoy(
    questions: DataFrame, years: int = 10, min_questions: int = 1, max_year: int | None = None
) -> DataFrame:
    """Year-over-year report for every tag; a question counts once per distinct token."""
    window = trailing_years(questions, years, max_year).where(F.col("tags").isNotNull())
    distinct_q = window.select(
        "id",
        "tags",
        year_of(F.col("creation_date")).alias("yr"),
        "answer_count",
        F.col("accepted_answer_id").isNotNull().alias("accepted"),
    ).distinct()
    rows = distinct_q.select(
        F.explode(F.array_distinct(tag_tokens(F.col("tags")))).alias("tag"),
        "yr",
        "answer_count",
        "accepted",
    )
    counts = _yearly_counts(rows).where(F.col("questions") >= min_questions)
    return yoy_report(counts)


def cohort_trend(yearly: DataFrame) -> DataFrame:
    """Per (tag, rate): first and last yearly value in the window and their change."""
    long = yearly.select(
        "tag",
        "yr",
        F.inline(
            F.array(
                F.struct(
                    F.lit("answers_per_question").alias("metric"),
                    F.col("answers_per_question").alias("value"),
                ),
                F.struct(F.lit("approved_rate").alias("metric"), F.col("approved_rate").alias("value")),
            )
        ),
    )
    trend = long.groupBy("tag", "metric").agg(
        F.min("yr").alias("first_yr"),
        F.max("yr").alias("last_yr"),
        F.min_by("value", "yr").alias("first_value"),
        F.max_by("value", "yr").alias("last_value"),
    )
    change = F.col("last_value") - F.col("first_value")
    return trend.select(
        "tag",
        "metric",
        F.col("first_yr").cast("long").alias("first_yr"),
        F.col("last_yr").cast("long").alias("last_yr"),
        "first_value",
        "last_value",
        change.alias("abs_change"),
        F.when(F.col("first_value") != 0, change / F.col("first_value")).alias("rel_change"),
    )


def cohort_comparison(yearly: DataFrame, left: str = "python", right: str = "dbt") -> DataFrame:
    """Per year both cohorts have questions: the gap in each rate, left minus right."""
    lhs = yearly.where(F.col("tag") == left).select(
        "yr",
        F.col("answers_per_question").alias("left_apq"),
        F.col("approved_rate").alias("left_approved"),
    )
    rhs = yearly.where(F.col("tag") == right).select(
        "yr",
        F.col("answers_per_question").alias("right_apq"),
        F.col("approved_rate").alias("right_approved"),
    )
    joined = lhs.join(rhs, "yr", "inner")
    apq_gap = F.col("left_apq") - F.col("right_apq")
    approved_gap = F.col("left_approved") - F.col("right_approved")
    return joined.select(
        F.col("yr").cast("long").alias("yr"),
        "left_apq",
        "right_apq",
        apq_gap.alias("apq_gap"),
        "left_approved",
        "right_approved",
        approved_gap.alias("approved_gap"),
        F.when(
            apq_gap.isNotNull() & approved_gap.isNotNull(), (apq_gap > 0) & (approved_gap > 0)
        ).alias("left_leads_both"),
    )


def cohort_coverage(yearly: DataFrame) -> DataFrame:
    """Per cohort: first and last year, years present, smallest and largest volume."""
    return yearly.groupBy("tag").agg(
        F.min("yr").cast("long").alias("first_yr"),
        F.max("yr").cast("long").alias("last_yr"),
        F.count(F.lit(1)).alias("years_present"),
        F.min("questions").alias("min_questions"),
        F.max("questions").alias("max_questions"),
    )
