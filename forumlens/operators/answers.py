"""How long questions wait for answers, per tag and at equal age.

Answers are matched to questions by id.  A question's first answer is the earliest one dated
at or after the question, so an answer moved from an older question never counts.  The
earliest date needs no removal of copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.rounding import ratio
from forumlens.functions.text import tag_tokens, year_of
from forumlens.functions.time import epoch_micros
from forumlens.operators.periods import attach_one_row, latest_year, trailing_years
from forumlens.operators.ranks import exact_medians, running_totals

DAY_MICROS = 86_400 * 1_000_000
ALL = "all"


def first_waits(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """``questions`` (distinct ``id``, ``creation_date``) with microseconds to the first answer
    and to the first acceptance: ``answer_wait``, ``accept_wait``, NULL if there was none."""
    dated = answers.select("question_id", F.col("creation_date").alias("answered_at"), "accepted_at")
    posted = questions.select(F.col("id").alias("question_id"), F.col("creation_date").alias("posted"))
    wait = lambda at: epoch_micros(F.col(at)) - epoch_micros(F.col("posted"))
    earliest = lambda at: F.min(F.when(F.col(at) >= F.col("posted"), wait(at)))
    firsts = dated.join(posted, "question_id").groupBy("question_id").agg(
        earliest("answered_at").alias("answer_wait"), earliest("accepted_at").alias("accept_wait")
    )
    joined = questions.join(firsts, questions["id"] == firsts["question_id"], "left")
    return joined.drop("question_id")


def answer_time_by_tag(
    questions: DataFrame, answers: DataFrame, min_questions: int = 200, max_year: int | None = None
) -> DataFrame:
    """Per latest-year tag with at least ``min_questions`` questions: how soon they are answered.

    ``median_seconds`` is exact over the answered questions; ``within_day`` is the share of all
    questions answered within 24 hours; ``speed_rank`` is 1 for the smallest median.
    """
    tagged = latest_year(questions, max_year).where(F.col("tags").isNotNull()).select("id", "creation_date", "tags").distinct()
    waits = first_waits(tagged, answers).select(F.explode(tag_tokens(F.col("tags"))).alias("label"), "answer_wait")
    counts = waits.groupBy("label").agg(
        F.count(F.lit(1)).alias("questions"),
        F.count("answer_wait").alias("answered"),
        F.count_if(F.col("answer_wait") <= DAY_MICROS).alias("soon"),
    ).where(F.col("questions") >= min_questions)
    medians = exact_medians(waits.join(counts.select("label"), "label", "left_semi"), "label", "answer_wait")
    equal = running_totals(medians.groupBy("middle").count(), [], "middle", "count", "upto")
    speeds = equal.select("middle", (F.col("upto") - F.col("count") + 1).alias("speed_rank"))
    return counts.join(medians.select("label", "middle").join(speeds, "middle"), "label", "left").select(
        "label",
        "questions",
        "answered",
        (F.col("middle") / F.lit(2_000_000.0)).alias("median_seconds"),
        ratio(F.col("soon"), F.col("questions")).alias("within_day"),
        "speed_rank",
    )


def outcomes_at_equal_age(
    questions: DataFrame, answers: DataFrame, ages=(1, 7, 30, 365), tags=("python", "dbt"), years: int = 10, max_year: int | None = None
) -> DataFrame:
    """Shares answered and accepted within ``ages`` days of posting, per cohort and year.

    Cohorts are ``all`` questions and those whose whole tag string is one of ``tags``.  Only
    questions that were already so old when the data ends count for an age, so a partial year
    compares fairly with earlier ones.
    """
    asked = trailing_years(questions, years, max_year).select("id", "creation_date", "tags").distinct()
    ends = questions.select("creation_date").unionAll(answers.select("creation_date"))
    end = ends.agg(F.max("creation_date").alias("_end"))
    cohorts = F.array_compact(F.array(F.lit(ALL), F.when(F.col("tags").isin(list(tags)), F.col("tags"))))
    known = epoch_micros(F.col("_end")) - epoch_micros(F.col("creation_date"))
    aged = attach_one_row(first_waits(asked, answers), end).select(
        F.explode(cohorts).alias("cohort"), year_of(F.col("creation_date")).alias("yr"), "answer_wait", "accept_wait", known.alias("known")
    )
    days = F.array(*[F.lit(d).cast("long") for d in ages])
    limit = F.col("age_days") * DAY_MICROS
    rows = aged.select("*", F.explode(days).alias("age_days")).where(F.col("known") >= limit)
    return (
        rows.groupBy("cohort", "yr", "age_days")
        .agg(
            F.count(F.lit(1)).alias("questions"),
            F.count_if(F.col("answer_wait") <= limit).alias("answered"),
            F.count_if(F.col("accept_wait") <= limit).alias("accepted"),
        )
        .select(
            "cohort", "yr", "age_days", "questions",
            ratio(F.col("answered"), F.col("questions")).alias("answered_rate"),
            ratio(F.col("accepted"), F.col("questions")).alias("accepted_rate"),
        )
        .orderBy("cohort", "yr", "age_days")
    )
