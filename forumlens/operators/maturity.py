"""Rates of the partial latest year, adjusted for how long its questions have been open.

Questions posted late in the latest year had little time to collect answers, so its raw
rates read low.  The metric feed shows, for older questions, how far along they were at
a given age: for each age bucket, the share of their final outcome that had already
been reached in feed snapshots taken at that age (a ratio estimator over the same
questions, so it does not mix populations).  Each latest-year question's outcome is
divided by the completion share of its own age when its counters were last read (in the
feed, else at the latest posting time of the export), chain-ladder style, and the adjusted rate is the mean.
Final outcomes are the counters once the whole feed is applied, as the feed goes on after the
export.  Buckets without snapshots of older questions leave outcomes unadjusted; their count is reported.
Counters can go down after a snapshot (an answer removed), so a completion share can
exceed 1 and the adjustment can lower a rate; it is not capped.

Age buckets are powers of two of days (0, 1, 2-3, 4-7, ... days), so there are a few
dozen at most and the completion table is broadcast with a proven bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.text import year_of
from forumlens.operators.joins import lookup_join
from forumlens.operators.periods import attach_one_row
from forumlens.operators.updates import latest_updates, valid_updates

OUTCOMES = {"answer": "answered", "accepted": "accepted"}


def age_bucket(age_days):
    return F.floor(F.log2(F.greatest(age_days, F.lit(0)).cast("double") + 1)).cast("long")


def completion_by_age(questions: DataFrame, updates: DataFrame, max_year: int) -> DataFrame:
    """Per age bucket: share of the final outcome reached at that age (older questions)."""
    older = (
        questions.where(year_of(F.col("creation_date")) < max_year)
        .select(
            F.col("id").alias("qid"),
            F.col("creation_date").alias("posted"),
            (F.coalesce(F.col("answer_count"), F.lit(0)) > 0).cast("long").alias("answered_final"),
            F.col("accepted_answer_id").isNotNull().cast("long").alias("accepted_final"),
        )
    )
    snaps = valid_updates(updates).select(
        "question_id",
        "observed_at",
        (F.coalesce(F.col("answer_count"), F.lit(0)) > 0).cast("long").alias("answered_then"),
        F.col("accepted_answer_id").isNotNull().cast("long").alias("accepted_then"),
    )
    joined = lookup_join(snaps, older, "question_id", "qid").where(F.col("posted").isNotNull())
    aged = joined.withColumn(
        "bucket", age_bucket(F.datediff(F.to_date("observed_at"), F.to_date("posted")))
    )
    sums = aged.groupBy("bucket").agg(
        *[F.sum(f"{v}_then").alias(f"{v}_then") for v in OUTCOMES.values()],
        *[F.sum(f"{v}_final").alias(f"{v}_final") for v in OUTCOMES.values()],
    )
    return sums.select(
        "bucket",
        *[
            F.when(F.col(f"{v}_final") > 0, F.col(f"{v}_then") / F.col(f"{v}_final")).alias(
                f"{v}_completion"
            )
            for v in OUTCOMES.values()
        ],
    )


def partial_year_adjusted_rates(
    questions: DataFrame, updates: DataFrame, max_year: int
) -> DataFrame:
    """Per outcome: latest-year questions, raw rate, age-adjusted rate and coverage."""
    counters = latest_updates(updates).select(
        F.col("question_id").alias("id"),
        F.col("observed_at").alias("_read_at"),
        F.struct("answer_count", "accepted_answer_id").alias("_now"),
    )
    exported = questions.select("id", "creation_date", "answer_count", "accepted_answer_id").distinct()
    current = lambda c: F.when(F.col("_now").isNull(), F.col(c)).otherwise(F.col(f"_now.{c}")).alias(c)
    distinct_q = exported.join(counters, "id", "left").select(
        "id", "creation_date", "_read_at", current("answer_count"), current("accepted_answer_id")
    )
    horizon = distinct_q.agg(F.max("creation_date").alias("_horizon"))
    latest = distinct_q.where(year_of(F.col("creation_date")) == max_year)
    aged = attach_one_row(latest, horizon).select(
        (F.col("answer_count") > 0).cast("long").alias("answered"),
        F.col("accepted_answer_id").isNotNull().cast("long").alias("accepted"),
        F.datediff(F.to_date(F.coalesce("_read_at", "_horizon")), F.to_date("creation_date")).alias("age_days"),
    ).withColumn("bucket", age_bucket(F.col("age_days")))
    completion = completion_by_age(distinct_q, updates, max_year)
    joined = aged.join(F.broadcast(completion), "bucket", "left")
    rows = []
    for name, v in OUTCOMES.items():
        share = F.col(f"{v}_completion")
        usable = share.isNotNull() & (share > 0)
        adjusted = F.when(usable, F.col(v) / share).otherwise(F.col(v).cast("double"))
        rows.append(
            F.struct(
                F.lit(name).alias("outcome"),
                F.count(F.lit(1)).alias("questions"),
                F.avg(F.col(v).cast("double")).alias("observed_rate"),
                F.avg(adjusted).alias("adjusted_rate"),
                F.avg("age_days").alias("mean_age_days"),
                F.count_if(~usable).alias("unadjusted_questions"),
            )
        )
    return joined.agg(F.array(*rows).alias("_rows")).select(F.inline("_rows"))
