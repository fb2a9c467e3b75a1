"""The question metric feed: validation, latest observation per question, and merge.

Each feed row is a full snapshot of a question's counters observed at ``observed_at``.
The current counters of a question are its valid row with the latest ``observed_at``,
ties broken by the latest ``ingested_at`` (rows equal in both are identical).  That is a
``max`` over a struct ordered (observed_at, ingested_at, ...): an aggregate with a
partial map-side step, so a question with very many updates, or a redelivered row
copied many times, never lands whole in one task, and the result does not depend on
delivery order.  The merge is an equi-join on the question id after both sides hold
one row per id, so neither side is skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.functions.time import epoch_micros
from forumlens.operators.features import COUNTERS

NON_NEGATIVE = ["answer_count", "comment_count", "view_count", "favorite_count"]
# A feed row is late when it arrives more than a day after its observation.
LATE_AFTER_MICROS = 86_400 * 1_000_000
SNAPSHOT = ["observed_at", "ingested_at", *COUNTERS]


def update_is_valid() -> Column:
    """A feed row is valid with an observation time and no negative counter (NULL is fine)."""
    cond = F.col("observed_at").isNotNull()
    for c in NON_NEGATIVE:
        cond = cond & F.coalesce(F.col(c) >= 0, F.lit(True))
    return cond


def valid_updates(updates: DataFrame) -> DataFrame:
    return updates.where(update_is_valid())


def update_quarantine(updates: DataFrame) -> DataFrame:
    """Invalid feed rows with the first rule they break as ``reason``."""
    reason = F.when(F.col("observed_at").isNull(), F.lit("null_observed_at"))
    for c in NON_NEGATIVE:
        reason = reason.when(F.col(c) < 0, F.lit(f"negative_{c}"))
    return updates.where(~update_is_valid()).withColumn("reason", reason)


def latest_updates(updates: DataFrame) -> DataFrame:
    """Per question id: its latest valid snapshot (``question_id`` plus the snapshot)."""
    best = F.max(F.struct(*[F.col(c) for c in SNAPSHOT])).alias("_best")
    return (
        valid_updates(updates)
        .groupBy("question_id")
        .agg(best)
        .select("question_id", *[F.col(f"_best.{c}").alias(c) for c in SNAPSHOT])
    )


def merge_counters(questions: DataFrame, latest: DataFrame) -> DataFrame:
    """Replace the counters of ``questions`` (one row per id) by their latest snapshot.

    Questions without an update keep their values; updates for unknown ids are ignored.
    Column order of ``questions`` is kept.
    """
    snap = latest.select(
        F.col("question_id").alias("_uid"), *[F.col(c).alias(f"_u_{c}") for c in COUNTERS]
    )
    joined = questions.join(snap, questions["id"] == snap["_uid"], "left")
    matched = F.col("_uid").isNotNull()
    out = []
    for c in questions.columns:
        if c in COUNTERS:
            out.append(F.when(matched, F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def distinct_by_id(questions: DataFrame) -> DataFrame:
    """One row per question id (rows sharing an id are verbatim copies).

    Deduplicating on the id alone leaves the rows hash-partitioned (and sorted) by id,
    so the merge join on the id that follows needs no second shuffle of the wide rows.
    """
    return questions.dropDuplicates(["id"])


def apply_question_updates(questions: DataFrame, updates: DataFrame) -> DataFrame:
    """Distinct questions with the latest valid feed counters merged in."""
    return merge_counters(distinct_by_id(questions), latest_updates(updates))


def current_metrics(updates: DataFrame) -> DataFrame:
    """Per question id with a valid row: that latest row, all feed columns."""
    latest = latest_updates(updates)
    return latest.select(
        "question_id",
        "observed_at",
        "ingested_at",
        "answer_count",
        "accepted_answer_id",
        "score",
        "comment_count",
        "view_count",
        "favorite_count",
    )


def feed_lateness_by_day(updates: DataFrame) -> DataFrame:
    """Per arrival day: rows, distinct rows, redeliveries, late rows and worst lateness.

    Copies are collapsed by a partial aggregate on the row key, so a row redelivered
    many times costs one row per task in the shuffle.
    """
    key = ["question_id", "observed_at", "ingested_at"]
    copies = updates.groupBy(*key).agg(F.count(F.lit(1)).alias("copies"))
    lateness = epoch_micros(F.col("ingested_at")) - epoch_micros(F.col("observed_at"))
    per_row = copies.select(
        F.to_date("ingested_at").alias("day"),
        "copies",
        F.col("observed_at").isNull().alias("null_observed"),
        lateness.alias("lateness_micros"),
    )
    return (
        per_row.groupBy("day")
        .agg(
            F.sum("copies").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_if(F.col("lateness_micros") > LATE_AFTER_MICROS).alias("late_rows"),
            F.count_if("null_observed").alias("null_observed"),
            F.max("lateness_micros").alias("_max_lateness"),
        )
        .select(
            "day",
            "rows",
            "distinct_rows",
            (F.col("rows") - F.col("distinct_rows")).alias("redelivered"),
            "late_rows",
            "null_observed",
            F.floor(F.col("_max_lateness") / F.lit(1_000_000)).cast("long").alias(
                "max_lateness_seconds"
            ),
        )
        .orderBy("day")
    )


def metric_drift_by_year(questions: DataFrame, updates: DataFrame) -> DataFrame:
    """Per posting year: questions whose counters change once the feed is applied.

    One join of the distinct questions to their latest snapshot gives both the before
    and the after value of every counter.
    """
    before = distinct_by_id(questions.select("id", "creation_date", *COUNTERS))
    snap = latest_updates(updates).select(
        F.col("question_id").alias("_uid"), *[F.col(c).alias(f"_u_{c}") for c in COUNTERS]
    )
    both = before.join(snap, before["id"] == snap["_uid"], "left")
    matched = F.col("_uid").isNotNull()

    def after(c: str):
        return F.when(matched, F.col(f"_u_{c}")).otherwise(F.col(c))

    changed = None
    for c in COUNTERS:
        differs = ~F.col(c).eqNullSafe(after(c))
        changed = differs if changed is None else changed | differs
    acc_before = F.col("accepted_answer_id").isNotNull()
    acc_after = after("accepted_answer_id").isNotNull()
    delta = after("answer_count") - F.col("answer_count")
    return (
        both.groupBy(F.year("creation_date").cast("long").alias("yr"))
        .agg(
            F.count(F.lit(1)).alias("questions"),
            F.count_if(changed).alias("changed"),
            F.count_if(~acc_before & acc_after).alias("newly_accepted"),
            F.count_if(acc_before & ~acc_after).alias("unaccepted"),
            F.coalesce(F.sum(delta), F.lit(0)).cast("long").alias("answer_delta"),
        )
        .orderBy("yr")
    )
