"""Validation of the question export and checks of its links to the accounts table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.functions.text import year_of
from forumlens.operators.joins import lookup_join

# Validation rules of the question load, as reasons in rule order.
QUESTION_REASONS = [
    "null_creation_date",
    "negative_answer_count",
    "negative_comment_count",
    "negative_view_count",
]


def question_rules() -> dict[str, Column]:
    """Reason -> condition that breaks it (a NULL counter breaks no rule)."""
    return {
        "null_creation_date": F.col("creation_date").isNull(),
        "negative_answer_count": F.col("answer_count") < 0,
        "negative_comment_count": F.col("comment_count") < 0,
        "negative_view_count": F.col("view_count") < 0,
    }


def question_is_valid() -> Column:
    cond = F.lit(True)
    for broken in question_rules().values():
        cond = cond & ~F.coalesce(broken, F.lit(False))
    return cond


def rejected_questions(questions: DataFrame) -> DataFrame:
    """Whole invalid rows with a ``reason``: one row per question and rule it breaks."""
    reasons = F.filter(
        F.array(*[F.when(broken, F.lit(reason)) for reason, broken in question_rules().items()]),
        lambda r: r.isNotNull(),
    )
    return (
        questions.where(~question_is_valid())
        .select(*questions.columns, F.explode(reasons).alias("reason"))
        .dropDuplicates(["id", "reason"])
    )


def question_quarantine(questions: DataFrame) -> DataFrame:
    """One row per distinct (id, reason) for every rule a question row breaks."""
    return rejected_questions(questions).select("id", "reason").orderBy("id", "reason")


def clean_questions(questions: DataFrame) -> DataFrame:
    """Valid rows, one per id, all columns unchanged (copies are verbatim, so any one)."""
    return questions.where(question_is_valid()).dropDuplicates(["id"])


def owner_integrity_by_year(questions: DataFrame, users: DataFrame) -> DataFrame:
    """Per posting year: missing, unknown and later-dated askers, and the top asker's share."""
    distinct_q = questions.select("id", "creation_date", "owner_user_id").distinct()
    accounts = users.select(
        F.col("id").alias("owner_id"),
        F.lit(True).alias("_found"),
        F.col("creation_date").alias("owner_created"),
    )
    joined = lookup_join(distinct_q, accounts, "owner_user_id", "owner_id").withColumn(
        "yr", year_of(F.col("creation_date"))
    )
    found = F.col("_found").isNotNull()
    totals = joined.groupBy("yr").agg(
        F.count(F.lit(1)).alias("questions"),
        F.count_if(F.col("owner_user_id").isNull()).alias("null_owner"),
        F.count_if(F.col("owner_user_id").isNotNull() & ~found).alias("missing_owner"),
        F.count_if(
            found
            & F.col("owner_created").isNotNull()
            & (F.col("owner_created") > F.col("creation_date"))
        ).alias("owner_after_question"),
    )
    per_owner = (
        joined.where(F.col("owner_user_id").isNotNull())
        .groupBy("yr", "owner_user_id")
        .agg(F.count(F.lit(1)).alias("owned"))
    )
    # Largest count first, then the smaller owner id: max over (count, -id).
    top = per_owner.groupBy("yr").agg(
        F.max(F.struct(F.col("owned"), (-F.col("owner_user_id")).alias("neg_id"))).alias("_top")
    )
    return (
        totals.join(top, totals["yr"].eqNullSafe(top["yr"]), "left")
        .select(
            totals["yr"],
            "questions",
            "null_owner",
            "missing_owner",
            "owner_after_question",
            F.try_divide(F.col("_top.owned").cast("double"), F.col("questions")).alias(
                "hot_owner_share"
            ),
        )
        .orderBy("yr")
    )


def asker_stats(questions: DataFrame, users: DataFrame) -> DataFrame:
    """Per asker over all years: volume, outcome rates, activity span and reputation.

    The per-asker aggregate is partial per task, so an asker owning a tenth of all
    questions contributes one row per task to the shuffle; the join to the accounts
    then pairs one row per asker with one row per account.
    """
    distinct_q = (
        questions.where(F.col("owner_user_id").isNotNull())
        .select("id", "owner_user_id", "creation_date", "answer_count", "accepted_answer_id")
        .distinct()
    )
    per_owner = distinct_q.groupBy("owner_user_id").agg(
        F.count(F.lit(1)).alias("questions"),
        F.count_if(F.coalesce(F.col("answer_count") > 0, F.lit(False))).alias("answered"),
        F.count_if(F.col("accepted_answer_id").isNotNull()).alias("accepted"),
        F.min("creation_date").alias("first_question"),
        F.max("creation_date").alias("last_question"),
    )
    reputations = users.select(F.col("id").alias("_uid"), F.col("reputation"))
    joined = per_owner.join(reputations, per_owner["owner_user_id"] == reputations["_uid"], "left")
    return joined.select(
        "owner_user_id",
        "questions",
        "answered",
        "accepted",
        (F.col("answered") / F.col("questions")).alias("answer_rate"),
        (F.col("accepted") / F.col("questions")).alias("accepted_rate"),
        "first_question",
        "last_question",
        "reputation",
    )


def asker_retention_by_cohort(questions: DataFrame, users: DataFrame) -> DataFrame:
    """Per account-creation year: askers, the share who ask again in a later year, and
    the acceptance rate of their questions.

    An asker returns when their questions span more than one calendar year.  Askers
    missing from the accounts, or whose account has no creation date, form the NULL
    cohort rather than being dropped.  Copies collapse in a partial aggregate and the
    per-asker aggregate is partial too, so a hot asker or a group of copies sends one
    row per task to each shuffle; the join then pairs one row per asker with one
    account.
    """
    distinct_q = (
        questions.where(F.col("owner_user_id").isNotNull())
        .select("id", "owner_user_id", "creation_date", "accepted_answer_id")
        .distinct()
    )
    posted = year_of(F.col("creation_date"))
    per_owner = distinct_q.groupBy("owner_user_id").agg(
        F.count(F.lit(1)).alias("questions"),
        F.count_if(F.col("accepted_answer_id").isNotNull()).alias("accepted"),
        F.coalesce(F.max(posted) > F.min(posted), F.lit(False)).alias("returned"),
    )
    accounts = users.select(
        F.col("id").alias("_uid"), year_of(F.col("creation_date")).alias("account_year")
    )
    joined = per_owner.join(accounts, per_owner["owner_user_id"] == accounts["_uid"], "left")
    return (
        joined.groupBy("account_year")
        .agg(
            F.count(F.lit(1)).alias("askers"),
            F.count_if("returned").alias("returning_askers"),
            F.sum("questions").alias("questions"),
            F.sum("accepted").alias("accepted"),
        )
        .select(
            "account_year",
            "askers",
            "returning_askers",
            (F.col("returning_askers") / F.col("askers")).alias("retention_rate"),
            "questions",
            (F.col("accepted") / F.col("questions")).alias("accepted_rate"),
        )
        .orderBy("account_year")
    )
