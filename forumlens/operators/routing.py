"""Which accounts to ask for help with a question: those whose answers on its tags were accepted.

An account's record on a tag is the number of questions with that tag whose accepted answer
it wrote.  Its score for a question is the sum over the question's tags.

A popular tag has very many accounts and very many open questions, so their pairs are never
formed.  Questions with the same tags share one search.  If a tag's (k+1)th best record is r,
then k+1 accounts reach a total of r, so an account of the first k+1 has at least one record
of r / (number of tags).  Only accounts with such a record are added up; no other can rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlens.functions.text import tag_tokens
from forumlens.operators.periods import latest_year


def _bits(n: Column) -> Column:
    return F.length(F.bin(n))


def tag_records(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Accepted answers to others' questions: ``token, account, solved``."""
    solved = questions.where(F.col("accepted_answer_id").isNotNull() & F.col("tags").isNotNull()).select(
        F.col("id").alias("question_id"), F.col("accepted_answer_id").alias("answer_id"), "tags", F.col("owner_user_id").alias("asker")
    ).distinct()
    given = answers.where(F.col("owner_user_id").isNotNull()).select(
        F.col("id").alias("answer_id"), "question_id", F.col("owner_user_id").alias("account")
    ).distinct()
    helped = solved.join(given, ["answer_id", "question_id"]).where(~F.col("account").eqNullSafe(F.col("asker")))
    tokens = F.explode(F.array_distinct(tag_tokens(F.col("tags"))))
    return helped.select(tokens.alias("token"), "account").groupBy("token", "account").agg(F.count(F.lit(1)).alias("solved"))


def best_accounts(tag_sets: DataFrame, records: DataFrame, k: int) -> DataFrame:
    """The ``k`` best accounts of each distinct ``tag_set`` (tokens joined by ``|``).

    Highest score first, equal scores by smaller account id: ``tag_set, account, score``.
    """
    ranked = Window.partitionBy("token").orderBy(F.desc("solved"))
    leaders = records.select("*", F.row_number().over(ranked).alias("at")).where(F.col("at") <= k)
    tokens = leaders.groupBy("token").agg(F.max("solved").alias("most"), F.max(F.when(F.col("at") == k, F.col("solved"))).alias("kth"))
    parts = tag_sets.select("tag_set", F.explode(F.split("tag_set", r"\|", -1)).alias("token"))
    needed = parts.join(tokens, "token").groupBy("tag_set").agg(F.max(F.coalesce("kth", F.lit(1))).alias("reached"))
    searched = parts.join(tokens, "token").join(needed, "tag_set").select(
        "tag_set", "token", "most", F.ceil(F.col("reached") / F.size(F.split("tag_set", r"\|", -1))).alias("least")
    ).where("most >= least")
    # Records are looked up by size class, so that small ones of a popular tag are never met.
    classes = F.explode(F.sequence(_bits(F.col("least")), _bits(F.col("most"))))
    large = searched.select("tag_set", "token", "least", classes.alias("class")).join(
        records.select("token", "account", "solved", _bits(F.col("solved")).alias("class")), ["token", "class"]
    )
    candidates = large.where("solved >= least").select("tag_set", "account").distinct()
    totals = candidates.join(parts, "tag_set").join(records, ["token", "account"]).groupBy("tag_set", "account").agg(F.sum("solved").alias("score"))
    best = Window.partitionBy("tag_set").orderBy(F.desc("score"), "account")
    return totals.select("*", F.row_number().over(best).alias("at")).where(F.col("at") <= k).drop("at")


def route_unanswered_questions(
    questions: DataFrame, answers: DataFrame, users: DataFrame, k: int = 5, max_year: int | None = None
) -> DataFrame:
    """Up to ``k`` accounts for each unanswered question of the latest year.

    Only accounts in ``users`` are named, and never the asker.
    """
    known = users.select(F.col("id").alias("account"))
    records = tag_records(questions, answers).join(known, "account", "left_semi")
    waiting = latest_year(questions, max_year).where((F.col("answer_count") == 0) & F.col("tags").isNotNull()).select(
        "id", F.col("owner_user_id").alias("asker"), F.array_join(F.array_sort(F.array_distinct(tag_tokens(F.col("tags")))), "|").alias("tag_set")
    ).distinct()
    # The asker may be among the best, so one more is kept.
    best = best_accounts(waiting.select("tag_set").distinct(), records, k + 1)
    offers = waiting.join(best, "tag_set").where(~F.col("account").eqNullSafe(F.col("asker")))
    ranked = Window.partitionBy("id").orderBy(F.desc("score"), "account")
    return offers.select(
        F.col("id").alias("question_id"), F.row_number().over(ranked).cast("long").alias("rank"), F.col("account").alias("answerer_id"), "score"
    ).where(F.col("rank") <= k)
