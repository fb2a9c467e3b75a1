"""Tag statistics against the tag catalog: aliases folded, unknown tokens listed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.rounding import ratio
from forumlens.functions.text import tag_tokens
from forumlens.operators.joins import lookup_join
from forumlens.operators.tags import tagged_questions


def canonical_tag_stats(
    questions: DataFrame,
    catalog: DataFrame,
    min_questions: int = 200,
    max_year: int | None = None,
) -> DataFrame:
    """Latest-year tag statistics with aliases replaced by their canonical tag.

    A question counts once per distinct canonical token.  Token occurrences are looked
    up in the alias map with the skew-safe join (a popular tag is a hot key).
    """
    tagged = tagged_questions(questions, max_year)
    occurrences = tagged.select("id", "answer_count", "accepted", F.explode("tokens").alias("token"))
    aliases = catalog.where(F.col("synonym_of").isNotNull()).select(
        F.col("tag_name").alias("alias"), F.col("synonym_of").alias("canonical")
    )
    mapped = lookup_join(occurrences, aliases, "token", "alias").select(
        "id",
        "answer_count",
        "accepted",
        F.coalesce(F.col("canonical"), F.col("token")).alias("label"),
    )
    counts = (
        mapped.distinct()
        .groupBy("label")
        .agg(
            F.count(F.lit(1)).alias("questions"),
            F.sum("answer_count").alias("total_answers"),
            F.count_if("accepted").alias("accepted_questions"),
        )
        .where(F.col("questions") >= min_questions)
    )
    names = catalog.select(F.col("tag_name").alias("_name")).distinct()
    with_flag = counts.join(names, counts["label"] == names["_name"], "left")
    return with_flag.select(
        "label",
        F.col("_name").isNotNull().alias("in_catalog"),
        "questions",
        "total_answers",
        ratio(F.col("total_answers"), F.col("questions")).alias("avg_answers_per_q"),
        ratio(F.col("accepted_questions"), F.col("questions")).alias("approved_rate"),
    )


def unknown_tag_tokens(questions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Tokens (all years) equal to no catalog tag name, with their volume and first use.

    Tokens are aggregated first (partial per task), so the anti-join to the catalog
    sees one row per distinct token and no popular token can skew it.
    """
    per_question = (
        questions.where(F.col("tags").isNotNull())
        .select("id", "creation_date", F.explode(tag_tokens(F.col("tags"))).alias("token"))
        .distinct()
    )
    per_token = per_question.groupBy("token").agg(
        F.count(F.lit(1)).alias("questions"), F.min("creation_date").alias("first_seen")
    )
    names = catalog.select(F.col("tag_name").alias("token"))
    return per_token.join(names, "token", "left_anti").orderBy("token")
