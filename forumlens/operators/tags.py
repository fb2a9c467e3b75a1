"""Tag and tag-pair statistics of the latest year, and the combined tag report.

A question is a distinct id (verbatim copies count once).  Tokens are the tag string
split at every ``|`` exactly as written, and a question counts once per occurrence of a
token.  Pairs are every two token occurrences of one question with ``t1 < t2`` in
binary (code point) order; equal tokens never pair.

Plan shape: the year filter and the column pruning reach the Parquet scan (no
``body``); copies are removed on the narrow rows by a hash aggregate that already
collapses them map-side; tokens are exploded within each row (at most k(k-1)/2 pairs
for k tokens, no join); the per-tag and per-pair aggregates are partial then final, so
a tag carried by a third of all questions still sends one row per task to the shuffle.
Pairs are grouped on the two tokens and only the final rows build the text label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.functions.rounding import ratio, round_ratio
from forumlens.functions.text import tag_tokens
from forumlens.operators.periods import attach_one_row, latest_year

SINGLE = "single"
COMBO = "combo"
PAIR_JOIN = " + "


def tagged_questions(questions: DataFrame, max_year: int | None = None) -> DataFrame:
    """Distinct latest-year questions with tags: ``id, answer_count, accepted, tokens``."""
    return (
        latest_year(questions, max_year)
        .where(F.col("tags").isNotNull())
        .select(
            "id",
            "answer_count",
            F.col("accepted_answer_id").isNotNull().alias("accepted"),
            "tags",
        )
        .distinct()
        .select("id", "answer_count", "accepted", tag_tokens(F.col("tags")).alias("tokens"))
    )


def _counts(grouped) -> DataFrame:
    return grouped.agg(
        F.count(F.lit(1)).alias("questions"),
        F.sum("answer_count").alias("total_answers"),
        F.count_if("accepted").alias("accepted_questions"),
    )


def tag_counts(tagged: DataFrame) -> DataFrame:
    """Per token: ``label, questions, total_answers, accepted_questions`` (integers)."""
    occurrences = tagged.select(
        F.explode("tokens").alias("label"), "answer_count", "accepted"
    )
    return _counts(occurrences.groupBy("label"))


def pair_token_counts(tagged: DataFrame) -> DataFrame:
    """Per unordered token pair ``t1 < t2``: the integer counts (no label yet)."""
    firsts = tagged.select(F.explode("tokens").alias("t1"), "tokens", "answer_count", "accepted")
    pairs = firsts.select(
        "t1", F.explode("tokens").alias("t2"), "answer_count", "accepted"
    ).where(F.col("t1") < F.col("t2"))
    return _counts(pairs.groupBy("t1", "t2"))


def tag_pair_counts(tagged: DataFrame) -> DataFrame:
    """Per unordered token pair: ``label = t1 + ' + ' + t2`` and the same integer counts."""
    return pair_token_counts(tagged).select(
        F.concat(F.col("t1"), F.lit(PAIR_JOIN), F.col("t2")).alias("label"),
        "questions",
        "total_answers",
        "accepted_questions",
    )


def _with_rates(counts: DataFrame, grain: str, digits: bool) -> DataFrame:
    if digits:
        avg = round_ratio(F.col("total_answers"), F.col("questions"), 3)
        rate = round_ratio(F.col("accepted_questions"), F.col("questions"), 4)
    else:
        avg = ratio(F.col("total_answers"), F.col("questions"))
        rate = ratio(F.col("accepted_questions"), F.col("questions"))
    return counts.select(
        F.lit(grain).alias("grain"),
        "label",
        "questions",
        avg.alias("avg_answers_per_q"),
        "total_answers",
        rate.alias("approved_rate"),
    )


def tag_stats(
    questions: DataFrame, min_questions: int = 200, max_year: int | None = None
) -> DataFrame:
    """Per token with at least ``min_questions`` questions, unrounded rates."""
    counts = tag_counts(tagged_questions(questions, max_year))
    return _with_rates(counts.where(F.col("questions") >= min_questions), SINGLE, False)


def tag_pair_stats(
    questions: DataFrame, min_questions: int = 50, max_year: int | None = None
) -> DataFrame:
    """Per unordered token pair with at least ``min_questions`` questions, unrounded."""
    counts = tag_pair_counts(tagged_questions(questions, max_year))
    return _with_rates(counts.where(F.col("questions") >= min_questions), COMBO, False)


def tag_pair_lift(
    questions: DataFrame, min_pair: int = 50, max_year: int | None = None
) -> DataFrame:
    """How much more often two tags are used together than their own volumes predict.

    ``lift = pair_questions * tagged_questions / (t1_questions * t2_questions)``, where
    the counts are of distinct latest-year tagged questions carrying the pair, the whole
    population, and each tag (a question counts once per tag here, however often it
    repeats the token).  A lift near 1 means two popular tags that merely co-occur; a
    large lift means tags that belong together.  The single-tag counts are one row per
    tag, joined to the pairs by the two tokens.
    """
    tagged = tagged_questions(questions, max_year)
    distinct_tokens = tagged.select("id", F.array_distinct("tokens").alias("tokens"))
    population = distinct_tokens.agg(F.count(F.lit(1)).alias("_population"))
    per_tag = distinct_tokens.select(F.explode("tokens").alias("tag")).groupBy("tag").agg(
        F.count(F.lit(1)).alias("tag_questions")
    )
    firsts = distinct_tokens.select("id", F.explode("tokens").alias("t1"), "tokens")
    pairs = (
        firsts.select("t1", F.explode("tokens").alias("t2"))
        .where(F.col("t1") < F.col("t2"))
        .groupBy("t1", "t2")
        .agg(F.count(F.lit(1)).alias("questions"))
        .where(F.col("questions") >= min_pair)
    )
    left = per_tag.select(F.col("tag").alias("t1"), F.col("tag_questions").alias("t1_questions"))
    right = per_tag.select(F.col("tag").alias("t2"), F.col("tag_questions").alias("t2_questions"))
    joined = attach_one_row(pairs.join(left, "t1").join(right, "t2"), population)
    lift = (F.col("questions") * F.col("_population")).cast("double") / (
        F.col("t1_questions").cast("double") * F.col("t2_questions").cast("double")
    )
    return joined.select(
        F.concat(F.col("t1"), F.lit(PAIR_JOIN), F.col("t2")).alias("label"),
        "questions",
        "t1_questions",
        "t2_questions",
        F.col("_population").alias("tagged_questions"),
        lift.alias("lift"),
    ).orderBy(F.col("lift").desc(), F.col("label").asc())


def report_order() -> list[Column]:
    return [
        F.col("approved_rate").desc_nulls_last(),
        F.col("avg_answers_per_q").desc_nulls_last(),
        F.col("grain").asc(),
        F.col("label").asc(),
    ]


def tag_report(
    questions: DataFrame,
    min_single: int = 200,
    min_pair: int = 50,
    max_year: int | None = None,
    rounded: bool = True,
) -> DataFrame:
    """Single tags and tag pairs in one ranking; rates rounded to 3 and 4 places unless
    ``rounded`` is false."""
    tagged = tagged_questions(questions, max_year)
    singles = tag_counts(tagged).where(F.col("questions") >= min_single)
    pairs = tag_pair_counts(tagged).where(F.col("questions") >= min_pair)
    return (
        _with_rates(singles, SINGLE, rounded)
        .unionByName(_with_rates(pairs, COMBO, rounded))
        .orderBy(*report_order())
    )


def questions_with_tag(questions: DataFrame, tag: str = "dbt") -> DataFrame:
    """Rows with ``tag`` as a whole token of their tags (never a substring); a filter."""
    return questions.where(F.array_contains(tag_tokens(F.col("tags")), F.lit(tag)))


def sole_tag_questions(questions: DataFrame, tags=("python", "dbt")) -> DataFrame:
    """Rows whose whole tag string is exactly one of ``tags``; a filter."""
    return questions.where(F.col("tags").isin(list(tags)))
