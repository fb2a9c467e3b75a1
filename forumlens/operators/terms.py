"""Title words that go with a higher or lower acceptance rate.

Each word's questions are compared with all others by a two-proportion z-test.  Among many
words some differ by chance, so the Benjamini-Hochberg rule sets one cut for all of them.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlens.functions.rounding import ratio
from forumlens.operators.periods import attach_one_row, latest_year
from forumlens.operators.ranks import running_totals

WORD = r"([\p{L}\p{Nd}]+)"


@F.pandas_udf(T.DoubleType())
def two_sided_p(z: pd.Series) -> pd.Series:
    """Chance of a standard normal value at least as far from 0."""
    return z.map(lambda x: math.erfc(abs(x) / math.sqrt(2)), na_action="ignore")


def significant_at(tests: DataFrame, p: str, level: float, out: str = "significant") -> DataFrame:
    """Benjamini-Hochberg over all rows with a ``p``: ``out`` is NULL where ``p`` is."""
    values = tests.where(F.col(p).isNotNull()).groupBy(p).count()
    placed = running_totals(values, [], p, "count", "_place")
    last = attach_one_row(placed, values.agg(F.sum("count").alias("_tests"))).agg(
        F.max(F.when(F.col(p) <= F.lit(level) * F.col("_place") / F.col("_tests"), F.col(p))).alias("_cut")
    )
    found = F.when(F.col(p).isNotNull(), F.coalesce(F.col(p) <= F.col("_cut"), F.lit(False)))
    return attach_one_row(tests, last).withColumn(out, found).drop("_cut")


def title_term_effects(questions: DataFrame, min_questions: int = 200, level: float = 0.05, max_year: int | None = None) -> DataFrame:
    """Per title word of at least ``min_questions`` latest-year questions: its acceptance rate
    beside that of all other titled questions, and whether the difference is significant.

    Words are runs of letters and digits, in lower case; a question counts once for each.
    """
    titled = latest_year(questions, max_year).where(F.col("title").isNotNull()).select(
        "id", F.col("accepted_answer_id").isNotNull().alias("accepted"), F.array_distinct(F.regexp_extract_all(F.lower("title"), F.lit(WORD))).alias("words")
    ).dropDuplicates(["id"])
    totals = titled.agg(F.count(F.lit(1)).alias("all"), F.count_if("accepted").alias("all_accepted"))
    words = titled.select(F.explode("words").alias("word"), "accepted").groupBy("word").agg(
        F.count(F.lit(1)).alias("questions"), F.count_if("accepted").alias("hits")
    ).where(F.col("questions") >= min_questions)
    others, share = F.col("all") - F.col("questions"), F.col("all_accepted") / F.col("all")
    rates = attach_one_row(words, totals).select(
        "word", "questions",
        ratio(F.col("hits"), F.col("questions")).alias("accepted_rate"),
        ratio(F.col("all_accepted") - F.col("hits"), others).alias("rest_rate"),
        F.sqrt(share * (1 - share) * (1 / F.col("questions") + F.try_divide(F.lit(1.0), others))).alias("error"),
    )
    tests = rates.select("word", "questions", "accepted_rate", "rest_rate", F.try_divide(F.col("accepted_rate") - F.col("rest_rate"), F.col("error")).alias("z"))
    return significant_at(tests.withColumn("_p", two_sided_p("z")), "_p", level).drop("_p")
