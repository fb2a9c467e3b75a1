"""Bucket rules of the breakdown report.

Each dimension maps one feature column to a text label; the first matching rule wins
and the labels' prefixes make them sort in rule order.  NULL handling differs by
dimension on purpose: a NULL title length, score or comment count falls to the last
rule, a missing reputation is its own first bucket, and a NULL code flag or tag
count stays a NULL label.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def ordered_buckets(
    value: Column,
    rules: list[tuple[str, int, str]],
    otherwise: str,
    null_label: str | None = None,
) -> Column:
    """Label ``value`` by the first rule ``(op, bound, label)`` it satisfies."""
    ops = {
        "<": lambda v, b: v < b,
        "<=": lambda v, b: v <= b,
        "=": lambda v, b: v == b,
    }
    expr = None
    if null_label is not None:
        expr = F.when(value.isNull(), F.lit(null_label))
    for op, bound, label in rules:
        cond = ops[op](value, F.lit(bound))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise))


# Published bucket labels, in rule order: (comparison, bound, label), then the
# label for everything else.
TITLE_WORDS_RULES = [("<", 6, "1: <6"), ("<", 10, "2: 6-9"), ("<", 14, "3: 10-13")]
TITLE_WORDS_OTHER = "4: 14+"
REPUTATION_NULL = "0: unregistered"
REPUTATION_RULES = [
    ("<=", 1, "1: new (<=1)"),
    ("<=", 50, "2: 1-50"),
    ("<=", 500, "3: 51-500"),
    ("<=", 5000, "4: 501-5k"),
]
REPUTATION_OTHER = "5: 5k+"
SCORE_RULES = [("<", 0, "0: negative"), ("=", 0, "1: zero"), ("=", 1, "2: one"), ("<=", 3, "3: 2-3")]
SCORE_OTHER = "4: 4+"
COMMENT_RULES = [("=", 0, "0"), ("<=", 2, "1: 1-2"), ("<=", 5, "2: 3-5")]
COMMENT_OTHER = "3: 6+"
TAG_COUNT_CAP = 5


def has_code_bucket(has_code: Column) -> Column:
    return has_code.cast("string")


def num_tags_bucket(num_tags: Column) -> Column:
    return F.when(num_tags >= TAG_COUNT_CAP, F.lit(str(TAG_COUNT_CAP))).otherwise(
        num_tags.cast("string")
    )


def title_words_bucket(title_words: Column) -> Column:
    return ordered_buckets(title_words, TITLE_WORDS_RULES, TITLE_WORDS_OTHER)


def reputation_bucket(reputation: Column) -> Column:
    return ordered_buckets(reputation, REPUTATION_RULES, REPUTATION_OTHER, REPUTATION_NULL)


def hour_bucket(hour: Column) -> Column:
    return F.lpad(hour.cast("string"), 2, "0")


def score_bucket(score: Column) -> Column:
    return ordered_buckets(score, SCORE_RULES, SCORE_OTHER)


def comment_count_bucket(comment_count: Column) -> Column:
    return ordered_buckets(comment_count, COMMENT_RULES, COMMENT_OTHER)


# The seven breakdown dimensions: name -> (feature column, labelling rule).
DIMENSIONS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "has_code": ("has_code", has_code_bucket),
    "num_tags": ("num_tags", num_tags_bucket),
    "title_words": ("title_words", title_words_bucket),
    "owner_reputation": ("owner_reputation", reputation_bucket),
    "hour_utc": ("hour_utc", hour_bucket),
    "score": ("score", score_bucket),
    "comment_count": ("comment_count", comment_count_bucket),
}


def bucket_of(dimension: str) -> Column:
    column, rule = DIMENSIONS[dimension]
    return rule(F.col(column))
