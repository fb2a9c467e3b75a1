"""Per-question feature table: two outcomes and fifteen text, timing and asker properties.

Plan shape, chosen for a table whose ``body`` column dwarfs the rest:

1. the year filter is pushed into the scan as a literal timestamp range;
2. title and body are reduced to numbers (lengths, flags) in the same map stage, so the
   wide text never reaches a shuffle;
3. copies are removed on those narrow rows;
4. the asker's account is looked up with a skew-safe join (one asker may own a large
   share of all questions).

Counters (answers, acceptance, score, comments, views, favorites) are kept raw in the
narrow rows until the end, so a metric feed can replace them before the outcomes are
derived (``forumlens.operators.updates``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.functions import text
from forumlens.operators.joins import lookup_join
from forumlens.operators.periods import trailing_years

COUNTERS = [
    "answer_count",
    "accepted_answer_id",
    "score",
    "comment_count",
    "view_count",
    "favorite_count",
]

FEATURE_COLUMNS = [
    "id",
    "got_answer",
    "got_accepted",
    "title_len",
    "title_words",
    "title_has_qmark",
    "body_len",
    "has_code",
    "has_img_or_link",
    "num_tags",
    "owner_reputation",
    "owner_age_days",
    "has_registered_owner",
    "score",
    "comment_count",
    "view_count",
    "favorite_count",
    "hour_utc",
]


def question_properties(
    questions: DataFrame, max_year: int | None = None, years: int = 1, extra: list[Column] | None = None
) -> DataFrame:
    """Distinct questions of the trailing ``years`` (default: the latest year), narrowed.

    Columns: ``id, yr, creation_date, owner_user_id``, the raw counters, and the text
    properties ``title_len, title_words, title_has_qmark, body_len, has_code,
    has_img_or_link, num_tags``, then ``extra`` ones.  All but those are fixed-width, so deduplicating on the id is a
    hash aggregate, and its output is partitioned by id for a merge with the feed.
    """
    rows = trailing_years(questions, years, max_year)
    title = F.col("title")
    body = F.col("body")
    return rows.select(
        "id",
        text.year_of(F.col("creation_date")).alias("yr"),
        "creation_date",
        "owner_user_id",
        *COUNTERS,
        text.char_length(title).alias("title_len"),
        text.title_words(title).alias("title_words"),
        text.has_question_mark(title).alias("title_has_qmark"),
        text.char_length(body).alias("body_len"),
        text.has_code(body).alias("has_code"),
        text.has_img_or_link(body).alias("has_img_or_link"),
        text.num_tags(F.col("tags")).alias("num_tags"),
        *(extra or []),
    ).dropDuplicates(["id"])


def owners(users: DataFrame) -> DataFrame:
    """The account fields a question needs, keyed by ``owner_id``."""
    return users.select(
        F.col("id").alias("owner_id"),
        F.col("reputation").alias("owner_reputation"),
        F.col("creation_date").alias("owner_creation_date"),
    )


def with_owner(properties: DataFrame, users: DataFrame) -> DataFrame:
    """Properties with the owner's reputation and account date (NULL when not found)."""
    return lookup_join(properties, owners(users), "owner_user_id", "owner_id")


def finish_features(joined: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Derive outcomes and owner properties; ``keep`` columns, then the published ones in order."""
    return joined.select(
        *(keep or []),
        "id",
        (F.col("answer_count") > 0).alias("got_answer"),
        F.col("accepted_answer_id").isNotNull().alias("got_accepted"),
        "title_len",
        "title_words",
        "title_has_qmark",
        "body_len",
        "has_code",
        "has_img_or_link",
        "num_tags",
        "owner_reputation",
        F.datediff(F.to_date("creation_date"), F.to_date("owner_creation_date"))
        .cast("long")
        .alias("owner_age_days"),
        F.col("owner_user_id").isNotNull().alias("has_registered_owner"),
        "score",
        "comment_count",
        "view_count",
        "favorite_count",
        text.hour_of(F.col("creation_date")).alias("hour_utc"),
    )


def question_features(
    questions: DataFrame, users: DataFrame, max_year: int | None = None
) -> DataFrame:
    """One row per distinct latest-year question with its 17 feature columns."""
    return finish_features(with_owner(question_properties(questions, max_year), users))


def features_by_year(
    questions: DataFrame, users: DataFrame, years: int = 10, max_year: int | None = None
) -> DataFrame:
    """Feature rows of every year of the trailing window, with a ``yr`` column."""
    props = question_properties(questions, max_year, years=years)
    return finish_features(with_owner(props, users), keep=["yr"])


def questions_with_owner(questions: DataFrame, users: DataFrame) -> DataFrame:
    """Every distinct question (all years) with its asker's account fields, if any."""
    distinct_q = questions.select("id", "owner_user_id").distinct()
    found = users.select(
        F.col("id").alias("owner_id"),
        F.lit(True).alias("_found"),
        F.col("reputation").alias("owner_reputation"),
        F.col("creation_date").alias("owner_creation_date"),
    )
    joined = lookup_join(distinct_q, found, "owner_user_id", "owner_id")
    return joined.select(
        "id",
        "owner_user_id",
        F.coalesce(F.col("_found"), F.lit(False)).alias("owner_found"),
        "owner_reputation",
        "owner_creation_date",
    )


def feature_matrix(features: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """All-numeric form: outcomes as ``ans``/``acc`` and boolean features as 0/1.

    ``keys`` are extra grouping columns (such as ``yr``) carried in front.
    """
    def as_long(name: str):
        return F.col(name).cast("long")

    return features.select(
        *(keys or []),
        "id",
        as_long("got_answer").alias("ans"),
        as_long("got_accepted").alias("acc"),
        "title_len",
        "title_words",
        as_long("title_has_qmark").alias("title_has_qmark"),
        "body_len",
        as_long("has_code").alias("has_code"),
        as_long("has_img_or_link").alias("has_img_or_link"),
        "num_tags",
        "owner_reputation",
        "owner_age_days",
        as_long("has_registered_owner").alias("has_registered_owner"),
        "score",
        "comment_count",
        "view_count",
        "favorite_count",
    )
