"""Declared schemas of the input tables and of the published reports.

Inputs are read with these schemas and checked against the files' own schemas, so a
missing column or a changed type fails the load instead of silently producing NULLs.
Timestamps are wall-clock UTC values without a zone (``timestamp_ntz``), which keeps
``year`` and ``hour`` independent of the session time zone.
"""

from pyspark.sql import types as T


def _schema(ddl: str) -> T.StructType:
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


_TYPES = {
    "bigint": T.LongType(),
    "string": T.StringType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "date": T.DateType(),
}

QUESTIONS = _schema(
    "id bigint, creation_date timestamp_ntz, tags string, title string, body string, "
    "answer_count bigint, accepted_answer_id bigint, owner_user_id bigint, score bigint, "
    "comment_count bigint, view_count bigint, favorite_count bigint"
)

USERS = _schema(
    "id bigint, display_name string, reputation bigint, creation_date timestamp_ntz, "
    "last_access_date timestamp_ntz, location string, up_votes bigint, down_votes bigint"
)

QUESTION_UPDATES = _schema(
    "question_id bigint, observed_at timestamp_ntz, answer_count bigint, "
    "accepted_answer_id bigint, score bigint, comment_count bigint, view_count bigint, "
    "favorite_count bigint, ingested_at timestamp_ntz"
)

ANSWERS = _schema(
    "id bigint, question_id bigint, creation_date timestamp_ntz, owner_user_id bigint, "
    "score bigint, comment_count bigint, accepted_at timestamp_ntz"
)

TAG_CATALOG = _schema(
    "tag_id bigint, tag_name string, created_at timestamp_ntz, synonym_of string, excerpt string"
)

INPUTS = {
    "questions": QUESTIONS,
    "users": USERS,
    "question_updates": QUESTION_UPDATES,
    "answers": ANSWERS,
    "tag_catalog": TAG_CATALOG,
}

# Report schemas, in published column order.
TAG_REPORT = _schema(
    "grain string, label string, questions bigint, avg_answers_per_q double, "
    "total_answers bigint, approved_rate double"
)
COHORT_YOY = _schema(
    "tag string, yr bigint, questions bigint, answers_per_question double, "
    "approved_rate double, apq_yoy_delta double, approved_yoy_delta double"
)
FEATURE_CORRELATIONS = _schema("feature string, corr_with_answer double, corr_with_accepted double")
FEATURE_BREAKDOWNS = _schema(
    "dimension string, bucket string, n bigint, answer_rate double, accepted_rate double"
)
QUESTION_FEATURES = _schema(
    "id bigint, got_answer boolean, got_accepted boolean, title_len bigint, title_words bigint, "
    "title_has_qmark boolean, body_len bigint, has_code boolean, has_img_or_link boolean, "
    "num_tags bigint, owner_reputation bigint, owner_age_days bigint, "
    "has_registered_owner boolean, score bigint, comment_count bigint, view_count bigint, "
    "favorite_count bigint, hour_utc bigint"
)

REPORTS = {
    "tag_report": TAG_REPORT,
    "cohort_yoy": COHORT_YOY,
    "feature_correlations": FEATURE_CORRELATIONS,
    "feature_breakdowns": FEATURE_BREAKDOWNS,
}
