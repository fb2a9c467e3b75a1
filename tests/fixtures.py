"""A ten-row question table and a four-row account table covering the edge cases.

Rows are made up for the tests: a double space in a title, an untagged and untitled
question, a tag that contains another tag as a substring, six tags on one question,
a NULL answer count, an owner missing from the accounts, and years on both sides of
the ten-year window.
"""

from __future__ import annotations

from datetime import datetime

from forumlens import schemas

QUESTION_ROWS = [
    (1, "2022-01-02 00:01:00", "python", "How to sort?", "<code>x</code>", 2, 101, 1, -1, 0, 10, None),
    (2, "2022-03-01 07:00:00", "python|dbt", "a  b c d e", "<a href=x>", 1, None, 2, 0, 2, 20, 1),
    (3, "2022-03-01 23:00:00", "dbt|python|sql", "t", "<abbr>", 0, None, 3, 1, 3, 30, None),
    (4, "2022-06-01 07:30:00", "mdbtable", "t", "<code class=x>", None, None, 99, 3, 5, 40, None),
    (5, "2022-06-02 12:00:00", None, None, None, 1, 105, None, None, None, 50, None),
    (6, "2022-12-31 23:59:00", "a|b|c|d|e|f", "t", "<img src=x><code>y</code>", 3, 106, 4, 4, 6, 60, 1),
    (7, "2020-05-05 10:00:00", "python", "t", "x", 1, None, 2, 0, 0, 1, None),
    (8, "2013-01-01 00:00:00", "python", "t", "x", 4, 108, None, 0, 0, 1, None),
    (9, "2012-12-31 23:59:00", "python", "t", "x", 9, 109, None, 0, 0, 1, None),
    (10, "2021-05-05 10:00:00", "dbt", "t", "x", 0, None, 2, 0, 0, 1, None),
]

USER_ROWS = [
    (1, 1, "2022-01-01 23:59:00"),
    (2, 50, "2020-01-01 00:00:00"),
    (3, 51, "2020-01-01 00:00:00"),
    (4, 5001, "2020-01-01 00:00:00"),
]


def ts(text: str | None):
    return None if text is None else datetime.fromisoformat(text)


def questions_df(spark, rows=QUESTION_ROWS):
    data = [(r[0], ts(r[1]), *r[2:]) for r in rows]
    return spark.createDataFrame(data, schemas.QUESTIONS)


def users_df(spark, rows=USER_ROWS):
    data = [(i, f"user {i}", rep, ts(created), ts(created), None, 0, 0) for i, rep, created in rows]
    return spark.createDataFrame(data, schemas.USERS)
