"""A small forum made up for the tests: questions, accounts and answers with odd rows.

One tag is on a third of the questions, one account gives a third of the answers, some rows
stand there several times, and some values are missing.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from forumlens import schemas
from tests.fixtures import questions_df, users_df

TAGS = ["a", "b", "c", "A", " a", "", "dbt", "python", "a.b"]
WORDS = ["How", "how", "to", "sort", "Été", "ete", "x1", "I/O", "C++", "日本", "why?"]
END = datetime(2022, 9, 25)


def _text(at: datetime | None) -> str | None:
    return None if at is None else at.isoformat(sep=" ")


def make_forum(seed: int = 1, size: int = 1500):
    """Rows of questions, accounts and answers; dates are text in the first two."""
    rng = random.Random(seed)
    users = [(i, rng.choice([None, 1, 1, 30, 400, 9000]), rng.choice([None, "2010-05-05 00:00:00", "2015-01-01 10:00:00"])) for i in range(1, 60)]
    questions, answers = [], []
    for qid in range(1, size + 1):
        posted = END - timedelta(seconds=rng.randint(0, 11 * 365 * 86_400)) if rng.random() > 0.4 else END - timedelta(seconds=rng.randint(0, 260 * 86_400))
        tags = rng.sample(TAGS, rng.randint(1, 3)) + (["hot"] if qid % 3 == 0 else [])
        tags = None if rng.random() < 0.03 else rng.choice(["python", "dbt"]) if rng.random() < 0.15 else "|".join(tags)
        asker = None if rng.random() < 0.1 else rng.randint(1, 65)
        own = []
        for n in range(rng.choice([0, 0, 1, 1, 2, 4])):
            at = posted + timedelta(seconds=rng.choice([-50, 0, 40, 3600, 86_400, 86_401, 900_000, 4_000_000]), microseconds=rng.choice([0, 0, 250_000]))
            taken = at + timedelta(seconds=rng.randint(0, 2_000_000)) if rng.random() < 0.4 else None
            own.append((qid * 10 + n, qid, None if rng.random() < 0.03 else at, rng.choice([1, None, rng.randint(1, 65)]), 1, 0, taken))
        accepted = rng.choice(own)[0] if own and rng.random() < 0.5 else None
        title = None if rng.random() < 0.03 else " ".join(rng.choice(WORDS) for _ in range(rng.randint(1, 16)))
        body = rng.choice(["<p>x</p>", "<code>y</code>", "<img src=a>", "<a href=b><code>z</code>", None])
        date = None if rng.random() < 0.01 else _text(posted)
        count = None if rng.random() < 0.02 else len(own)
        row = (qid, date, tags, title, body, count, accepted, asker, rng.randint(-2, 6), rng.randint(0, 7), rng.randint(0, 500), None)
        questions += [row] * rng.choice([1, 1, 1, 2])
        answers += [row for row in own for _ in range(rng.choice([1, 1, 1, 2]))]
    answers.append((7, 10**9, END, 1, 1, 0, END))
    rng.shuffle(questions)
    return questions, users, answers


def tables(spark, forum):
    """DataFrames of questions, accounts and answers."""
    questions, users, answers = forum
    return questions_df(spark, questions).repartition(5), users_df(spark, users), spark.createDataFrame(answers, schemas.ANSWERS).repartition(3)


def distinct_questions(forum) -> list[tuple]:
    """Distinct rows, with the date as a value."""
    return [(r[0], None if r[1] is None else datetime.fromisoformat(r[1]), *r[2:]) for r in {r[0]: r for r in forum[0]}.values()]


def write_forum(spark, folder: str, size: int = 3000) -> str:
    """The tables of a made-up forum as single Parquet files in ``folder``.

    Most tags have several hundred questions in the latest year.  Some updates and a tag catalog
    with aliases belong to it.
    """
    rng = random.Random(6)
    forum = make_forum(3, size)
    questions, users, answers = tables(spark, forum)
    updates = []
    for q in distinct_questions(forum)[::4]:
        seen = END + timedelta(hours=rng.randint(-5000, 0))
        for _ in range(rng.randint(1, 3)):
            row = (q[0], seen, rng.randint(-1, 5), rng.choice([None, q[0]]), 1, 2, rng.randint(0, 900), None, seen + timedelta(hours=rng.randint(0, 50)))
            updates += [row] * rng.choice([1, 1, 2])
            seen += timedelta(hours=rng.randint(1, 90))
    catalog = [(1, "a", END, None, None), (2, "b", END, None, None), (3, "c", END, "b", None), (4, "a.b", END, "a", "x"), (5, "hot", END, None, None)]
    written = {
        "questions": questions, "users": users, "answers": answers,
        "question_updates": spark.createDataFrame(updates, schemas.QUESTION_UPDATES),
        "tag_catalog": spark.createDataFrame(catalog, schemas.TAG_CATALOG),
    }
    for name, df in written.items():
        pq.write_table(df.toArrow(), f"{folder}/{name}.parquet")
    return folder
