"""Asker queries stay exact when one asker owns a third of all questions.

The rows are made up for the test: a hot asker, verbatim copies, questions without an
asker or a posting date, and askers with no account or no account date.  Results are
compared with a brute-force pandas computation over the same rows.
"""

from __future__ import annotations

import random
from datetime import datetime

import pandas as pd
import pytest

from forumlens.operators import integrity
from tests.fixtures import questions_df, users_df

HOT = 7


def _rows():
    rng = random.Random(11)
    rows = []
    for qid in range(1, 1201):
        owner = HOT if qid % 3 == 0 else rng.choice([None, 1, 2, 3, 4, 5, 6, 8, 9, 404])
        posted = None if qid % 97 == 0 else f"{rng.randint(2015, 2022)}-0{rng.randint(1, 9)}-15 12:00:00"
        accepted = qid if rng.random() < 0.4 else None
        row = (qid, posted, "t", "t", "x", rng.randint(0, 3), accepted, owner, 0, 0, 1, None)
        rows.append(row)
        if qid % 10 == 0:
            rows.append(row)
    return rows


# Asker 404 has no account; asker 9's account has no creation date.
USERS = [(i, 10 * i, f"{2010 + i}-01-01 00:00:00") for i in (1, 2, 3, 4, 5, 6, 7, 8)] + [(9, 1, None)]


def _brute_force(rows):
    q = pd.DataFrame(
        [(r[0], r[1], r[6], r[7]) for r in rows], columns=["id", "posted", "accepted", "owner"]
    ).drop_duplicates()
    q = q[q["owner"].notna()]
    created = {i: (None if c is None else datetime.fromisoformat(c).year) for i, _, c in USERS}
    cohorts = {}
    for owner, g in q.groupby("owner"):
        years = {int(p[:4]) for p in g["posted"] if p is not None}
        cohort = created.get(int(owner))
        c = cohorts.setdefault(cohort, [0, 0, 0, 0])
        c[0] += 1
        c[1] += int(len(years) > 1)
        c[2] += len(g)
        c[3] += int(g["accepted"].notna().sum())
    return {k: (a, r, r / a, n, acc / n) for k, (a, r, n, acc) in cohorts.items()}


@pytest.fixture(scope="module")
def tables(spark):
    rows = _rows()
    return rows, questions_df(spark, rows), users_df(spark, USERS)


def test_retention_with_a_hot_asker(tables):
    rows, q, u = tables
    got = {r["account_year"]: tuple(r)[1:] for r in integrity.asker_retention_by_cohort(q, u).collect()}
    want = _brute_force(rows)
    assert set(got) == set(want)
    for cohort, (askers, returning, rate, n, acc_rate) in want.items():
        assert got[cohort][:2] == (askers, returning)
        assert got[cohort][2] == pytest.approx(rate)
        assert got[cohort][3] == n
        assert got[cohort][4] == pytest.approx(acc_rate)


def test_hot_asker_counted_once_per_question(tables):
    rows, q, u = tables
    hot = [r for r in integrity.asker_stats(q, u).collect() if r["owner_user_id"] == HOT]
    assert len(hot) == 1
    assert hot[0]["questions"] == len({r[0] for r in rows if r[7] == HOT})
