"""Answer times, outcomes at equal age and routing against plain Python on a made-up forum."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from statistics import median

import pytest

from forumlens.operators import answers, routing
from tests.compare import assert_same_groups
from tests.forum import distinct_questions, make_forum, tables


@pytest.fixture(scope="module")
def forum():
    return make_forum()


@pytest.fixture(scope="module")
def frames(spark, forum):
    return [df.cache() for df in tables(spark, forum)]


def waits(forum, column):
    """Question id -> shortest wait for a date in ``column`` of its answers."""
    posted = {q[0]: q[1] for q in distinct_questions(forum)}
    found = defaultdict(list)
    for a in forum[2]:
        start = posted.get(a[1])
        if start is not None and a[column] is not None and a[column] >= start:
            found[a[1]].append(a[column] - start)
    return {qid: min(times) for qid, times in found.items()}


def test_answer_time_by_tag(forum, frames):
    first, groups = waits(forum, 2), defaultdict(list)
    for q in distinct_questions(forum):
        if q[1] is not None and q[1].year == 2022 and q[2] is not None:
            for token in q[2].split("|"):
                groups[token].append(first.get(q[0]))
    want = {}
    for token, times in groups.items():
        if len(times) >= 30:
            known = [t.total_seconds() for t in times if t is not None]
            soon = sum(t <= 86_400 for t in known)
            want[token] = (len(times), len(known), median(known) if known else None, soon / len(times))
    assert len(want) > 8 and want["hot"][0] > 100
    got = {r["label"]: tuple(r)[1:] for r in answers.answer_time_by_tag(frames[0], frames[2], 30).collect()}
    assert_same_groups({k: v[:4] for k, v in got.items()}, want)
    for label, row in got.items():
        assert row[4] == 1 + sum(w[2] < want[label][2] for w in want.values())


def test_tag_without_answers(spark, frames):
    found = answers.answer_time_by_tag(frames[0], frames[2].limit(0), 30).collect()
    assert found and all(tuple(r)[2:] == (0, None, 0.0, None) for r in found)


def test_outcomes_at_equal_age(forum, frames):
    answered, accepted = waits(forum, 2), waits(forum, 6)
    questions = [q for q in distinct_questions(forum) if q[1] is not None]
    end = max([q[1] for q in questions] + [a[2] for a in forum[2] if a[2] is not None])
    counts = defaultdict(lambda: [0, 0, 0])
    for q in questions:
        for days in (1, 7, 30, 365):
            age = timedelta(days=days)
            if q[1].year >= 2013 and end - q[1] >= age:
                for cohort in ["all"] + [q[2]] * (q[2] in ("python", "dbt")):
                    row = counts[cohort, q[1].year, days]
                    row[0] += 1
                    row[1] += answered.get(q[0], timedelta.max) <= age
                    row[2] += accepted.get(q[0], timedelta.max) <= age
    want = {k: (n, a / n, b / n) for k, (n, a, b) in counts.items()}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in answers.outcomes_at_equal_age(frames[0], frames[2]).collect()}
    assert_same_groups(got, want)
    assert len(want) > 60


@pytest.mark.parametrize("k", [1, 5])
def test_route_unanswered_questions(forum, frames, k):
    questions, users = distinct_questions(forum), {u[0] for u in forum[1]}
    writers = {(a[0], a[1]): a[3] for a in forum[2]}
    records = Counter()
    for q in questions:
        account = writers.get((q[6], q[0]))
        if q[2] is not None and account is not None and account != q[7]:
            records.update((token, account) for token in set(q[2].split("|")))
    want = []
    for q in questions:
        if q[1] is not None and q[1].year == 2022 and q[5] == 0 and q[2] is not None:
            scores = Counter()
            for token in set(q[2].split("|")):
                scores.update({account: n for (t, account), n in records.items() if t == token})
            ranked = sorted((-n, account) for account, n in scores.items() if account in users and account != q[7])
            want += [(q[0], at, account, -n) for at, (n, account) in enumerate(ranked[:k], 1)]
    got = [tuple(r) for r in routing.route_unanswered_questions(*(frames[i] for i in (0, 2, 1)), k).collect()]
    assert sorted(got) == sorted(want) and len(want) > 100
