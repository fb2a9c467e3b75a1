"""Tag and tag-pair counts stay exact when one tag sits on a third of all questions.

The rows are made up for the test: a hot tag, verbatim copies, odd tokens (upper case,
padding, an empty token, a repeated token), NULL tags and answer counts, and an earlier
year that must not count.  Results are compared with a brute-force pandas computation.
"""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from forumlens.operators import tags
from tests.fixtures import questions_df

TAG_LISTS = ["a", "b|c", "a|b", "c|Hot", " hot|a", "a||b", "c|c", None, "b|a|c"]


def _rows():
    rng = random.Random(5)
    rows = []
    for qid in range(1, 1201):
        listed = rng.choice(TAG_LISTS)
        if qid % 3 == 0:
            listed = "hot" if listed is None else listed + "|hot"
        year = 2021 if qid % 13 == 0 else 2022
        answers = None if qid % 29 == 0 else rng.randint(0, 4)
        accepted = qid if rng.random() < 0.3 else None
        row = (qid, f"{year}-05-01 08:00:00", listed, "t", "x", answers, accepted, 1, 0, 0, 1, None)
        rows.append(row)
        if qid % 7 == 0:
            rows.append(row)
    return rows


def _brute_force(rows, pairs: bool):
    seen = {}
    for r in rows:
        if r[1].startswith("2022") and r[2] is not None:
            seen[r[0]] = r
    counts = defaultdict(lambda: [0, None, 0])
    for r in seen.values():
        tokens = r[2].split("|")
        if pairs:
            keys = [f"{x} + {y}" for x in tokens for y in tokens if x < y]
        else:
            keys = tokens
        for k in keys:
            c = counts[k]
            c[0] += 1
            if r[5] is not None:
                c[1] = (c[1] or 0) + r[5]
            c[2] += int(r[6] is not None)
    return {k: (n, total, None if total is None else total / n, acc / n) for k, (n, total, acc) in counts.items()}


@pytest.fixture(scope="module")
def rows_and_df(spark):
    rows = _rows()
    return rows, questions_df(spark, rows)


@pytest.mark.parametrize("pairs", [False, True])
def test_counts_with_a_hot_tag(rows_and_df, pairs):
    rows, q = rows_and_df
    stats = tags.tag_pair_stats(q, 1, 2022) if pairs else tags.tag_stats(q, 1, 2022)
    got = {r["label"]: r for r in stats.collect()}
    want = _brute_force(rows, pairs)
    assert set(got) == set(want)
    for label, (n, total, avg, rate) in want.items():
        row = got[label]
        assert (row["questions"], row["total_answers"]) == (n, total)
        assert row["avg_answers_per_q"] == pytest.approx(avg)
        assert row["approved_rate"] == pytest.approx(rate)
    if not pairs:
        latest = {r[0] for r in rows if r[1].startswith("2022")}
        assert got["hot"]["questions"] >= 0.3 * len(latest)
