"""Boards of tags and tag pairs against plain Python on a made-up forum."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

import pytest

from forumlens.operators import summaries, tags
from tests.forum import distinct_questions, make_forum, tables

FLOOR = 30


@pytest.fixture(scope="module")
def forum():
    return make_forum(5, 2000)


def volumes(forum, pairs):
    """Label -> questions, answers and accepted questions of the latest year."""
    found = defaultdict(lambda: [0, 0, 0])
    for q in distinct_questions(forum):
        if q[1] is not None and q[1].year == 2022 and q[2] is not None:
            tokens = q[2].split("|")
            labels = [" + ".join(sorted(p)) for p in combinations(tokens, 2) if p[0] != p[1]] if pairs else tokens
            for label in labels:
                row = found[label]
                row[0], row[1], row[2] = row[0] + 1, row[1] + (q[5] or 0), row[2] + (q[6] is not None)
    return {label: row for label, row in found.items() if row[0] >= FLOOR}


def share(n, of, digits):
    return float((Decimal(n) / Decimal(of)).quantize(Decimal(1).scaleb(-digits), ROUND_HALF_UP))


@pytest.mark.parametrize("pairs", [False, True])
def test_boards(spark, forum, pairs):
    tagged = tags.tagged_questions(tables(spark, forum)[0], 2022)
    counts = (tags.tag_pair_counts if pairs else tags.tag_counts)(tagged).where(f"questions >= {FLOOR}")
    known = volumes(forum, pairs)
    want = []
    for metric, column, digits in (("approved_rate", 2, 4), ("avg_answers_per_q", 1, 3)):
        values = {label: share(row[column], row[0], digits) for label, row in known.items()}
        for direction, sign in (("bottom", 1), ("top", -1)):
            board = sorted(values, key=lambda label: (sign * values[label], label.encode()))[:5]
            want += [(metric, direction, at, label, known[label][0], values[label]) for at, label in enumerate(board, 1)]
    assert len(want) == 20
    assert sorted(tuple(r) for r in summaries.leaderboards(counts, 5).collect()) == sorted(want)
    leaders = sorted(known, key=lambda label: (-known[label][1], label.encode()))[:5]
    want = [(at, label, known[label][1], known[label][0], share(known[label][2], known[label][0], 4)) for at, label in enumerate(leaders, 1)]
    assert [tuple(r) for r in summaries.volume_leaders(counts, 5).collect()] == want
