"""Features, correlations and bucket rates against plain Python over the same tables."""

from __future__ import annotations

import math
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from forumlens.operators.correlations import FEATURES
from forumlens.plans import feature_jobs
from tests.compare import assert_same_groups, values_equal

SINGLE = ["has_code", "num_tags", "title_words", "owner_reputation", "hour_utc", "score", "comment_count"]
LOWEST = {
    "title_words": [(-1, "1: <6"), (6, "2: 6-9"), (10, "3: 10-13"), (14, "4: 14+")],
    "owner_reputation": [(-1, "1: new (<=1)"), (2, "2: 1-50"), (51, "3: 51-500"), (501, "4: 501-5k"), (5001, "5: 5k+")],
    "score": [(-(10**9), "0: negative"), (0, "1: zero"), (1, "2: one"), (2, "3: 2-3"), (4, "4: 4+")],
    "comment_count": [(0, "0"), (1, "1: 1-2"), (3, "2: 3-5"), (6, "3: 6+")],
}
OTHERWISE = {"title_words": "4: 14+", "owner_reputation": "0: unregistered", "score": "4: 4+", "comment_count": "3: 6+"}


def question_rows(folder):
    """One dictionary of features per distinct question, all years."""
    users = {u["id"]: u for u in pq.read_table(f"{folder}/users.parquet").to_pylist()}
    found = {}
    for q in pq.read_table(f"{folder}/questions.parquet").to_pylist():
        title, body, posted = q["title"], q["body"], q["creation_date"]
        owner = users.get(q["owner_user_id"], {"reputation": None, "creation_date": None})
        if posted is None:
            continue
        known = lambda value, make: None if value is None else make(value)
        found[q["id"]] = {
            "yr": posted.year,
            "id": q["id"],
            "got_answer": known(q["answer_count"], lambda n: n > 0),
            "got_accepted": q["accepted_answer_id"] is not None,
            "title_len": known(title, len),
            "title_words": known(title, lambda t: len(t.strip(" ").split(" "))),
            "title_has_qmark": known(title, lambda t: "?" in t),
            "body_len": known(body, len),
            "has_code": known(body, lambda t: "<code>" in t),
            "has_img_or_link": known(body, lambda t: re.search(r"<(img|a)(?![A-Za-z0-9_])", t) is not None),
            "num_tags": known(q["tags"], lambda t: t.count("|") + 1),
            "owner_reputation": owner["reputation"],
            "owner_age_days": known(owner["creation_date"], lambda made: (posted.date() - made.date()).days),
            "has_registered_owner": q["owner_user_id"] is not None,
            **{c: q[c] for c in ("score", "comment_count", "view_count", "favorite_count")},
            "hour_utc": posted.hour,
        }
    return list(found.values())


def pearson(rows, feature, outcome):
    pairs = [(int(r[feature]), int(r[outcome])) for r in rows if r[feature] is not None and r[outcome] is not None]
    n, sx, sy = len(pairs), sum(x for x, _ in pairs), sum(y for _, y in pairs)
    sxx, syy, sxy = (sum(a * b for a, b in z) for z in ([(x, x) for x, _ in pairs], [(y, y) for _, y in pairs], pairs))
    spread = (n * sxx - sx * sx) * (n * syy - sy * sy)
    return n, (n * sxy - sx * sy) / math.sqrt(spread) if spread else None


def bucket(dimension, value):
    if dimension in LOWEST:
        return OTHERWISE[dimension] if value is None else [label for least, label in LOWEST[dimension] if value >= least][-1]
    if value is None:
        return None
    return {"has_code": str(value).lower(), "num_tags": str(min(5, value)), "hour_utc": f"{value:02}"}[dimension]


def rates(rows):
    """Number of rows and the shares answered and accepted, among those where it is known."""
    known = [[r[c] for r in rows if r[c] is not None] for c in ("got_answer", "got_accepted")]
    return len(rows), *(sum(k) / len(k) if k else None for k in known)


def near(value, digits):
    """A value as given rounded to ``digits``: within half a step of ``value``."""
    return None if value is None else pytest.approx(value, abs=0.5000001 * 10**-digits)


@pytest.fixture(scope="module", params=["odd", "forum_dir"])
def tables(request):
    folder = request.getfixturevalue(request.param)
    rows = question_rows(folder)
    latest = max(r["yr"] for r in rows)
    return folder, rows, [r for r in rows if r["yr"] == latest]


@pytest.mark.parametrize("run", [feature_jobs.run_question_features, feature_jobs.run_materialize_features])
def test_question_features(spark, tables, run):
    folder, _, latest = tables
    got = run(spark, folder)
    want = {r["id"]: tuple(r[c] for c in got.columns) for r in latest}
    assert len(got.columns) == 18 and len(want) > 20
    rows = got.collect()
    assert len(rows) == len(want) and {r["id"]: tuple(r) for r in rows} == want


def test_feature_matrix(spark, tables):
    folder, _, latest = tables
    got = feature_jobs.run_feature_matrix(spark, folder)
    source = {"ans": "got_answer", "acc": "got_accepted"}
    number = lambda v: None if v is None else int(v)
    assert got.columns == ["id", "ans", "acc", *FEATURES]
    assert {tuple(r) for r in got.collect()} == {tuple(number(r[source.get(c, c)]) for c in got.columns) for r in latest}


def test_correlations(spark, tables):
    folder, rows, latest = tables
    want = {f: (pearson(latest, f, "got_answer"), pearson(latest, f, "got_accepted")) for f in FEATURES}
    wide = feature_jobs.run_correlations_wide(spark, folder).first()
    assert len(wide) == 28
    for feature, (answer, accepted) in want.items():
        assert values_equal(wide[f"{feature}__a"], answer[1]) and values_equal(wide[f"{feature}__c"], accepted[1])
    report = feature_jobs.run_feature_correlations(spark, folder).collect()
    assert {r["feature"] for r in report} == {f for f, (a, b) in want.items() if (a[1], b[1]) != (None, None)}
    for row in report:
        assert tuple(row)[1:] == tuple(near(r, 4) for _, r in want[row["feature"]])
    top = feature_jobs.run_top_correlations(spark, folder).collect()
    strengths = [(-abs(r["corr_with_accepted"]), r["feature"]) for r in report if r["corr_with_accepted"] is not None]
    assert [r["feature"] for r in top] == [f for _, f in sorted(strengths)[:4]] and [r["rank"] for r in top] == [1, 2, 3, 4]
    for row in feature_jobs.run_correlation_significance(spark, folder).collect():
        n, r = want[row["feature"]][row["outcome"] != "answer"]
        t = None if r is None or abs(r) >= 1 or n < 3 else r * math.sqrt((n - 2) / (1 - r * r))
        assert row["n"] == n and values_equal(row["r"], r) and values_equal(row["t"], t)
        assert row["significant"] == (None if t is None else abs(t) > 1.959964)
    for row in feature_jobs.run_feature_correlations_by_year(spark, folder).collect():
        of_year = [r for r in rows if r["yr"] == row["yr"]]
        values = [pearson(of_year, row["feature"], outcome)[1] for outcome in ("got_answer", "got_accepted")]
        assert [row["corr_with_answer"], row["corr_with_accepted"]] == [near(v, 4) for v in values]


@pytest.mark.parametrize("dimension", SINGLE)
def test_breakdowns(spark, tables, dimension):
    folder, _, latest = tables
    groups = defaultdict(list)
    for r in latest:
        groups[bucket(dimension, r[dimension])].append(r)
    got = {r["bucket"]: tuple(r)[2:] for r in getattr(feature_jobs, f"run_breakdown_{dimension}")(spark, folder).collect()}
    assert got.keys() == groups.keys()
    for label, rows in groups.items():
        n, *shares = rates(rows)
        assert got[label] == (n, *(near(s, 3) for s in shares))


def test_rates_of_all_and_of_pairs(spark, tables):
    folder, _, latest = tables
    assert_same_groups({0: tuple(feature_jobs.run_baseline_rates(spark, folder).first())}, {0: rates(latest)})
    groups, codes = defaultdict(list), defaultdict(list)
    for r in latest:
        code = bucket("has_code", r["has_code"])
        codes[code].append(r)
        groups[code, bucket("owner_reputation", r["owner_reputation"])].append(r)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in feature_jobs.run_breakdown_code_by_reputation(spark, folder).collect()}
    assert got == {k: (len(rows), *(near(s, 3) for s in rates(rows)[1:])) for k, rows in groups.items()}
    base = rates(codes["false"])[1:]
    lifts = {}
    for code, rows in codes.items():
        n, *shares = rates(rows)
        lifts[code] = (n, *shares, *(x for s, b in zip(shares, base) for x in (s - b, s / b if b else None)))
    assert_same_groups({r["bucket"]: tuple(r)[2:] for r in feature_jobs.run_bucket_lift(spark, folder).collect()}, lifts)
