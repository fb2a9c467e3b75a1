"""Expected results on the ten-row fixture (one case per row of the rules)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from forumlens.operators import breakdowns, cohorts, correlations, features, integrity, tags
from tests.fixtures import QUESTION_ROWS, questions_df, users_df


@pytest.fixture(scope="module")
def q(spark):
    return questions_df(spark)


@pytest.fixture(scope="module")
def feats(spark, q):
    return features.question_features(q, users_df(spark)).cache()


def rows_by(df, *key):
    return {tuple(r[k] for k in key): r for r in df.collect()}


def test_tag_report_floors_of_one(q):
    report = tags.tag_report(q, min_single=1, min_pair=1)
    rows = rows_by(report, "grain", "label")
    assert sum(1 for g, _ in rows if g == "single") == 10
    assert sum(1 for g, _ in rows if g == "combo") == 18
    assert tuple(rows[("single", "python")])[2:] == (3, 1.0, 3, 0.3333)
    assert tuple(rows[("single", "mdbtable")])[2:] == (1, None, None, 0.0)
    assert tuple(rows[("combo", "dbt + python")])[2:] == (2, 0.5, 1, 0.0)


def test_tag_report_floors_are_inclusive(q):
    report = tags.tag_report(q, min_single=2, min_pair=2)
    assert {r["label"] for r in report.collect()} == {"python", "dbt", "dbt + python"}


def test_tag_report_is_sorted(q):
    labels = [(r["approved_rate"], r["avg_answers_per_q"]) for r in tags.tag_report(q, 1, 1).collect()]
    keyed = [(-(a if a is not None else -1), -(b if b is not None else -1)) for a, b in labels]
    assert keyed == sorted(keyed)


def test_whole_token_match_only(q):
    ids = sorted(r["id"] for r in tags.questions_with_tag(q, "dbt").collect())
    assert ids == [2, 3, 10]


def test_cohort_yoy(q):
    rows = rows_by(cohorts.cohort_yoy(q, ("python", "dbt"), 10), "tag", "yr")
    assert len(rows) == 4
    assert tuple(rows[("dbt", 2021)])[2:] == (1, 0.0, 0.0, None, None)
    assert tuple(rows[("python", 2013)])[2:] == (1, 4.0, 1.0, None, None)
    assert tuple(rows[("python", 2020)])[2:] == (1, 1.0, 0.0, -3.0, -1.0)
    assert tuple(rows[("python", 2022)])[2:] == (1, 2.0, 1.0, 1.0, 1.0)


def test_question_features(feats):
    rows = rows_by(feats, "id")
    assert sorted(rows) == [(i,) for i in range(1, 7)]
    assert rows[(1,)]["owner_age_days"] == 1
    assert rows[(2,)]["title_words"] == 6
    assert {i for (i,), r in rows.items() if r["has_code"]} == {1, 6}
    assert {i for (i,), r in rows.items() if r["has_img_or_link"]} == {2, 6}
    assert rows[(5,)]["num_tags"] is None and rows[(6,)]["num_tags"] == 6
    assert rows[(4,)]["owner_reputation"] is None and rows[(4,)]["has_registered_owner"]


def test_breakdowns(feats):
    rows = rows_by(breakdowns.feature_breakdowns(feats), "dimension", "bucket")
    assert tuple(rows[("has_code", "false")])[2:] == (3, 0.5, 0.0)
    assert tuple(rows[("num_tags", None)])[2:] == (1, 1.0, 1.0)
    assert tuple(rows[("num_tags", "5")])[2:] == (1, 1.0, 1.0)
    assert tuple(rows[("score", "4: 4+")])[2:] == (2, 1.0, 1.0)
    assert tuple(rows[("owner_reputation", "0: unregistered")])[2:] == (2, 1.0, 0.5)
    per_dimension = {}
    for (dim, _), r in rows.items():
        per_dimension[dim] = per_dimension.get(dim, 0) + r["n"]
    assert set(per_dimension.values()) == {6}


def test_correlations(feats):
    rows = rows_by(correlations.feature_correlations(feats), "feature")
    assert len(rows) == 13
    assert tuple(rows[("has_code",)])[1:] == (0.5774, 1.0)
    assert ("favorite_count",) not in rows


def test_breakdown_bucket_boundaries(spark):
    values = [-1, 0, 1, 2, 3, 4, 5, 6, 9, 10, 13, 14, 50, 51, 500, 501, 5000, 5001, None]
    df = spark.createDataFrame(
        [(v, v, v, v, v) for v in values],
        "title_words bigint, owner_reputation bigint, score bigint, comment_count bigint, num_tags bigint",
    )
    from forumlens.functions.buckets import bucket_of

    got = df.select(*[bucket_of(d).alias(d) for d in ("title_words", "owner_reputation", "score", "comment_count", "num_tags")]).collect()
    by_value = dict(zip(values, got))
    assert by_value[5]["title_words"] == "1: <6" and by_value[6]["title_words"] == "2: 6-9"
    assert by_value[13]["title_words"] == "3: 10-13" and by_value[14]["title_words"] == "4: 14+"
    assert by_value[None]["title_words"] == "4: 14+"
    assert by_value[1]["owner_reputation"] == "1: new (<=1)" and by_value[2]["owner_reputation"] == "2: 1-50"
    assert by_value[50]["owner_reputation"] == "2: 1-50" and by_value[51]["owner_reputation"] == "3: 51-500"
    assert by_value[5000]["owner_reputation"] == "4: 501-5k" and by_value[5001]["owner_reputation"] == "5: 5k+"
    assert by_value[None]["owner_reputation"] == "0: unregistered"
    assert by_value[-1]["score"] == "0: negative" and by_value[0]["score"] == "1: zero"
    assert by_value[1]["score"] == "2: one" and by_value[3]["score"] == "3: 2-3" and by_value[4]["score"] == "4: 4+"
    assert by_value[None]["score"] == "4: 4+"
    assert by_value[0]["comment_count"] == "0" and by_value[2]["comment_count"] == "1: 1-2"
    assert by_value[5]["comment_count"] == "2: 3-5" and by_value[6]["comment_count"] == "3: 6+"
    assert by_value[None]["comment_count"] == "3: 6+"
    assert by_value[4]["num_tags"] == "4" and by_value[5]["num_tags"] == "5" and by_value[9]["num_tags"] == "5"
    assert by_value[None]["num_tags"] is None


def test_lazy_and_resolved_year_agree(q):
    lazy = sorted(tuple(r) for r in tags.tag_report(q, 1, 1).collect())
    resolved = sorted(tuple(r) for r in tags.tag_report(q, 1, 1, max_year=2022).collect())
    assert lazy == resolved


def test_result_independent_of_partitioning(spark, q):
    base = sorted(tuple(r) for r in tags.tag_report(q, 1, 1).collect())
    spread = sorted(tuple(r) for r in tags.tag_report(q.repartition(7), 1, 1).collect())
    assert base == spread
    copies = q.unionByName(q.where(F.col("id") <= 3))
    assert sorted(tuple(r) for r in tags.tag_report(copies, 1, 1).collect()) == base


def test_feed_lateness_counts_exact_microseconds(spark):
    from datetime import datetime as d

    from forumlens import schemas
    from forumlens.operators.updates import feed_lateness_by_day

    rows = [
        (1, d(2022, 1, 1, 0, 0, 0), 1, None, 0, 0, 1, None, d(2022, 1, 2, 0, 0, 0, 500000)),
        (2, d(2022, 1, 1, 0, 0, 1), 1, None, 0, 0, 1, None, d(2022, 1, 2, 0, 0, 0, 500000)),
        (3, None, 1, None, 0, 0, 1, None, d(2022, 1, 2, 0, 0, 0)),
        (3, None, 1, None, 0, 0, 1, None, d(2022, 1, 2, 0, 0, 0)),
    ]
    (row,) = feed_lateness_by_day(spark.createDataFrame(rows, schemas.QUESTION_UPDATES)).collect()
    assert (row["rows"], row["distinct_rows"], row["redelivered"]) == (4, 3, 1)
    assert (row["late_rows"], row["null_observed"], row["max_lateness_seconds"]) == (1, 1, 86400)


def test_unrounded_reports(q):
    rows = rows_by(cohorts.cohort_yoy(q, ("python", "dbt"), 10, digits=None), "tag", "yr")
    assert rows[("python", 2020)]["apq_yoy_delta"] == -3.0
    singles = rows_by(tags.tag_report(q, 1, 1, rounded=False), "grain", "label")
    assert singles[("single", "python")]["approved_rate"] == 1 / 3


def test_asker_retention_by_cohort(spark):
    # A verbatim copy of question 7, and an undated accepted question of asker 3.
    undated = (11, None, "sql", "t", "x", 1, 111, 3, 0, 0, 1, None)
    q = questions_df(spark, QUESTION_ROWS + [QUESTION_ROWS[6], undated])
    got = rows_by(integrity.asker_retention_by_cohort(q, users_df(spark)), "account_year")
    assert set(got) == {(None,), (2020,), (2022,)}
    # Asker 2 asks in 2020, 2021 and 2022; asker 3's undated question is no return.
    assert tuple(got[(2020,)])[1:] == (3, 1, pytest.approx(1 / 3), 6, pytest.approx(1 / 3))
    assert tuple(got[(2022,)])[1:] == (1, 0, 0.0, 1, 1.0)
    # Asker 99 has no account: the NULL cohort.
    assert tuple(got[(None,)])[1:] == (1, 0, 0.0, 1, 0.0)


def test_breakdowns_by_year_latest_year_equals_breakdowns(spark, q, feats):
    by_year = features.features_by_year(q, users_df(spark), 10, 2022)
    got = breakdowns.feature_breakdowns_by_year(by_year)
    # 2012 falls outside the ten-year window ending in 2022.
    assert {r["yr"] for r in got.collect()} == {2013, 2020, 2021, 2022}
    latest = got.where(F.col("yr") == 2022).drop("yr").collect()
    assert sorted(map(tuple, latest), key=str) == sorted(
        map(tuple, breakdowns.feature_breakdowns(feats).collect()), key=str
    )
