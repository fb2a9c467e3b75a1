"""The stacked breakdowns against the single ones, whose results other tests check."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from forumlens.operators import integrity
from forumlens.plans import feature_jobs, feed_jobs
from forumlens.sources import load_questions

SINGLE = {
    "has_code": feature_jobs.run_breakdown_has_code,
    "num_tags": feature_jobs.run_breakdown_num_tags,
    "title_words": feature_jobs.run_breakdown_title_words,
    "owner_reputation": feature_jobs.run_breakdown_owner_reputation,
    "hour_utc": feature_jobs.run_breakdown_hour_utc,
    "score": feature_jobs.run_breakdown_score,
    "comment_count": feature_jobs.run_breakdown_comment_count,
}


@pytest.fixture(scope="module")
def expected(spark, odd):
    return {(name, *r[-4:]) for name, run in SINGLE.items() for r in run(spark, odd).collect()}


@pytest.mark.parametrize("run", [feature_jobs.run_feature_breakdowns, feature_jobs.run_report_csv_roundtrip])
def test_stacked_equal_single(spark, odd, expected, run):
    assert {tuple(r) for r in run(spark, odd).collect()} == expected


def test_latest_year_of_the_yearly_breakdown(spark, odd, expected):
    yearly = feature_jobs.run_feature_breakdowns_by_year(spark, odd)
    latest = yearly.agg(F.max("yr")).first()[0]
    assert {tuple(r)[1:] for r in yearly.where(F.col("yr") == latest).collect()} == expected


def test_current_breakdown_moves_only_fed_properties(spark, odd, expected):
    current = {tuple(r)[:3] for r in feed_jobs.run_feature_breakdowns_current(spark, odd).collect()}
    fixed = ("has_code", "num_tags", "title_words", "owner_reputation", "hour_utc")
    assert {r for r in current if r[0] in fixed} == {r[:3] for r in expected if r[0] in fixed}


def test_best_buckets_have_the_highest_rate(spark, odd, expected):
    best = {r["dimension"]: r for r in feature_jobs.run_best_buckets(spark, odd).collect()}
    assert set(best) == set(SINGLE)
    for name, row in best.items():
        assert round(row["value"], 3) == pytest.approx(max(r[4] for r in expected if r[0] == name and r[4] is not None), abs=0.0011)


def test_rejected_rows_are_kept_whole(spark, odd):
    questions = load_questions(spark, odd)
    rejected = integrity.rejected_questions(questions)
    assert rejected.columns == [*questions.columns, "reason"]
    assert rejected.select(questions.columns).subtract(questions).isEmpty()
    assert rejected.select("id").distinct().count() == questions.where(~integrity.question_is_valid()).select("id").distinct().count() > 0
