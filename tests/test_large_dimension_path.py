"""Queries that look up askers, aliases or questions stay exact without broadcasts.

Every join is then a shuffle join, as on tables too large to broadcast.
"""

from __future__ import annotations

import pytest

from forumlens.plans import cohort_jobs, feature_jobs, feed_jobs, tag_jobs
from forumlens.plans.sql import oracle_queries
from tests.compare import assert_same_rows, duckdb_rows

JOBS = {
    "questions_with_owner": cohort_jobs.run_questions_with_owner,
    "owner_integrity_by_year": feed_jobs.run_owner_integrity_by_year,
    "asker_retention_by_cohort": feed_jobs.run_asker_retention_by_cohort,
    "canonical_tag_stats": tag_jobs.run_canonical_tag_stats,
    "apply_question_updates": feed_jobs.run_apply_question_updates,
}


@pytest.fixture()
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_shuffle_joins_match_sql(spark, odd, no_broadcast, name):
    df = JOBS[name](spark, odd)
    cols, rows = duckdb_rows(odd, oracle_queries()[name])
    assert_same_rows(df.columns, [tuple(r) for r in df.collect()], cols, rows)


@pytest.mark.parametrize("run", [feature_jobs.run_question_features, feature_jobs.run_feature_breakdowns_by_year, feed_jobs.run_feature_breakdowns_current])
def test_shuffle_joins_give_the_same_rows(spark, odd, request, run):
    expected = run(spark, odd).collect()
    request.getfixturevalue("no_broadcast")
    assert sorted(run(spark, odd).collect(), key=str) == sorted(expected, key=str) != []
