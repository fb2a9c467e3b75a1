"""Results do not depend on the session time zone, ANSI mode or partition count."""

from __future__ import annotations

import pytest

from forumlens.plans import cohort_jobs, feature_jobs, feed_jobs, tag_jobs

JOBS = {
    "tag_stats": tag_jobs.run_tag_stats,
    "cohort_yoy": cohort_jobs.run_cohort_yoy,
    "feature_breakdowns": feature_jobs.run_feature_breakdowns,
    "feature_correlations": feature_jobs.run_feature_correlations,
    "feature_breakdowns_by_year": feature_jobs.run_feature_breakdowns_by_year,
    "feed_lateness_by_day": feed_jobs.run_feed_lateness_by_day,
    "owner_integrity_by_year": feed_jobs.run_owner_integrity_by_year,
    "asker_retention_by_cohort": feed_jobs.run_asker_retention_by_cohort,
}
SETTINGS = [
    {"spark.sql.session.timeZone": "America/New_York"},
    {"spark.sql.session.timeZone": "Asia/Kolkata", "spark.sql.ansi.enabled": "false"},
    {"spark.sql.shuffle.partitions": "3"},
]


def _rows(spark, name, tables_dir):
    return sorted((tuple(r) for r in JOBS[name](spark, tables_dir).collect()), key=str)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_same_result_under_other_settings(spark, odd, name):
    baseline = _rows(spark, name, odd)
    for settings in SETTINGS:
        before = {k: spark.conf.get(k) for k in settings}
        try:
            for k, v in settings.items():
                spark.conf.set(k, v)
            assert _rows(spark, name, odd) == baseline, settings
        finally:
            for k, v in before.items():
                spark.conf.set(k, v)
