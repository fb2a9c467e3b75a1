"""Jobs over the question export and the metric feed: loads, merges and monitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens import schemas
from forumlens.operators import (
    breakdowns,
    features,
    integrity,
    tags,
    updates,
)
from forumlens.operators.approx import approx_view_quantiles_by_year
from forumlens.operators.periods import latest_year
from forumlens.plans.common import Tables, publish_report, store_table
from forumlens.plans.tag_jobs import TAG_COLUMNS
from forumlens.sources.question_store import QuestionStore


def run_ingest_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the export into a clean table; whole invalid rows go to a quarantine table.

    The clean table is written sorted by posting time within each file, so that the
    Parquet row groups of one year are few and a year filter skips the rest.
    """
    t = Tables(spark, tables_dir)
    raw = t.questions
    store_table(integrity.rejected_questions(raw), t.path("question_quarantine"))
    clean = integrity.clean_questions(raw).sortWithinPartitions("creation_date", "id")
    return store_table(clean, t.path("questions_clean"), schemas.QUESTIONS)


def run_question_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.question_quarantine(Tables(spark, tables_dir).questions)


def run_ingest_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the account snapshot into the user dimension table (replacing it)."""
    t = Tables(spark, tables_dir)
    return store_table(t.users, t.path("users_dim"), schemas.USERS)


def run_apply_question_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the latest valid counters into the stored question table, in place."""
    t = Tables(spark, tables_dir)
    store = QuestionStore(spark, t.path("questions_current"))
    store.load_questions(t.questions, validate=False)
    store.apply_updates(t.updates)
    return store.questions()


def run_refresh_question_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nightly load: clean the export, merge the feed, and account for every row."""
    t = Tables(spark, tables_dir)
    store = QuestionStore(spark, t.path("question_store"))
    store.load_questions(t.questions)
    store.apply_updates(t.updates)
    return store.question_outcomes(t.questions).unionAll(store.update_outcomes(t.updates))


def run_tag_report_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tag report on current counters: the feed is applied before aggregating."""
    t = Tables(spark, tables_dir)
    narrow = latest_year(t.questions.select(*TAG_COLUMNS), t.max_year)
    current = updates.merge_counters(
        updates.distinct_by_id(narrow), updates.latest_updates(t.updates)
    )
    report = tags.tag_report(current, 200, 50, t.max_year)
    return publish_report(t, "tag_report_current", report, schemas.TAG_REPORT, tags.report_order())


def run_feature_breakdowns_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven-dimension breakdown on current counters."""
    t = Tables(spark, tables_dir)
    props = features.question_properties(t.questions, t.max_year)
    current = updates.merge_counters(props, updates.latest_updates(t.updates))
    feats = features.finish_features(features.with_owner(current, t.users))
    return breakdowns.feature_breakdowns(feats)


def run_feed_lateness_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return updates.feed_lateness_by_day(Tables(spark, tables_dir).updates)


def run_metric_drift_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return updates.metric_drift_by_year(t.questions, t.updates)


def run_owner_integrity_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return integrity.owner_integrity_by_year(t.questions, t.users)


def run_asker_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return integrity.asker_stats(t.questions, t.users)


def run_asker_retention_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether askers come back in later years, by the year their account was made."""
    t = Tables(spark, tables_dir)
    return integrity.asker_retention_by_cohort(t.questions, t.users)


def run_approx_view_quantiles_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return approx_view_quantiles_by_year(t.questions.select("id", "creation_date", "view_count"))


def run_current_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch form of the current-metrics table (the stream's final state)."""
    return updates.current_metrics(Tables(spark, tables_dir).updates).orderBy(F.col("question_id"))


def run_partial_year_adjusted_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-year rates adjusted for question age, calibrated on the metric feed."""
    from forumlens.operators.maturity import partial_year_adjusted_rates

    t = Tables(spark, tables_dir)
    narrow = t.questions.select("id", "creation_date", "answer_count", "accepted_answer_id")
    return partial_year_adjusted_rates(narrow, t.updates, t.max_year)
