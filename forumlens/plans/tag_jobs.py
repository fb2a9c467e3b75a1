"""Jobs over tags: statistics, pairs, the tag report, boards, catalog and graph reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens import schemas
from forumlens.operators import approx, catalog, cohorts, components, summaries, tags
from forumlens.plans.common import Tables, publish_report

# Columns the tag reports read; the scan never touches ``body``.
TAG_COLUMNS = ["id", "creation_date", "tags", "answer_count", "accepted_answer_id"]


def _tag_questions(t: Tables) -> DataFrame:
    return t.questions.select(*TAG_COLUMNS)


def run_tag_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return tags.tag_stats(_tag_questions(t), 200, t.max_year)


def run_tag_pair_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return tags.tag_pair_stats(_tag_questions(t), 50, t.max_year)


def run_tag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tag report: computed, written as CSV, and returned as read back."""
    t = Tables(spark, tables_dir)
    report = tags.tag_report(_tag_questions(t), 200, 50, t.max_year)
    return publish_report(t, "tag_report", report, schemas.TAG_REPORT, tags.report_order())


def run_tag_leaderboards(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    counts = tags.tag_counts(tags.tagged_questions(_tag_questions(t), t.max_year))
    return summaries.leaderboards(counts.where(F.col("questions") >= 200), k=5)


def run_tag_pair_leaderboards(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    counts = tags.tag_pair_counts(tags.tagged_questions(_tag_questions(t), t.max_year))
    return summaries.leaderboards(counts.where(F.col("questions") >= 50), k=5)


def run_tag_volume_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    counts = tags.tag_counts(tags.tagged_questions(_tag_questions(t), t.max_year))
    return summaries.volume_leaders(counts.where(F.col("questions") >= 200), k=5)


def run_tag_yoy(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cohorts.tag_yoy(_tag_questions(t), years=10, min_questions=1, max_year=t.max_year)


def run_tag_pair_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    pairs = tags.pair_token_counts(tags.tagged_questions(_tag_questions(t), t.max_year))
    return components.tag_pair_components(pairs, min_pair=50)


def run_canonical_tag_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return catalog.canonical_tag_stats(_tag_questions(t), t.catalog, 200, t.max_year)


def run_unknown_tag_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return catalog.unknown_tag_tokens(_tag_questions(t), t.catalog)


def run_approx_distinct_askers_per_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    q = t.questions.select("id", "creation_date", "tags", "owner_user_id")
    return approx.approx_distinct_askers_per_tag(q, 200, t.max_year)


def run_tag_pair_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return tags.tag_pair_lift(_tag_questions(t), 50, t.max_year)
