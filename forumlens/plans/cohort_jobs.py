"""Jobs over sole-tag cohorts and filters of the question table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlens import schemas
from forumlens.operators import cohorts, features, periods, tags
from forumlens.plans.common import Tables, publish_report

COHORT_TAGS = ("python", "dbt")
YEARS = 10
COHORT_COLUMNS = ["id", "creation_date", "tags", "answer_count", "accepted_answer_id"]


def _cohort_questions(t: Tables) -> DataFrame:
    return t.questions.select(*COHORT_COLUMNS)


def _yearly(t: Tables) -> DataFrame:
    return cohorts.cohort_yearly(_cohort_questions(t), COHORT_TAGS, YEARS, t.max_year)


def run_cohort_yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _yearly(Tables(spark, tables_dir))


def run_cohort_yoy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cohort report: computed, written as CSV, and returned as read back."""
    t = Tables(spark, tables_dir)
    report = cohorts.cohort_yoy(_cohort_questions(t), COHORT_TAGS, YEARS, t.max_year)
    return publish_report(t, "cohort_yoy", report, schemas.COHORT_YOY, ["tag", "yr"])


def run_cohort_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_trend(_yearly(Tables(spark, tables_dir)))


def run_cohort_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_comparison(_yearly(Tables(spark, tables_dir)), "python", "dbt")


def run_cohort_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_coverage(_yearly(Tables(spark, tables_dir)))


def run_year_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return periods.year_bounds(t.questions.select("creation_date"), YEARS)


def run_latest_year_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return periods.latest_year(t.questions, t.max_year)


def run_trailing_year_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return periods.trailing_years(t.questions, YEARS, t.max_year)


def run_sole_tag_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.sole_tag_questions(Tables(spark, tables_dir).questions, COHORT_TAGS)


def run_questions_with_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.questions_with_tag(Tables(spark, tables_dir).questions, "dbt")


def run_questions_with_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return features.questions_with_owner(t.questions, t.users)
