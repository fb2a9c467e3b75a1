"""Jobs over questions and their answers: speed, outcomes at equal age, and routing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlens.operators import answers, routing
from forumlens.plans.common import Tables


def run_answer_time_by_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return answers.answer_time_by_tag(t.questions, t.answers, 200, t.max_year)


def run_outcomes_at_equal_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return answers.outcomes_at_equal_age(t.questions, t.answers, max_year=t.max_year)


def run_route_unanswered_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return routing.route_unanswered_questions(t.questions, t.answers, t.users, 5, t.max_year)
