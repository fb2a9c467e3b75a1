"""Shared steps of the jobs: loading, the latest year, and report output."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from forumlens.operators.periods import resolve_max_year
from forumlens.session import job_path
from forumlens.sources import (
    load_answers,
    load_question_updates,
    load_questions,
    load_tag_catalog,
    load_users,
    read_report_csv,
    write_report_csv,
)


class Tables:
    """The forum tables of one folder, each read lazily with its declared schema.

    Each table's schema is checked once per job, on first use.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir
        self._year: int | None = None
        self._year_known = False

    @cached_property
    def questions(self) -> DataFrame:
        return load_questions(self.spark, self.dir)

    @cached_property
    def users(self) -> DataFrame:
        return load_users(self.spark, self.dir)

    @cached_property
    def updates(self) -> DataFrame:
        return load_question_updates(self.spark, self.dir)

    @cached_property
    def answers(self) -> DataFrame:
        return load_answers(self.spark, self.dir)

    @cached_property
    def catalog(self) -> DataFrame:
        return load_tag_catalog(self.spark, self.dir)

    @property
    def max_year(self) -> int | None:
        """Latest calendar year of question creation, resolved once (one small job)."""
        if not self._year_known:
            self._year = resolve_max_year(self.questions)
            self._year_known = True
        return self._year

    def path(self, job: str) -> str:
        return job_path(self.spark, job, self.dir)


def publish_report(
    tables: Tables, job: str, report: DataFrame, schema: T.StructType, order: list
) -> DataFrame:
    """Write ``report`` as CSV for ``job`` and return it read back with ``schema``."""
    path = tables.path(job)
    write_report_csv(report, path)
    return read_report_csv(tables.spark, path, schema).orderBy(*order)


def store_table(df: DataFrame, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing an earlier run) and read it back."""
    df.write.mode("overwrite").parquet(path)
    reader = df.sparkSession.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
