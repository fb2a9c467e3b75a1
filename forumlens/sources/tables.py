"""Strict, schema-checked reads of the forum tables.

A table is read with its declared schema, never an inferred one.  Before the read the
schema of every file (Parquet footers only, no data) is compared with the declaration: a
missing column or a different type raises ``SchemaMismatch``.  Extra columns are
ignored, and because the scan carries the declared schema Catalyst still prunes it
to the columns a query uses (``ReadSchema`` in ``explain``).
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from forumlens import schemas


# Files whose footers are read at the same time.
FOOTER_READERS = 16


class SchemaMismatch(ValueError):
    """The stored table does not carry a declared column with its declared type."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``schema`` after checking the files agree with it."""
    found = spark.read.parquet(path)
    check_schema(found.schema, schema, path)
    files = found.inputFiles()
    if len(files) > 1:
        with ThreadPool(FOOTER_READERS) as pool:
            pool.map(lambda file: check_schema(spark.read.parquet(file).schema, schema, file), files)
    return spark.read.schema(schema).parquet(path)


def load_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "questions"), schemas.QUESTIONS)


def load_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "users"), schemas.USERS)


def load_question_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "question_updates"), schemas.QUESTION_UPDATES)


def load_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "answers"), schemas.ANSWERS)


def load_tag_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "tag_catalog"), schemas.TAG_CATALOG)
