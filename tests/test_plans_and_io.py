"""Plan shape (pruning, pushdown, no Python), CSV round trip and strict schema checks."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from forumlens import schemas
from forumlens.operators import cohorts, features, tags
from forumlens.sources import load_questions, load_users, read_report_csv, write_report_csv
from forumlens.sources.tables import SchemaMismatch, read_table


def plan_text(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_tag_and_cohort_reports_never_read_body(spark, sf001, capsys):
    q = load_questions(spark, sf001)
    for df in (tags.tag_report(q, max_year=2022), cohorts.cohort_yoy(q, max_year=2022)):
        text = plan_text(df, capsys)
        read_schemas = [l for l in text.splitlines() if l.startswith("ReadSchema")]
        assert read_schemas and all("body" not in l for l in read_schemas)


def test_year_filter_reaches_the_scan(spark, sf001, capsys):
    text = plan_text(tags.tag_report(load_questions(spark, sf001), max_year=2022), capsys)
    pushed = [l for l in text.splitlines() if l.startswith("PushedFilters")]
    assert pushed and all("GreaterThanOrEqual(creation_date" in l for l in pushed)


def test_no_python_in_report_plans(spark, sf001, capsys):
    q, u = load_questions(spark, sf001), load_users(spark, sf001)
    for df in (tags.tag_report(q, max_year=2022), features.question_features(q, u, 2022)):
        text = plan_text(df, capsys)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_csv_round_trip_keeps_labels_nulls_and_doubles(spark):
    rows = [
        ("hour_utc", "00", 5, 0.0007, 1 / 3),
        ("has_code", None, 2, None, 0.1 + 0.2),
        ("score", "4: 4+", 1, 1.0, 0.0),
    ]
    labels = ["", " ", " python", "py ", ' + "x"', '"', '""', "a,b", "two\nlines", "two\r\nlines", "\\", "null", "é\u00a0"]
    rows += [(label, label, 1, 0.5, None) for label in labels]
    df = spark.createDataFrame(rows, schemas.FEATURE_BREAKDOWNS)
    path = os.path.join(tempfile.mkdtemp(prefix="forumlens-csv-"), "report")
    write_report_csv(df.orderBy("dimension", "bucket"), path)
    back = read_report_csv(spark, path, schemas.FEATURE_BREAKDOWNS)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    header = open(next(os.path.join(path, p) for p in sorted(os.listdir(path)) if p.endswith(".csv"))).readline()
    assert header.strip() == "dimension,bucket,n,answer_rate,accepted_rate"


def test_schema_mismatch_fails_the_load(spark):
    folder = tempfile.mkdtemp(prefix="forumlens-schema-")
    missing = os.path.join(folder, "missing.parquet")
    spark.createDataFrame([(1,)], "id bigint").write.parquet(missing)
    with pytest.raises(SchemaMismatch, match="missing column"):
        read_table(spark, missing, schemas.USERS)
    wrong = os.path.join(folder, "wrong.parquet")
    users = spark.createDataFrame([(1, "x", 1, None, None, None, 0, 0)], schemas.USERS)
    users.withColumn("reputation", F.col("reputation").cast("int")).write.parquet(wrong)
    with pytest.raises(SchemaMismatch, match="reputation is int"):
        read_table(spark, wrong, schemas.USERS)


def _exchange_inputs(text: str) -> list[str]:
    """The ``Input`` lines of every Exchange node of a formatted plan."""
    lines = text.splitlines()
    found = []
    for i, line in enumerate(lines):
        if line.startswith("(") and ") Exchange" in line:
            for follow in lines[i + 1 : i + 4]:
                if follow.startswith("Input"):
                    found.append(follow)
    return found


def test_feature_text_never_reaches_a_shuffle(spark, sf001, capsys):
    q, u = load_questions(spark, sf001), load_users(spark, sf001)
    text = plan_text(features.question_features(q, u, 2022), capsys)
    inputs = _exchange_inputs(text)
    assert inputs
    assert all("body#" not in line and "title#" not in line for line in inputs)


def test_lookup_join_has_one_plan_and_runs_nothing_early(spark, capsys):
    from forumlens.operators.joins import lookup_join

    def shape(rows):
        """Join and scan nodes of the plan over tables of ``rows`` rows."""
        fact = spark.range(rows).select(F.col("id"), (F.col("id") % 7).alias("k"))
        dim = spark.range(rows).select(F.col("id").alias("dk"), F.raise_error(F.lit("read too early")).cast("long").alias("v"))
        text = plan_text(lookup_join(fact, dim.hint("merge"), "k", "dk"), capsys)
        return [line.split("(")[0].strip(" +-*:") for line in text.split("\n\n")[0].splitlines()]

    assert shape(10) == shape(10**9)


def test_a_file_without_a_column_fails_the_load(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="forumlens-schema-"), "users.parquet")
    users = spark.createDataFrame([(i, "x", 1, None, None, None, 0, 0) for i in range(4)], schemas.USERS)
    users.repartition(2).write.parquet(path)
    assert read_table(spark, path, schemas.USERS).count() == 4
    users.drop("reputation").coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="missing column reputation"):
        read_table(spark, path, schemas.USERS)


def test_reports_read_the_stored_features(spark, odd, capsys, monkeypatch):
    """After the feature table is stored, neither report reads the questions."""
    from forumlens.plans import feature_jobs

    plans = []
    monkeypatch.setattr(feature_jobs, "publish_report", lambda t, job, report, *rest: plans.append(plan_text(report, capsys)) or report)
    assert feature_jobs.run_feature_reports(spark, odd).count() > 40
    assert len(plans) == 2
    for text in plans:
        assert "question_features" in text and "questions.parquet" not in text
