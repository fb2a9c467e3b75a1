"""Streams stopped and restarted over arriving files equal the batch result over all rows."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from forumlens import schemas
from forumlens.operators import tags, updates
from forumlens.streaming import feed_stream, question_stream
from tests.compare import assert_same_rows


def _parts(df, n):
    """Split rows into n groups by a hash of all columns (copies land together)."""
    keyed = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(n)))
    return [keyed.where(F.col("_part") == i).drop("_part") for i in range(n)]


def _deliveries(feed, n):
    """Split the feed into n consecutive deliveries, in arrival (``ingested_at``) order."""
    keyed = feed.withColumn("_part", F.ntile(n).over(Window.orderBy("ingested_at")))
    return [keyed.where(F.col("_part") == i + 1).drop("_part") for i in range(n)]


def _drop_file(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"_{name}"))
    src = os.path.join(folder, f"_{name}")
    part = next(p for p in os.listdir(src) if p.endswith(".parquet"))
    os.link(os.path.join(src, part), os.path.join(folder, f"{name}.parquet"))


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="forumlens-stream-")


def test_current_metrics_restart(spark, odd, scratch):
    feed = spark.read.schema(schemas.QUESTION_UPDATES).parquet(f"{odd}/question_updates.parquet")
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    target = os.path.join(scratch, "out")
    first, second, third = _deliveries(feed, 3)
    _drop_file(first, inbox, "a")
    _drop_file(second, inbox, "b")
    feed_stream.stream_current_metrics(spark, inbox, target)
    _drop_file(third, inbox, "c")
    feed_stream.stream_current_metrics(spark, inbox, target)
    feed_stream.stream_current_metrics(spark, inbox, target)
    got = feed_stream.read_current_metrics(spark, target)
    exp = updates.current_metrics(feed)
    assert_same_rows(got.columns, [tuple(r) for r in got.collect()], exp.columns, [tuple(r) for r in exp.collect()])


def test_rows_of_any_age_count(spark, odd, scratch):
    """The newest delivery comes first: older rows still reach both tables."""
    feed = spark.read.schema(schemas.QUESTION_UPDATES).parquet(f"{odd}/question_updates.parquet")
    inbox, target = os.path.join(scratch, "inbox"), os.path.join(scratch, "out")
    os.makedirs(inbox)
    for name, part in zip("abc", reversed(_deliveries(feed, 3)), strict=True):
        _drop_file(part, inbox, name)
        feed_stream.stream_current_metrics(spark, inbox, target)
        feed_stream.ingest_updates(spark, inbox, target + "-all")
    assert sorted(feed_stream.read_current_metrics(spark, target).collect(), key=str) == sorted(updates.current_metrics(feed).collect(), key=str)
    stored = feed_stream.read_observations(spark, target + "-all")
    assert stored.count() == updates.valid_updates(feed).distinct().count()
    assert spark.read.parquet(f"{target}/quarantine").count() == feed.where(~updates.update_is_valid()).count()


def test_ingest_updates_restart(spark, odd, scratch):
    feed = spark.read.schema(schemas.QUESTION_UPDATES).parquet(f"{odd}/question_updates.parquet")
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    target = os.path.join(scratch, "out")
    first, second = _deliveries(feed, 2)
    _drop_file(first, inbox, "a")
    feed_stream.ingest_updates(spark, inbox, target)
    # The second file repeats some rows of the first, as a redelivery would.
    _drop_file(second.unionByName(first.limit(20)), inbox, "b")
    feed_stream.ingest_updates(spark, inbox, target)
    got = feed_stream.read_observations(spark, target)
    exp = updates.valid_updates(feed).distinct()
    assert_same_rows(got.columns, [tuple(r) for r in got.collect()], exp.columns, [tuple(r) for r in exp.collect()])
    quarantined = spark.read.parquet(os.path.join(target, "quarantine"))
    assert quarantined.count() == feed.where(~updates.update_is_valid()).count() + first.limit(20).where(~updates.update_is_valid()).count()


def test_tag_stats_restart_with_newer_year(spark, odd, scratch):
    q = spark.read.schema(schemas.QUESTIONS).parquet(f"{odd}/questions.parquet")
    older = q.where(F.year("creation_date") < 2022)
    newer = q.where((F.year("creation_date") >= 2022) | F.col("creation_date").isNull())
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    target = os.path.join(scratch, "out")
    _drop_file(older, inbox, "a")
    question_stream.stream_tag_stats(spark, inbox, target)
    before = question_stream.read_stream_tag_stats(spark, target, min_questions=1)
    assert before.count() > 0
    # The newer file also carries copies of old questions; they must count once.
    _drop_file(newer.unionByName(older.limit(50)), inbox, "b")
    question_stream.stream_tag_stats(spark, inbox, target)
    got = question_stream.read_stream_tag_stats(spark, target, min_questions=1)
    exp = tags.tag_stats(q, min_questions=1)
    assert_same_rows(got.columns, [tuple(r) for r in got.collect()], exp.columns, [tuple(r) for r in exp.collect()])
    # A next batch that stops halfway through its write does not disturb readers.
    spark.range(1).write.mode("overwrite").parquet(os.path.join(target, "year_token_counts", "0"))
    assert question_stream.read_stream_tag_stats(spark, target, min_questions=1).count() == exp.count()


def test_daily_activity_counts_late_questions(spark, scratch):
    rows = [
        (1, "2022-01-01 10:00:00", "a|b", 1, 5),
        (2, "2022-01-01 11:00:00", "a", 0, None),
        (3, "2022-01-02 09:00:00", "b|b", 2, None),
    ]
    late = [(4, "2022-01-01 12:00:00", "a|c", 3, 9), (1, "2022-01-01 10:00:00", "a|b", 1, 5)]

    def frame(data):
        from datetime import datetime

        full = [
            (i, datetime.fromisoformat(t), tg, "t", "b", a, acc, 1, 0, 0, 1, None)
            for i, t, tg, a, acc in data
        ]
        return spark.createDataFrame(full, schemas.QUESTIONS)

    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    target = os.path.join(scratch, "out")
    _drop_file(frame(rows), inbox, "a")
    question_stream.stream_daily_tag_activity(spark, inbox, target)
    _drop_file(frame(late), inbox, "b")
    question_stream.stream_daily_tag_activity(spark, inbox, target)
    got = {(str(r["day"]), r["tag"]): (r["questions"], r["answered"], r["accepted"])
           for r in question_stream.read_daily_tag_activity(spark, target).collect()}
    assert got == {
        ("2022-01-01", "a"): (3, 2, 2),
        ("2022-01-01", "b"): (1, 1, 1),
        ("2022-01-01", "c"): (1, 1, 1),
        ("2022-01-02", "b"): (1, 1, 0),
    }
