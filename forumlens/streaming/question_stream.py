"""Streams over question export files.

Question ids are deduplicated across all files by a streaming deduplication on ``id``.
Its state has no event-time bound on purpose: a copy of a question can arrive in any
later file, and late questions (old ``creation_date`` in a new file) must still count
once.  At large scale that state belongs in the RocksDB state store provider.

``tag_stats``: a streaming aggregate per (year, token) in complete mode; it is small
(years times tokens) and is written whole after each micro-batch.  Two folders take turns,
and a batch is read once it is listed as published, so readers never meet a half-written
table.  The latest year and the volume floor are applied when the table is read, so a newer year arriving
later replaces the earlier one.

``daily_tag_activity``: each micro-batch adds the counts of its newly seen questions
per (day, token) as increments in a table partitioned by day (and batch, which makes
a replayed batch overwrite itself).  Reading sums the increments, so a question that
arrives long after its posting day updates that day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens import schemas
from forumlens.functions.rounding import ratio
from forumlens.functions.text import tag_tokens, year_of
from forumlens.session import job_path
from forumlens.sources.tables import table_path
from forumlens.streaming.sources import drain, table_stream, write_batch_partition


def _distinct_questions(spark: SparkSession, source: str) -> DataFrame:
    return table_stream(spark, source, schemas.QUESTIONS).dropDuplicates(["id"])


def _counts_folder(target: str, batch_id: int) -> str:
    return f"{target}/year_token_counts/{batch_id % 2}"


def stream_tag_stats(spark: SparkSession, source: str, target: str) -> None:
    """Maintain per (year, token) counts of distinct questions from ``source``."""
    questions = _distinct_questions(spark, source)
    per_token = questions.select(
        year_of(F.col("creation_date")).alias("yr"),
        F.explode_outer(tag_tokens(F.col("tags"))).alias("label"),
        "answer_count",
        F.col("accepted_answer_id").isNotNull().alias("accepted"),
    )
    counts = per_token.groupBy("yr", "label").agg(
        F.count(F.lit(1)).alias("questions"),
        F.sum("answer_count").alias("total_answers"),
        F.count_if("accepted").alias("accepted_questions"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_counts_folder(target, batch_id))
        published = batch.sparkSession.range(batch_id, batch_id + 1, numPartitions=1)
        published.toDF("batch_id").write.mode("append").parquet(f"{target}/published")

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{target}/_checkpoints/tag_stats")
        .trigger(availableNow=True)
        .start()
    )
    drain(query)


def read_stream_tag_stats(spark: SparkSession, target: str, min_questions: int = 200) -> DataFrame:
    """Tag statistics of the latest year seen so far, from the maintained counts."""
    published = spark.read.schema("batch_id long").parquet(f"{target}/published")
    counts = spark.read.parquet(_counts_folder(target, published.agg(F.max("batch_id")).first()[0]))
    latest = counts.agg(F.max("yr").alias("_max_year"))
    current = counts.join(F.broadcast(latest), counts["yr"] == latest["_max_year"])
    return current.where(
        F.col("label").isNotNull() & (F.col("questions") >= min_questions)
    ).select(
        F.lit("single").alias("grain"),
        "label",
        "questions",
        ratio(F.col("total_answers"), F.col("questions")).alias("avg_answers_per_q"),
        "total_answers",
        ratio(F.col("accepted_questions"), F.col("questions")).alias("approved_rate"),
    )


def run_stream_tag_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = job_path(spark, "stream_tag_stats", tables_dir)
    stream_tag_stats(spark, table_path(tables_dir, "questions"), target)
    return read_stream_tag_stats(spark, target)


def stream_daily_tag_activity(spark: SparkSession, source: str, target: str) -> None:
    """Add each micro-batch's newly seen questions to the per (day, token) table."""
    questions = _distinct_questions(spark, source).where(
        F.col("creation_date").isNotNull() & F.col("tags").isNotNull()
    )
    rows = questions.select(
        F.to_date("creation_date").alias("day"),
        F.explode(F.array_distinct(tag_tokens(F.col("tags")))).alias("tag"),
        (F.col("answer_count") > 0).alias("answered"),
        F.col("accepted_answer_id").isNotNull().alias("accepted"),
    )

    def add_increments(batch: DataFrame, batch_id: int) -> None:
        increments = batch.groupBy("day", "tag").agg(
            F.count(F.lit(1)).alias("questions"),
            F.count_if("answered").alias("answered"),
            F.count_if("accepted").alias("accepted"),
        )
        # One task per day, so a batch writes one file per day it touches.
        write_batch_partition(increments.repartition("day"), f"{target}/daily", batch_id, ["day"])

    query = (
        rows.writeStream.foreachBatch(add_increments)
        .option("checkpointLocation", f"{target}/_checkpoints/daily")
        .trigger(availableNow=True)
        .start()
    )
    drain(query)


def read_daily_tag_activity(spark: SparkSession, target: str) -> DataFrame:
    increments = spark.read.parquet(f"{target}/daily")
    return (
        increments.groupBy("day", "tag")
        .agg(
            F.sum("questions").cast("long").alias("questions"),
            F.sum("answered").cast("long").alias("answered"),
            F.sum("accepted").cast("long").alias("accepted"),
        )
        .select(F.col("day").cast("date").alias("day"), "tag", "questions", "answered", "accepted")
    )


def run_stream_daily_tag_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = job_path(spark, "stream_daily_tag_activity", tables_dir)
    stream_daily_tag_activity(spark, table_path(tables_dir, "questions"), target)
    return read_daily_tag_activity(spark, target)
