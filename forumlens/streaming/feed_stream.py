"""Streams over the question metric feed.

``ingest_updates``: each micro-batch appends its valid rows to the observation table, but
for redeliveries of rows that the table already holds.  A row may arrive at any time: none
is dropped for being late.  Invalid rows go to a quarantine table by a second query over the
same files.

``current_metrics``: each micro-batch is reduced to each question's latest row, which is merged
into the stored metrics table, one row per question.  Only the buckets that the batch touches
are rewritten.  A row that arrives late wins only if its ``observed_at`` is the latest, and a
repeated row or batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from forumlens import schemas
from forumlens.operators.updates import latest_updates, update_is_valid, update_quarantine
from forumlens.session import job_path
from forumlens.sources.question_store import QuestionStore
from forumlens.sources.tables import table_path
from forumlens.streaming.sources import drain, table_stream, write_batch_partition

ROW_KEY = ["question_id", "observed_at", "ingested_at"]
FEED_COLUMNS = [f.name for f in schemas.QUESTION_UPDATES.fields]


def _quarantine_stream(feed: DataFrame, target: str) -> StreamingQuery:
    return (
        update_quarantine(feed)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{target}/_checkpoints/quarantine")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(f"{target}/quarantine")
    )


def ingest_updates(spark: SparkSession, source: str, target: str) -> None:
    """Append the distinct valid feed rows of ``source`` to ``target``/observations."""
    feed = table_stream(spark, source, schemas.QUESTION_UPDATES)

    def append(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(update_is_valid()).dropDuplicates(ROW_KEY)
        if batch_id > 0:
            schema = T.StructType([*schemas.QUESTION_UPDATES.fields, T.StructField("batch_id", T.LongType())])
            stored = batch.sparkSession.read.schema(schema).parquet(f"{target}/observations")
            rows = rows.join(stored.where(F.col("batch_id") < batch_id).select(*ROW_KEY), ROW_KEY, "left_anti")
        write_batch_partition(rows.select(*FEED_COLUMNS), f"{target}/observations", batch_id, [])

    observations = (
        feed.writeStream.foreachBatch(append)
        .option("checkpointLocation", f"{target}/_checkpoints/observations")
        .trigger(availableNow=True)
        .start()
    )
    quarantine = _quarantine_stream(feed, target)
    drain(observations)
    drain(quarantine)


def read_observations(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(schemas.QUESTION_UPDATES).parquet(f"{target}/observations").select(*FEED_COLUMNS)


def run_ingest_question_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = job_path(spark, "ingest_question_updates", tables_dir)
    ingest_updates(spark, table_path(tables_dir, "question_updates"), target)
    return read_observations(spark, target)


def stream_current_metrics(spark: SparkSession, source: str, target: str) -> None:
    """Upsert the latest valid counters per question from ``source`` into the store ``target``.

    Invalid rows are set aside in ``target``/quarantine.
    """
    feed = table_stream(spark, source, schemas.QUESTION_UPDATES)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        QuestionStore(batch.sparkSession, target).upsert_metrics(latest_updates(batch))

    query = (
        feed.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", f"{target}/_checkpoints/current")
        .trigger(availableNow=True)
        .start()
    )
    quarantine = _quarantine_stream(feed, target)
    drain(query)
    drain(quarantine)


def read_current_metrics(spark: SparkSession, target: str) -> DataFrame:
    """The current-metrics table: one row per question."""
    return QuestionStore(spark, target).metrics()


def run_stream_current_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = job_path(spark, "stream_current_metrics", tables_dir)
    stream_current_metrics(spark, table_path(tables_dir, "question_updates"), target)
    return read_current_metrics(spark, target)
