"""Stream sources and idempotent micro-batch sinks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from forumlens.sources.tables import check_schema


def table_stream(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """Stream the Parquet files of a table with its declared schema.

    ``location`` is either a folder where new files of the table arrive, or a single
    Parquet file, which is streamed through its folder with a file-name filter.
    """
    check_schema(spark.read.parquet(location).schema, schema, location)
    reader = spark.readStream.schema(schema)
    if os.path.isfile(location):
        folder, name = os.path.split(location)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(location)


def drain(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything, surfacing its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_batch_partition(batch: DataFrame, path: str, batch_id: int, partition_by: list[str]):
    """Write one micro-batch under ``batch_id=<id>`` with dynamic partition overwrite.

    A replayed batch (after a crash between the write and the checkpoint commit)
    rewrites exactly the partitions it wrote before, so the sink is exactly-once.
    """
    (
        batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "batch_id")
        .parquet(path)
    )
