"""The stored question table, kept current by the metric feed.

Under one folder lie

* ``texts``: per question the columns that the feed never changes, ``body`` among them;
* ``counters``: per question its current counters, from the export or its latest snapshot;
* ``metrics``: per question id of the feed, loaded or not, its latest valid snapshot;
* ``rejected_questions`` and ``rejected_updates``: whole invalid rows with the reason.

All but the texts and the rejected questions are cut into buckets by id.  A delivery is merged
into the buckets that it touches, which are rewritten in place, so it never moves a text and
needs no earlier delivery.  A merge keeps the latest snapshot of each question, so that the same
delivery, in any order and any number of times, leaves the same tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlens import schemas
from forumlens.operators.features import COUNTERS
from forumlens.operators.integrity import clean_questions, question_is_valid, rejected_questions
from forumlens.operators.updates import SNAPSHOT, latest_updates, update_is_valid, update_quarantine, valid_updates
from forumlens.session import ensure_checkpoint_dir

BUCKETS = 16
TEXTS = [f.name for f in schemas.QUESTIONS.fields if f.name not in COUNTERS]
OUTCOMES = "source string, outcome string, rows long"


def _fields(names: list[str], schema: T.StructType) -> list[T.StructField]:
    return [schema[name] for name in names]


METRICS = T.StructType(_fields(["question_id", *SNAPSHOT], schemas.QUESTION_UPDATES))
_COUNTERS = T.StructType([schemas.QUESTIONS["id"], *_fields(SNAPSHOT, schemas.QUESTION_UPDATES)])
_REJECTED = T.StructType([*schemas.QUESTION_UPDATES.fields, T.StructField("reason", T.StringType())])


def _latest(rows: DataFrame, key: str) -> DataFrame:
    """Per ``key`` the row with the latest observation, then arrival."""
    best = F.max(F.struct(*SNAPSHOT)).alias("best")
    return rows.groupBy(key).agg(best).select(key, "best.*")


class QuestionStore:
    """Questions and counters under ``folder``; ``buckets`` must stay the same for one folder."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS):
        self.spark = spark
        self.folder = folder
        self.buckets = buckets
        ensure_checkpoint_dir(spark)

    def _read(self, table: str, schema: T.StructType) -> DataFrame:
        """The stored table with its ``bucket``; empty before the first delivery."""
        schema = T.StructType([*schema.fields, T.StructField("bucket", T.IntegerType())])
        try:
            return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _bucket(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int").alias("bucket")

    def _write(self, table: str, rows: DataFrame, key: str) -> None:
        placed = rows.select(*rows.columns, self._bucket(key)).hint("rebalance", "bucket")
        placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(f"{self.folder}/{table}")

    def _merge(self, table: str, schema: T.StructType, rows: DataFrame, key: str, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Rewrite the buckets of ``table`` that hold keys of ``rows`` as ``merge(stored, rows)``."""
        touched = rows.select(self._bucket(key)).distinct()
        stored = self._read(table, schema).join(F.broadcast(touched), "bucket", "left_semi").drop("bucket")
        self._write(table, merge(stored, rows).checkpoint(), key)

    def load_questions(self, questions: DataFrame, validate: bool = True) -> None:
        """Replace texts and exported counters, one row per id; stored snapshots stay in force.

        Invalid rows are set aside unless ``validate`` is false.
        """
        if validate:
            rejected_questions(questions).write.mode("overwrite").parquet(f"{self.folder}/rejected_questions")
        clean = clean_questions(questions) if validate else questions.dropDuplicates(["id"])
        clean.select(*schemas.QUESTIONS.fieldNames()).write.mode("overwrite").parquet(f"{self.folder}/texts")
        never = [F.lit(None).cast("timestamp_ntz").alias(c) for c in SNAPSHOT if c not in COUNTERS]
        exported = self._exported().select("id", *never, *COUNTERS)
        self._write("counters", self._with_snapshots(exported, self._read("metrics", METRICS)), "id")

    def _exported(self) -> DataFrame:
        return self.spark.read.schema(schemas.QUESTIONS).parquet(f"{self.folder}/texts")

    @staticmethod
    def _with_snapshots(counters: DataFrame, metrics: DataFrame) -> DataFrame:
        """``counters`` with each question's snapshot in place of its values, if it has one."""
        newer = metrics.select(F.col("question_id").alias("of"), F.struct(*SNAPSHOT).alias("new"))
        joined = counters.join(newer, F.col("id") == F.col("of"), "left")
        return joined.select("id", *[F.when(F.col("of").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(c)).alias(c) for c in SNAPSHOT])

    def apply_updates(self, updates: DataFrame) -> None:
        """Merge one delivery of the feed into metrics and counters; set invalid rows aside."""
        together = lambda stored, new: stored.unionByName(new).distinct()
        self._merge("rejected_updates", _REJECTED, update_quarantine(updates), "question_id", together)
        self.upsert_metrics(latest_updates(updates))
        delivered = valid_updates(updates).select("question_id").distinct()
        changed = self._read("metrics", METRICS).join(delivered, "question_id", "left_semi").drop("bucket")
        self._merge("counters", _COUNTERS, changed.withColumnRenamed("question_id", "id"), "id", lambda stored, new: self._with_snapshots(stored, new.withColumnRenamed("id", "question_id")))

    def upsert_metrics(self, latest: DataFrame) -> None:
        """Keep, per question id, the later of the stored and the given snapshot."""
        self._merge("metrics", METRICS, latest, "question_id", lambda stored, new: _latest(stored.unionByName(new), "question_id"))

    def metrics(self) -> DataFrame:
        return self._read("metrics", METRICS).select("question_id", *SNAPSHOT)

    def questions(self) -> DataFrame:
        """The question table: texts with current counters."""
        texts, counters = self._exported().select(*TEXTS), self._read("counters", _COUNTERS).select("id", *COUNTERS)
        return texts.join(counters, "id").select(*schemas.QUESTIONS.fieldNames())

    def question_outcomes(self, questions: DataFrame) -> DataFrame:
        """What became of each row of the loaded export."""
        delivered = questions.agg(F.count(F.lit(1)).alias("all"), F.count_if(question_is_valid()).alias("valid"))
        loaded = self._exported().agg(F.count(F.lit(1)).alias("loaded"))
        counts = {"rejected": F.col("all") - F.col("valid"), "loaded": F.col("loaded"), "repeated": F.col("valid") - F.col("loaded")}
        rows = F.array(*[F.struct(F.lit("questions").alias("source"), F.lit(k).alias("outcome"), n.alias("rows")) for k, n in counts.items()])
        return delivered.join(F.broadcast(loaded)).select(F.inline(rows)).where("rows > 0")

    def update_outcomes(self, updates: DataFrame) -> DataFrame:
        """What became of each row of a delivery that was applied."""
        key = ["question_id", "observed_at", "ingested_at"]
        copies = updates.withColumn("valid", update_is_valid()).groupBy("valid", *key).agg(F.count(F.lit(1)).alias("copies"))
        known = self._read("counters", _COUNTERS).select(F.col("id").alias("question_id"), F.struct(*key[1:]).alias("applied"))
        judged = copies.join(known, "question_id", "left")
        applied = F.col("applied") == F.struct(*key[1:])
        first = F.when(~F.col("valid"), "rejected").when(F.col("applied").isNull(), "unknown_question").when(applied, "applied").otherwise("superseded")
        again = F.when(F.col("valid"), "repeated").otherwise("rejected")
        parts = F.array(F.struct(first.alias("outcome"), F.lit(1).alias("n")), F.struct(again.alias("outcome"), (F.col("copies") - 1).alias("n")))
        counts = judged.select(F.inline(parts)).groupBy("outcome").agg(F.sum("n").alias("rows")).where("rows > 0")
        return counts.select(F.lit("question_updates").alias("source"), "outcome", "rows")
