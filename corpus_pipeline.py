"""From raw documents to token ids, one stage after the other.

Each stage takes all documents its predecessor kept and is written as Parquet in the shared
checkpoint folder before the next one reads it, so a lost executor repeats one stage at most.
All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm import byte_bpe, contamination, personal_data, quality_network, simhash
from forumlens.llm.jobs import QUALITY_THRESHOLD, id_remainder, read_text_table
from forumlens.session import work_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality probability reaches the threshold."""
    labels = read_text_table(spark, sf_dir, "labels").where(id_remainder("doc_id", 5) != 0)
    network = quality_network.fit_quality_network(docs, labels)
    scored = quality_network.score_quality(docs, network, out="_quality")
    return scored.where(F.col("_quality") >= QUALITY_THRESHOLD).drop("_quality")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with close fingerprints, the one with the smallest id.

    Rows that share an id count as one document; rows without an id all stay.
    """
    groups = simhash.near_duplicate_groups(docs)
    repeated = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return contamination.without_contaminated(docs, contamination.split_items(read_text_table(spark, sf_dir, "benchmark")))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with each piece of personal data replaced by its kind."""
    model = personal_data.fit_personal_data_model(docs)
    redacted = personal_data.find_personal_data(docs, model, out="_spans", redacted="text")
    return redacted.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its exact text.

    The ids are stored before they are decoded, so that each task has one Python worker at a
    time, which gives up the encoder's memory for a vocabulary of its own.  The texts stay
    behind: decoded texts are compared with their SHA-256.
    """
    vocabulary = byte_bpe.broadcast_vocabulary(spark)
    folder = f"{work_dir(spark)}/forumlens/corpus/{uuid.uuid4().hex}/encoded"
    encoded = byte_bpe.encode_texts(docs, vocabulary)
    encoded.select("doc_id", "lang", "source", "token_ids", F.sha2(F.coalesce("text", F.lit("")), 256).alias("_sha256")).write.parquet(folder)
    decoded = byte_bpe.decode_ids(spark.read.parquet(folder), byte_bpe.broadcast_vocabulary(spark), out="_decoded")
    return decoded.select(
        "doc_id", "lang", "source", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"),
        (F.sha2("_decoded", 256) == F.col("_sha256")).alias("decodes_exactly"),
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark items", drop_benchmark_items),
    ("personal data", redact_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; the result is the last stage's stored table."""
    folder = f"{work_dir(spark)}/forumlens/corpus/{uuid.uuid4().hex}"
    docs = read_text_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
