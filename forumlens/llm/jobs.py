"""Jobs over the text tables: each applies one operator to its whole table.

Every job takes a session and the folder of the tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm import byte_bpe, contamination, language_model, personal_data, phrases, quality_network, repeated_passages, simhash, token_attribution, training_order, vector_forest, warc
from forumlens.session import work_dir
from forumlens.sources.tables import table_path

QUALITY_THRESHOLD = 0.3


def read_text_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def id_remainder(column: str, divisor: int) -> Column:
    """CRC-32 of an id's decimal text, modulo ``divisor``: a stable fold of the rows."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def run_token_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count, and hashes of the token ids and of the decoded text, of each document."""
    vocabulary = byte_bpe.broadcast_vocabulary(spark)
    docs = read_text_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = byte_bpe.encode_texts(docs, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        "token_ids",
    )
    decoded = byte_bpe.decode_ids(encoded, vocabulary)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))


def run_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality probability of each document; a fifth of the ids is held out of the fit."""
    docs = read_text_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_text_table(spark, tables_dir, "labels")
    network = quality_network.fit_quality_network(docs, labels.where(id_remainder("doc_id", 5) != 0))
    scored = quality_network.score_quality(docs, network, out="score")
    return scored.select(
        "doc_id",
        (id_remainder("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def run_simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    groups = simhash.near_duplicate_groups(read_text_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def run_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of the personal data in each document."""
    docs = read_text_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.fit_personal_data_model(docs), out="found")
    joined = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    of_kinds = lambda *kinds: F.filter("found", lambda s: s["kind"].isin(*kinds))
    base = of_kinds(*personal_data.KINDS)
    counts = [F.size(of_kinds(k)).cast("long").alias(f"n_{k}") for k in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def run_benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that occur in documents, with the passage and how much of each matches."""
    items = contamination.split_items(read_text_table(spark, tables_dir, "benchmark"))
    return contamination.contaminated_documents(read_text_table(spark, tables_dir, "documents"), items)


def run_page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC files and read the archives back, one row per page."""
    folder = f"{work_dir(spark)}/forumlens/warc/{uuid.uuid4().hex}"
    warc.write_archives(read_text_table(spark, tables_dir, "pages"), folder)
    page_of = lambda column: F.regexp_extract(column, warc.RECORD_ID + "([0-9-]+)", 1).try_cast("long")
    responses = warc.read_archives(spark, folder).where("record_type = 'response'").select(
        page_of("record_id").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        F.lit(None).cast("long").alias("refers_to"),
    )
    revisits = warc.read_archives(spark, folder, payloads=False).where("record_type = 'revisit'").select(
        page_of("record_id"), F.col("payload_length").cast("long"), F.substring_index("payload_digest", ":", -1), "record_type", page_of("refers_to")
    )
    return responses.unionAll(revisits)


def run_section_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each line of each document, from one encoding of the whole text."""
    docs = read_text_table(spark, tables_dir, "documents")
    return token_attribution.section_token_counts(docs, byte_bpe.broadcast_vocabulary(spark))


def run_training_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token shards in a keyed random order; one row per sequence."""
    folder = f"{work_dir(spark)}/forumlens/training/{uuid.uuid4().hex}"
    return training_order.write_training_order(read_text_table(spark, tables_dir, "documents"), folder, training_order.load_ranks())


def run_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return vector_forest.nearest_vectors(read_text_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def run_text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of each document under a model of six sevenths of them."""
    docs = read_text_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = id_remainder("doc_id", 7) == 2
    scored = language_model.learn_and_score(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the passages of 13 words or more that an earlier one has."""
    cleaned = repeated_passages.remove_repeated_passages(read_text_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def run_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(read_text_table(spark, tables_dir, "documents"))
