"""The stored question table after deliveries in any order, against the merge in one go."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest

from forumlens import schemas
from forumlens.operators import integrity, updates
from forumlens.sources import load_question_updates, load_questions
from forumlens.sources.question_store import QuestionStore


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def tables(spark, odd):
    return load_questions(spark, odd).cache(), load_question_updates(spark, odd).cache()


@pytest.fixture()
def store(spark):
    return QuestionStore(spark, tempfile.mkdtemp(prefix="forumlens-store-") + "/questions", buckets=4)


def expected_outcomes(feed, known):
    """What becomes of each feed row, one after the other."""
    delivered = Counter(tuple(r) for r in feed.collect())
    names = feed.columns
    valid = {tuple(r) for r in updates.valid_updates(feed).collect()}
    latest, counts = {}, Counter()
    for row in valid:
        r = dict(zip(names, row))
        latest[r["question_id"]] = max(latest.get(r["question_id"], (r["observed_at"], r["ingested_at"])), (r["observed_at"], r["ingested_at"]))
    for row, copies in delivered.items():
        r = dict(zip(names, row))
        if row not in valid:
            counts["rejected"] += copies
            continue
        counts["repeated"] += copies - 1
        if r["question_id"] not in known:
            counts["unknown_question"] += 1
        else:
            counts["applied" if latest[r["question_id"]] == (r["observed_at"], r["ingested_at"]) else "superseded"] += 1
    return sorted(("question_updates", outcome, n) for outcome, n in counts.items() if n)


def test_every_row_has_an_outcome(tables, store):
    questions, feed = tables
    for _ in range(2):  # a second run changes nothing
        store.load_questions(questions)
        store.apply_updates(feed)
        clean = integrity.clean_questions(questions)
        assert rows(store.questions()) == rows(updates.apply_question_updates(clean, feed))
        assert rows(store.metrics()) == rows(updates.latest_updates(feed))
        assert rows(store.update_outcomes(feed)) == expected_outcomes(feed, {r["id"] for r in clean.select("id").collect()})
        total, valid, loaded = questions.count(), questions.where(integrity.question_is_valid()).count(), clean.count()
        want = [("questions", "loaded", loaded), ("questions", "rejected", total - valid), ("questions", "repeated", valid - loaded)]
        assert total > valid > loaded and rows(store.question_outcomes(questions)) == want
        rejected = store.spark.read.parquet(f"{store.folder}/rejected_updates")
        assert rejected.count() == feed.where(~updates.update_is_valid()).distinct().count() > 0
        assert set(schemas.QUESTION_UPDATES.fieldNames()) < set(rejected.columns)


def test_deliveries_one_by_one(tables, store):
    """A later delivery needs no earlier one, and a new export keeps what the feed said."""
    questions, feed = tables
    store.load_questions(questions, validate=False)
    for third in (2, 0, 1):
        part = feed.where(f"pmod(xxhash64(question_id, ingested_at), 3) = {third}")
        store.apply_updates(part)
        assert sum(n for _, _, n in rows(store.update_outcomes(part))) == part.count()
    want = rows(updates.apply_question_updates(questions, feed))
    assert rows(store.questions()) == want
    store.load_questions(questions, validate=False)
    assert rows(store.questions()) == want


def test_a_merge_never_reads_texts(tables, store):
    questions, feed = tables
    store.load_questions(questions)
    texts = store.spark.read.parquet(f"{store.folder}/texts").inputFiles()
    store.apply_updates(feed)
    assert store.spark.read.parquet(f"{store.folder}/texts").inputFiles() == texts
