"""Passages removed by the suffix automata against all windows of all texts, one by one."""

from __future__ import annotations

import random

import pytest

from forumlens.llm import repeated_passages
from forumlens.llm.jobs import read_text_table

SCHEMA = "doc_id long, text string, kept string, n_words string"


def expected(rows, window):
    """``rows`` of (doc_id, text) -> sorted (doc_id, kept, n_words, n_removed)."""
    texts = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first = {}
    for doc_id, words in texts:
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if doc_id is not None:
                first[key] = min(doc_id, first.get(key, doc_id))
    out = []
    for doc_id, words in texts:
        gone = set()
        for i in range(len(words) - window + 1):
            if doc_id is not None and first[tuple(words[i : i + window])] < doc_id:
                gone.update(range(i, i + window))
        kept = [w for i, w in enumerate(words) if i not in gone]
        out.append((doc_id, b" ".join(kept).decode(), len(words), len(gone)))
    return sorted(out, key=str)


def removed(docs, window):
    return sorted((tuple(r) for r in repeated_passages.remove_repeated_passages(docs, window=window).collect()), key=str)


@pytest.fixture(scope="module")
def made_up(spark):
    """Texts made up for the test from few words, with copied pieces, copies and odd rows."""
    rng = random.Random(3)
    texts = []
    for _ in range(150):
        text = [rng.choice("a b c d é 7".split()) for _ in range(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            other = rng.choice(texts) if texts else text
            at, start = rng.randint(0, len(text)), rng.randint(0, len(other))
            text[at:at] = other[start : start + rng.randint(3, 20)]
        texts.append(text)
    rows = [(i, rng.choice([" ", "\t ", "\r\n"]).join(text)) for i, text in enumerate(texts)]
    rows += [(1000 + i, rows[7][1] + " end") for i in range(40)]
    rows += [(-5, rows[9][1]), (2000, None), (2001, ""), (2002, " \n "), (None, rows[3][1]), (None, None), (2003, "a " * 3000), (2004, "a " * 50), rows[4], rows[4]]
    rng.shuffle(rows)
    return rows, spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA).repartition(5)


@pytest.mark.parametrize("window", [1, 2, 5, 13])
def test_made_up_texts(made_up, window):
    rows, docs = made_up
    assert removed(docs, window) == expected(rows, window)


def test_frequent_anchors_are_dealt_by_window(made_up, monkeypatch):
    rows, docs = made_up
    monkeypatch.setattr(repeated_passages, "CROWDED", 5)
    monkeypatch.setattr(repeated_passages, "SHARD_ANCHORS", 10)
    assert removed(docs, 5) == expected(rows, 5)


def test_documents(spark, sf001):
    docs = read_text_table(spark, sf001, "documents")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert removed(docs, 13) == expected(rows, 13)


def test_no_documents(spark):
    assert removed(spark.createDataFrame([], SCHEMA), 13) == []
