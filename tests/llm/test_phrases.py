"""Phrase counts, scores and ranks against plain Python over all phrases of all texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from forumlens.llm import phrases
from forumlens.llm.jobs import read_text_table

UPPER = {c: c + 32 for c in range(65, 91)}


def expected(rows, min_count, top):
    """``rows`` of (lang, text) -> the reported rows."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(UPPER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i:j])) for i in range(len(words)) for j in range(i + 1, min(len(words), i + 5) + 1))
    frequent = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= min_count}
    covers = Counter()
    for (lang, words), a in frequent.items():
        for i in range(len(words)):
            for j in range(i + 2, len(words) + 1):
                if j - i < len(words):
                    covers[lang, words[i:j]] = max(a, covers[lang, words[i:j]])
    scored = {}
    for (lang, words), a in frequent.items():
        if covers[lang, words] < a:
            sides = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, _, (left, right) = min((1000 * a * totals[lang] // (x * y), k, (x, y)) for k, (x, y) in enumerate(sides))
            scored.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return sorted(
        (lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
        for lang, found in scored.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1)
    )


def reported(docs, **options):
    return sorted(tuple(r) for r in phrases.collocations(docs, **options).collect())


@pytest.mark.parametrize("count", range(2, 6))
@pytest.mark.parametrize("width", [1, 7, 16, 25])
def test_packed_phrases_come_back(count, width):
    words = [np.random.default_rng(at).integers(0, 1 << width, 500, dtype=np.uint64) for at in range(count)]
    high, low, bits = phrases.pack(words, width)
    assert bits <= 63
    moved = phrases.permute(high, low, bits)
    assert all(part.max() < 1 << bits for part in moved)
    assert len({*zip(*moved)}) == len({*zip(high, low)})
    again = phrases.unpack(*phrases.restore(*moved, bits), count, width)
    assert all((a == b).all() for a, b in zip(words, again, strict=True))


def test_permutation_keeps_all_values():
    high, low = (x.ravel().astype(np.uint64) for x in np.meshgrid(np.arange(32), np.arange(32)))
    assert len({*zip(*phrases.permute(high, low, 5))}) == 1024


def test_filter_gives_back_entries():
    high, low = np.array([0, 0, 5, 7, 7], dtype=np.uint64), np.array([1, 9, 0, 2, 300], dtype=np.uint64)
    counts = np.array([1, 255, 256, 70_000, 1], dtype=np.uint64)
    read = phrases.QuotientFilter.of(high, low, counts, 3).read(3)
    assert [x.tolist() for x in read] == [high.tolist(), low.tolist(), counts.tolist()]


def test_made_up_texts(spark, monkeypatch):
    """Texts made up for the test from few words, with every kind of gap and odd rows."""
    rng = random.Random(8)
    words = ["a", "B", "b", "É", "é", "naïve", "x-1", "the", "The", "of", " ", "漢字"]
    gaps = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "? "]
    rows = [(rng.choice(["en", "de", None]), "".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randint(0, 80)))) for _ in range(400)]
    rows += [("en", None), ("fr", ""), ("fr", None), ("it", "once only"), (None, " . "), ("en", "la la la la la la " * 200)] + [("en", "one two three four five six")] * 50
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, text string, n long, phrase string").repartition(5)
    for block in (phrases.BLOCK_USES, 50):
        monkeypatch.setattr(phrases, "BLOCK_USES", block)
        for min_count, top in ((5, 2000), (20, 10)):
            want = expected(rows, min_count, top)
            assert len(want) > 20
            assert reported(docs, min_count=min_count, top=top) == want


def test_documents(spark, sf001):
    docs = read_text_table(spark, sf001, "documents")
    rows = [(r.lang, r.text) for r in docs.select("lang", "text").collect()]
    want = expected(rows, 20, 2000)
    assert len(want) > 100 and reported(docs, min_count=20) == want


def test_no_documents(spark):
    assert reported(spark.createDataFrame([], "lang string, text string")) == []
