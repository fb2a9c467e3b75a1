"""Test items that occur in training texts: BM25 retrieval, then overlap of question and answer.

The test items form an inverted index whose posting lists are kept in blocks with their
largest score.  Every text is read as overlapping passages as long as the longest item, so
each item that occurs lies mostly within one of them.  Each passage queries the index; a
passage whose terms cannot reach the threshold together is passed over, and for the others
block-max WAND finds all items above it.  Scores are shares of what an item scores against
itself, so one threshold suits short and long items.

An item counts as found where enough of its question's and of its answer's word shingles
occur around the passage.  Words are runs of letters and digits in lower case.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlens.llm.byte_bpe import arrow_slices

WORD = re.compile(r"[^\W_]+")
K1, B = 1.2, 0.75
POSTING_BLOCK = 32
ITEM_GROUPS = 64
SHINGLE_WORDS = 5
#: Items are indexed in groups of about this many characters, each broadcast on its own.
INDEX_CHARS = 16_000_000
SLICE_BYTES = 1 << 20

FOUND = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("item_id", T.LongType()), T.StructField("first_word", T.LongType()),
    T.StructField("relevance", T.DoubleType()), T.StructField("question_overlap", T.DoubleType()), T.StructField("answer_overlap", T.DoubleType()),
])
FOUND_ARROW = [pa.int64()] * 3 + [pa.float64()] * 3


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def shingles(words: list[str], size: int) -> set[tuple[str, ...]]:
    return set(zip(*(words[i:] for i in range(size)), strict=False))


@dataclass
class Postings:
    """Items with one term, in order, their scores, and the largest score of each block."""

    items: list[int]
    scores: list[float]
    block_best: list[float]
    best: float


class ItemIndex:
    """Inverted index of test items given as (item id, question, answer)."""

    def __init__(self, items: list[tuple[int, str | None, str | None]]):
        parts = [(i, words_of(q), words_of(a)) for i, q, a in items]
        parts = [p for p in parts if p[1] or p[2]]
        self.ids = [i for i, _, _ in parts]
        self.parts = [[(shingles(w, n := min(SHINGLE_WORDS, len(w))), n) if w else None for w in (q, a)] for _, q, a in parts]
        counts = [Counter(q + a) for _, q, a in parts]
        lengths = [sum(c.values()) for c in counts]
        self.longest = max(lengths, default=1)
        mean = sum(lengths) / max(len(lengths), 1)
        spread = Counter(t for c in counts for t in c)
        found: dict[str, list[tuple[int, float]]] = defaultdict(list)
        for i, (c, length) in enumerate(zip(counts, lengths, strict=True)):
            rarity = {t: math.log(1 + (len(parts) - spread[t] + 0.5) / (spread[t] + 0.5)) for t in c}
            scores = {t: rarity[t] * n * (K1 + 1) / (n + K1 * (1 - B + B * length / mean)) for t, n in c.items()}
            own = sum(scores.values())
            for t, s in scores.items():
                found[t].append((i, s / own))
        self.terms = {t: k for k, t in enumerate(found)}
        self.postings = []
        for entries in found.values():
            at, scores = [e[0] for e in entries], [e[1] for e in entries]
            blocks = [max(scores[a : a + POSTING_BLOCK]) for a in range(0, len(scores), POSTING_BLOCK)]
            self.postings.append(Postings(at, scores, blocks, max(blocks)))
        # Largest score of each term within each of at most ITEM_GROUPS groups of items.
        self.best = np.zeros((len(self.postings), ITEM_GROUPS), dtype=np.float32)
        for t, p in enumerate(self.postings):
            np.maximum.at(self.best[t], np.array(p.items) * ITEM_GROUPS // len(parts), p.scores)

    def search(self, terms: list[int], threshold: float) -> list[tuple[int, float]]:
        """All (item, score) with a score of at least ``threshold``, by block-max WAND."""
        lists = [[p.items[0], 0, p] for p in (self.postings[t] for t in set(terms))]
        found = []
        while lists:
            lists.sort(key=lambda x: x[0])
            bound, pivot = 0.0, None
            for k, (_, _, p) in enumerate(lists):
                bound += p.best
                if bound >= threshold:
                    pivot = k
                    break
            if pivot is None:
                break
            item = lists[pivot][0]
            while pivot + 1 < len(lists) and lists[pivot + 1][0] == item:
                pivot += 1
            for x in lists[: pivot + 1]:
                _advance(x, item)
            here = [x for x in lists[: pivot + 1] if x[0] == item]
            in_block = sum(x[2].block_best[x[1] // POSTING_BLOCK] for x in lists[: pivot + 1] if x[0] is not None)
            if in_block >= threshold:
                score = sum(x[2].scores[x[1]] for x in here)
                if score >= threshold:
                    found.append((item, score))
                onward = item + 1
            else:  # no item before the end of the shortest block, or the next list, can reach it
                ends = [x[2].items[min((x[1] // POSTING_BLOCK + 1) * POSTING_BLOCK, len(x[2].items)) - 1] + 1 for x in lists[: pivot + 1] if x[0] is not None]
                onward = max(item + 1, min([*ends, *(x[0] for x in lists[pivot + 1 : pivot + 2])], default=item + 1))
            for x in lists[: pivot + 1]:
                _advance(x, onward)
            lists = [x for x in lists if x[0] is not None]
        return found

    def overlaps(self, item: int, words: list[str]) -> list[float]:
        """Shares of the question's and the answer's shingles in ``words``; 1 for a missing part."""
        return [1.0 if part is None else len(part[0] & shingles(words, part[1])) / len(part[0]) for part in self.parts[item]]


def _advance(cursor: list, item: int) -> None:
    """Move a list's cursor to its first entry from ``item`` on, or to None at its end."""
    if cursor[0] is None or cursor[0] >= item:
        return
    at = bisect_left(cursor[2].items, item, cursor[1])
    cursor[:2] = (cursor[2].items[at], at) if at < len(cursor[2].items) else (None, at)


def _promising(terms: np.ndarray, text_of: np.ndarray, place: np.ndarray, step: int, best: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """(text, passage) whose different terms could reach the threshold for some group of items.

    Passage k of a text covers its words from k * step on, two steps long.  The arrays hold
    the indexed words of the texts in order.
    """
    if not len(terms):
        return []
    order = np.argsort(terms * (text_of[-1] + 1) + text_of, kind="stable")
    again = (np.diff(terms[order]) == 0) & (np.diff(text_of[order]) == 0)
    before = np.full(len(terms), -1, dtype=np.int64)  # where the text has the same word last
    before[order[1:][again]] = place[order[:-1][again]]
    slot = place // step
    slots = int(slot.max()) + 1
    keys, where = np.unique(text_of * slots + slot, return_inverse=True)
    bounds = np.zeros((len(keys), best.shape[1]), dtype=np.float32)
    previous = np.searchsorted(keys, keys - 1)
    follows = (keys[previous] == keys - 1) & (keys % slots > 0)
    for back in (0, 1):
        new = np.flatnonzero(before < (slot - back) * step)
        starts = np.flatnonzero(np.diff(where[new], prepend=-1))
        sums = np.add.reduceat(best[terms[new]], starts, axis=0) if len(new) else np.empty((0, best.shape[1]))
        rows = where[new][starts]
        if back:  # a passage whose first step has no indexed word holds no more than the next one
            rows, sums = previous[rows[follows[rows]]], sums[follows[rows]]
        bounds[rows] += sums
    return [divmod(int(k), slots) for k in keys[(bounds >= threshold * (1 - 1e-5)).any(axis=1)]]


def find_items(index: ItemIndex, texts: list[str | None], threshold: float, least_overlap: float) -> Iterator[tuple]:
    """(text number, item id, first word, relevance, question and answer overlap), best per text and item."""
    step = max(8, -(-index.longest // 2))
    known, none = index.terms.get, len(index.terms)
    all_words = [words_of(x) for x in texts]
    terms = np.fromiter((known(w, none) for words in all_words for w in words), dtype=np.int64)
    sizes = np.array([len(w) for w in all_words], dtype=np.int64)
    text_of = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(len(terms)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    used = terms < none
    best: dict[tuple[int, int], tuple] = {}
    for n, passage in _promising(terms[used], text_of[used], place[used], step, index.best, threshold):
        words, start = all_words[n], passage * step
        hits = index.search([known(w) for w in set(words[start : start + 2 * step]) if w in index.terms], threshold)
        around = words[max(0, start - index.longest) : start + 2 * step + index.longest] if hits else []
        for item, score in hits:
            question, answer = index.overlaps(item, around)
            if min(question, answer) >= least_overlap:
                best[n, item] = max(best.get((n, item), (0.0, 0)), (score, -start, question, answer))
    for (n, item), (score, start, question, answer) in sorted(best.items()):
        yield n, index.ids[item], -start, score, question, answer


def split_items(benchmark: DataFrame) -> DataFrame:
    """Benchmark items (item_id, text) as item_id, question and answer: the last sentence answers."""
    cut = r"(?s)^(.*[.!?])\s+(\S.*)$"
    question = F.regexp_extract("text", cut, 1)
    return benchmark.select("item_id", F.when(question == "", F.col("text")).otherwise(question).alias("question"), F.regexp_extract("text", cut, 2).alias("answer"))


def _item_indexes(items: DataFrame, index_chars: int) -> Iterator[ItemIndex]:
    """Indexes over all items, each of about ``index_chars`` characters at most."""
    size = F.coalesce(F.length("question"), F.lit(0)) + F.coalesce(F.length("answer"), F.lit(0))
    groups = -(-(items.agg(F.sum(size)).first()[0] or 0) // index_chars)
    for g in range(groups):
        part = items.where(F.pmod(F.xxhash64("item_id", "question"), F.lit(groups)) == g)
        rows = part.select("item_id", "question", "answer").orderBy("item_id", "question", "answer").collect()
        yield ItemIndex([tuple(r) for r in rows])


def contaminated_documents(docs: DataFrame, items: DataFrame, threshold: float = 0.5, least_overlap: float = 0.8, index_chars: int = INDEX_CHARS) -> DataFrame:
    """One row per document and test item that occurs in it, with the best passage.

    ``docs`` has doc_id and text, ``items`` item_id, question and answer.  Null and empty
    texts hold no item; an item without any word is never found; a missing question or
    answer needs no overlap.  Repeated rows are reported as often as they occur.  Items of
    more than ``index_chars`` characters in all are searched in several groups.
    """
    results = docs.sparkSession.createDataFrame([], FOUND)
    for index in _item_indexes(items, index_chars):
        shared = docs.sparkSession.sparkContext.broadcast(index)
        results = results.unionAll(docs.select("doc_id", "text").mapInArrow(_searcher(shared, threshold, least_overlap), FOUND))
    return results


def without_contaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.5, least_overlap: float = 0.8, index_chars: int = INDEX_CHARS) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text holds none of the test items."""

    def keeper(shared: Broadcast) -> Callable:
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for batch in arrow_slices(whole, "text", SLICE_BYTES):
                    clean = np.ones(batch.num_rows, dtype=bool)
                    clean[[n for n, *_ in find_items(shared.value, batch["text"].to_pylist(), threshold, least_overlap)]] = False
                    yield batch.filter(pa.array(clean))

        return keep

    for index in _item_indexes(items, index_chars):
        docs = docs.mapInArrow(keeper(docs.sparkSession.sparkContext.broadcast(index)), docs.schema)
    return docs


def _searcher(shared: Broadcast, threshold: float, least_overlap: float) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in arrow_slices(whole, "text", SLICE_BYTES):
                ids = batch["doc_id"].to_pylist()
                rows = [(ids[n], *found) for n, *found in find_items(shared.value, batch["text"].to_pylist(), threshold, least_overlap)]
                columns = list(zip(*rows, strict=True)) or [[]] * len(FOUND)
                yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, FOUND_ARROW, strict=True)], names=FOUND.names)

    return search
