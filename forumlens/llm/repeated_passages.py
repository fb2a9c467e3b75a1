"""Removes passages that an earlier document has too.

A window is ``window`` consecutive words.  A word goes if a window around it also stands in a
document with a smaller id.  Windows are judged on the texts as given, so every passage stays
where it came first.

Each window belongs to the rarest-looking run of words inside it, its anchor: the one with
the smallest hash, so that equal windows have equal anchors.  Anchors that only one document
holds rule out most windows, by a bitmap of fixed size.  What is left, stretches of windows
that share an anchor, is folded to one row for each different stretch and dealt into shards by
anchor.  A shard's stretches, oldest document first, stream through a suffix automaton of those
before them.  The matching statistics, the longest known run of words that ends at each word,
tell which windows a document was the first to hold.  Those go back to the documents, and
their other windows in such stretches are removed.

An automaton meets only the stretches of its own shard, so the work grows with the texts and
not with texts times shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.llm.marks import broadcast_marks, filled_slots, marked
from forumlens.llm.word_runs import ByteSums
from forumlens.session import ensure_checkpoint_dir

# Anchors that occur more often are split further, by the whole window.
CROWDED = 10_000
SHARD_ANCHORS = 5_000



class _Runs(ByteSums):
    """Hashes of runs of words; ``words`` are joined by one space."""

    def __init__(self, words: bytes):
        data = np.frombuffer(words, dtype=np.uint8)
        super().__init__(data)
        spaces = np.flatnonzero(data == 32)
        self._starts, self._ends = np.append(0, spaces + 1), np.append(spaces, len(data))

    def runs(self, width: int, first: np.ndarray | slice = slice(None)) -> np.ndarray:
        """The hashes of runs of ``width`` words, of all or of those at the places ``first``."""
        return self.hashes(self._starts[: len(self._starts) - width + 1][first], self._ends[width - 1 :][first])


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[reach:], values[:-reach])
        reach *= 2
    more = width - reach
    return np.minimum(values[more:], values[: len(values) - more]) if more else values


class _Windows(_Runs):
    """The windows of one text, with the hash of each one's anchor and where anchors change."""

    def __init__(self, words: list[bytes], window: int):
        super().__init__(b" ".join(words))
        width = max(1, 2 * window // 5)
        self.anchors = _sliding_least(self.runs(width), window - width + 1)
        self.changes = np.append(True, self.anchors[1:] != self.anchors[:-1])


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


class SuffixAutomaton:
    """All runs of words of the sequences added so far, and who added each run first."""

    def __init__(self) -> None:
        self.steps: list[dict[bytes, int]] = [{}]
        self.links = [0]
        self.lengths = [0]
        self.owners: list[int] = [-1]

    def _state(self, length: int, steps: dict[bytes, int], link: int, owner: int) -> int:
        self.steps.append(steps)
        self.lengths.append(length)
        self.links.append(link)
        self.owners.append(owner)
        return len(self.links) - 1

    def _split(self, at: int, word: bytes, long: int) -> int:
        """A state of its own for the shorter runs of ``long`` that ``at`` and ``word`` make."""
        if self.lengths[long] == self.lengths[at] + 1:
            return long
        short = self._state(self.lengths[at] + 1, self.steps[long].copy(), self.links[long], self.owners[long])
        self.links[long] = short
        while self.steps[at].get(word) == long:
            self.steps[at][word] = short
            if not at:
                break
            at = self.links[at]
        return short

    def add(self, words: list[bytes], owner: int) -> None:
        last = 0
        for word in words:
            known = self.steps[last].get(word)
            if known is not None:
                last = self._split(last, word, known)
                continue
            new, at = self._state(self.lengths[last] + 1, {}, 0, owner), last
            while word not in self.steps[at]:
                self.steps[at][word] = new
                if not at:
                    break
                at = self.links[at]
            else:
                self.links[new] = self._split(at, word, self.steps[at][word])
            last = new

    def first_owners(self, words: list[bytes], window: int) -> Iterator[int | None]:
        """For each window of ``words``: who added it first, None if nobody has."""
        steps, links, lengths = self.steps, self.links, self.lengths
        state = matched = 0
        for number, word in enumerate(words, 1):
            while state and word not in steps[state]:
                state = links[state]
                matched = lengths[state]
            if word in steps[state]:
                state = steps[state][word]
                matched += 1
            while lengths[links[state]] >= window:
                state = links[state]
                matched = lengths[state]
            if number >= window:
                yield self.owners[state] if matched >= window else None


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int | None, list[bytes]]]:
    """Each row's id and words."""
    for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
        yield doc_id, (text or "").encode().split()


def _packed(docs: DataFrame) -> DataFrame:
    """``docs`` with the texts as compressed bytes, which move faster than texts."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress_text = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            texts = pa.array([compress_text((text or "").encode()) for text in batch["text"].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], texts], ["doc_id", "text"])

    return docs.mapInArrow(pack, "doc_id long, text binary")


def _joined(parts: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, dtype=kind), *parts])


def _anchor_holders(docs: DataFrame, window: int) -> DataFrame:
    """Per anchor: its first and last document and how often it occurs."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors, ids = [], []
            for doc_id, words in _texts(batch):
                if len(words) >= window:
                    windows = _Windows(words, window)
                    anchors.append(windows.anchors[windows.changes])
                    ids.append(np.full(len(anchors[-1]), doc_id))
            yield pa.RecordBatch.from_arrays([_signed(_joined(anchors, np.uint64)), pa.array(_joined(ids, np.int64))], ["anchor", "doc_id"])

    found = docs.mapInArrow(emit, "anchor long, doc_id long").groupBy("anchor")
    return found.agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("occurrences"))


def _removed(words: list[bytes], window: int, shared: np.ndarray, held: np.ndarray) -> np.ndarray:
    """Which words lie in a window that an earlier document has."""
    gone = np.zeros(len(words) + 1, dtype=np.int64)
    if len(words) >= window:
        windows = _Windows(words, window)
        starts = np.flatnonzero(marked(shared, windows.anchors))
        starts = starts[~np.isin(windows.runs(window, starts), held)]
        gone[starts] += 1
        gone[starts + window] -= 1
    return np.cumsum(gone)[:-1] > 0


def remove_repeated_passages(docs: DataFrame, text: str = "text", window: int = 13) -> DataFrame:
    """One row (doc_id, kept, n_words, n_removed) per row of ``docs``.

    ``kept`` holds the words that stay, joined by one space; words are separated by ASCII
    white space and case counts.  Null texts have no words.  Rows that share an id count as one
    document.  Rows without an id lose nothing, and others lose nothing to them.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))
    named = docs.where(F.col("doc_id").isNotNull())
    shared = _anchor_holders(named, window).where(F.col("first") < F.col("last")).select("anchor", "occurrences").checkpoint()
    shared_marks = broadcast_marks(shared, "anchor")
    crowded_marks = broadcast_marks(shared.where(F.col("occurrences") > CROWDED), "anchor", 1 << 20)
    shards = 1 + filled_slots(shared_marks.value) // SHARD_ANCHORS

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids, found = [], [], []
            for doc_id, words in _texts(batch):
                if len(words) < window:
                    continue
                windows = _Windows(words, window)
                crowded = marked(crowded_marks.value, windows.anchors)
                starts = np.flatnonzero(crowded | windows.changes)
                ends = np.append(starts[1:], len(crowded)) + window - 1
                use = marked(shared_marks.value, windows.anchors[starts])
                starts, ends = starts[use], ends[use]
                keys.append(np.where(crowded[starts], windows.runs(window, starts), windows.anchors[starts]))
                ids.append(np.full(len(keys[-1]), doc_id))
                found += [b" ".join(words[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
            columns = [_signed(_joined(keys, np.uint64)), pa.array(found, pa.binary()), pa.array(_joined(ids, np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "words", "doc_id"])

    def first_held(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("words", "ascending")])
        automaton, ids, first = SuffixAutomaton(), rows["doc_id"].to_pylist(), []
        stretches = rows["words"].to_pylist()
        for doc_id, joined in zip(ids, stretches):
            words = joined.split(b" ")
            owners = list(automaton.first_owners(words, window))
            first += [owner is None or owner == doc_id for owner in owners]
            first += [False] * (window - 1)  # windows that reach into the next stretch
            if None in owners:
                automaton.add(words, doc_id)
        chosen = np.flatnonzero(first)
        hashes = _Runs(b" ".join(stretches)).runs(window, chosen)
        owners = np.repeat(ids, [joined.count(b" ") + 1 for joined in stretches])[chosen]
        return pa.table({"doc_id": owners, "held": _signed(hashes)})

    different = named.mapInArrow(stretches, "key long, words binary, doc_id long").groupBy("key", "words").agg(F.min("doc_id").alias("doc_id"))
    dealt = different.select(F.pmod("key", F.lit(shards)).alias("shard"), "words", "doc_id")
    held = dealt.groupBy("shard").applyInArrow(first_held, "doc_id long, held long")
    first_windows = held.groupBy("doc_id").agg(F.collect_set("held").alias("held"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            kept, total, removed = [], [], []
            held = np.split(batch["held"].flatten().to_numpy().view(np.uint64), np.cumsum(batch["held"].value_lengths().fill_null(0))[:-1])
            for doc_id, text, own in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), held):
                words = unpack(text).split()
                gone = _removed(words, window, shared_marks.value, own) if doc_id is not None else np.zeros(len(words), dtype=bool)
                kept.append(b" ".join(compress(words, ~gone)).decode())
                total.append(len(words))
                removed.append(int(gone.sum()))
            columns = [batch["doc_id"], pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "kept", "n_words", "n_removed"])

    return _packed(docs).join(first_windows, "doc_id", "left").mapInArrow(keep, "doc_id long, kept string, n_words long, n_removed long")
