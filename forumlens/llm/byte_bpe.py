"""Byte-pair encoding and decoding with forced boundaries.

A byte pair that occurs inside no vocabulary token can never be merged, so the text may
be cut between those two bytes for certain.  Each pre-token is cut at all such places,
the fragments are merged independently, and their ids are concatenated: the ids are the
same as those of merging the pre-token as a whole.

Texts are whole, however long.  A null text counts as empty and gives no tokens.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VOCABULARY_FILE = "byte_bpe_50k.json"

# Contractions, letters, numbers, other signs, trailing and other white space.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

# Two white-space characters side by side; without any, a text may be cut at each space.
ADJACENT_SPACE = re.compile(r"\s\s")

MEMO_ENTRIES = 150_000
MEMO_WORD_CHARS = 64
LONG_FRAGMENT = 64
UNMERGEABLE = 1 << 40


class _Memo(dict):
    """Packed ids of words seen before, computed on first use.

    When it is full, the entries become the older half; those still in use come back.
    """

    def __init__(self, compute: Callable[[str], bytes]):
        super().__init__()
        self.compute = compute
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.compute(word)
        if len(word) <= MEMO_WORD_CHARS:
            if len(self) >= MEMO_ENTRIES:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids


def default_vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def _byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary file stands for.

    Visible Latin-1 characters stand for themselves; the remaining bytes, in order, are
    written as the letters from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """A byte-level vocabulary with its merges, able to encode and decode texts."""

    def __init__(self, token_bytes: dict[int, bytes], merges: list[tuple[int, int, int]], added: dict[str, int]):
        """``merges`` holds (left id, right id, merged id) in order of priority."""
        self.token_bytes = token_bytes
        self.added = added
        self.merged = [merged for _, _, merged in merges]
        self.ranks = {(a, b): rank for rank, (a, b, _) in enumerate(merges)}
        self.byte_ids = [0] * 256
        joined = [bytearray(256) for _ in range(256)]
        for token_id, raw in token_bytes.items():
            if len(raw) == 1:
                self.byte_ids[raw[0]] = token_id
            for left, right in zip(raw, raw[1:], strict=False):
                joined[left][right] = 1
        self.joined = [bytes(row) for row in joined]
        pattern = "|".join(regex.escape(x) for x in sorted(added, key=len, reverse=True))
        self._added_pattern = regex.compile(f"({pattern})") if added else None
        last = max([*token_bytes, *added.values()], default=-1)
        everything = token_bytes | {i: x.encode() for x, i in added.items()}
        self.all_bytes = [everything.get(i, b"") for i in range(last + 1)]
        self.byte_lengths = np.array([len(x) for x in self.all_bytes], dtype=np.int64)
        self.packed_ids = [np.int32(i).tobytes() for i in range(last + 1)]
        self._start_memos()

    def _start_memos(self) -> None:
        self._pre_tokens = _Memo(self._encode_pre_token)
        self._spaced_words = _Memo(lambda word: self._encode_stretch(" " + word))

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        with open(path, encoding="utf-8") as f:
            content = json.load(f)
        byte_of = _byte_of_letter()
        vocabulary = content["model"]["vocab"]
        token_bytes = {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items()}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in content["model"]["merges"]]
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        added = {x["content"]: x["id"] for x in content["added_tokens"]}
        return cls(token_bytes, merges, added)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("_pre_tokens", "_spaced_words")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._start_memos()

    def fragments(self, raw: bytes) -> list[bytes]:
        """``raw`` cut between every two bytes that no token holds side by side."""
        joined, found, start = self.joined, [], 0
        for end, (left, right) in enumerate(zip(raw, raw[1:], strict=False), 1):
            if not joined[left][right]:
                found.append(raw[start:end])
                start = end
        found.append(raw[start:])
        return found

    def merge(self, fragment: bytes) -> list[int]:
        """The ids of a fragment: the best-ranked pair is merged first, leftmost among equals."""
        ids = [self.byte_ids[b] for b in fragment]
        if len(ids) > LONG_FRAGMENT:
            return self._merge_long(ids)
        rank_of = self.ranks.get
        ranks = [rank_of(pair, UNMERGEABLE) for pair in zip(ids, ids[1:], strict=False)]
        while ranks and (best := min(ranks)) != UNMERGEABLE:
            i = ranks.index(best)
            ids[i] = self.merged[best]
            del ids[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank_of((ids[i - 1], ids[i]), UNMERGEABLE)
            if i < len(ranks):
                ranks[i] = rank_of((ids[i], ids[i + 1]), UNMERGEABLE)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """As ``merge``, with a queue of pairs: the time grows as n log n."""
        rank_of, size = self.ranks.get, len(ids)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        queue = [(rank_of(pair), i, pair) for i, pair in enumerate(zip(ids, ids[1:], strict=False)) if pair in self.ranks]
        heapq.heapify(queue)
        while queue:
            rank, i, (left, right) = heapq.heappop(queue)
            j = after[i]
            if ids[i] != left or j >= size or ids[j] != right:
                continue
            ids[i], ids[j] = self.merged[rank], -1
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                if (pair := (ids[i], ids[k])) in self.ranks:
                    heapq.heappush(queue, (rank_of(pair), i, pair))
            if (h := before[i]) >= 0 and (pair := (ids[h], ids[i])) in self.ranks:
                heapq.heappush(queue, (rank_of(pair), h, pair))
        return [x for x in ids if x >= 0]

    def _encode_pre_token(self, word: str) -> bytes:
        packed = self.packed_ids
        return b"".join([packed[x] for f in self.fragments(word.encode()) for x in self.merge(f)])

    def _encode_stretch(self, text: str) -> bytes:
        return b"".join(map(self._pre_tokens.__getitem__, PRE_TOKEN.findall(text)))

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text; an added token's string becomes that token."""
        packed: list[bytes] = []
        parts = self._added_pattern.split(text or "") if self._added_pattern else [text or ""]
        for i, part in enumerate(parts):
            if i % 2:
                packed.append(self.packed_ids[self.added[part]])
            elif ADJACENT_SPACE.search(part):
                packed.append(self._encode_stretch(part))
            elif part:
                first, *words = part.split(" ")
                packed.append(self._encode_stretch(first))
                packed.extend(map(self._spaced_words.__getitem__, words))
        return np.frombuffer(b"".join(packed), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids, added tokens included; broken UTF-8 gives U+FFFD."""
        return b"".join(map(self.all_bytes.__getitem__, ids.tolist())).decode("utf-8", errors="replace")


def broadcast_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The vocabulary for the workers; its size is that of the vocabulary file."""
    return spark.sparkContext.broadcast(ByteBpe.from_file(path or default_vocabulary_path()))


def arrow_slices(batch: pa.RecordBatch, column: str, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of about ``most_bytes`` of ``column``; a larger value stands alone."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0))
    group = np.cumsum(sizes, dtype=np.int64) // most_bytes
    starts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for a, b in zip(starts, starts[1:], strict=False):
        if b > a:
            yield batch.slice(a, b - a)


def encode_texts(docs: DataFrame, vocabulary: Broadcast, text: str = "text", out: str = "token_ids") -> DataFrame:
    """All columns of ``docs`` with the token ids of each whole text as ``out``.

    A column named ``out`` is replaced.  Null and empty texts give an empty array.
    """
    kept = docs.drop(out) if out != text else docs
    schema = T.StructType([*kept.schema.fields, T.StructField(out, T.ArrayType(T.IntegerType(), False))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary.value
        for whole in batches:
            for batch in arrow_slices(whole, text):
                lists = [bpe.encode(x.as_py()) for x in batch[text]]
                yield _with_column(batch, out, _list_array(lists))

    return kept.mapInArrow(encode, schema)


def decode_ids(docs: DataFrame, vocabulary: Broadcast, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """All columns of ``docs`` with the text of each row's token ids as ``out``.

    A column named ``out`` is replaced.  Null and empty arrays give an empty text.
    """
    kept = docs.drop(out)
    schema = T.StructType([*kept.schema.fields, T.StructField(out, T.StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary.value
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                texts = [bpe.decode(np.asarray(x.values)) if x.is_valid else "" for x in part[ids]]
                yield _with_column(part, out, pa.array(texts, type=pa.string()))

    return kept.mapInArrow(decode, schema)


def _list_array(lists: list[np.ndarray]) -> pa.ListArray:
    offsets = np.zeros(len(lists) + 1, dtype=np.int32)
    np.cumsum([len(x) for x in lists], out=offsets[1:])
    values = np.concatenate(lists) if lists else np.empty(0, dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=pa.int32()))


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, values], names=[*batch.schema.names, name])
