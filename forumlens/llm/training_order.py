"""Token sequences in a fixed random order, in files that can be read from any position.

Texts are encoded, ended by one id each, and packed into sequences of equal length.  Every
sequence has a number, and a keyed Feistel permutation sends the numbers to slots: the
permutation covers a power of four, and a number that lands beyond the last slot is sent on
until it lands on one (cycle-walking).  Ranges of slots go to shards, each a file of records
of one size, so a reader finds any slot by arithmetic and resumes wherever it stopped.  The
same key gives the same order again.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.llm.warc import file_system

#: The split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE_CHARS = 100_000
LONG_SPACE = regex.compile(rf"\p{{White_Space}}{{{LONG_SPACE_CHARS},}}+")
ROUNDS = 6
RANKS_FILE = "byte_bpe_50k.tiktoken"


@dataclass(frozen=True)
class Layout:
    """Tokens in a sequence, sequences in a shard, and the id that ends texts and fills sequences."""

    length: int = 1024
    shard_slots: int = 8192
    end: int = 50256

    @property
    def stride(self) -> int:
        return 2 * self.length


def feistel_slots(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """A permutation of 0 .. total - 1 chosen by ``key``, applied to ``numbers``."""
    half = max(1, -(-max(total - 1, 1).bit_length() // 2))
    mask = np.uint64((1 << half) - 1)
    keys = np.random.default_rng(key).integers(1, 1 << 63, size=ROUNDS, dtype=np.uint64)

    def permute(x: np.ndarray) -> np.ndarray:
        left, right = x >> np.uint64(half), x & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & mask)
        return (left << np.uint64(half)) | right

    slots = permute(numbers.astype(np.uint64))
    while len(beyond := np.flatnonzero(slots >= total)):
        slots[beyond] = permute(slots[beyond])
    return slots.astype(np.int64)


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """A rank file, by default that of the folder in TOKENIZER_DIR: a token in base64 and its rank per line."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}


def _encoder(ranks: dict[bytes, int]) -> Callable[[str], list[int]]:
    """Encodes whole texts.

    The split pattern fails on white space of about a million characters.  Long stretches of it
    are one piece but for a last character before other signs, and are merged as such.
    """
    encoding = tiktoken.Encoding("training", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> list[int]:
        ids, done = [], 0
        for space in LONG_SPACE.finditer(text) if len(text) >= LONG_SPACE_CHARS else ():
            end = space.end() - (space.end() < len(text))
            ids += encoding.encode_ordinary(text[done : space.start()]) + encoding._encode_single_piece(text[space.start() : end])
            done = end
        return ids + encoding.encode_ordinary(text[done:])

    return encode


def write_training_order(docs: DataFrame, folder: str, ranks: dict[bytes, int], key: int = 1, layout: Layout = Layout()) -> DataFrame:
    """Write all texts of ``docs`` (doc_id, text) as shards into ``folder``; one row per sequence.

    A row has the sequence's slot, shard, byte offset in the shard, number of tokens without
    filler, and the ids of the documents it holds tokens of, in order.  A null or empty text is
    its end id alone.  An empty table gives no shard.  Texts are encoded twice, to count the
    sequences and to write them, so ``docs`` must be read from stored files: should it come in
    another order the second time, the job fails.
    """
    spark = docs.sparkSession
    shared, texts = spark.sparkContext.broadcast(ranks), docs.select("doc_id", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(shared.value)
        tokens = sum(len(encode(x.as_py() or "")) + 1 for batch in batches for x in batch["text"])
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "tokens": [tokens]})

    counted = {r["part"]: -(-r["tokens"] // layout.length) for r in texts.mapInArrow(count, "part long, tokens long").collect()}
    parts = sorted(counted)
    first = dict(zip(parts, np.cumsum([0, *(counted[p] for p in parts)]).tolist(), strict=False))
    total = sum(counted.values())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        encode, made = _encoder(shared.value), 0
        tokens, owners = np.empty(0, np.uint16), []  # owners: (document, end of its tokens)

        def cut(size: int) -> pa.RecordBatch:
            nonlocal tokens, owners, made
            rows = -(-size // layout.length)
            whole = np.full(rows * layout.length, layout.end, np.uint16)
            whole[:size] = tokens[:size]
            ends = np.array([e for _, e in owners])
            spans = [(np.searchsorted(ends, a, "right"), np.searchsorted(ends, min(a + layout.length, size) - 1, "right")) for a in range(0, size, layout.length)]
            slots = feistel_slots(np.arange(first[part] + made, first[part] + made + rows), total, key)
            made += rows
            batch = pa.RecordBatch.from_arrays([
                pa.array(slots), pa.array([min(layout.length, size - a) for a in range(0, size, layout.length)], pa.int32()),
                pa.array([[d for d, _ in owners[a : b + 1]] for a, b in spans], pa.list_(pa.int64())),
                pa.array([row.astype("<u2").tobytes() for row in whole.reshape(rows, -1)], pa.binary()),
            ], names=["slot", "n_tokens", "doc_ids", "record"])
            tokens, owners = tokens[size:], [(d, e - size) for d, e in owners if e > size]
            return batch

        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                piece, added, end = batch.slice(start, 500), [tokens], len(tokens)
                for doc, text in zip(piece["doc_id"].to_pylist(), piece["text"], strict=True):
                    added.append(np.array([*encode(text.as_py() or ""), layout.end], dtype=np.uint16))
                    end += len(added[-1])
                    owners.append((doc, end))
                tokens = np.concatenate(added)
                if whole := len(tokens) // layout.length * layout.length:
                    yield cut(whole)
        if len(tokens):
            yield cut(len(tokens))
        if made != counted[part]:
            raise RuntimeError("the texts changed between counting and writing; store the table first")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = file_system(folder)
        system.create_dir(path, recursive=True)
        attempt, shard, out = TaskContext.get().taskAttemptId(), None, None
        name = lambda shard: f"{path}/{shard:08d}.tokens"

        def close() -> None:
            if out is not None:  # a repeated task writes the same shard again
                out.close()
                system.move(f"{name(shard)}.{attempt}", name(shard))

        for batch in batches:
            slots = batch["slot"].to_numpy()
            for slot, record in zip(slots.tolist(), batch["record"], strict=True):
                if slot // layout.shard_slots != shard:
                    close()
                    shard = slot // layout.shard_slots
                    out = system.open_output_stream(f"{name(shard)}.{attempt}")
                out.write(record.as_buffer())
            yield pa.RecordBatch.from_arrays([
                batch["slot"], pa.array(slots // layout.shard_slots), pa.array(slots % layout.shard_slots * layout.stride), batch["n_tokens"], batch["doc_ids"],
            ], names=["slot", "shard", "byte_offset", "n_tokens", "doc_ids"])
        close()

    shards = max(1, -(-total // layout.shard_slots))
    packed = texts.mapInArrow(pack, "slot long, n_tokens int, doc_ids array<long>, record binary")
    ranged = packed.repartitionById(shards, (F.col("slot") / layout.shard_slots).cast("int")).sortWithinPartitions("slot")
    written = ranged.mapInArrow(write, "slot long, shard long, byte_offset long, n_tokens int, doc_ids array<long>")
    written.write.parquet(f"{folder}/sequences")
    system, path = file_system(folder)
    with system.open_output_stream(f"{path}/order.json") as f:  # the last file: with it the folder is complete
        f.write(json.dumps({"sequences": total, "key": key, "length": layout.length, "shard_slots": layout.shard_slots, "end": layout.end}).encode())
    return spark.read.schema(written.schema).parquet(f"{folder}/sequences")


def read_sequences(folder: str, start: int, count: int) -> Iterator[np.ndarray]:
    """Sequences from slot ``start`` on, at most ``count``, one array of token ids each."""
    system, path = file_system(folder)
    with system.open_input_stream(f"{path}/order.json") as f:
        order = json.loads(f.read())
    layout = Layout(order["length"], order["shard_slots"], order["end"])
    stop = min(start + count, order["sequences"])
    while start < stop:
        shard, within = divmod(start, layout.shard_slots)
        with system.open_input_file(f"{path}/{shard:08d}.tokens") as f:
            f.seek(within * layout.stride)
            for _ in range(min(stop - start, layout.shard_slots - within)):
                yield np.frombuffer(f.read(layout.stride), dtype="<u2")
                start += 1
