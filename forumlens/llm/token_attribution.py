"""Token counts of the sections of a text, from one encoding of the whole text.

A text is encoded once.  Each token's characters are joined to the sections they lie in, so
the counts of a text's sections add up to its tokens.  A token that crosses a boundary goes
to the section that holds most of its characters, the first among equals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from forumlens.llm.byte_bpe import ByteBpe, arrow_slices

SECTIONS = "doc_id long, section int, start long, end long, n_tokens long, n_crossing long"


def line_starts(text: str) -> np.ndarray:
    """Where each line begins; a line's break belongs to it."""
    starts, at = [0], text.find("\n")
    while 0 <= at < len(text) - 1:
        starts.append(at + 1)
        at = text.find("\n", at + 1)
    return np.array(starts)


def token_characters(bpe: ByteBpe, text: str) -> tuple[np.ndarray, np.ndarray]:
    """First character and end of every token; a token with part of a character has all of it."""
    lengths = bpe.byte_lengths[bpe.encode(text)]
    ends = np.cumsum(lengths)
    starts = ends - lengths
    if len(raw := text.encode()) == len(text):
        return starts, ends
    # For each byte, and the end, the number of characters begun before it.
    begun = np.concatenate([[0], np.cumsum((np.frombuffer(raw, dtype=np.uint8) & 0xC0) != 0x80)])
    return begun[starts + 1] - 1, begun[ends]


def tokens_by_section(bpe: ByteBpe, text: str, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each section, and how many of them cross a boundary.

    ``starts`` holds the sections' first characters in order, beginning with 0.
    """
    first, end = token_characters(bpe, text)
    if not len(first):
        return np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
    owner = np.searchsorted(starts, first, side="right") - 1
    last = np.searchsorted(starts, end - 1, side="right") - 1
    crossing = np.flatnonzero(owner != last)
    bounds = np.append(starts, len(text))
    for token in crossing.tolist():
        sections = np.arange(owner[token], last[token] + 1)
        held = np.minimum(bounds[sections + 1], end[token]) - np.maximum(bounds[sections], first[token])
        owner[token] = sections[held.argmax()]
    return np.bincount(owner, minlength=len(starts)), np.bincount(owner[crossing], minlength=len(starts))


def section_token_counts(docs: DataFrame, vocabulary: Broadcast, starts: str | None = None) -> DataFrame:
    """One row per document and section: its characters, tokens, and tokens that cross a boundary.

    ``docs`` has doc_id and text.  Sections are the lines of the text, or begin at the offsets
    in the array column ``starts`` (null, repeated and outlying ones are passed over).  A null
    or empty text is one section without tokens.  Repeated rows are counted each.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary.value
        for whole in batches:
            for batch in arrow_slices(whole, "text"):
                parts: list[tuple] = []
                for row in range(batch.num_rows):
                    text = batch["text"][row].as_py() or ""
                    if starts is None:
                        begin = line_starts(text)
                    else:
                        given = batch[starts][row].as_py() or []
                        begin = np.array(sorted({0, *(s for s in given if s is not None and 0 < s < len(text))}))
                    parts.append((np.full(len(begin), row), np.arange(len(begin)), begin, np.append(begin[1:], len(text)), *tokens_by_section(bpe, text, begin)))
                rows, number, *counts = (np.concatenate(column) for column in zip(*parts, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(rows)), pa.array(number, pa.int32()), *(pa.array(c, pa.int64()) for c in counts)],
                    names=["doc_id", "section", "start", "end", "n_tokens", "n_crossing"],
                )

    return docs.select("doc_id", "text", *([starts] if starts else [])).mapInArrow(count, SECTIONS)
