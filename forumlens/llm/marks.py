"""Bitmaps of fixed size that tell which hashes a table may hold.

The size doesn't depend on the table, so a bitmap can be sent to all workers.  It never
misses a hash of the table; other hashes are found in it by chance, more often the fuller
it is, so users check what it lets through.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 28
BUCKET = 1 << 15  # bits of one of Spark's bitmaps


def broadcast_marks(hashes: DataFrame, column: str, slots: int = SLOTS) -> Broadcast[np.ndarray]:
    """The bitmap, ``slots // 8`` bytes, of a long column; nulls are passed over.

    ``slots`` is a power of two, at least 32768.
    """
    slot = F.col(column).bitwiseAND(F.lit(slots - 1)) + 1  # Spark numbers bits from 1
    filled = (
        hashes.where(F.col(column).isNotNull())
        .groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    )
    marks = np.zeros((slots // BUCKET, BUCKET // 8), dtype=np.uint8)
    for row in filled.toLocalIterator():
        marks[row["bucket"] - 1] = np.frombuffer(row["bits"], dtype=np.uint8)
    return hashes.sparkSession.sparkContext.broadcast(marks.reshape(-1))


def marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the unsigned 64-bit ``hashes`` may be in the table."""
    slot = hashes & np.uint64(8 * len(marks) - 1)
    return (marks[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def filled_slots(marks: np.ndarray) -> int:
    return int(np.bitwise_count(marks.view(np.uint64)).sum())
