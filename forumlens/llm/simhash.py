"""SimHash fingerprints of whole texts and the groups of texts whose fingerprints are close.

Fingerprints within a few bits are found by multi-index hashing.  A 64-bit fingerprint is
cut into segments; two fingerprints within ``max_bits`` agree in at least one segment but
for ``max_bits // segments`` bits.  Each fingerprint is stored under its exact segment
values and looks up the small Hamming ball around each of them; every match is then
compared in full.

Equal fingerprints are folded first, and links already implied by a shared neighbour are
not emitted again, so a large group of copies costs rows in proportion to its size.
Fingerprints are joined by merging, so that none of their tables passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlens.llm.links import linked_groups
from forumlens.session import ensure_checkpoint_dir

BITS = 64
SEED = 42
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """Unsigned 64-bit SimHash of a whole text; 0 for a null text or one without words.

    A-Z are lower-cased and words are separated by ASCII white space.  Each shingle of
    ``shingle_words`` words counts as often as it occurs; a shorter text is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    width = min(shingle_words, len(words))
    starts = np.concatenate([[0], ends[:-1]])[: len(words) - width + 1].tolist()
    digest = xxhash.xxh64_intdigest
    set_bits, count = np.zeros(BITS, dtype=np.int64), len(starts)
    stops = (ends[width - 1 :] - 1).tolist()
    for a in range(0, count, 1 << 16):
        b = a + (1 << 16)
        hashes = np.array([digest(joined[i:j], SEED) for i, j in zip(starts[a:b], stops[a:b], strict=True)], dtype=">u8")
        set_bits += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > count).tobytes(), "big")


def with_fingerprints(docs: DataFrame, text: str = "text", out: str = "simhash", shingle_words: int = 4) -> DataFrame:
    """All columns of ``docs`` and each whole text's fingerprint as a signed long, ``out``.

    A column named ``out`` is replaced.
    """
    kept = docs.drop(out)
    schema = T.StructType([*kept.schema.fields, T.StructField(out, T.LongType())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(x.as_py(), shingle_words) for x in batch[text]], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values.view(np.int64))], names=[*batch.schema.names, out])

    return kept.mapInArrow(add, schema)


def _segment(bits: Column, first: int, width: int) -> Column:
    return F.shiftrightunsigned(bits, first).bitwiseAND(F.lit((1 << width) - 1))


def _balls(max_bits: int) -> list[tuple[int, int]]:
    """Segment number and bit mask of every value within the segment radius."""
    radius = max_bits // len(SEGMENTS)
    return [
        (s, sum(1 << bit for bit in bits))
        for s, (_, width) in enumerate(SEGMENTS)
        for k in range(radius + 1)
        for bits in combinations(range(width), k)
    ]


def close_fingerprints(fingerprints: DataFrame, max_bits: int = 4, crowded: int = 64) -> DataFrame:
    """Links (a, b) between distinct fingerprints that differ in at most ``max_bits`` bits.

    ``fingerprints`` has distinct ``bits`` and the number ``n`` of texts with each.  All
    links between groups are found, though not every pair: where more than ``crowded``
    fingerprints share a segment value, those close to the most frequent one are linked to
    it and not to each other.
    """
    segment_key = lambda s, value: value.bitwiseOR(F.lit(s << 32))
    distance = lambda a, b: F.bit_count(F.col(a).bitwiseXOR(F.col(b)))
    keys = F.array(*(segment_key(s, _segment(F.col("bits"), *at)) for s, at in enumerate(SEGMENTS)))

    stored = fingerprints.select("bits", "n", F.explode(keys).alias("key"))
    crowds = stored.groupBy("key").agg(F.count("*").alias("size"), F.max(F.struct("n", "bits"))["bits"].alias("centre"))
    spokes = stored.join(crowds.where(F.col("size") > crowded).hint("merge"), "key").where(distance("bits", "centre") <= max_bits)
    hubs = spokes.groupBy("bits").agg(F.min("centre").alias("hub")).checkpoint()

    known = fingerprints.join(hubs.hint("merge"), "bits", "left").select("bits", F.coalesce("hub", "bits").alias("hub"))
    table = known.select(F.col("bits").alias("b"), F.col("hub").alias("b_hub"), F.explode(keys).alias("key"))
    balls = F.array(*(F.struct(F.lit(s).alias("s"), F.lit(m).cast("long").alias("mask")) for s, m in _balls(max_bits)))
    value = F.element_at(F.array(*(_segment(F.col("bits"), *at) for at in SEGMENTS)), F.col("ball.s") + 1)
    probes = (
        known.select("bits", "hub", F.explode(balls).alias("ball"))
        .select(F.col("bits").alias("a"), F.col("hub").alias("a_hub"), "ball", value.alias("value"))
        # Of two different segment values the smaller one looks up the larger.
        .where(F.col("value").bitwiseXOR(F.col("ball.mask")) >= F.col("value"))
        .select("a", "a_hub", F.col("value").bitwiseXOR(F.col("ball.mask")).bitwiseOR(F.shiftleft(F.col("ball.s").cast("long"), 32)).alias("key"), (F.col("ball.mask") == 0).alias("same"))
    )
    close = (distance("a", "b") <= max_bits) & (F.col("a_hub") != F.col("b_hub")) & (~F.col("same") | (F.col("a") < F.col("b")))
    pairs = probes.join(table.hint("merge"), (probes["key"] == table["key"]) & close).select("a", "b")
    return pairs.unionAll(hubs.select("bits", "hub")).toDF("a", "b")


def near_duplicate_groups(docs: DataFrame, text: str = "text", shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row (doc_id, simhash, component_id) per row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over fingerprints that differ in at
    most ``max_bits`` bits.  Texts without words have fingerprint 0 and are linked like any
    other.  A null doc_id keeps its row and counts only where its whole group has no id.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = with_fingerprints(docs.select("doc_id", F.col(text).alias("text")), shingle_words=shingle_words)
    marked = marked.select("doc_id", F.col("simhash").alias("bits")).checkpoint()
    fingerprints = marked.groupBy("bits").agg(F.count("*").alias("n"), F.min("doc_id").alias("smallest"))
    groups = linked_groups(close_fingerprints(fingerprints, max_bits)).toDF("bits", "root")
    rooted = fingerprints.join(groups.hint("merge"), "bits", "left").select("bits", "smallest", F.coalesce("root", "bits").alias("root"))
    named = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    component = rooted.join(named.hint("merge"), "root").select("bits", "component_id")
    return marked.join(component.hint("merge"), "bits").select("doc_id", F.col("bits").alias("simhash"), "component_id")
