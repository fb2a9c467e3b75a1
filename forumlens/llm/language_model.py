"""Log probabilities of whole texts from n-gram counts held in a log-frequency Bloom filter.

Words, pairs and triples are counted over all training texts, and all are kept, also those that
occur once: a text with a single copy among them is known by these.  A count is stored as its level on a logarithmic scale: an n-gram of level q is put into the
filter q times, once with each of the numbers 1 to q.  To read a level, the filter is probed
with 1, 2, ... until it says no.  The task that adds up a range of hashes also builds the
segments of the filter for it, so single n-grams are never stored.

Texts that are scored together with those learnt from (``learn_and_score``) send their n-grams
to these tasks once, and get the levels back: the work grows in proportion to the texts.  For
other texts (``score_texts``) the filter goes to the workers in parts of bounded size; with more
than one part the texts meet one after the other.

A word's probability mixes the counts of the word and of the pair and triple it ends.
An n-gram counts as the least its level allows and a context as the most, so that, but for
false positives of the filter, the probabilities of all words never sum to more than one.

Words are separated by ASCII white space, with A-Z in lower case, and each text ends with one
end token.  Words are told apart by 62 bits of their hashes, pairs and triples by 46: among ten
billion of these, one absent in 7,000 reads as present, where the filter errs on one in 120.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlens.llm.byte_bpe import arrow_slices
from forumlens.session import ensure_checkpoint_dir

#: A word holds no line break, so these two stand for no word.
START, END = xxhash.xxh64_digest(b"\n\n"), xxhash.xxh64_digest(b"\n")
WORD, PAIR, TRIPLE = 1, 2, 3  # the two lowest bits of an n-gram's hash

LOW_BITS = 18  # besides the kind, only words use these

SEGMENT_BITS = 1 << 20
BITS_PER_ENTRY = 10
PROBES = 7
PART_SEGMENTS = 640  # segments of 128 KiB sent to the workers at once
FETCH_SEGMENTS = 128
LEVEL_RATIO = 1.25
FREQUENT_WORDS = 200_000
MEMO_WORDS = 300_000
COUNT_GRAMS = 4_000_000
RANGE_BYTES = 6 << 20  # text whose n-grams one task adds up
SLICE_BYTES = 1 << 19  # small enough for its n-grams to stay in the processor's cache
SLICE_TOKENS = 1 << 17
TASK_GROUPS = 4  # ranges or blocks that a task has on average, however large the table is
BLOCK_TOKENS = 1_000_000  # of the texts that send their n-grams together, each different one once
#: Weight of the shorter context against counts after a single word, and after two.
SHORTER_WEIGHT = (6.0, 3.0)
#: Shares of word, pair and triple in the blended probability.
BLEND = (0.7, 0.2, 0.1)
PASSAGE_TOKENS = 32


def level_floors(least_count: int) -> np.ndarray:
    """The smallest count of each level; level 0 is any count below ``least_count``."""
    floors = [0, least_count]
    while len(floors) < 256:
        floors.append(min(max(floors[-1] + 1, int(floors[-1] * LEVEL_RATIO)), 1 << 62))
    return np.array(floors, dtype=np.int64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _WordHashes(dict):
    """Hashes of words, computed on first use; emptied when full."""

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= MEMO_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_digest(word)
        return value


def _tokens(texts: list[str | None], hashes: _WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of two starts, the words and the end of each text in a row, and how many each text has."""
    parts, sizes = [], []
    for text in texts:
        words = (text or "").encode().lower().split()
        parts += (START, START, *map(hashes.__getitem__, words), END)
        sizes.append(len(words) + 3)
    return np.frombuffer(b"".join(parts), dtype=np.uint64), np.array(sizes, dtype=np.int64)


@dataclass
class Grams:
    """N-grams of several texts: two starts, the words and the end of each text in a row."""

    words: np.ndarray
    pairs: np.ndarray  # with the token before; 0 at a text's first start
    triples: np.ndarray  # with the two before; 0 at both starts
    begins: np.ndarray

    @classmethod
    def of(cls, texts: list[str | None], hashes: _WordHashes) -> Grams:
        return cls.of_tokens(*_tokens(texts, hashes))

    @classmethod
    def of_tokens(cls, token: np.ndarray, sizes: np.ndarray) -> Grams:
        first = np.cumsum(sizes) - sizes
        tagged = lambda x, tag, low=LOW_BITS: (x >> np.uint64(low) << np.uint64(low)) | np.uint64(tag)
        before = np.roll(token, 1)
        pairs = _mix(before * np.uint64(0x9E3779B97F4A7C15) + token)
        triples = tagged(_mix(np.roll(pairs, 1) * np.uint64(0xD6E8FEB86659FD93) + token), TRIPLE)
        pairs, words = tagged(pairs, PAIR), tagged(token, WORD, 2)
        pairs[first] = 0
        for starts in (first, first + 1):
            triples[starts] = words[starts] = 0
        return cls(words, pairs, triples, first)

    @property
    def table(self) -> np.ndarray:
        return np.stack([self.words, self.pairs, self.triples])


@dataclass
class TextBlock:
    """Rows without their texts, the tokens of these in a row, and how many each text has."""

    rows: pa.RecordBatch
    tokens: np.ndarray
    sizes: np.ndarray

    @classmethod
    def joined(cls, blocks: list[TextBlock]) -> TextBlock:
        rows = pa.Table.from_batches([b.rows for b in blocks]).combine_chunks().to_batches()[0]
        return cls(rows, np.concatenate([b.tokens for b in blocks]), np.concatenate([b.sizes for b in blocks]))

    def packed(self) -> dict[str, bytes]:
        """The rows, the different words from frequent to rare, and each token's place among these."""
        words = pa.array(self.tokens).dictionary_encode()
        places = words.indices.to_numpy()
        order = np.argsort(-np.bincount(places), kind="stable")
        rank = np.empty(len(order), dtype=np.uint32)
        rank[order] = np.arange(len(order))
        rows, sink = self.rows.append_column("_size", pa.array(self.sizes)), pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_batch(rows)
        return {"rows": sink.getvalue().to_pybytes(), "words": _by_byte(words.dictionary.to_numpy()[order]), "places": _by_byte(rank[places])}

    @classmethod
    def unpacked(cls, batch: pa.RecordBatch, at: int) -> TextBlock:
        rows = pa.ipc.open_stream(batch["rows"][at].as_buffer()).read_next_batch()
        words, places = _from_bytes(batch["words"][at].as_buffer()), _from_bytes(batch["places"][at].as_buffer(), np.uint32)
        return cls(rows, words[places], rows["_size"].to_numpy())

    def slices(self) -> Iterator[tuple[pa.RecordBatch, Grams]]:
        """Some rows at a time, and the n-grams of their texts."""
        ends = np.cumsum([0, *self.sizes])
        cuts = np.unique([*np.searchsorted(ends, np.arange(0, ends[-1], SLICE_TOKENS)), len(self.sizes)])
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            yield self.rows.slice(low, high - low), Grams.of_tokens(self.tokens[ends[low] : ends[high]], self.sizes[low:high])

    def different_grams(self) -> tuple[np.ndarray, np.ndarray]:
        grams = (grams.table.ravel() for _, grams in self.slices())
        return _different([g[g != 0] for g in grams])


def count_grams(docs: DataFrame, ranges: int, text: str = "text", least_count: int = 1) -> DataFrame:
    """How often each word occurs in all texts, and a filter of all words and of the pairs and triples of at least ``least_count``.

    Gives (range int, gram long, n long, segment int, bits binary): a row for each word, without
    the last two, and one for each segment of a range, without gram and n.  Most n-grams occur
    once, so they travel packed: each task sends a range of hashes as sorted differences, whose
    leading bytes are zero and compress away.
    """
    bounds = _range_bounds(ranges)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held, size = _WordHashes(), [], 0

        def packed() -> pa.RecordBatch:
            return _packed(*_different(held), bounds)

        for whole in batches:
            for batch in arrow_slices(whole, text, SLICE_BYTES):
                grams = Grams.of(batch[text].to_pylist(), hashes).table.ravel()
                held.append(grams[grams != 0])
                size += len(held[-1])
                if size >= COUNT_GRAMS:
                    yield packed()
                    size = 0
        if held:
            yield packed()

    word_floors, floors = level_floors(1), level_floors(least_count)

    def add_up(rows: pa.Table) -> pa.Table:
        grams, counts, _ = _unpacked(rows)
        order = np.argsort(grams)
        grams, counts = grams[order], counts[order]
        first = np.flatnonzero(np.diff(grams, prepend=~grams[0]))
        grams, counts = grams[first], np.add.reduceat(counts, first).astype(np.int64)
        levels = np.where(grams & np.uint64(3) == WORD, np.searchsorted(word_floors, counts, "right"), np.searchsorted(floors, counts, "right")) - 1
        bits = build_segments(grams, levels, BITS_PER_ENTRY)
        segments = len(bits)
        word = grams & np.uint64(3) == WORD
        columns = {
            "gram": [*grams[word].view(np.int64).tolist(), *[None] * segments], "n": [*counts[word].tolist(), *[None] * segments],
            "segment": [*[None] * int(word.sum()), *range(segments)], "bits": [*[None] * int(word.sum()), *bits],
        }
        types = {"gram": pa.int64(), "n": pa.int64(), "segment": pa.int32(), "bits": pa.binary()}
        number = pa.array(np.full(len(columns["n"]), rows["range"][0].as_py(), dtype=np.int32))
        return pa.table({"range": number} | {name: pa.array(values, types[name]) for name, values in columns.items()})

    packed_grams = docs.select(text).mapInArrow(count, "range int, grams binary, counts binary")
    return packed_grams.groupBy("range").applyInArrow(add_up, "range int, gram long, n long, segment int, bits binary")


def _range_bounds(ranges: int) -> np.ndarray:
    """The first hash of each range but the first."""
    return np.array([-(-(r << 32) // ranges) << 32 for r in range(1, ranges)], dtype=np.uint64)


def _different(held: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each different n-gram in order and how often it occurs; empties ``held``."""
    grams = np.concatenate(held)
    held.clear()
    grams.sort()  # in place, to need little memory
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    return grams[first], np.diff(first, append=len(grams))


def _places(grams: np.ndarray, different: np.ndarray) -> np.ndarray:
    """Where each n-gram stands in ``different``, which is sorted; sorted queries stay in the cache."""
    order = np.argsort(grams, axis=None)
    places = np.empty(grams.size, dtype=np.int64)
    places[order] = np.minimum(np.searchsorted(different, grams.ravel()[order]), len(different) - 1)
    return places.reshape(grams.shape)


def _packed(grams: np.ndarray, counts: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
    """A row for each range of hashes that has some of the sorted ``grams``."""
    cuts = np.searchsorted(grams, bounds)
    parts = [(r, g, c) for r, (g, c) in enumerate(zip(np.split(grams, cuts), np.split(counts, cuts), strict=True)) if len(g)]
    return pa.RecordBatch.from_arrays([
        pa.array([r for r, _, _ in parts], pa.int32()),
        pa.array([_by_byte(_steps(g)) for _, g, _ in parts], pa.binary()),
        pa.array([_by_byte(c.astype(np.uint64)) for _, _, c in parts], pa.binary()),
    ], names=["range", "grams", "counts"])


def _unpacked(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams of all packed rows, their counts, and how many each row has."""
    low = np.uint64(LOW_BITS)
    steps = [_from_bytes(x.as_buffer()) for x in rows["grams"]]
    grams = [np.cumsum(x >> low, dtype=np.uint64) << low | x & np.uint64((1 << LOW_BITS) - 1) for x in steps]
    counts = [_from_bytes(x.as_buffer()) for x in rows["counts"]]
    return np.concatenate(grams), np.concatenate(counts), np.array([len(g) for g in grams])


def _steps(grams: np.ndarray) -> np.ndarray:
    """Differences between the high bits of sorted n-grams, and their low bits as they are."""
    low = np.uint64(LOW_BITS)
    return np.diff(grams >> low, prepend=np.uint64(0)) << low | grams & np.uint64((1 << LOW_BITS) - 1)


def _by_byte(x: np.ndarray) -> bytes:
    """How many numbers, then all their first bytes, all their second bytes and so on, compressed."""
    planes = np.ascontiguousarray(x.view(np.uint8).reshape(len(x), x.itemsize).T)
    return len(x).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _from_bytes(raw: pa.Buffer, dtype: type = np.uint64) -> np.ndarray:
    size, width = int.from_bytes(raw[:8], "little"), np.dtype(dtype).itemsize
    if not size:
        return np.zeros(0, dtype=dtype)
    planes = np.frombuffer(pa.decompress(raw[8:], decompressed_size=size * width, codec="zstd"), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(dtype).ravel()


def _walk(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each n-gram starts within its segment, and its step from probe to probe."""
    mixed = _mix(grams)
    return (mixed & np.uint64(SEGMENT_BITS - 1)).astype(np.int64), (mixed >> np.uint64(33)).astype(np.int64) | 1


def _segment_of(grams: np.ndarray, segments: int | np.ndarray) -> np.ndarray:
    """The segment of each n-gram among those of its range."""
    return (grams >> np.uint64(LOW_BITS)).astype(np.int64) % segments


def build_segment(grams: np.ndarray, levels: np.ndarray) -> bytes:
    """One segment of the filter with all entries of its n-grams."""
    flags = np.zeros(SEGMENT_BITS, dtype=bool)
    start, step = _walk(grams)
    for level in range(1, int(levels.max(initial=0)) + 1):
        held = levels >= level
        start, step, levels = start[held], step[held], levels[held]
        for probe in range(level * PROBES, (level + 1) * PROBES):
            flags[(start + probe * step) & (SEGMENT_BITS - 1)] = True
    return np.packbits(flags, bitorder="little").tobytes()


def build_segments(grams: np.ndarray, levels: np.ndarray, entry_bits: int) -> list[bytes]:
    """All segments of the filter for the n-grams of one range."""
    segments = max(1, -(-int(levels.sum()) * entry_bits // SEGMENT_BITS))
    segment = _segment_of(grams, segments)
    order = np.argsort(segment, kind="stable")
    cuts = np.searchsorted(segment[order], np.arange(1, segments))
    return [build_segment(grams[rows], levels[rows]) for rows in np.split(order, cuts)]


@dataclass
class FilterPart:
    """Neighbouring segments of a filter that has ``segments`` of them for each range of hashes."""

    first: int
    segments: int | np.ndarray  # a number if there is a single range
    bits: np.ndarray  # segments held x bytes

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """The level of each n-gram; 0 for those absent or stored in another part.

        Frequent n-grams take the most probes, so each different one is looked up once.
        """
        grams, places = np.unique(grams, return_inverse=True)
        return self.levels_from(grams, np.zeros(len(grams), dtype=np.uint8))[places]

    def levels_from(self, grams: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The levels of n-grams that are known to be in the filter up to the levels ``least``."""
        found = least.astype(np.uint8)
        counts = np.atleast_1d(self.segments)
        place = ((grams >> np.uint64(32)) * np.uint64(len(counts)) >> np.uint64(32)).astype(np.int64)
        segment = _segment_of(grams, counts[place]) + (np.cumsum(counts) - counts)[place] - self.first
        open_rows = np.flatnonzero((segment >= 0) & (segment < len(self.bits)) & (grams != 0))
        start, step = _walk(grams[open_rows])
        at = ((start + PROBES * (found[open_rows] + np.int64(1)) * step) & (SEGMENT_BITS - 1)).astype(np.int32)
        step = (step & (SEGMENT_BITS - 1)).astype(np.int32)
        first_byte, flat = segment[open_rows] * (SEGMENT_BITS // 8), self.bits.reshape(-1)
        while len(open_rows):
            for _ in range(PROBES):
                held = np.flatnonzero(flat[first_byte + (at >> 3)] >> (at & 7).astype(np.uint8) & 1)
                if len(held) < len(at):
                    open_rows, at, step, first_byte = open_rows[held], at[held], step[held], first_byte[held]
                at = (at + step) & (SEGMENT_BITS - 1)
            found[open_rows] += 1
        return found


@dataclass
class WordCounts:
    """Exact counts of the most frequent words, by hash in order, and totals of all tokens."""

    grams: np.ndarray
    counts: np.ndarray
    tokens: int
    different: int
    floors: np.ndarray  # smallest count of each level, for words, pairs and triples

    def of(self, words: np.ndarray) -> np.ndarray:
        """Counts of ``words``; 0 for those not among the frequent ones."""
        if not len(self.grams):
            return np.zeros(len(words), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.grams, words), len(self.grams) - 1)
        return np.where(self.grams[at] == words, self.counts[at], 0)


@dataclass
class LanguageModel:
    """Counts of the training texts: all words and their counts, the frequent ones, and the filter."""

    words: WordCounts
    word_table: DataFrame  # gram, n of every word
    filter_table: DataFrame  # range, segment within it, bits
    range_segments: np.ndarray  # how many each range has

    @property
    def segments(self) -> int:
        return int(self.range_segments.sum())

    def part(self, first: int, part_segments: int = PART_SEGMENTS) -> FilterPart:
        """The filter from segment ``first`` on, at most ``part_segments`` segments."""
        ends = np.cumsum(self.range_segments)
        begins = ends - self.range_segments
        bits = np.zeros((min(part_segments, self.segments - first), SEGMENT_BITS // 8), dtype=np.uint8)
        for few in range(first, first + len(bits), FETCH_SEGMENTS):
            last = min(few + FETCH_SEGMENTS, first + len(bits)) - 1
            low, high = (int(r) for r in np.searchsorted(ends, [few, last], "right"))
            place = F.struct("range", "segment")
            from_few = place >= F.struct(F.lit(low), F.lit(few - int(begins[low])))
            to_last = place <= F.struct(F.lit(high), F.lit(last - int(begins[high])))
            for row in self.filter_table.where(F.col("range").between(low, high) & from_few & to_last).collect():
                bits[begins[row["range"]] + row["segment"] - first] = np.frombuffer(row["bits"], dtype=np.uint8)
        return FilterPart(first, self.range_segments, bits)


def fit_language_model(docs: DataFrame, text: str = "text", frequent_words: int = FREQUENT_WORDS, least_count: int = 1) -> LanguageModel:
    """Count all n-grams of ``docs``; null and empty texts count as an end token alone.

    The model knows every word, and the pairs and triples that occur ``least_count`` times.
    The counts are stored in the session's shared folder.
    """
    folder = f"{ensure_checkpoint_dir(docs.sparkSession)}/forumlens/ngrams/{uuid.uuid4().hex}"
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    ranges = 1 + size // RANGE_BYTES
    count_grams(docs, ranges, text, least_count).write.parquet(folder)
    counts = docs.sparkSession.read.parquet(folder)
    words = counts.where("gram IS NOT NULL").select("gram", "n")
    filter_table = counts.where("bits IS NOT NULL").select("range", "segment", "bits")
    totals = words.agg(F.sum("n").alias("tokens"), F.count("*").alias("different")).first()
    range_segments = np.ones(ranges, dtype=np.int64)
    for row in counts.where("segment IS NOT NULL").groupBy("range").agg(F.max("segment").alias("last")).collect():
        range_segments[row["range"]] = row["last"] + 1
    top = words.orderBy(F.desc("n"), "gram").limit(frequent_words).toArrow()
    grams = top["gram"].to_numpy().view(np.uint64)
    order = np.argsort(grams)
    frequent = WordCounts(grams[order], top["n"].to_numpy()[order], totals["tokens"] or 0, totals["different"], np.stack([level_floors(1), level_floors(least_count), level_floors(least_count)]))
    return LanguageModel(frequent, words, filter_table, range_segments)


def log_probabilities(levels: np.ndarray, word_counts: np.ndarray, known: WordCounts) -> np.ndarray:
    """log10 probability of each token after its two predecessors, one row per smoothing.

    The first heeds the word alone, the second blends the shares of word, pair and triple, and
    the third trusts a context the more, the oftener it occurred.  ``levels`` holds those of
    words, pairs and triples by position; ``word_counts`` exact counts where known, else 0.
    """
    order = np.arange(3)[:, None]
    least, most = known.floors[order, levels], known.floors[order, levels.astype(np.int64) + 1] - 1
    exact = word_counts > 0
    word = np.where(exact, word_counts, least[0])
    after_word, after_pair = np.roll(np.where(exact, word_counts, most[0]), 1), np.roll(most[1], 1)
    pair = np.minimum(least[1], after_word)
    triple = np.minimum(np.minimum(least[2], after_pair), pair)
    alone = (word + 1) / (known.tokens + known.different + 1)
    blended = BLEND[0] * alone + BLEND[1] * pair / np.maximum(after_word, 1) + BLEND[2] * triple / np.maximum(after_pair, 1)
    trusting = (pair + SHORTER_WEIGHT[0] * alone) / (after_word + SHORTER_WEIGHT[0])
    trusting = (triple + SHORTER_WEIGHT[1] * trusting) / (after_pair + SHORTER_WEIGHT[1])
    return np.log10([alone, blended, trusting])


def mixed_by_passage(p: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """log10 probability of each text, whose passages each follow one of the smoothings in ``p``.

    All smoothings are alike likely for a passage, so fresh prose loses little to contexts and
    repeated passages gain all they can.
    """
    place = np.arange(p.shape[1]) - np.repeat(begins, np.diff(np.append(begins, p.shape[1])))
    passages = np.flatnonzero(place % PASSAGE_TOKENS == 0)
    sums = np.add.reduceat(p, passages, axis=1)
    best = sums.max(axis=0)
    mixed = best + np.log10((10 ** (sums - best)).mean(axis=0))
    return np.add.reduceat(mixed, np.searchsorted(passages, begins))


def score_texts(docs: DataFrame, model: LanguageModel, text: str = "text", part_segments: int = PART_SEGMENTS) -> DataFrame:
    """All columns of ``docs`` but the text, with n_tokens, n_known, base_score and score.

    ``score`` is the model's log10 probability of the whole text and its end.  ``base_score``
    is that of its words alone, from exact counts with one added to each; ``n_known`` counts
    the tokens that the training texts hold.  Null and empty texts are an end token alone.
    Columns of these names are replaced.

    Counts of frequent words are at hand in each task.  A word that the filter lacks has none.
    The few words between are looked up by a join.
    """
    context = docs.sparkSession.sparkContext
    made = ("n_tokens", "n_known", "base_score", "score", "_levels", "_rare", "_row")
    docs = docs.drop(*(c for c in made if c != text))
    every = docs.columns
    rest = [f for f in docs.schema.fields if f.name != text]
    frequent = context.broadcast(model.words)
    scored = T.StructType([
        *rest, T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()), T.StructField("base_score", T.DoubleType()),
        T.StructField("score", T.DoubleType()), T.StructField("_rare", T.ArrayType(T.LongType())),
    ])
    marked = T.StructType([*docs.schema.fields, T.StructField("_levels", T.BinaryType())])

    def with_levels(batches: Iterator[pa.RecordBatch], part: FilterPart) -> Iterator[tuple[pa.RecordBatch, Grams, np.ndarray, np.ndarray]]:
        """Slices of the rows, n-grams, word counts where known, and levels found in this part or before."""
        hashes = _WordHashes()
        for whole in batches:
            for batch in arrow_slices(whole, text, SLICE_BYTES):
                grams = Grams.of(batch[text].to_pylist(), hashes)
                counts = frequent.value.of(grams.words)
                asked = grams.table
                asked[0, counts > 0] = 0  # their counts are known
                levels = part.levels(asked.ravel()).reshape(3, -1)
                if "_levels" in batch.schema.names:
                    earlier = b"".join(x.as_py() for x in batch["_levels"])
                    levels = np.maximum(levels, np.frombuffer(earlier, dtype=np.uint8).reshape(-1, 3).T)
                yield batch, grams, counts, levels

    def marker(part: Broadcast) -> Callable:
        def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, grams, _, levels in with_levels(batches, part.value):
                rows = np.split(np.ascontiguousarray(levels.T), grams.begins[1:])
                columns = [*(batch[name] for name in every), pa.array([r.tobytes() for r in rows], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=marked.names)

        return mark

    def scorer(part: Broadcast) -> Callable:
        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = frequent.value
            for batch, grams, counts, levels in with_levels(batches, part.value):
                token = grams.words != 0
                starts = grams.begins
                counts[starts] = counts[starts + 1] = int(known.of(np.frombuffer(END, dtype=np.uint64) & ~np.uint64(3) | np.uint64(WORD))[0])
                p = np.where(token, log_probabilities(levels, counts, known), 0)
                rare = token & (counts == 0) & (levels[0] > 0)
                summed = lambda x, starts=starts: np.add.reduceat(x, starts)
                n = summed(token.astype(np.int64))
                base = summed(np.where(token, np.log10(counts + 1.0), 0)) - n * np.log10(known.tokens + known.different + 1)
                offsets = np.concatenate([[0], np.cumsum(summed(rare.astype(np.int64)))])
                columns = [
                    *(batch[f.name] for f in rest), pa.array(n), pa.array(summed((token & (counts > 0)).astype(np.int64))), pa.array(base), pa.array(mixed_by_passage(p, starts)),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(grams.words[rare].view(np.int64))),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=scored.names)

        return score

    folder = f"{ensure_checkpoint_dir(docs.sparkSession)}/forumlens/likelihood/{uuid.uuid4().hex}"
    rows, last = docs, -(-model.segments // part_segments) - 1
    for number, first in enumerate(range(0, model.segments, part_segments)):
        shared = context.broadcast(model.part(first, part_segments))
        rows = rows.mapInArrow(scorer(shared), scored).withColumn("_row", F.monotonically_increasing_id()) if number == last else rows.mapInArrow(marker(shared), marked)
        rows.write.parquet(f"{folder}/{number}")
        rows = docs.sparkSession.read.parquet(f"{folder}/{number}")
        shared.destroy()  # on the workers and here, before the next part is made
    rare = rows.select("_row", F.explode("_rare").alias("gram")).groupBy("_row", "gram").agg(F.count("*").alias("times"))
    found = rare.join(model.word_table, "gram").groupBy("_row").agg(F.sum("times").alias("_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("_more"))
    return rows.join(found, "_row", "left").select(
        *(f.name for f in rest), "n_tokens", (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        (F.col("base_score") + F.coalesce("_more", F.lit(0.0))).alias("base_score"), "score",
    )


def learn_and_score(docs: DataFrame, learn: Column, text: str = "text") -> DataFrame:
    """Score all texts of ``docs`` by a model of those rows where ``learn`` is true.

    Gives the columns of ``score_texts`` and train_tokens, the number of tokens learnt from.
    The texts are stored once as blocks of word hashes.  Each block sends its different n-grams
    to the tasks that count them and build the filter, and gets back their levels and the exact
    counts of its words, in the order of the hashes.  So no task needs more than a block or a range.
    """
    made = ("n_tokens", "n_known", "base_score", "score", "train_tokens", "_size")
    marked = docs.withColumn("_learn", F.coalesce(learn, F.lit(False))).drop(*(c for c in made if c != text))
    docs = marked.drop("_learn")
    rest = [f for f in docs.schema.fields if f.name != text]
    spark, floors = docs.sparkSession, level_floors(1)
    folder = f"{ensure_checkpoint_dir(spark)}/forumlens/likelihood/{uuid.uuid4().hex}"

    def packed(slices: list[tuple[TextBlock, int]], learnt: bool) -> pa.RecordBatch:
        block, size = TextBlock.joined([s for s, _ in slices]), sum(size for _, size in slices)
        slices.clear()
        return pa.RecordBatch.from_pylist([{"learnt": learnt, "size": size} | block.packed()])

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        held = {True: [], False: []}
        for whole in batches:
            for batch in arrow_slices(whole, text, SLICE_BYTES):
                for learnt, slices in held.items():
                    some = batch.filter(pc.equal(batch["_learn"], learnt))
                    if some.num_rows:
                        size = pc.sum(pc.binary_length(some[text])).as_py() or 0
                        slices.append((TextBlock(some.drop_columns([text]), *_tokens(some[text].to_pylist(), hashes)), size))
                    if sum(len(s.tokens) for s, _ in slices) >= BLOCK_TOKENS:
                        yield packed(slices, learnt)
        for learnt, slices in held.items():
            if slices:
                yield packed(slices, learnt)

    blocks = marked.mapInArrow(to_blocks, "learnt boolean, size long, rows binary, words binary, places binary").withColumn("block", F.monotonically_increasing_id())
    # Rows are large, so few of them make a row group, which readers hold in memory.
    blocks.write.options(**{"parquet.block.size": 16 << 20, "parquet.block.size.row.check.min": 1}).parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    stored = blocks.agg(F.sum(F.when(F.col("learnt"), F.col("size"))).alias("size"), F.count("*").alias("blocks")).first()
    ranges = 1 + (stored["size"] or 0) // RANGE_BYTES
    bounds = _range_bounds(ranges)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                grams, counts = TextBlock.unpacked(batch, at).different_grams()
                sent = _packed(grams, counts if batch["learnt"][at].as_py() else np.zeros_like(counts), bounds)
                yield sent.append_column("block", pa.array(np.full(sent.num_rows, batch["block"][at].as_py(), dtype=np.int64)))

    def answer(rows: pa.Table) -> pa.Table:
        grams, counts, sizes = _unpacked(rows)
        order = np.argsort(grams)
        first = np.flatnonzero(np.diff(grams[order], prepend=~grams[order[0]]))
        different, total = grams[order[first]], np.add.reduceat(counts[order], first).astype(np.int64)
        levels = np.searchsorted(floors, total, "right") - 1
        bits = build_segments(different, levels, BITS_PER_ENTRY)
        part = FilterPart(0, len(bits), np.frombuffer(b"".join(bits), dtype=np.uint8).reshape(len(bits), -1))
        levels = part.levels_from(different, levels)
        place = np.empty(len(grams), dtype=np.int64)
        place[order] = np.repeat(np.arange(len(first)), np.diff(first, append=len(grams)))
        places = np.split(place, np.cumsum(sizes)[:-1])
        word = different & np.uint64(3) == WORD
        known = total[word]
        return pa.table({
            "block": pa.array([*rows["block"].to_pylist(), None], pa.int64()),
            "range": pa.array(np.full(len(places) + 1, rows["range"][0].as_py(), dtype=np.int32)),
            "levels": pa.array([*(_by_byte(levels[p]) for p in places), None], pa.binary()),
            "counts": pa.array([*(_by_byte(total[p[word[p]]]) for p in places), None], pa.binary()),
            "tokens": pa.array([*[None] * len(places), int(known.sum())], pa.int64()),
            "different": pa.array([*[None] * len(places), int((known > 0).sum())], pa.int64()),
        })

    sent = blocks.drop("size").mapInArrow(send, "range int, grams binary, counts binary, block long")
    answers = sent.repartition(1 + ranges // TASK_GROUPS, "range").groupBy("range").applyInArrow(answer, "block long, range int, levels binary, counts binary, tokens long, different long")
    answers.write.parquet(f"{folder}/levels")
    answers = spark.read.parquet(f"{folder}/levels")
    totals = answers.agg(F.sum("tokens").alias("tokens"), F.sum("different").alias("different")).first()
    nothing = np.zeros(0, dtype=np.uint64)
    known = WordCounts(nothing, nothing, totals["tokens"] or 0, totals["different"] or 0, np.stack([floors] * 3))
    scored = T.StructType([*rest, *(T.StructField(n, T.LongType()) for n in ("n_tokens", "n_known")), *(T.StructField(n, T.DoubleType()) for n in ("base_score", "score"))])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in range(batch.num_rows):
                block = TextBlock.unpacked(batch, number)
                different, _ = block.different_grams()
                found = batch["found"][number].values
                all_levels = np.concatenate([_from_bytes(x.as_buffer(), np.uint8) for x in found.field("levels")])
                all_counts = np.zeros(len(different), dtype=np.int64)
                all_counts[different & np.uint64(3) == WORD] = np.concatenate([_from_bytes(x.as_buffer()) for x in found.field("counts")])
                for rows, grams in block.slices():
                    at = _places(grams.table, different)
                    levels = np.where(grams.table != 0, all_levels[at], 0)
                    token, starts = grams.words != 0, grams.begins
                    counts = np.where(token, all_counts[at[0]], 0)
                    counts[starts] = counts[starts + 1] = counts[-1]  # as many starts as ends
                    p = np.where(token, log_probabilities(levels, counts, known), 0)
                    n = np.add.reduceat(token.astype(np.int64), starts)
                    base = np.add.reduceat(np.where(token, np.log10(counts + 1.0), 0), starts) - n * np.log10(known.tokens + known.different + 1)
                    n_known = np.add.reduceat((token & (counts > 0)).astype(np.int64), starts)
                    columns = [*(rows[f.name] for f in rest), pa.array(n), pa.array(n_known), pa.array(base), pa.array(mixed_by_passage(p, starts))]
                    yield pa.RecordBatch.from_arrays(columns, names=scored.names)

    tasks = 1 + stored["blocks"] // TASK_GROUPS
    found = answers.where("block IS NOT NULL").repartition(tasks, "block").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("range", "levels", "counts"))).alias("found"))
    return blocks.drop("learnt", "size").repartition(tasks, "block").join(found, "block").mapInArrow(score, scored).withColumn("train_tokens", F.lit(known.tokens).cast("long"))
