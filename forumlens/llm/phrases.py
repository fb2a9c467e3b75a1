"""Phrases whose words occur together more often than their parts predict.

Words that are frequent enough to be in a reported phrase get numbers.  The numbers of a phrase
are packed into one integer, which an invertible permutation spreads evenly.  Its leading bits,
the quotient, say where in a filter the phrase belongs; the remainder is stored in full, so a
filter counts exactly and every phrase can be read back.  Each task fills filters for the
phrases of its own texts, cut into blocks by quotient, and the filters of a block are merged by
adding up equal entries.  A frequent phrase is thus one entry per task, not one row per use.

A phrase can only be frequent if each two neighbours in it are, so pairs are counted first,
and longer phrases only where a bitmap of fixed size holds all their pairs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlens.llm.marks import broadcast_marks, marked
from forumlens.llm.word_runs import BASE, ByteSums
from forumlens.session import ensure_checkpoint_dir

NO_LANGUAGE = "und"
LONGEST = 5
# Five word numbers have to fit into two 63-bit halves.
MOST_WORDS = (1 << 25) - 1
BLOCK_USES = 2_000_000
# A language's phrases are ranked in so many parts first, and their best ones together.
RANKING_SHARES = 64
_GAP, _CUT = b" ", b"\n"
_CHARACTERS = bytes.maketrans(
    (ascii_uppercase + "\t.,;:!?\v\f\r").encode(), ascii_lowercase.encode() + _GAP + 9 * _CUT
)


def _unsigned(value: int) -> np.uint64:
    return np.uint64(value)


def _scrambled(values: np.ndarray, turn: int) -> np.ndarray:
    values = (values + _unsigned(turn + 1)) * _unsigned(BASE)
    return (values ^ (values >> _unsigned(29))) * _unsigned(BASE) >> _unsigned(1)


def permute(high: np.ndarray, low: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A Feistel permutation of all integers made of two halves of ``bits`` bits."""
    for turn in range(4):
        high, low = low, high ^ (_scrambled(low, turn) & _unsigned((1 << bits) - 1))
    return high, low


def restore(high: np.ndarray, low: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of ``permute``."""
    for turn in reversed(range(4)):
        high, low = low ^ (_scrambled(high, turn) & _unsigned((1 << bits) - 1)), high
    return high, low


def pack(words: list[np.ndarray], width: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Numbers of ``width`` bits side by side, as two halves, and the bits of a half."""
    bits = -(-len(words) * width // 2)
    high, low = np.zeros((2, len(words[0])), dtype=np.uint64)
    for at, word in enumerate(words):
        place = at * width
        if place < bits:
            low |= word << _unsigned(place) & _unsigned((1 << bits) - 1)
        if place + width > bits:
            high |= word << _unsigned(place - bits) if place >= bits else word >> _unsigned(bits - place)
    return high, low, bits


def unpack(high: np.ndarray, low: np.ndarray, count: int, width: int) -> list[np.ndarray]:
    """The inverse of ``pack`` for ``count`` numbers."""
    bits, words = -(-count * width // 2), []
    for place in range(0, count * width, width):
        word = high >> _unsigned(place - bits) if place >= bits else low >> _unsigned(place)
        if place < bits < place + width:
            word = word | high << _unsigned(bits - place)
        words.append(word & _unsigned((1 << width) - 1))
    return words


def _shorter(values: np.ndarray) -> bytes:
    """Unsigned integers in as few bytes each as the largest one needs."""
    width = -(-int(values.max(initial=0)).bit_length() // 8)
    return np.ascontiguousarray(values, dtype="<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _longer(data: bytes, count: int) -> np.ndarray:
    out = np.zeros((count, 8), dtype=np.uint8)
    if data:
        out[:, : len(data) // count] = np.frombuffer(data, dtype=np.uint8).reshape(count, -1)
    return out.view("<u8").reshape(-1)


def _added_up(high: np.ndarray, low: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted entries, equal ones made one."""
    order = np.lexsort((low, high))
    high, low, counts = high[order], low[order], counts[order]
    first = np.flatnonzero(np.append(True, (high[1:] != high[:-1]) | (low[1:] != low[:-1])))
    return high[first], low[first], np.add.reduceat(counts, first)


@dataclass(frozen=True)
class QuotientFilter:
    """Sorted entries: how many each quotient has, their remainders and their counts."""

    quotients: bytes
    high: bytes
    low: bytes
    counts: bytes
    entries: int

    @classmethod
    def of(cls, high: np.ndarray, low: np.ndarray, counts: np.ndarray, bits: int) -> QuotientFilter:
        """From sorted entries whose ``high`` part has ``bits`` bits."""
        rest = max(0, bits - len(high).bit_length())
        quotients = np.bincount((high >> _unsigned(rest)).astype(np.int64), minlength=1 << (bits - rest))
        remainders = high & _unsigned((1 << rest) - 1)
        return cls(_shorter(quotients), _shorter(remainders), _shorter(low), _shorter(counts), len(high))

    def read(self, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rest = max(0, bits - self.entries.bit_length())
        quotients = np.repeat(np.arange(1 << (bits - rest), dtype=np.uint64), _longer(self.quotients, 1 << (bits - rest)).astype(np.int64))
        return quotients << _unsigned(rest) | _longer(self.high, self.entries), _longer(self.low, self.entries), _longer(self.counts, self.entries)


_FILTER = "lang string, size int, block long, quotients binary, high binary, low binary, counts binary, entries long"


@dataclass(frozen=True)
class Vocabulary:
    """The frequent words of one language, by hash, and the uses of all its words."""

    hashes: np.ndarray
    words: pa.Array
    uses: int

    @property
    def width(self) -> int:
        return len(self.hashes).bit_length()

    def block_bits(self, size: int) -> int:
        """Leading bits of a permuted phrase that choose its block."""
        return min((self.uses // BLOCK_USES).bit_length(), -(-size * self.width // 2))

    def numbers(self, text: bytes) -> np.ndarray:
        """Each word's number from 1, 0 for rare words and where a piece ends."""
        data = np.frombuffer(text.translate(_CHARACTERS), dtype=np.uint8)
        cuts = data == _CUT[0]
        edges = np.flatnonzero(np.diff(cuts | (data == _GAP[0]), prepend=True, append=True))
        starts, ends = edges[::2], edges[1::2]
        if not len(starts) or not len(self.hashes):
            return np.zeros(1, dtype=np.uint64)
        hashes = ByteSums(data).hashes(starts, ends)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        pieces = np.cumsum(cuts)[starts]
        places = np.arange(len(starts)) + np.cumsum(np.diff(pieces, prepend=pieces[0]) != 0)
        numbers = np.zeros(places[-1] + 2, dtype=np.uint64)
        numbers[places] = np.where(self.hashes[at] == hashes, at + 1, 0)
        return numbers


def word_counts(docs: DataFrame) -> DataFrame:
    """Uses ``f`` of each word (lang, phrase) of ``docs`` (lang, text)."""
    words = docs.select("lang", F.explode(F.split("text", r"[ \t.,;:!?\x0A-\x0D]+")).alias("word")).where("word != ''")
    written = words.groupBy("lang", "word").count()
    return written.groupBy("lang", F.translate("word", ascii_uppercase, ascii_lowercase).alias("phrase")).agg(F.sum("count").alias("f"))


def _vocabularies(counts: DataFrame, min_count: int) -> dict[str, Vocabulary]:
    uses = {r["lang"]: r["uses"] for r in counts.groupBy("lang").agg(F.sum("f").alias("uses")).collect()}
    frequent = counts.where(F.col("f") >= min_count).select("lang", "phrase").toArrow()
    found = {}
    for lang, total in uses.items():
        words = frequent.filter(pa.compute.equal(frequent["lang"], lang))["phrase"].combine_chunks().cast(pa.binary())
        if len(words) > MOST_WORDS:
            raise ValueError(f"{len(words)} words of {lang} occur {min_count} times; raise min_count")
        joined = np.frombuffer(_CUT.join(words.to_pylist()), dtype=np.uint8)
        ends = np.flatnonzero(np.append(joined, _CUT[0]) == _CUT[0])[: len(words)]
        hashes = ByteSums(joined).hashes(np.append(0, ends[:-1] + 1)[: len(words)], ends)
        order = np.argsort(hashes)
        found[lang] = Vocabulary(hashes[order], words.take(pa.array(order)), total)
    return found


def _pair_hashes(first: np.ndarray, second: np.ndarray, lang: str) -> np.ndarray:
    seed = ByteSums(np.frombuffer(lang.encode() + _CUT, dtype=np.uint8)).hashes(np.array([0]), np.array([len(lang.encode()) + 1]))
    return _scrambled((first << _unsigned(32) | second) ^ seed, 0)


def _phrase_counts(
    docs: DataFrame, vocabularies: Broadcast[dict[str, Vocabulary]], sizes: range, min_count: int, pairs: Broadcast[np.ndarray] | None = None
) -> DataFrame:
    """Phrases of ``sizes`` words used ``min_count`` times: lang, phrase, size, f, n, pair.

    ``pairs`` marks the pairs that longer phrases may hold; ``pair`` is a pair's own hash.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = defaultdict(list)
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                numbers[lang].append(vocabularies.value[lang].numbers(text.encode()) if lang in vocabularies.value else np.zeros(0, np.uint64))
            rows = [(lang, size, *row) for lang, parts in numbers.items() for size, *row in _filters(lang, np.concatenate(parts))]
            schema = pa.schema([("lang", pa.string()), ("size", pa.int32()), ("block", pa.int64()), *((c, pa.binary()) for c in ("quotients", "high", "low", "counts")), ("entries", pa.int64())])
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [[]] * 8, schema.types)], schema=schema)

    def _filters(lang: str, numbers: np.ndarray) -> Iterator[tuple]:
        if len(numbers) < 2:
            return
        vocabulary = vocabularies.value[lang]
        linked = (numbers[1:] > 0) & (numbers[:-1] > 0)
        if pairs is not None:
            linked[linked] = marked(pairs.value, _pair_hashes(numbers[:-1][linked], numbers[1:][linked], lang))
        for size in sizes:
            together = np.ones(max(0, len(linked) - size + 2), dtype=bool)
            for at in range(size - 1):
                together &= linked[at : at + len(together)]
            starts = np.flatnonzero(together)
            if not len(starts):
                continue
            high, low, bits = pack([numbers[starts + at] for at in range(size)], vocabulary.width)
            high, low = permute(high, low, bits)
            high, low, counts = _added_up(high, low, np.ones(len(high), dtype=np.uint64))
            rest = bits - vocabulary.block_bits(size)
            blocks = high >> _unsigned(rest)
            edges = np.flatnonzero(np.append(True, blocks[1:] != blocks[:-1]))
            for a, b in zip(edges, np.append(edges[1:], len(blocks))):
                part = QuotientFilter.of(high[a:b] & _unsigned((1 << rest) - 1), low[a:b], counts[a:b], rest)
                yield size, int(blocks[a]), part.quotients, part.high, part.low, part.counts, part.entries

    def merge(rows: pa.Table) -> pa.Table:
        lang, size, block = (rows[c][0].as_py() for c in ("lang", "size", "block"))
        vocabulary = vocabularies.value[lang]
        bits = -(-size * vocabulary.width // 2)
        rest = bits - vocabulary.block_bits(size)
        parts = [QuotientFilter(*row.values()).read(rest) for row in rows.drop_columns(["lang", "size", "block"]).to_pylist()]
        high, low, counts = _added_up(*(np.concatenate(x) for x in zip(*parts)))
        often = counts >= min_count
        high, low = restore(high[often] | _unsigned(block << rest), low[often], bits)
        words = unpack(high, low, size, vocabulary.width)
        texts = [vocabulary.words.take(pa.array(word - _unsigned(1))).cast(pa.string()) for word in words]
        same = lambda value, kind: pa.array([value] * len(high), kind)
        return pa.table({
            "lang": same(lang, pa.string()), "phrase": pa.compute.binary_join_element_wise(*texts, " "), "size": same(size, pa.int32()),
            "f": counts[often].astype(np.int64), "n": same(vocabulary.uses, pa.int64()), "pair": _pair_hashes(words[0], words[1], lang).view(np.int64),
        })

    filters = docs.mapInArrow(fill, _FILTER)
    return filters.groupBy("lang", "size", "block").applyInArrow(merge, "lang string, phrase string, size int, f long, n long, pair long")


def _part(first: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice("words", first, length), " ")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = 100, top: int = 2000, cover_percent: int = 100) -> DataFrame:
    """The ``top`` phrases of two to five words of each language by their weakest cut.

    A cut after the first k words compares the phrase's uses ``a`` with those of its two
    parts, ``l`` and ``r``, among the language's ``n`` words: floor(1000 * a * n / (l * r)).  The
    cut with the lowest score counts, the earliest of equal ones.  A phrase is left out if a longer
    one of at least ``min_count`` uses holds it and has ``cover_percent`` of its uses.  Phrases don't
    reach over punctuation or line ends; A-Z are lower-cased.  Null texts have no words, and
    texts without a language form one of their own, ``und``.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select(F.coalesce(lang, F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    words = word_counts(docs).checkpoint()
    vocabularies = spark.sparkContext.broadcast(_vocabularies(words, min_count))
    pairs = _phrase_counts(docs, vocabularies, range(2, 3), min_count).checkpoint()
    longer = _phrase_counts(docs, vocabularies, range(3, LONGEST + 1), min_count, broadcast_marks(pairs, "pair"))
    found = pairs.unionAll(longer).drop("pair").checkpoint()

    known = found.select("lang", "phrase", "f").unionAll(words.where(F.col("f") >= min_count).select("lang", "phrase", "f"))
    split = found.select("*", F.split("phrase", " ").alias("words"))
    cuts = split.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "f", "n", "k", _part(1, F.col("k")).alias("first"), _part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest")
    )
    whole = lambda c: F.col(c).cast("decimal(38,0)")
    exact = cuts.join(known.toDF("lang", "first", "l"), ["lang", "first"]).join(known.toDF("lang", "rest", "r"), ["lang", "rest"])
    product = exact.select("*", (whole("f") * whole("n") * 1000).cast("decimal(38,0)").alias("over"), (whole("l") * whole("r")).cast("decimal(38,0)").alias("under"))
    scored = product.groupBy("lang", "phrase", "f", "n").agg(F.min(F.struct(F.expr("over div under").alias("score"), "k", "l", "r")).alias("cut"))

    inner = split.where("size > 2").select(
        "lang", "f", "words", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length")
    ).select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("at"))
    covers = inner.groupBy("lang", _part(F.col("at"), F.col("length")).alias("phrase")).agg(F.max("f").alias("cover"))
    free = scored.join(covers, ["lang", "phrase"], "left").where(F.col("cover").isNull() | (F.col("cover") * 100 < F.col("f") * cover_percent))
    order = F.desc("cut.score"), F.desc("f"), "phrase"
    share = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_SHARES))
    best = Window.partitionBy("lang").orderBy(*order)
    ahead = free.select("*", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order)).alias("ahead")).where(F.col("ahead") <= top)
    return ahead.select("lang", F.row_number().over(best).cast("long").alias("rank"), "phrase", F.col("f").alias("a"), "cut.l", "cut.r", "n", "cut.score").where(F.col("rank") <= top)
