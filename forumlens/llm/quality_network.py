"""A byte-level convolutional network that gives each whole text one quality probability.

Every text is read as UTF-8 bytes in overlapping chunks of 256 bytes, from its first to
its last byte.  Learned filters look at windows of eight bytes (their bits, and whether
the same eight bytes occurred just before).  Filter outputs are averaged within a chunk,
combined by a small hidden layer, max-pooled over all chunks and turned into one
probability.  Long texts are read in pieces, so memory does not grow with their length.

The network is fitted with numpy on a bounded sample of labelled texts; only text enters
a score.  Null and empty texts are scored as a text without any bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW = 8
STEP = 4
HALF = 128  # bytes; a chunk is two neighbouring halves
FARTHEST_REPEAT = 40
PIECE_BYTES = 1 << 19
INPUTS = WINDOW * 8 + 1

#: At most so many labelled texts of each class are fitted, none longer than this.
SAMPLE_PER_CLASS = 1500
SAMPLE_TEXT_CHARS = 50_000


@dataclass
class Layout:
    """Texts laid out for the network: window inputs, and which half and text they belong to."""

    inputs: np.ndarray  # windows x INPUTS
    valid: np.ndarray  # windows in use, per half
    first: np.ndarray  # first half of each chunk
    second: np.ndarray  # second half of each chunk; the first again if there is no other
    starts: np.ndarray  # first chunk of each text


def lay_out(texts: list[bytes]) -> Layout:
    """Window inputs of ``texts``, each padded to whole halves."""
    halves = np.array([max(1, -(-len(t) // HALF)) for t in texts])
    begin = np.concatenate([[0], np.cumsum(halves)])
    total = int(begin[-1]) * HALF
    data = np.zeros(FARTHEST_REPEAT + total + WINDOW, dtype=np.uint8)
    used = np.zeros(int(begin[-1]), dtype=np.int64)
    for t, a, n in zip(texts, begin, halves, strict=False):
        at = FARTHEST_REPEAT + int(a) * HALF
        data[at : at + len(t)] = np.frombuffer(t, dtype=np.uint8)
        used[a : a + n] = np.clip(len(t) - HALF * np.arange(n), 0, HALF)
    windows = total // STEP
    at = FARTHEST_REPEAT
    eights = np.lib.stride_tricks.as_strided(data[: len(data) - 7].view(np.uint8), (len(data) - 7, 8), (1, 1))
    words = np.ascontiguousarray(eights).view(np.uint64).ravel()
    here = words[at : at + total : STEP]
    repeats = np.zeros(windows, dtype=bool)
    for lag in range(2, FARTHEST_REPEAT + 1):
        repeats |= words[at - lag : at - lag + total : STEP] == here
    repeats &= here != 0
    inputs = np.empty((windows, INPUTS), dtype=np.float32)
    inputs[:, :-1] = np.unpackbits(np.ascontiguousarray(here).view(np.uint8).reshape(windows, 8), axis=1)
    inputs[:, -1] = repeats
    first = np.concatenate([np.arange(a, a + max(1, n - 1)) for a, n in zip(begin, halves, strict=False)])
    alone = np.repeat(halves == 1, np.maximum(1, halves - 1))
    starts = np.concatenate([[0], np.cumsum(np.maximum(1, halves - 1))[:-1]])
    return Layout(inputs, -(-used // STEP), first, first + ~alone, starts)


class QualityNetwork:
    """Weights of the network, with its forward and backward pass."""

    def __init__(self, filters: int = 24, hidden: int = 16, seed: int = 7):
        rng = np.random.default_rng(seed)
        scaled = lambda a, b: (rng.standard_normal((a, b)) * np.sqrt(2 / a)).astype(np.float32)
        self.weights = {
            "filters": scaled(INPUTS, filters), "filter_bias": np.zeros(filters, np.float32),
            "hidden": scaled(filters, hidden), "hidden_bias": np.zeros(hidden, np.float32),
            "out": np.zeros(hidden, np.float32), "out_bias": np.zeros(1, np.float32),
        }
        self.shift = 0.0

    def _chunks(self, x: Layout) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Filter outputs by window, and averages and hidden outputs by chunk."""
        w = self.weights
        per_half = HALF // STEP
        filtered = np.maximum(x.inputs @ w["filters"] + w["filter_bias"], 0)
        in_use = np.arange(per_half) < x.valid[:, None]
        filtered *= in_use.reshape(-1, 1)
        sums = filtered.reshape(len(x.valid), per_half, -1).sum(axis=1)
        other = (x.first != x.second)[:, None]
        count = x.valid[x.first] + other[:, 0] * x.valid[x.second]
        mean = (sums[x.first] + other * sums[x.second]) / np.maximum(count, 1)[:, None].astype(np.float32)
        return filtered, mean, np.maximum(mean @ w["hidden"] + w["hidden_bias"], 0)

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """The largest hidden outputs over the chunks of each text."""
        x = lay_out(texts)
        return np.maximum.reduceat(self._chunks(x)[2], x.starts, axis=0)

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        z = pooled.astype(np.float64) @ self.weights["out"] + self.weights["out_bias"][0] + self.shift
        return 1 / (1 + np.exp(-np.clip(z, -500, 500)))

    def score(self, texts: Iterable[bytes]) -> np.ndarray:
        """Probability of good quality for each whole text."""
        owners, pieces, size, best = [], [], 0, []
        count = 0

        def flush() -> None:
            for owner, row in zip(owners, self.pooled(pieces), strict=True):
                best[owner] = row if best[owner] is None else np.maximum(best[owner], row)
            owners.clear()
            pieces.clear()

        for count, text in enumerate(texts, 1):
            best.append(None)
            for a in range(0, max(1, len(text) - HALF), PIECE_BYTES - HALF):
                owners.append(count - 1)
                pieces.append(text[a : a + PIECE_BYTES])
                size += len(pieces[-1])
                if size >= PIECE_BYTES or len(pieces) >= 2000:
                    flush()
                    size = 0
        if pieces:
            flush()
        return self.probabilities(np.array(best)) if count else np.empty(0)

    def _gradients(self, x: Layout, labels: np.ndarray, importance: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        filtered, mean, hidden = self._chunks(x)
        ends = np.append(x.starts[1:], len(x.first))
        winners = np.stack([a + hidden[a:b].argmax(axis=0) for a, b in zip(x.starts, ends, strict=True)])
        units = np.arange(hidden.shape[1])
        pooled = hidden[winners, units]
        error = ((self.probabilities(pooled) - labels) * importance / len(labels)).astype(np.float32)
        to_hidden = np.zeros_like(hidden)
        np.add.at(to_hidden, (winners, units), error[:, None] * w["out"])
        to_hidden *= hidden > 0
        other = (x.first != x.second).astype(np.float32)
        count = np.maximum(x.valid[x.first] + other * x.valid[x.second], 1)
        to_mean = to_hidden @ w["hidden"].T / count[:, None]
        to_half = np.zeros((len(x.valid), mean.shape[1]), np.float32)
        np.add.at(to_half, x.first, to_mean)
        np.add.at(to_half, x.second, to_mean * other[:, None])
        touched = np.flatnonzero(np.abs(to_half).sum(axis=1))
        per_half = HALF // STEP
        rows = (touched[:, None] * per_half + np.arange(per_half)).ravel()
        to_filters = np.repeat(to_half[touched], per_half, axis=0) * (filtered[rows] > 0)
        return {
            "filters": x.inputs[rows].T @ to_filters, "filter_bias": to_filters.sum(axis=0),
            "hidden": mean.T @ to_hidden, "hidden_bias": to_hidden.sum(axis=0),
            "out": pooled.T @ error, "out_bias": error.sum(keepdims=True),
        }

    def fit(self, texts: list[bytes], labels: np.ndarray, share_good: float, updates: int = 700, batch: int = 48, rate: float = 0.006, seed: int = 7) -> QualityNetwork:
        """Adam on the logistic loss; classes weigh alike, then scores move to ``share_good``."""
        rng = np.random.default_rng(seed)
        good = max(labels.mean(), 1e-9)
        importance = np.where(labels == 1, 0.5 / good, 0.5 / max(1 - good, 1e-9))
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        self.weights["out"] += rng.standard_normal(len(self.weights["out"])).astype(np.float32) * 0.3
        per_epoch = -(-len(texts) // batch)
        epochs = -(-updates // per_epoch)
        steps, total = 0, epochs * per_epoch
        for _ in range(epochs):
            order = rng.permutation(len(texts))
            for a in range(0, len(order), batch):
                picked = order[a : a + batch]
                x = lay_out([texts[i] for i in picked])
                steps += 1
                now = rate * (1 - steps / (total + 1))
                for k, g in self._gradients(x, labels[picked], importance[picked]).items():
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g * g
                    ahead = first[k] / (1 - 0.9**steps)
                    self.weights[k] -= (now * ahead / (np.sqrt(second[k] / (1 - 0.99**steps)) + 1e-8)).astype(np.float32)
        share = min(max(share_good, 1e-6), 1 - 1e-6)
        self.shift = float(np.log(share / (1 - share)))
        return self


def training_sample(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> tuple[list[bytes], np.ndarray, float]:
    """Texts and 0/1 labels of a bounded sample, and the share of label 1 among all labels.

    ``labels`` has doc_id and quality.  The sample takes, of each class, the rows whose
    hashed id is smallest; it is small enough to be broadcast and brought to the driver.
    Rows with a null id, a null or other label, or no matching text are left out.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "quality")
    counts = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    if not counts:
        return [], np.empty(0), 0.5
    order = F.xxhash64("doc_id")
    picked = [known.where(F.col("quality") == q).orderBy(order, "doc_id").limit(per_class) for q in (0, 1)]
    texts = docs.select("doc_id", "text").where(F.length("text") <= SAMPLE_TEXT_CHARS)
    rows = texts.join(F.broadcast(picked[0].unionAll(picked[1])), "doc_id").select("doc_id", "text", "quality").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"], r["quality"]))
    return [r["text"].encode() for r in rows], np.array([r["quality"] for r in rows]), counts.get(1, 0) / sum(counts.values())


def fit_quality_network(docs: DataFrame, labels: DataFrame) -> QualityNetwork:
    """A network fitted on a bounded sample; without labels every text scores 0.5."""
    texts, quality, share_good = training_sample(docs, labels)
    network = QualityNetwork()
    return network.fit(texts, quality, share_good) if texts else network


def score_quality(docs: DataFrame, network: QualityNetwork, text: str = "text", out: str = "quality_score") -> DataFrame:
    """All columns of ``docs`` and the probability that each whole text is good, as ``out``.

    A column named ``out`` is replaced.
    """
    kept = docs.drop(out)
    schema = T.StructType([*kept.schema.fields, T.StructField(out, T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.score((x.as_py() or "").encode() for x in batch[text])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, type=pa.float64())], names=[*batch.schema.names, out])

    return kept.mapInArrow(score, schema)
