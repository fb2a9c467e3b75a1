"""Personal data in whole texts: fixed formats, and further spans chosen by boosted trees.

Generators propose spans, far more than are right, and they may overlap.  Emails, IP
addresses, card and phone numbers that pass their checks are always kept.  Every other
proposal gets features of its form and of the characters around it; boosted trees give it
a probability, and it is kept above a threshold calibrated on held-back examples so that
at most a small share of the kept spans is wrong.  Kept spans do not overlap.

The trees are fitted on examples made from rules (formats of access keys, written-out
addresses, account and identity numbers, and look-alikes such as versions, dates and
plain numbers) set between words of the given texts.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("secret", "address", "account")
ORDER = {k: i for i, k in enumerate((*KINDS, *ADDED_KINDS))}

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NUMERIC = re.compile(r"[0-9+][\x20().0-9+-]{5,}+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Proposals beyond the fixed formats: long unbroken codes, written-out addresses, numbers.
_CODE = re.compile(r"[A-Za-z0-9_+/=-]{16,}+")
_WRITTEN = re.compile(r"[A-Za-z0-9._-]{1,64} ?[\[({] ?at ?[\])}] ?[A-Za-z0-9-]{1,64}(?: ?[\[({] ?dot ?[\])}] ?[A-Za-z0-9-]{1,64})+", re.I)
_NUMBER = re.compile(r"(?<!\w)[0-9][0-9 .-]{6,32}[0-9](?!\w)")

SAMPLE_TEXT_CHARS = 5000

_HINTS = ("token", "key", "secret", "passw", "auth", "bearer", "account", "iban", "ssn", "passport", "insurance", "licence no", "mail", "contact")
_CALM = ("version", "isbn", "commit", "sha", "md5", "id=", "page", "http", "doi", "license", "date")


@dataclass(frozen=True)
class Span:
    kind: str
    start: int
    end: int

    def __str__(self) -> str:
        return f"{self.kind}:{self.start}:{self.end}"


def passes_luhn(digits: str) -> bool:
    doubled = sum(d * 2 - 9 * (d > 4) for d in map(int, digits[-2::-2]))
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Matches around each @, so that the time stays in proportion to the text."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _EMAIL.match(text, start) if start < at else None
        if found:
            yield Span("email", start, found.end())
            done = found.end()
        at = text.find("@", max(at + 1, done))


def base_spans(text: str) -> list[Span]:
    """Emails, IP addresses, card and phone numbers by their formats and checks."""
    found = list(_emails(text))
    for stretch in _NUMERIC.finditer(text):
        a, b = stretch.span()
        for m in _IP.finditer(text, a, b):
            if all(len(p) <= 3 and int(p or "0") <= 255 for p in (part.lstrip("0") for part in m[0].split("."))):
                found.append(Span("ip", *m.span()))
        for m in _CARD.finditer(text, a, b):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(Span("card", *m.span()))
        for m in _PHONE.finditer(text, a, b):
            if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append(Span("phone", *m.span()))
    return sorted(found, key=lambda s: (s.start, ORDER[s.kind]))


def proposals(text: str) -> list[Span]:
    """Every span that may hold further personal data; most do not, and they may overlap."""
    found = [Span("secret", *m.span()) for m in _CODE.finditer(text) if any(c.isdigit() for c in m[0])]
    if "at" in text and re.search(r"[\[({]", text):
        found += [Span("address", *m.span()) for m in _WRITTEN.finditer(text)]
    return found + [Span("account", *m.span()) for m in _NUMBER.finditer(text)]


def span_features(text: str, span: Span) -> list[float]:
    """Form of a span and its surroundings as numbers."""
    inside, before = text[span.start : span.end], text[max(0, span.start - 24) : span.start]
    size = len(inside)
    digits, upper = sum(c.isdigit() for c in inside), sum(c.isupper() for c in inside)
    lower = sum(c.islower() for c in inside)
    pairs = list(zip(inside, inside[1:], strict=False))
    changes = sum(a.isdigit() != b.isdigit() for a, b in pairs)
    hint, last = before.lower(), before.rstrip()[-1:]
    after = text[span.end : span.end + 1]
    return [
        ORDER[span.kind], size, digits / size, upper / size, lower / size, changes / size, len(set(inside)) / size,
        sum(c in "0123456789abcdefABCDEF" for c in inside) / size, sum(c in " .-" for c in inside),
        sum(c in "aeiouAEIOU" for c in inside) / max(1, upper + lower), any(h in hint for h in _HINTS), any(c in hint for c in _CALM),
        last in ("=", ":"), before[-1:] in ('"', "'"), after in ('"', "'"), before[-1:].isalnum(), after.isalnum(),
    ]


class BoostedTrees:
    """Gradient-boosted regression trees of small depth on the logistic loss."""

    def __init__(self, trees: int = 40, depth: int = 3, rate: float = 0.3, least: int = 8):
        self.trees, self.depth, self.rate, self.least = trees, depth, rate, least
        self.nodes: list[list[tuple[int, float, float]]] = []
        self.start = 0.0

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        share = min(max(y.mean(), 1e-6), 1 - 1e-6)
        self.start = float(np.log(share / (1 - share)))
        cuts = [np.unique(np.quantile(column, np.linspace(0.02, 0.98, 25))) for column in x.T]
        z = np.full(len(y), self.start)
        for _ in range(self.trees):
            p = 1 / (1 + np.exp(-z))
            nodes = [(-1, 0.0, 0.0)] * (2 ** (self.depth + 1) - 1)
            self._grow(x, y - p, p * (1 - p), cuts, nodes, 0, np.arange(len(y)))
            self.nodes.append(nodes)
            z += self._tree(nodes, x)
        return self

    def _grow(self, x: np.ndarray, slope: np.ndarray, curve: np.ndarray, cuts: list, nodes: list, at: int, rows: np.ndarray) -> None:
        gain_of = lambda g, h: g * g / (h + 1)
        g, h = slope[rows].sum(), curve[rows].sum()
        nodes[at] = (-1, 0.0, self.rate * g / (h + 1))
        if 2 * at + 2 >= len(nodes):
            return
        best = (1e-6, -1, 0.0)
        for f, points in enumerate(cuts):
            left = x[rows, f][:, None] <= points
            gl, hl, nl = slope[rows] @ left, curve[rows] @ left, left.sum(axis=0)
            gain = gain_of(gl, hl) + gain_of(g - gl, h - hl) - gain_of(g, h)
            gain[(nl < self.least) | (len(rows) - nl < self.least)] = 0
            if gain.max(initial=0) > best[0]:
                best = (gain.max(), f, points[gain.argmax()])
        if best[1] >= 0:
            nodes[at] = (best[1], float(best[2]), 0.0)
            left = x[rows, best[1]] <= best[2]
            self._grow(x, slope, curve, cuts, nodes, 2 * at + 1, rows[left])
            self._grow(x, slope, curve, cuts, nodes, 2 * at + 2, rows[~left])

    def _tree(self, nodes: list, x: np.ndarray) -> np.ndarray:
        feature, cut, value = (np.array(v) for v in zip(*nodes, strict=True))
        at = np.zeros(len(x), dtype=np.int64)
        for _ in range(self.depth):
            inner = feature[at] >= 0
            right = x[np.arange(len(x)), np.maximum(feature[at], 0)] > cut[at]
            at = np.where(inner, 2 * at + 1 + right, at)
        return value[at]

    def probability(self, x: np.ndarray) -> np.ndarray:
        z = self.start + sum((self._tree(nodes, x) for nodes in self.nodes), np.zeros(len(x)))
        return 1 / (1 + np.exp(-z))


def made_examples(words: list[str], count: int = 6000, seed: int = 11) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, 0/1 labels and kind numbers of spans made by rule between ``words``."""
    rng = np.random.default_rng(seed)
    words = words or ["the", "of", "and"]
    pick = lambda options: options[int(rng.integers(len(options)))]
    some = lambda letters, n: "".join(letters[int(i)] for i in rng.integers(len(letters), size=n))
    number, hexa, both = "0123456789", "0123456789abcdef", "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    groups = lambda sep, *sizes: sep.join(some(number, n) for n in sizes)
    quoted = lambda name, value: (f'{name}{pick((" = ", ": ", "="))}{pick(("\"", "'", ""))}', value)
    right = [
        lambda: quoted(pick(("token", "api_key", "secret", "password", "auth_token", "TOKEN", "Key")), some(pick((hexa, both, hexa.upper())), int(rng.integers(20, 65)))),
        lambda: (pick(("Bearer ", "Authorization: ")), some(both, int(rng.integers(24, 80)))),
        lambda: (pick(("", "contact ", "mail ")), f"{pick(words)}{pick((' [at] ', '(at)', ' (at) '))}{some(both[:26], 7)}{pick((' [dot] ', '(dot)'))}com"),
        lambda: (pick(("account ", "account: ", "IBAN ", "passport ")), groups(pick((" ", "")), 4, 4, 4, 4, 2)),
        lambda: (pick(("SSN ", "ssn: ", "insurance no ")), groups("-", 3, 2, 4)),
    ]
    wrong = [
        lambda: (pick(("version ", "commit ", "sha ", "id=", "http://x/", "")), some(hexa, int(rng.integers(16, 41)))),
        lambda: ("", pick(words) + pick(("-", "_", "/")) + pick(words) + pick(("-", "_", "/")) + pick(words) + some(number, 1) + "-" + pick(words)),
        lambda: (pick(("", "date ", "on ")), groups("-", 4, 2, 2)),
        lambda: ("", some(number, int(rng.integers(8, 20)))),
        lambda: (pick(("ISBN ", "page ", "doi ", "", "")), groups(pick((" ", "-", ".")), 3, 1, 4, 4, 1)),
        lambda: (pick(("", "about ")), groups(".", 3, 3, 3)),
    ]
    x, y, kinds = [], [], []
    while len(x) < count:
        good = bool(rng.integers(2))
        lead, value = pick(right if good else wrong)()
        head = " ".join(pick(words) for _ in range(6)) + pick((" ", ".\n", "*** ")) + lead
        end = lead[-1:] if lead[-1:] in ("'", '"') else ""
        text = head + value + end + pick((" ", "\n", ". ", "### ")) + pick(words)
        for span in proposals(text):
            covered = min(span.end, len(head) + len(value)) - max(span.start, len(head))
            if covered >= 0.9 * len(value):
                x.append(span_features(text, span))
                y.append(good)
                kinds.append(ORDER[span.kind])
    return np.array(x, dtype=float), np.array(y, dtype=float), np.array(kinds)


@dataclass
class PersonalDataModel:
    trees: BoostedTrees
    thresholds: dict[str, float]

    def find(self, text: str | None) -> list[Span]:
        """All spans of a whole text by start, then kind; a null or empty text has none."""
        return self.find_all([text])[0]

    def find_all(self, texts: list[str | None]) -> list[list[Span]]:
        results = [base_spans(t or "") for t in texts]
        open_spans, features = [], []
        for n, text in enumerate(texts):
            for span in proposals(text or ""):
                open_spans.append((n, span))
                features.append(span_features(text, span))
        if not features:
            return results
        chosen: dict[int, list[tuple[float, Span]]] = {}
        for (n, span), p in zip(open_spans, self.trees.probability(np.array(features, dtype=float)), strict=True):
            if p >= self.thresholds[span.kind]:
                chosen.setdefault(n, []).append((-p, span))
        for n, likely in chosen.items():
            results[n] = _without_overlaps(results[n], [s for _, s in sorted(likely, key=lambda c: (c[0], c[1].start, c[1].end))])
        return results


def _without_overlaps(kept: list[Span], more: list[Span]) -> list[Span]:
    """``kept`` and, in order of preference, those of ``more`` that touch none taken before."""
    fixed_ends = np.maximum.accumulate([s.end for s in kept]) if kept else np.empty(0)
    fixed_starts = [s.start for s in kept]
    taken: list[tuple[int, int]] = []
    result = list(kept)
    for span in more:
        before = bisect_left(fixed_starts, span.end)
        if before and fixed_ends[before - 1] > span.start:
            continue
        at = bisect_left(taken, (span.start, span.end))
        if (at and taken[at - 1][1] > span.start) or (at < len(taken) and taken[at][0] < span.end):
            continue
        taken.insert(at, (span.start, span.end))
        result.append(span)
    return sorted(result, key=lambda s: (s.start, ORDER[s.kind]))


def fit_personal_data_model(docs: DataFrame, sample_rows: int = 500, wrong_share: float = 0.01) -> PersonalDataModel:
    """Trees fitted on made examples among words of at most ``sample_rows`` short texts of ``docs``.

    The texts are those with the smallest hashes, so the trees don't depend on the files.

    A third of the examples is held back: each kind's threshold is the smallest above which
    at most ``wrong_share`` of them is wrong.
    """
    texts = docs.select("text").where(F.length("text").between(1, SAMPLE_TEXT_CHARS)).orderBy(F.xxhash64("text"), "text").limit(sample_rows).collect()
    words = sorted({w for r in texts for w in re.findall(r"[^\W\d_]{2,12}", r["text"])})
    x, y, kinds = made_examples(words)
    held = np.arange(len(y)) % 3 == 0
    trees = BoostedTrees().fit(x[~held], y[~held])
    thresholds = {}
    for kind in ADDED_KINDS:
        rows = held & (kinds == ORDER[kind])
        p, order = trees.probability(x[rows]), np.argsort(-trees.probability(x[rows]), kind="stable")
        wrong = np.cumsum(1 - y[rows][order]) / np.arange(1, len(order) + 1)
        fine = np.flatnonzero(wrong <= wrong_share)
        thresholds[kind] = max(0.5, float(p[order][fine[-1]])) if len(fine) else 2.0
    return PersonalDataModel(trees, thresholds)


SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))


def find_personal_data(docs: DataFrame, model: PersonalDataModel, text: str = "text", out: str = "spans", redacted: str | None = None) -> DataFrame:
    """All columns of ``docs`` and the spans of each whole text (kind, start, end) as ``out``.

    Positions are code points, ends exclusive.  Null and empty texts have no spans.  With
    ``redacted`` a column of that name holds the text with each span replaced by its kind
    in square brackets (null stays null).  Columns of these names are replaced.
    """
    kept = docs.drop(out, *([redacted] if redacted and redacted != text else []))
    rest = [f for f in kept.schema.fields if f.name != redacted]
    schema = T.StructType([*rest, *([T.StructField(redacted, T.StringType())] if redacted else []), T.StructField(out, SPANS)])
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch[text].to_pylist()
            spans = shared.value.find_all(texts)
            columns = {f.name: batch[f.name] for f in rest}
            if redacted:
                columns[redacted] = pa.array([t and redact(t, s) for t, s in zip(texts, spans, strict=True)], type=pa.string())
            columns[out] = pa.array([[{"kind": s.kind, "start": s.start, "end": s.end} for s in row] for row in spans], type=kind)
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return kept.mapInArrow(find, schema)


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with each stretch of spans replaced by the kind of its first span."""
    parts, done = [], 0
    for span in spans:
        if span.start >= done:
            parts += [text[done : span.start], f"[{span.kind}]"]
        done = max(done, span.end)
    return "".join([*parts, text[done:]])
