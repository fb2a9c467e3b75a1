"""Repairs conversations so that their roles follow the grammar (system? (user assistant)+)?.

Turns are kept, deleted or given another role, and empty turns are inserted, at the lowest
cost.  The search is a generalised LR parse with errors: after each turn the graph-structured
stack has one top for each symbol the conversation so far could end with, and ways that reach
the same top are merged into the cheapest, by cost and then by the letters of their actions.

A conversation may hold any share of all turns.  It is cut into stretches of bounded length,
whose repairs from every top to every other are found on their own and then joined up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from forumlens.session import ensure_checkpoint_dir

# What may follow each top of the stack: nothing yet, system, user or assistant.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
REROLE, DELETE, INSERT, CUT_SHORT = 2, 3, 2, 1  # costs
STRETCH_BITS = 12  # a stretch has at most 4096 turns
_SPACE = r"\x20\x09-\x0D"

Tops = dict[str, tuple[int, str]]


def _offer(tops: Tops, top: str, cost: int, audit: str) -> bool:
    better = top not in tops or (cost, audit) < tops[top]
    if better:
        tops[top] = cost, audit
    return better


def _with_insertions(tops: Tops) -> Tops:
    waiting = list(tops)
    while waiting:
        top = waiting.pop()
        cost, audit = tops[top]
        waiting += [role for role in FOLLOWS[top] if role != "s" and _offer(tops, role, cost + INSERT, audit + "I")]
    return tops


@lru_cache(maxsize=100_000)
def repairs(initials: str, faults: str, top: str) -> Tops:
    """Cheapest repair of a stretch from ``top`` to each top: cost and actions.

    ``initials`` holds the first letter of each turn's role and ``faults`` a letter for each
    turn: b blank, d duplicate, t truncated, - none.
    """
    tops = _with_insertions({top: (0, "")})
    for initial, fault in zip(initials, faults, strict=True):
        after: Tops = {}
        for before, (cost, audit) in tops.items():
            _offer(after, before, cost + DELETE, audit + "D")
            if fault in "bd":
                continue
            cost += CUT_SHORT * (fault == "t")
            for role in FOLLOWS[before]:
                if role == initial:
                    _offer(after, role, cost, audit + "K")
                if role != "s":
                    _offer(after, role, cost + REROLE, audit + "R")
        tops = _with_insertions(after)
    return tops


def _joined_up(stretches: list[dict]) -> tuple[int, list[str]]:
    """Cost and each stretch's actions of the cheapest way through all ``stretches``."""
    tops = {"": (0, "", None)}
    for stretch in stretches:
        after: dict[str, tuple] = {}
        for way in stretch["ways"]:
            if way["start"] in tops:
                cost, audit, before = tops[way["start"]]
                cost, audit = cost + way["cost"], audit + way["audit"]
                if way["end"] not in after or (cost, audit) < after[way["end"]][:2]:
                    after[way["end"]] = cost, audit, (before, way["audit"])
        tops = after
    cost, _, chain = min(tops[top] for top in ENDS if top in tops)
    audits = []
    while chain:
        chain, audit = chain
        audits.append(audit)
    return cost, audits[::-1]


def _steps(audits: list[str]) -> list[list[str]]:
    """For each turn of each stretch: its action and the insertions beside it, with new roles."""
    left = sum(len(audit) - audit.count("D") for audit in audits)
    roles = iter("s" * (left % 2) + "ua" * (left // 2))
    out = []
    for audit in audits:
        steps, step = [], ""
        for action in audit:
            step += action + ("-" if action == "D" else next(roles))
            if action != "I":
                steps.append(step)
                step = ""
        steps[-1] += step
        out.append(steps)
    return out


_WAYS = "array<struct<start:string,end:string,cost:long,audit:string>>"


def _add_ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ways = [
            [{"start": start, "end": end, "cost": cost, "audit": audit} for start in FOLLOWS for end, (cost, audit) in repairs(*row, start).items()]
            for row in zip(batch["initials"].to_pylist(), batch["faults"].to_pylist())
        ]
        kind = pa.list_(pa.struct([("start", pa.string()), ("end", pa.string()), ("cost", pa.int64()), ("audit", pa.string())]))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ways, kind)], [*batch.schema.names, "ways"])


_REPORT = "blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_STEPS = "steps array<struct<stretch:long,steps:array<string>>>"


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for stretches in batch["stretches"].to_pylist():
            initials, faults = ("".join(s[key] for s in stretches) for key in ("initials", "faults"))
            cost, audits = _joined_up(stretches)
            steps = [{"stretch": s["stretch"], "steps": x} for s, x in zip(stretches, _steps(audits), strict=True)]
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
            rows.append((*(faults.count(fault) for fault in "bdt"), illegal, cost, "".join(audits), steps))
        kinds = [*[pa.int64()] * 5, pa.string(), pa.list_(pa.struct([("stretch", pa.int64()), ("steps", pa.list_(pa.string()))]))]
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [[]] * 7, kinds)]
        yield pa.RecordBatch.from_arrays([batch["conv_id"], *columns], ["conv_id", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "steps"])


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reports and repaired turns of ``turns`` (conv_id, turn, role, text).

    A conversation's turns are taken by ``turn``, nulls first and equal ones as they stand in the
    table.  A turn is blank without any character but white space, a duplicate if role and text
    came before, and truncated if it doesn't end in one of ``.!?``; the first of these counts.
    Null roles and texts are empty.  Turns without a conv_id form one conversation.

    Reports, one row per conversation: conv_id, gaps (missing turn numbers), the number of blank,
    duplicate and truncated turns, illegal (neighbours whose roles can't follow each other), cost
    and audit (the letters of Keep, Rerole, Delete and Insert in order).  Repaired turns: conv_id,
    place and part (their order), action, role, text.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    given = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")), F.monotonically_increasing_id().alias("given")
    )
    ordered = given.orderBy("conv_id", F.asc_nulls_first("turn"), "given").select(
        "conv_id", "turn", "role", "text", F.monotonically_increasing_id().alias("place")
    ).checkpoint()

    blank = ~F.col("text").rlike(f"[^{_SPACE}]")
    cut_short = ~F.col("text").rlike(rf"[.!?][{_SPACE}]*\z")
    known = ordered.where(~blank).groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place"))
    letter = F.when(F.col("role").rlike("^[sua]"), F.substring("role", 1, 1)).otherwise("x")
    judged = ordered.select("conv_id", "place", letter.alias("initial"), blank.alias("blank"), cut_short.alias("cut_short"))
    fault = F.when(F.col("blank"), "b").when(F.col("first").isNull(), "d").when(F.col("cut_short"), "t").otherwise("-")
    marked = judged.join(known.select("place", F.lit(True).alias("first")), "place", "left").select("conv_id", "place", "initial", fault.alias("fault"))

    rows = F.array_sort(F.collect_list(F.struct("place", "initial", "fault")))
    stretches = marked.groupBy("conv_id", F.shiftright("place", STRETCH_BITS)).agg(rows.alias("rows")).select(
        "conv_id", F.col("rows.place")[0].alias("stretch"), F.col("rows.place").alias("places"),
        F.array_join("rows.initial", "").alias("initials"), F.array_join("rows.fault", "").alias("faults"),
    ).checkpoint()
    parts = stretches.drop("places")
    ways = parts.mapInArrow(_add_ways, T.StructType([*parts.schema.fields, *T.StructType.fromDDL(f"ways {_WAYS}").fields]))
    whole = ways.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("stretch", "initials", "faults", "ways"))).alias("stretches"))
    found = whole.mapInArrow(_report, T.StructType([parts.schema["conv_id"], *T.StructType.fromDDL(f"{_REPORT}, {_STEPS}").fields])).checkpoint()

    numbers = ordered.groupBy(F.col("conv_id").alias("of")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
    )
    reports = found.join(numbers, F.col("conv_id").eqNullSafe(F.col("of"))).select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    taken = found.select(F.inline("steps")).join(stretches.select("stretch", "places"), "stretch")
    steps = taken.select(F.inline(F.arrays_zip(F.col("places").alias("place"), F.col("steps").alias("step"))))
    actions = ordered.join(steps.toDF("place", "step"), "place").select(
        "conv_id", "place", "role", "text", F.posexplode(F.regexp_extract_all("step", F.lit("([IKR][sua])"))).alias("part", "action")
    )
    new_role = F.when(F.col("action").startswith("K"), F.col("role")).when(F.col("action").endswith("u"), "user").otherwise("assistant")
    new_text = F.when(F.col("action").startswith("I"), "").otherwise(F.col("text"))
    return reports, actions.select("conv_id", "place", "part", F.substring("action", 1, 1).alias("action"), new_role.alias("role"), new_text.alias("text"))


def conversation_hashes(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's lines ``role:text``: conv_id, repaired_sha256.

    The hash of a conversation needs its lines one after the other.  They stream through in
    order, so that a long conversation takes one task's time but not its memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            done = []
            for conv_id, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
                if running is None or conv_id != current:
                    if running:
                        done.append((current, running.hexdigest()))
                    current, running = conv_id, hashlib.sha256(line.encode())
                else:
                    running.update(b"\n" + line.encode())
            yield rows(done)
        if running:
            yield rows([(current, running.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([x for x, _ in done], id_type), pa.array([x for _, x in done], pa.string())], ["conv_id", "repaired_sha256"])

    id_type = to_arrow_type(repaired.schema["conv_id"].dataType)
    lines = repaired.select("conv_id", "place", "part", F.concat_ws(":", "role", "text").alias("line"))
    in_order = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part").select("conv_id", "line")
    return in_order.mapInArrow(digest, T.StructType([repaired.schema["conv_id"], T.StructField("repaired_sha256", T.StringType())]))


def repaired_summaries(turns: DataFrame) -> DataFrame:
    """Each conversation's report and the hash of its repaired lines; no lines hash as ``""``."""
    reports, repaired = repair_conversations(turns)
    hashes = conversation_hashes(repaired).withColumnRenamed("conv_id", "of")
    joined = reports.join(hashes, F.col("conv_id").eqNullSafe(F.col("of")), "left").drop("of")
    return joined.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
