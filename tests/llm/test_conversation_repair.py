"""Repairs against a search over all edits of short conversations, and whole tables of them.

All conversations here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from forumlens.llm import conversation_repair

WORD = re.compile(r"[^\x20\x09-\x0D]")
ROLES = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """``turns`` of (role, text, fault) -> (cost, audit, lines), by trying edits in order of cost."""
    queue, seen = [(0, "", 0, ())], set()
    while queue:
        cost, audit, at, lines = heapq.heappop(queue)
        roles = "".join((role or "-")[0] for role, _ in lines)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, [f"{role}:{text}" for role, text in lines]
        if (at, roles) in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add((at, roles))
        for role in ROLES.values():
            if len(lines) <= len(turns) + 1:
                heapq.heappush(queue, (cost + 2, audit + "I", at, (*lines, (role, ""))))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, lines))
            if fault not in ("blank", "duplicate"):
                cost += fault == "truncated"
                heapq.heappush(queue, (cost, audit + "K", at + 1, (*lines, (role, text))))
                for other in ROLES.values():
                    heapq.heappush(queue, (cost + 2, audit + "R", at + 1, (*lines, (other, text))))


def expected(rows):
    """``rows`` of (conv_id, turn, role, text) in table order -> one report per conversation."""
    out = []
    for conv_id in {row[0] for row in rows}:
        own = sorted((r for r in rows if r[0] == conv_id), key=lambda r: (r[1] is not None, r[1] or 0))
        seen, turns = set(), []
        for _, _, role, text in own:
            role, text = role or "", text or ""
            letters = WORD.findall(text)
            fault = "blank" if not letters else "duplicate" if (role, text) in seen else "" if letters[-1] in ".!?" else "truncated"
            seen.add((role, text))
            turns.append((role, text, fault))
        numbers = [r[1] for r in own if r[1] is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        faults = [sum(t[2] == f for t in turns) for f in ("blank", "duplicate", "truncated")]
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        cost, audit, lines = cheapest(turns)
        out.append((conv_id, gaps, *faults, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(4)
    texts = ["Yes.", "No!", "Why? ", "cut sh", "", " \n", None, "É.\n", "a\nb.", "Done. \t"]
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None, " "]
    out = []
    for conv_id in [*range(80), None]:
        for turn in range(rng.randint(1, 6)):
            number = None if rng.random() < 0.1 else turn + rng.randint(0, 1)
            out.append((conv_id, number, rng.choice(roles), rng.choice(texts) if rng.random() < 0.6 else f"Text {rng.random()}."))
    return out, expected(out)


@pytest.mark.parametrize("bits", [12, 1, 0])
def test_made_up_conversations(spark, conversations, monkeypatch, bits):
    rows, want = conversations
    monkeypatch.setattr(conversation_repair, "STRETCH_BITS", bits)
    turns = spark.createDataFrame([(*row, 1, "x") for row in rows], "conv_id long, turn int, role string, text string, place long, action string")
    got = sorted((tuple(r) for r in conversation_repair.repaired_summaries(turns).collect()), key=str)
    assert got == want


def test_one_long_conversation(spark):
    """A third of the turns are wrong; the repair over many stretches equals that in one go."""
    rng = random.Random(9)
    turns = [(1, i, rng.choice(["user", "assistant"]), f"Turn {i}.") for i in range(20_000)]
    found = conversation_repair.repaired_summaries(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(4)).first()
    tops = conversation_repair.repairs("".join(t[2][0] for t in turns), "-" * len(turns), "")
    assert (found["cost"], found["audit"]) == min(tops[top] for top in conversation_repair.ENDS if top in tops)


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_repair.repaired_summaries(turns).collect() == []
