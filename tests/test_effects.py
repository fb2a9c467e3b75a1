"""Title words, adjusted effects, change drivers and the model backtest against plain Python."""

from __future__ import annotations

import math
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from forumlens.operators import effects, features, model, terms
from tests.compare import assert_same_groups
from tests.forum import distinct_questions, make_forum, tables

OUTCOMES = {"answer": "got_answer", "accepted": "got_accepted"}


@pytest.fixture(scope="module")
def forum():
    return make_forum(2, 2500)


@pytest.fixture(scope="module")
def frames(spark, forum):
    return [df.cache() for df in tables(spark, forum)]


@pytest.fixture(scope="module")
def by_year(frames):
    return features.features_by_year(frames[0], frames[1], 10).cache()


def mean(values):
    values = list(values)
    return sum(values) / len(values) if values else None


@pytest.mark.parametrize("level", [0.05, 0.6])
def test_title_term_effects(forum, frames, level):
    titled = [q for q in distinct_questions(forum) if q[1] is not None and q[1].year == 2022 and q[3] is not None]
    words = {q[0]: set(re.findall(r"[^\W_]+", q[3].lower())) for q in titled}
    want = {}
    for word in set().union(*words.values()):
        inside = [q[6] is not None for q in titled if word in words[q[0]]]
        outside = [q[6] is not None for q in titled if word not in words[q[0]]]
        if len(inside) >= 50:
            p = mean(inside + outside)
            z = (mean(inside) - mean(outside)) / math.sqrt(p * (1 - p) * (1 / len(inside) + 1 / len(outside)))
            want[word] = (len(inside), mean(inside), mean(outside), z)
    chances = sorted(math.erfc(abs(w[3]) / math.sqrt(2)) for w in want.values())
    cut = max([p for i, p in enumerate(chances, 1) if p <= level * i / len(chances)], default=-1)
    got = {r["word"]: tuple(r)[1:] for r in terms.title_term_effects(frames[0], 50, level).collect()}
    assert_same_groups({k: v[:4] for k, v in got.items()}, want)
    assert len(want) > 8
    assert {k for k, v in got.items() if v[4]} == {k for k, w in want.items() if math.erfc(abs(w[3]) / math.sqrt(2)) <= cut}
    assert "ete" in want and "été" in want


def test_a_word_in_every_title_has_no_z(spark, frames):
    same = frames[0].withColumn("title", F.lit("One"))
    assert [tuple(r)[3:] for r in terms.title_term_effects(same, 1).collect()] == [(None, None, None)]


def test_significant_at_follows_the_rule(spark):
    chances = [0.001, 0.012, 0.012, 0.04, 0.041, 0.9, None]
    rows = terms.significant_at(spark.createDataFrame([(p,) for p in chances], "p double"), "p", 0.05).collect()
    # 0.04 is above 0.05 * 4 / 6, but 0.041 is within 0.05 * 5 / 6, which takes all before it along.
    assert sorted((r["p"] or 9, r["significant"]) for r in rows) == [(0.001, True), (0.012, True), (0.012, True), (0.04, True), (0.041, True), (0.9, False), (9, None)]


def test_adjusted_feature_effects(forum, frames):
    rows = [r.asDict() for r in effects.features_with_main_tag(frames[0], frames[1]).collect()]
    tags = {q[0]: q[2] for q in distinct_questions(forum)}
    assert all(r["main_tag"] == (None if tags[r["id"]] is None else tags[r["id"]].split("|")[0]) for r in rows)
    steps = [1, 50, 500, 5000]
    want = {}
    for feature in effects.EFFECTS:
        for outcome, column in OUTCOMES.items():
            used = [r for r in rows if r[feature] is not None and r[column] is not None]
            strata = defaultdict(lambda: ([], []))
            for r in used:
                reputation = r["owner_reputation"]
                level = None if reputation is None else sum(reputation > s for s in steps)
                strata[r["main_tag"], level][r[feature]].append(r[column])
            both = [(without, with_it) for without, with_it in strata.values() if without and with_it]
            weights = [len(a) * len(b) / (len(a) + len(b)) for a, b in both]
            gain = sum(w * (mean(b) - mean(a)) for w, (a, b) in zip(weights, both))
            raw = mean(r[column] for r in used if r[feature]) - mean(r[column] for r in used if not r[feature])
            want[feature, outcome] = (len(used), sum(len(a) + len(b) for a, b in both), raw, gain / sum(weights))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in effects.adjusted_feature_effects(effects.features_with_main_tag(frames[0], frames[1])).collect()}
    assert got.keys() == want.keys()
    for key, row in got.items():
        assert row[:2] == want[key][:2] and row[2:] == pytest.approx(want[key][2:], abs=5.1e-5)


def test_acceptance_change_drivers(by_year):
    rows = [r.asDict() for r in by_year.where("yr != 2016").collect()]
    bucket = {"num_tags": lambda r: None if r["num_tags"] is None else min(5, r["num_tags"]), "hour_utc": lambda r: r["hour_utc"], "has_code": lambda r: r["has_code"]}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in effects.acceptance_change_drivers(by_year.where("yr != 2016")).collect()}
    assert {yr for _, _, yr in got} == {2014, 2015, 2018, 2019, 2020, 2021, 2022} and len(got) == 7 * 2 * 7
    for (dimension, outcome, yr), row in got.items():
        if dimension not in bucket:
            continue
        sides = []
        for year in (yr - 1, yr):
            groups = defaultdict(list)
            for r in rows:
                if r["yr"] == year and r[OUTCOMES[outcome]] is not None:
                    groups[bucket[dimension](r)].append(r[OUTCOMES[outcome]])
            sides.append(groups)
        sizes = [sum(map(len, side.values())) for side in sides]
        mix = rate = 0.0
        for group in set(sides[0]) | set(sides[1]):
            s0, s1 = (len(side.get(group, [])) / size for side, size in zip(sides, sizes))
            r0, r1 = (mean(side.get(group) or other[group]) for side, other in (sides, sides[::-1]))
            mix, rate = mix + (s1 - s0) * (r0 + r1) / 2, rate + (r1 - r0) * (s0 + s1) / 2
        assert row == pytest.approx((mix + rate, mix, rate), abs=5.1e-5)


def test_accept_model_backtest(by_year):
    got = {r["yr"]: r for r in model.backtest_accept_model(by_year, [2013, 2021, 2022]).collect()}
    assert set(got) == {2021, 2022}
    for yr, row in got.items():
        usable = by_year.dropna(subset=["got_accepted", *model.MODEL_FEATURES])
        before, now = (usable.where(F.col("yr") == y) for y in (yr - 1, yr))
        scores = [(r["p_accepted"], r["got_accepted"]) for r in model.accept_probability_scores(now, model.fit_accept_model(before)).collect()]
        won = [(a > b) + (a == b) / 2 for a, hit in scores if hit for b, other in scores if not other]
        base = mean(r["got_accepted"] for r in before.collect())
        loss = lambda p, hit: -math.log(p if hit else 1 - p)
        want = (yr, len(scores), mean(h for _, h in scores), mean(p for p, _ in scores), mean(won), mean(loss(p, h) for p, h in scores), mean(loss(base, h) for _, h in scores))
        assert tuple(row) == pytest.approx(want, rel=1e-6)
