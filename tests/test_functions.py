"""Exact rounding, exact correlation and the skew-safe lookup join."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forumlens.functions.rounding import round_ratio
from forumlens.functions.stats import moment_aggs, pearson_from_moments
from forumlens.operators.joins import lookup_join


def half_away(num: int, den: int, digits: int) -> float:
    q = Fraction(num, den) * 10**digits
    sign = -1 if q < 0 else 1
    whole = int(abs(q) + Fraction(1, 2))
    return sign * whole / 10**digits


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-5000, 5000), st.integers(1, 5000)), min_size=1, max_size=50))
def test_round_ratio_is_exact(spark, pairs):
    pairs = pairs + [(201, 400), (1, 8), (-1, 8), (5, 10000), (0, 7)]
    df = spark.createDataFrame(pairs, "num bigint, den bigint")
    got = df.select(
        "num", "den", round_ratio(F.col("num"), F.col("den"), 3).alias("r3"),
        round_ratio(F.col("num"), F.col("den"), 4).alias("r4"),
    ).collect()
    for r in got:
        assert r["r3"] == half_away(r["num"], r["den"], 3)
        assert r["r4"] == half_away(r["num"], r["den"], 4)


def test_round_ratio_null_and_zero(spark):
    df = spark.createDataFrame([(None, 3), (2, 0), (2, None)], "num bigint, den bigint")
    assert [r[0] for r in df.select(round_ratio(F.col("num"), F.col("den"), 3)).collect()] == [None] * 3


def _corr(df, x="x", y="y"):
    return df.agg(*moment_aggs(F.col(x), F.col(y), "p")).select(pearson_from_moments("p")).first()[0]


def test_pearson_matches_numpy_and_ignores_order(spark):
    rng = random.Random(7)
    rows = [(rng.randint(-50, 10_000), rng.randint(0, 1)) for _ in range(2000)]
    rows += [(None, 1), (5, None)]
    df = spark.createDataFrame(rows, "x bigint, y bigint")
    xs = np.array([r[0] for r in rows if r[0] is not None and r[1] is not None], dtype=float)
    ys = np.array([r[1] for r in rows if r[0] is not None and r[1] is not None], dtype=float)
    expected = float(np.corrcoef(xs, ys)[0, 1])
    got = _corr(df)
    assert abs(got - expected) < 1e-12
    shuffled = rows[:]
    rng.shuffle(shuffled)
    spread = spark.createDataFrame(shuffled, "x bigint, y bigint").repartition(13)
    assert _corr(spread) == got


def test_pearson_undefined_is_null(spark):
    const = spark.createDataFrame([(3, 0), (3, 1), (3, 1)], "x bigint, y bigint")
    assert _corr(const) is None
    single = spark.createDataFrame([(1, 0)], "x bigint, y bigint")
    assert _corr(single) is None


def test_lookup_join_with_hot_and_missing_keys(spark):
    # One key holds a third of the rows, some keys are NULL, some are unknown.
    fact_rows = [(i, 1 if i % 3 == 0 else (None if i % 11 == 0 else i % 97)) for i in range(3000)]
    fact = spark.createDataFrame(fact_rows, "id bigint, k bigint")
    dim = spark.createDataFrame([(k, k * 10) for k in range(0, 90)], "dk bigint, v bigint")
    expected = sorted((i, k, None if k is None or k >= 90 else k * 10) for i, k in fact_rows)
    for hint in ("merge", "broadcast"):
        got = lookup_join(fact, dim.hint(hint), "k", "dk")
        assert got.columns == ["id", "k", "v"]
        assert sorted(tuple(r) for r in got.collect()) == expected
