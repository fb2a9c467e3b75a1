"""Graph components against union-find, the model against a direct solve, sketches."""

from __future__ import annotations

import random

import duckdb
import numpy as np
from pyspark.sql import functions as F

from forumlens.operators import approx, components, model


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        ru, rv = find(u), find(v)
        if ru != rv:
            parent[max(ru, rv)] = min(ru, rv)
    nodes = {n for e in edges for n in e}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]
    star = [("hub", f"s{i:02d}") for i in range(30)]
    noise = [(f"r{rng.randint(0, 60)}", f"r{rng.randint(0, 60)}") for _ in range(50)]
    pairs = [(min(u, v), max(u, v)) for u, v in chain + star + noise if u != v]
    df = spark.createDataFrame([(u, v, 60) for u, v in pairs], "t1 string, t2 string, questions bigint")
    got = {r["tag"]: (r["component"], r["component_size"]) for r in components.tag_pair_components(df, 50).collect()}
    assert got == union_find(pairs)


def test_components_respect_floor(spark):
    df = spark.createDataFrame([("a", "b", 50), ("b", "c", 49)], "t1 string, t2 string, questions bigint")
    got = {r["tag"]: r["component"] for r in components.tag_pair_components(df, 50).collect()}
    assert got == {"a": "a", "b": "a"}


def _newton(x, y, reg):
    n, k = x.shape
    w = np.zeros(k + 1)
    xa = np.hstack([np.ones((n, 1)), x])
    pen = np.eye(k + 1) * reg
    pen[0, 0] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-xa @ w))
        grad = xa.T @ (p - y) / n + pen @ w
        hess = (xa.T * (p * (1 - p))) @ xa / n + pen
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.abs(step).max() < 1e-13:
            break
    return w


def test_model_matches_direct_solve(spark):
    rng = np.random.default_rng(11)
    n = 600
    cols = {f: rng.integers(0, 50, n) for f in model.MODEL_FEATURES}
    cols["has_code"] = rng.integers(0, 2, n)
    cols["has_registered_owner"] = np.ones(n, dtype=int)  # a constant feature
    logit = 0.04 * cols["title_len"] - 0.8 + 1.2 * cols["has_code"]
    accepted = rng.random(n) < 1 / (1 + np.exp(-logit))
    rows = [
        (i, bool(accepted[i]), *[int(cols[f][i]) for f in model.MODEL_FEATURES]) for i in range(n)
    ]
    rows.append((n, True, *([None] * len(model.MODEL_FEATURES))))  # dropped from the fit
    schema = "id bigint, got_accepted boolean, " + ", ".join(f"{f} bigint" for f in model.MODEL_FEATURES)
    df = spark.createDataFrame(rows, schema)
    fitted = model.fit_accept_model(df)
    x = np.column_stack([cols[f] for f in model.MODEL_FEATURES]).astype(float)
    std = x.std(axis=0)
    z = np.where(std > 0, (x - x.mean(axis=0)) / np.where(std > 0, std, 1), 0.0)
    w = _newton(z, accepted.astype(float), model.REG)
    assert abs(fitted.intercept - w[0]) <= max(1e-4, 1e-3 * abs(w[0]))
    for f, expected in zip(model.MODEL_FEATURES, w[1:]):
        assert abs(fitted.weights[f] - expected) <= max(1e-4, 1e-3 * abs(expected)), f
    assert fitted.weights["has_registered_owner"] == 0.0
    scores = {r["id"]: r["p_accepted"] for r in model.accept_probability_scores(df, fitted).collect()}
    assert scores[n] is None
    direct = 1 / (1 + np.exp(-(w[0] + z @ w[1:])))
    assert max(abs(scores[i] - direct[i]) for i in range(n)) < 1e-3


def test_sketches_within_bounds(spark, odd):
    q = spark.read.parquet(f"{odd}/questions.parquet")
    con = duckdb.connect()
    con.execute(f"create view questions as select * from read_parquet('{odd}/questions.parquet')")
    exact = dict(con.execute(
        "with q as (select distinct id, tags, owner_user_id from questions where tags is not null "
        "and year(creation_date) = (select max(year(creation_date)) from questions)), "
        "t as (select distinct id, owner_user_id, unnest(string_split(tags, '|')) as label from q) "
        "select label, count(distinct owner_user_id) from t group by label having count(*) >= 5"
    ).fetchall())
    got = {r["label"]: r for r in approx.approx_distinct_askers_per_tag(q, min_questions=5, max_year=None).collect()}
    assert got.keys() == exact.keys() and len(got) > 1
    for label, row in got.items():
        assert row["distinct_askers"] <= row["questions"]
        assert abs(row["distinct_askers"] - exact[label]) <= 1 + 0.05 * exact[label]
    for r in approx.approx_view_quantiles_by_year(q).collect():
        values = sorted(
            v for (v,) in con.execute(
                f"select view_count from (select distinct id, view_count, year(creation_date) y from questions) "
                f"where y = {r['yr']} and view_count is not null"
            ).fetchall()
        )
        n = len(values)
        assert r["questions"] == n and r["p50"] <= r["p90"] <= r["p99"]
        for qv, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            exact_rank = next(i for i, x in enumerate(values, 1) if i >= qv * n)
            ranks = [i for i, x in enumerate(values, 1) if x == v]
            assert ranks and min(abs(i - exact_rank) for i in ranks) <= 0.01 * n + 1
