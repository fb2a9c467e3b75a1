"""Comparison of Spark results with DuckDB results, as multisets of rows."""

from __future__ import annotations

import math

import duckdb

TABLES = ("questions", "users", "question_updates", "tag_catalog")


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{tables_dir}/{t}.parquet')")
    res = con.execute(sql)
    return [d[0] for d in res.description], [tuple(r) for r in res.fetchall()]


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def values_equal(a, b, rel: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(got_cols, got, exp_cols, exp, rel: float = 1e-9):
    assert list(got_cols) == list(exp_cols)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    for g, e in zip(sorted(got, key=_sort_key), sorted(exp, key=_sort_key)):
        assert all(values_equal(x, y, rel) for x, y in zip(g, e)), f"{g} != {e}"


def assert_same_groups(got: dict, want: dict, rel: float = 1e-9):
    """Equal keys, and under each one rows of equal values."""
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert len(got[key]) == len(row) and all(values_equal(x, y, rel) for x, y in zip(got[key], row)), (key, got[key], row)
