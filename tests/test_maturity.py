"""The age-adjusted rates of the partial year against a direct pandas computation."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from forumlens.plans import feed_jobs


def _brute_force(tables_dir: str) -> dict:
    q = pd.read_parquet(f"{tables_dir}/questions.parquet")
    u = pd.read_parquet(f"{tables_dir}/question_updates.parquet")
    q = q[["id", "creation_date", "answer_count", "accepted_answer_id"]].drop_duplicates("id")
    max_year = int(q["creation_date"].dt.year.max())
    horizon = q["creation_date"].max()
    valid = u[u["observed_at"].notna()]
    for c in ("answer_count", "comment_count", "view_count", "favorite_count"):
        valid = valid[~(valid[c] < 0)]
    last = valid.sort_values(["observed_at", "ingested_at"]).drop_duplicates("question_id", keep="last").set_index("question_id")
    fed = q["id"].isin(last.index)
    for c in ("answer_count", "accepted_answer_id"):
        q[c] = q["id"].map(last[c]).where(fed, q[c])
    q["read_at"] = q["id"].map(last["observed_at"]).fillna(horizon)
    ref = q[q["creation_date"].dt.year < max_year].copy()
    ref["answered_final"] = (ref["answer_count"].fillna(0) > 0).astype(int)
    ref["accepted_final"] = ref["accepted_answer_id"].notna().astype(int)
    snaps = valid.merge(ref, left_on="question_id", right_on="id", suffixes=("", "_q"))
    snaps["answered_then"] = (snaps["answer_count"].fillna(0) > 0).astype(int)
    snaps["accepted_then"] = snaps["accepted_answer_id"].notna().astype(int)
    age = (snaps["observed_at"].dt.normalize() - snaps["creation_date"].dt.normalize()).dt.days
    snaps["bucket"] = np.floor(np.log2(np.maximum(age, 0) + 1)).astype(int)
    sums = snaps.groupby("bucket")[["answered_then", "answered_final", "accepted_then", "accepted_final"]].sum()
    latest = q[q["creation_date"].dt.year == max_year].copy()
    latest["answered"] = (latest["answer_count"] > 0).astype(float)
    latest.loc[latest["answer_count"].isna(), "answered"] = np.nan
    latest["accepted"] = latest["accepted_answer_id"].notna().astype(float)
    latest_age = (latest["read_at"].dt.normalize() - latest["creation_date"].dt.normalize()).dt.days
    latest["bucket"] = np.floor(np.log2(np.maximum(latest_age, 0) + 1)).astype(int)
    out = {}
    for name, v in (("answer", "answered"), ("accepted", "accepted")):
        share = latest["bucket"].map(
            lambda b: sums.loc[b, f"{v}_then"] / sums.loc[b, f"{v}_final"]
            if b in sums.index and sums.loc[b, f"{v}_final"] > 0 else np.nan
        )
        usable = share.notna() & (share > 0)
        adjusted = np.where(usable, latest[v] / share, latest[v])
        out[name] = (
            len(latest),
            float(np.nanmean(latest[v])),
            float(np.nanmean(adjusted)),
            float(latest_age.mean()),
            int((~usable).sum()),
        )
    return out


def test_adjusted_rates_match_direct_computation(spark, odd):
    got = {r["outcome"]: r for r in feed_jobs.run_partial_year_adjusted_rates(spark, odd).collect()}
    expected = _brute_force(odd)
    assert set(got) == set(expected)
    for name, (n, observed, adjusted, age, unadjusted) in expected.items():
        row = got[name]
        assert row["questions"] == n and row["unadjusted_questions"] == unadjusted
        for a, b in ((row["observed_rate"], observed), (row["adjusted_rate"], adjusted), (row["mean_age_days"], age)):
            assert math.isclose(a, b, rel_tol=1e-9)
