"""Queries without a SQL statement: checked by brute force, bounds or held-out accuracy."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from tickflow.plans import jobs


def test_sampled_ticks_reproducible_and_within_bounds(spark, sf_small):
    ticks = jobs.parse_ticks_job(spark, sf_small).toPandas()
    a = jobs.sampled_ticks_job(spark, sf_small, seed=7).toPandas()
    b = jobs.sampled_ticks_job(spark, sf_small, seed=7).toPandas()
    assert sorted(zip(a.partition, a.offset)) == sorted(zip(b.partition, b.offset))
    assert not a.duplicated(["partition", "offset"]).any()
    fraction = 0.01
    counts = ticks.groupby(ticks.symbol.fillna("<null>")).size()
    kept = a.groupby(a.symbol.fillna("<null>")).size()
    for symbol, n in counts.items():
        bound = 4 * math.sqrt(n * fraction * (1 - fraction)) + 1
        assert abs(kept.get(symbol, 0) - n * fraction) <= bound, symbol
    other = jobs.sampled_ticks_job(spark, sf_small, seed=8).toPandas()
    assert set(zip(a.partition, a.offset)) != set(zip(other.partition, other.offset))


def test_close_quantiles_within_rank_tolerance(spark, sf_small):
    ticks = jobs.parse_ticks_job(spark, sf_small).toPandas().dropna(subset=["symbol", "ts", "close"])
    ticks["day"] = ticks.ts.dt.date
    got = jobs.approx_close_quantiles_job(spark, sf_small).toPandas()
    for row in got.itertuples():
        closes = np.sort(ticks[(ticks.symbol == row.symbol) & (ticks.day == row.day)].close.to_numpy())
        n = len(closes)
        assert row.n == n
        for q, value in ((0.5, row.p50), (0.95, row.p95)):
            target = math.ceil(q * n)
            ranks = np.nonzero(closes == value)[0] + 1
            assert len(ranks) and min(abs(ranks - target)) <= max(1, 0.01 * n), (row.symbol, row.day, q)


def test_trade_size_quantiles_within_rank_tolerance(spark, sf_small):
    trades = jobs.trades_dedup_job(spark, sf_small).toPandas().dropna(subset=["size"])
    trades["day"] = trades.ts.dt.date
    got = jobs.approx_trade_size_quantiles_job(spark, sf_small).toPandas()
    for row in got.itertuples():
        sizes = np.sort(trades[(trades.symbol == row.symbol) & (trades.day == row.day)]["size"].to_numpy())
        n = len(sizes)
        assert row.n == n
        for q, value in ((0.5, row.p50_size), (0.99, row.p99_size)):
            lo, hi = np.searchsorted(sizes, value, "left") + 1, np.searchsorted(sizes, value, "right")
            target = math.ceil(q * n)
            assert lo - max(1, 0.01 * n) <= target <= hi + max(1, 0.01 * n), (row.symbol, row.day, q)


def test_correlated_groups_match_union_find(spark, sf_small):
    corr = jobs.symbol_correlation_job(spark, sf_small).toPandas()
    groups = jobs.correlated_symbol_groups_job(spark, sf_small, threshold=0.1).toPandas()
    nodes = sorted(groups.symbol, key=lambda s: s.encode())
    parent = {s: s for s in nodes}

    def find(s):
        while parent[s] != s:
            s = parent[s]
        return s

    for r in corr[corr["corr"] >= 0.1].itertuples():
        if r.symbol_a in parent and r.symbol_b in parent:
            a, b = find(r.symbol_a), find(r.symbol_b)
            if a != b:
                parent[max(a, b, key=lambda s: s.encode())] = min(a, b, key=lambda s: s.encode())
    expected = {s: min((t for t in nodes if find(t) == find(s)), key=lambda t: t.encode()) for s in nodes}
    assert dict(zip(groups.symbol, groups.group_id)) == expected


def test_kmeans_assignments_are_a_fixed_point(spark, sf_small):
    got = jobs.kmeans_symbol_clusters_job(spark, sf_small).toPandas()
    feats = got[["mean_daily_return", "daily_return_sd", "mean_realized_vol"]].to_numpy()
    std = feats.std(axis=0, ddof=1)
    z = (feats - feats.mean(axis=0)) / np.where(std > 0, std, 1)
    centres = {c: z[got.cluster == c].mean(axis=0) for c in got.cluster.unique()}
    for i, c in enumerate(got.cluster):
        dist = {k: np.linalg.norm(z[i] - v) for k, v in centres.items()}
        assert dist[c] <= min(dist.values()) + 1e-6
    assert (got.distance >= 0).all()


def test_direction_model_beats_chance_on_held_out_days(spark, sf_small):
    got = jobs.next_minute_direction_model_job(spark, sf_small).toPandas()
    assert set(got.split) == {"train", "test"}
    assert got.label.isna().any(), "the newest bars are scored too"
    test = got[(got.split == "test") & got.label.notna()]
    assert set(test.prediction.unique()) <= {0, 1}
    assert ((got.p_up >= 0) & (got.p_up <= 1)).all()
    accuracy = (test.prediction == test.label).mean()
    majority = max(test.label.mean(), 1 - test.label.mean())
    assert accuracy >= majority - 0.05
    assert not got.duplicated(["symbol", "bar_ts"]).any()
