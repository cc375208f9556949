"""Recursive indicators against direct sequential computations in pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tickflow.plans import jobs
from tests.support import assert_same_rows


def _ewm(values, alpha, init=None):
    out, state = [], None
    for i, x in enumerate(values):
        state = (x if init is None else init) if i == 0 else alpha * x + (1 - alpha) * state
        out.append(state)
    return out


def test_ewma_close_matches_sequential_scan(spark, sf_small):
    ticks = jobs.parse_ticks_job(spark, sf_small).toPandas()
    ticks = ticks[ticks.symbol.notna() & ticks.close.notna()].sort_values(["arrived_at", "partition", "offset"])
    ticks["ewma"] = ticks.groupby("symbol")["close"].transform(lambda s: pd.Series(_ewm(s.tolist(), 0.2), index=s.index))
    actual = jobs.ewma_close_job(spark, sf_small).toPandas()
    assert_same_rows(actual, ticks[["partition", "offset", "symbol", "ewma"]], ["partition", "offset"], rel=1e-9)


def test_macd_matches_sequential_scan(spark, sf_small):
    bars = jobs.minute_bars_from_trades_job(spark, sf_small).toPandas().sort_values(["symbol", "bar_ts"])
    rows = []
    for sym, g in bars.groupby("symbol"):
        c = g.close.tolist()
        fast, slow = _ewm(c, 2 / 13), _ewm(c, 2 / 27)
        m = [f - s for f, s in zip(fast, slow)]
        sig = _ewm(m, 2 / 10)
        rows += [(sym, t, a, b, a - b) for t, a, b in zip(g.bar_ts, m, sig)]
    expected = pd.DataFrame(rows, columns=["symbol", "bar_ts", "macd", "signal", "histogram"])
    actual = jobs.macd_job(spark, sf_small).toPandas()
    assert_same_rows(actual, expected, ["symbol", "bar_ts"], rel=1e-7, abs_=1e-9)


def test_rsi_matches_sequential_definition(spark, sf_small):
    bars = jobs.minute_bars_from_trades_job(spark, sf_small).toPandas().sort_values(["symbol", "bar_ts"])
    n = 14
    rows = []
    for sym, g in bars.groupby("symbol"):
        c = np.array(g.close.tolist())
        ch = np.diff(c)
        gains, losses = np.maximum(ch, 0), np.maximum(-ch, 0)
        out = [None] * len(c)
        if len(ch) >= n:
            ag, al = gains[:n].mean(), losses[:n].mean()
            for i in range(n, len(c)):
                if i > n:
                    ag = (ag * (n - 1) + gains[i - 1]) / n
                    al = (al * (n - 1) + losses[i - 1]) / n
                out[i] = 50.0 if ag == 0 and al == 0 else 100.0 if al == 0 else 100 - 100 / (1 + ag / al)
        rows += list(zip([sym] * len(c), g.bar_ts, out))
    expected = pd.DataFrame(rows, columns=["symbol", "bar_ts", "rsi"])
    actual = jobs.rsi_14_job(spark, sf_small).toPandas()
    assert_same_rows(actual, expected, ["symbol", "bar_ts"], rel=1e-7, abs_=1e-7)
