"""Sliding windows whose length is no multiple of their step, around full hours."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from tickflow.operators.averages import sliding_window_avg
from tickflow.plans import jobs

MIDNIGHT, EPOCH = dt.datetime(2025, 3, 3), dt.datetime(1970, 1, 1)


@pytest.mark.parametrize("length, slide", [(5, 1), (7, 2), (150, 45)])
def test_each_tick_counts_once_in_every_window_around_it(spark, length, slide):
    ticks = [(symbol, MIDNIGHT + dt.timedelta(minutes=m, seconds=30 * (m % 2)), None if m % 11 == 0 else float(m))
             for m in range(50, 200, 3) for symbol in ("AAA", None)]
    expected = defaultdict(list)
    for symbol, ts, close in ticks:
        epoch_minutes = int((ts - EPOCH).total_seconds() // 60)
        first = epoch_minutes - epoch_minutes % slide
        while ts - EPOCH < dt.timedelta(minutes=first + length):
            expected[symbol, EPOCH + dt.timedelta(minutes=first)].append(close)
            first -= slide
    df = spark.createDataFrame([*ticks, ("AAA", None, 1.0)], "symbol string, ts timestamp_ntz, close double")
    rows = sliding_window_avg(df, f"{length} minutes", f"{slide} minutes").collect()
    assert len(rows) == len(expected)
    for row in rows:
        closes = [c for c in expected[row.symbol, row.window_start] if c is not None]
        assert row.window_end - row.window_start == dt.timedelta(minutes=length)
        assert row.avg_close == (pytest.approx(sum(closes) / len(closes)) if closes else None)


def test_ticks_of_an_hour_meet_before_they_are_spread_over_sliding_windows(spark, sf_small):
    plan = jobs.sliding_window_avg_job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    spread, gathered = plan.index("Expand"), plan.index("REPARTITION_BY_COL")
    assert spread < gathered and plan.index("Expand", gathered) > gathered
