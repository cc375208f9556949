"""Ordered scans give the same rows however small their chunks are, and crowded times are split."""

from __future__ import annotations

import datetime as dt

import pytest

from tickflow.operators import analytics, order
from tickflow.plans import jobs
from tests.support import assert_same_rows

JOBS = [
    (jobs.rolling_avg_last_n_job, ["partition", "offset"]),
    (jobs.live_series_multi_job, ["partition", "offset"]),
    (jobs.live_series_single_job, ["partition", "offset"]),
    (jobs.late_ticks_job, ["partition", "offset"]),
    (jobs.ewma_close_job, ["partition", "offset"]),
    (jobs.session_vwap_running_job, ["trade_id"]),
    (jobs.trades_asof_vendor_bar_job, ["trade_id"]),
]


@pytest.mark.parametrize("job, keys", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_chunk_size_does_not_change_results(spark, sf_small, monkeypatch, job, keys):
    whole = job(spark, sf_small).toPandas()
    monkeypatch.setattr(order, "CHUNK_ROWS", 40)
    assert_same_rows(job(spark, sf_small).toPandas(), whole, keys)


def test_a_crowded_hour_is_split(spark, monkeypatch):
    monkeypatch.setattr(order, "CHUNK_ROWS", 100)
    start = dt.datetime(2025, 3, 3, 15, 0)
    rows = [("HOT", start + dt.timedelta(seconds=i // 2)) for i in range(1000)] + [("CALM", start)]
    chunked = order.with_chunk(spark.createDataFrame(rows, "symbol string, arrived_at timestamp"), ["symbol"])
    sizes = {(r["symbol"], r[order.CHUNK]): r["count"] for r in chunked.groupBy("symbol", order.CHUNK).count().collect()}
    assert sizes == {("CALM", 0): 1} | {("HOT", k): 100 for k in range(10)}


def test_correlation_in_blocks_of_symbols(spark, sf_small, monkeypatch):
    whole = jobs.symbol_correlation_job(spark, sf_small).toPandas()
    monkeypatch.setattr(analytics, "SYMBOL_BLOCK", 9)
    assert len(whole) > 9
    assert_same_rows(jobs.symbol_correlation_job(spark, sf_small).toPandas(), whole, ["symbol_a", "symbol_b"])
