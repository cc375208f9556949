"""Physical plan checks: pushdown, pruning, hash aggregation and no Python on the hot path."""

from __future__ import annotations

import datetime as dt

from tickflow.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bar_records_pushes_symbol_and_date_filters(spark, sf_small):
    df = jobs.bar_records_job(spark, sf_small, symbols=["QZV", "XJQ"],
                              start=dt.date(2025, 3, 10), end=dt.date(2025, 3, 12))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(symbol), In(symbol" in plan or "In(symbol, [QZV,XJQ])" in plan
    assert "GreaterThanOrEqual(ts" in plan and "LessThan(ts" in plan


def test_tick_parse_reads_only_needed_columns(spark, sf_small):
    plan = _plan(jobs.window_avg_close_job(spark, sf_small))
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,timestamp:timestamp,value:binary>" in plan
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,stock_prices)]" in plan


def test_flagship_uses_hash_aggregates_and_no_python(spark, sf_small):
    plan = _plan(jobs.window_avg_close_job(spark, sf_small))
    assert "SortAggregate" not in plan
    assert plan.count("Exchange hashpartitioning") == 2      # one per message dedup, one per window
    assert "Python" not in plan


def test_trade_bars_stay_hash_aggregates(spark, sf_small):
    for job in (jobs.minute_bars_from_trades_job, jobs.daily_ohlcv_job, jobs.trades_dedup_job,
                jobs.session_open_close_job, jobs.vendor_bars_curate_job):
        plan = _plan(job(spark, sf_small))
        assert "SortAggregate" not in plan, job.__name__
        assert "Python" not in plan, job.__name__


def test_series_scans_never_sort_by_symbol_alone(spark, sf_small):
    plan = _plan(jobs.live_series_multi_job(spark, sf_small))
    assert "Python" not in plan
    # Every window over ticks is partitioned by the chunk as well as the symbol.
    # The one window per symbol runs over row counts per second, from which the chunks are cut.
    for line in plan.splitlines():
        if line.strip().startswith("+- Window") or line.strip().startswith("Window ["):
            if "symbol" in line and "_chunk" not in line and "Window [sum(_rows#" not in line:
                raise AssertionError(line)


def test_partitioned_bar_history_prunes_dates(spark, sf_small, tmp_path):
    from tickflow.operators import vendor
    from tickflow.sources.tables import read_vendor_bars, table_path

    path = str(tmp_path / "bars")
    vendor.write_bar_history(read_vendor_bars(spark, table_path(sf_small, "vendor_bars")), path)
    landed = spark.read.parquet(path)
    chosen = vendor.bar_records(landed, ["QZV"], dt.date(2025, 3, 10), dt.date(2025, 3, 11))
    plan = _plan(chosen)
    assert "PartitionFilters: [isnotnull(bar_date" in plan
    full = vendor.bar_records(read_vendor_bars(spark, table_path(sf_small, "vendor_bars")),
                              ["QZV"], dt.date(2025, 3, 10), dt.date(2025, 3, 11))
    assert sorted(r.row_id for r in chosen.collect()) == sorted(r.row_id for r in full.collect())


def test_feed_gap_alerts_prunes_scans_and_broadcasts_only_the_watchlist(spark, sf_small):
    plan = _plan(jobs.feed_gap_alerts_job(spark, sf_small))
    assert "ReadSchema: struct<symbol:string,ts:timestamp_ntz,price:double>" in plan
    assert "PushedFilters: [IsNotNull(price), IsNotNull(symbol), IsNotNull(ts)]" in plan
    assert "SortAggregate" not in plan and "Python" not in plan
    # The only broadcast sides are the deduplicated watchlist (one per source).
    assert plan.count("BroadcastExchange") == 2
    for line in plan.splitlines():
        if line.strip().startswith("+- Window") or line.strip().startswith("Window ["):
            assert "symbol" in line and "day" in line, line


def test_filters_on_parsed_fields_do_not_parse_again(spark, sf_small):
    for job in (jobs.feed_gap_alerts_job, jobs.watchlist_coverage_daily_job, jobs.late_ticks_job):
        for line in _plan(job(spark, sf_small)).splitlines():
            assert "Filter" not in line or "_payload" not in line, f"{job.__name__}: {line}"


def test_validating_vendor_bars_does_not_read_their_numbers_again(spark, sf_small):
    for job in (jobs.daily_bars_from_vendor_job, jobs.feed_vs_vendor_reconcile_job):
        for line in _plan(job(spark, sf_small)).splitlines():
            assert "Filter" not in line or "RLIKE" not in line, f"{job.__name__}: {line}"


def test_only_bars_of_watched_symbols_are_curated_for_coverage(spark, sf_small):
    plan = _plan(jobs.watchlist_coverage_daily_job(spark, sf_small)).splitlines()
    distinct = max(k for k, line in enumerate(plan) if "HashAggregate" in line and "row_id" in line)
    scan = next(k for k, line in enumerate(plan) if "FileScan" in line and "row_id" in line)
    assert any("LeftSemi" in line for line in plan[distinct:scan])


def test_series_are_put_in_order_once(spark, sf_small):
    plan = _plan(jobs.live_series_multi_job(spark, sf_small))
    ordered = [line for line in plan.splitlines() if "Window [" in line and "row_number" in line]
    assert len(ordered) == 1 and "WindowGroupLimit" not in plan
