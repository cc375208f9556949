"""Golden results on small hand-made inputs: window edges, repeats, dirty payloads, feed outcomes."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq

from pyspark.sql import functions as F

from tickflow.operators import averages, series, vendor
from tickflow.operators import ticks as tick_ops
from tickflow.streaming import queries as q
from tickflow.streaming.sinks import KeyedChangelog
from tickflow.streaming.sources import topic_file_stream
from tests import fixtures


def _day(clock: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-01-02 {clock}")


def test_window_average_edges_and_repeats(spark):
    ticks = tick_ops.parse_ticks(fixtures.tick_messages(spark))
    rows = {(r.symbol, r.window_start): r.moving_avg_close for r in averages.window_avg_close(ticks).collect()}
    assert rows == {
        ("AAPL", _day("09:30:00")): 100.0,   # start inclusive; the repeat and the late tick both count
        ("AAPL", _day("09:35:00")): 102.0,   # end exclusive
        ("TSLA", _day("09:30:00")): 250.0,
        ("TSLA", _day("09:35:00")): 247.75,
        ("GOOGL", _day("15:55:00")): 140.5,
    }


def test_series_change_colour_and_label(spark):
    ticks = tick_ops.parse_ticks(fixtures.tick_messages(spark))
    got = {r.offset: (r.price_change, r.color, r.change_label, r.position)
           for r in series.live_series_multi(ticks).collect()}
    assert got[1] == (None, None, None, 0)
    assert got[2] == (1.5, "green", "$+1.50", 1)
    assert got[3] == (0.0, "red", "$+0.00", 2)        # a repeat is a zero change, shown red
    assert got[4] == (-2.5, "red", "$-2.50", 3)
    assert got[6] == (-2.25, "red", "$-2.25", 1)
    assert got[9] == (-4.0, "red", "$-4.00", 5)


def test_single_series_ignores_symbol(spark):
    ticks = tick_ops.parse_ticks(fixtures.tick_messages(spark))
    got = {r.offset: (r.price_change, r.series_label) for r in series.live_series_single(ticks).collect()}
    assert got[0] == (None, "TSLA")
    assert got[1] == (-150.0, "TSLA")
    assert got[6] == (145.75, "TSLA")
    assert got[9] == (-43.0, "TSLA")


def test_board_rank_price_and_title(spark):
    ticks = tick_ops.parse_ticks(fixtures.tick_messages(spark))
    board = {r.symbol: (r.symbol_rank, r.current_price, r.title) for r in series.live_board_multi(ticks).collect()}
    assert board == {
        "TSLA": (1, 247.75, "Real-Time Prices: TSLA ($247.75)"),
        "AAPL": (2, 98.0, "Real-Time Prices: AAPL ($98.00)"),   # last to arrive, not latest bar time
        "GOOGL": (3, 141.0, "Real-Time Prices: GOOGL ($141.00)"),
    }


def test_late_tick_is_flagged(spark):
    ticks = tick_ops.parse_ticks(fixtures.tick_messages(spark))
    late = [(r.offset, r.lateness_seconds) for r in series.late_ticks(ticks).collect()]
    assert late == [(9, 180)]           # 09:32:00 arrives after 09:35:00


def test_dirty_payloads_parse_to_nulls(spark):
    ticks = {r.offset: (r.symbol, r.ts, r.close) for r in tick_ops.parse_ticks(fixtures.dirty_messages(spark)).collect()}
    t = _day("09:30:00")
    assert len(ticks) == 11
    assert ticks[0] == ("AAPL", t, 100.0)
    assert ticks[1] == ("AAPL", t, 102.0)
    assert ticks[2] == ("AAPL", t, None)
    assert ticks[3] == ("AAPL", t, None)
    assert ticks[4] == (None, None, None)      # a bare NaN voids the message
    assert ticks[5] == (None, t, 5.0)
    assert ticks[6] == ("AAPL", None, 7.0)
    assert ticks[7] == (None, None, None)
    assert ticks[8] == (None, None, None)
    assert ticks[10] == ("AMZN", t, None)      # a quoted NaN is not a number


def test_dirty_payload_windows_and_quarantine(spark):
    messages = fixtures.dirty_messages(spark)
    windows = {r.symbol: r.moving_avg_close
               for r in averages.window_avg_close(tick_ops.parse_ticks(messages)).collect()}
    assert windows == {"AAPL": 101.0, None: 5.0, "TSLA": None, "AMZN": None}
    reasons = {r.offset: r.reason for r in tick_ops.message_quarantine(messages).collect()}
    assert reasons == {2: "bad_close", 3: "bad_close", 4: "bad_json", 5: "no_symbol", 6: "bad_timestamp",
                       7: "bad_json", 8: "no_value", 9: "bad_close", 10: "bad_close"}


def test_feed_outcomes(spark):
    bars, watch = fixtures.vendor_bars(spark), fixtures.watchlist(spark)
    status = {r.symbol: r.status for r in vendor.feed_status(watch, bars).collect()}
    assert status == {"AAPL": "sent", "TSLA": "sent", "GOOGL": "error", "AMZN": "no_data"}
    assert [r.symbol for r in vendor.watchlist_missing(watch, bars).collect()] == ["AMZN"]
    published = {r.symbol: (r.ts, r.close, r.volume) for r in vendor.feed_cycle_messages(watch, bars).collect()}
    assert published == {"AAPL": (_day("09:31:00"), 101.5, 800),
                         "TSLA": (dt.datetime(2023, 12, 29, 15, 59), 250.0, 0)}
    kept = {r.row_id for r in vendor.latest_session_bars(vendor.bar_records(bars)).collect()}
    assert kept == {2, 3, 4, 5, 6}       # only AAPL's December bar goes; TSLA keeps its own last day


def test_feed_publishes_nothing_without_bars(spark):
    bars, watch = fixtures.vendor_bars(spark).limit(0), fixtures.watchlist(spark)
    assert vendor.feed_cycle_messages(watch, bars).count() == 0
    assert {r.status for r in vendor.feed_status(watch, bars).collect()} == {"no_data"}


def test_published_message_parses_back(spark):
    bars, watch = fixtures.vendor_bars(spark), fixtures.watchlist(spark)
    msgs = vendor.feed_cycle_messages(watch, bars).select(
        F.lit("stock_prices").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
        "key", "value")
    parsed = {r.symbol: (r.ts, r.open, r.high, r.low, r.close, r.volume)
              for r in tick_ops.parse_bars(msgs).collect()}
    assert parsed["AAPL"] == (_day("09:31:00"), 100.0, 102.0, 99.75, 101.5, 800)


def _land_batches(spark, root):
    landing = os.path.join(root, "topic")
    os.makedirs(landing)
    for batch in sorted({b for b, *_ in fixtures.TICKS_SMALL}):
        rows = [r for r in fixtures.TICKS_SMALL if r[0] == batch]
        path = os.path.join(landing, f"batch-{batch}.parquet")
        pq.write_table(fixtures.tick_messages(spark, rows).toArrow(), path)
        os.utime(path, (1_700_000_000 + batch * 10,) * 2)
    return landing


def test_stream_without_watermark_revises_old_window(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = _land_batches(spark, root)
    table = os.path.join(root, "avg")
    q.start_window_avg(topic_file_stream(spark, landing, max_files_per_trigger=1), table,
                       os.path.join(root, "cp"))
    rows = {(r.symbol, r.window_start): r.moving_avg_close
            for r in KeyedChangelog(table, ["symbol", "window_start"]).read(spark).collect()}
    assert rows[("AAPL", _day("09:30:00"))] == 100.0


def test_stream_with_watermark_drops_late_tick(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = _land_batches(spark, root)
    table = os.path.join(root, "avg")
    q.start_window_avg(topic_file_stream(spark, landing, max_files_per_trigger=1), table,
                       os.path.join(root, "cp"), watermark="10 minutes")
    rows = {(r.symbol, r.window_start): r.moving_avg_close
            for r in KeyedChangelog(table, ["symbol", "window_start"]).read(spark).collect()}
    assert rows[("AAPL", _day("09:30:00"))] == 100.5
    assert rows[("GOOGL", _day("15:55:00"))] == 140.5


def test_small_series_helpers(spark):
    ticks = tick_ops.parse_ticks(fixtures.tick_messages(spark))
    assert series.filter_symbol(ticks, "GOOGL").count() == 2
    assert series.filter_symbol(ticks, "googl").count() == 0
    prices = {r.symbol: r.current_price for r in series.current_price(ticks).collect()}
    assert prices == {"TSLA": 247.75, "AAPL": 98.0, "GOOGL": 141.0}
    assert [r.symbol for r in series.distinct_symbols(ticks).collect()] == ["TSLA", "AAPL", "GOOGL"]
    assert series.symbol_count(ticks).first()[0] == 3
    first_batch = ticks.where(F.col("offset") < 3)
    new = series.new_symbols(ticks, fixtures.BASE_ARRIVAL + dt.timedelta(seconds=3),
                             fixtures.BASE_ARRIVAL + dt.timedelta(seconds=8))
    assert [r.symbol for r in new.collect()] == ["GOOGL"]
    assert series.append_series(first_batch, first_batch).count() == 6


def test_latest_bar_and_watchlist_bars(spark):
    records = vendor.bar_records(fixtures.vendor_bars(spark))
    watched = vendor.watchlist_bars(records, fixtures.watchlist(spark))
    assert {r.symbol for r in watched.collect()} == {"AAPL", "TSLA", "GOOGL"}
    newest = {r.symbol: r.ts for r in vendor.latest_bar(watched).collect()}
    assert newest["AAPL"] == _day("09:31:00")
