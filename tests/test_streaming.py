"""Streaming queries equal their batch definitions, whatever the micro-batch cuts.

Each test lands a table as several files (in arrival order, with increasing
modification times), runs the stream one file per micro-batch, and compares
the final sink with the batch job.  Restart tests stop after part of the
input, land the rest, and resume from the same checkpoint.
"""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tickflow.operators import averages, reconcile, series, trades as trade_ops, vendor
from tickflow.operators import ticks as tick_ops
from tickflow.plans import jobs, streaming_jobs
from tickflow.sources.tables import read_messages, read_trades, read_vendor_bars, table_path
from tickflow.streaming import queries as q
from tickflow.streaming.lateness import DroppedRows
from tickflow.streaming.sinks import BatchFolderSink, KeyedChangelog
from tickflow.streaming.sources import topic_file_stream, trade_file_stream, vendor_bar_file_stream
from tests import fixtures
from tests.support import assert_same_rows

PARTS = 4


def _land(table, sort_cols, folder, parts=PARTS, start=0, stop=None):
    """Write rows sorted by ``sort_cols`` as ``parts`` files; files [start, stop) are landed."""
    frame = table.to_pandas().sort_values(sort_cols, kind="mergesort").reset_index(drop=True)
    os.makedirs(folder, exist_ok=True)
    size = -(-len(frame) // parts)
    stop = parts if stop is None else stop
    for i in range(start, stop):
        piece = frame.iloc[i * size:(i + 1) * size]
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(pa.Table.from_pandas(piece, schema=table.schema, preserve_index=False), path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
    return folder


@pytest.fixture(scope="module")
def messages_table(sf_small):
    return pq.read_table(table_path(sf_small, "messages"))


def _run_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_window_avg_stream_equals_batch_and_resumes(spark, sf_small, messages_table):
    run = _run_dir()
    landing = os.path.join(run, "topic")
    table, checkpoint = os.path.join(run, "table"), os.path.join(run, "cp")
    order = ["timestamp", "partition", "offset"]
    _land(messages_table, order, landing, start=0, stop=2)
    q.start_window_avg(topic_file_stream(spark, landing, max_files_per_trigger=1), table, checkpoint)
    _land(messages_table, order, landing, start=2, stop=PARTS)
    q.start_window_avg(topic_file_stream(spark, landing, max_files_per_trigger=1), table, checkpoint)
    actual = KeyedChangelog(table, ["symbol", "window_start"]).read(spark).toPandas()
    expected = averages.window_avg_close(tick_ops.parse_ticks(read_messages(spark, table_path(sf_small, "messages")))).toPandas()
    assert_same_rows(actual, expected, ["symbol", "window_start"])


def test_live_series_stream_equals_batch(spark, sf_small, messages_table):
    run = _run_dir()
    landing = _land(messages_table, ["timestamp", "partition", "offset"], os.path.join(run, "topic"))
    path = os.path.join(run, "series")
    q.start_live_series(topic_file_stream(spark, landing, max_files_per_trigger=1), path,
                        os.path.join(run, "state"), os.path.join(run, "cp"))
    actual = BatchFolderSink(path).read(spark).drop("_batch").toPandas()
    expected = series.live_series_multi(tick_ops.parse_ticks(read_messages(spark, table_path(sf_small, "messages")))).toPandas()
    assert_same_rows(actual, expected, ["partition", "offset"])


def test_late_ticks_stream_equals_batch(spark, sf_small, messages_table):
    run = _run_dir()
    landing = _land(messages_table, ["timestamp", "partition", "offset"], os.path.join(run, "topic"))
    path = os.path.join(run, "late")
    q.start_late_ticks(topic_file_stream(spark, landing, max_files_per_trigger=1), path,
                       os.path.join(run, "state"), os.path.join(run, "cp"))
    actual = BatchFolderSink(path).read(spark).drop("_batch").toPandas()
    expected = series.late_ticks(tick_ops.parse_ticks(read_messages(spark, table_path(sf_small, "messages")))).toPandas()
    assert_same_rows(actual, expected, ["partition", "offset"])


def test_bars_upsert_stream_ignores_batch_cuts(spark, sf_small, messages_table):
    run = _run_dir()
    # Land in an order unrelated to arrival: the winner is still the last arrival.
    landing = _land(messages_table, ["offset", "partition"], os.path.join(run, "topic"))
    table = os.path.join(run, "bars")
    q.start_bars_upsert(topic_file_stream(spark, landing, max_files_per_trigger=1), table, os.path.join(run, "cp"))
    actual = q.topic_bar_table(table).read(spark).drop("arrived_at").toPandas()
    expected = reconcile.bars_from_messages_upsert(
        tick_ops.parse_bars(read_messages(spark, table_path(sf_small, "messages")))).toPandas()
    assert_same_rows(actual, expected, ["symbol", "ts"])


def test_message_quarantine_stream_writes_each_message_once(spark, sf_small, messages_table):
    run = _run_dir()
    landing = _land(messages_table, ["timestamp", "partition", "offset"], os.path.join(run, "topic"))
    bad = os.path.join(run, "bad")
    q.start_message_quarantine(topic_file_stream(spark, landing, max_files_per_trigger=1),
                               os.path.join(run, "good"), bad, os.path.join(run, "cp"))
    actual = BatchFolderSink(bad).read(spark).drop("_batch").toPandas()
    expected = tick_ops.message_quarantine(read_messages(spark, table_path(sf_small, "messages"))).toPandas()
    assert_same_rows(actual, expected, ["partition", "offset"])


def test_trade_streams_equal_batch(spark, sf_small):
    trades = pq.read_table(table_path(sf_small, "trades"))
    run = _run_dir()
    # File order is trade_id order, so late-reported trades arrive in later files.
    landing = _land(trades, ["trade_id"], os.path.join(run, "trades"))
    bars_table, dedup_path = os.path.join(run, "bars"), os.path.join(run, "dedup")
    q.start_minute_bars(trade_file_stream(spark, landing, 1), bars_table, os.path.join(run, "cp1"))
    q.start_trades_dedup(trade_file_stream(spark, landing, 1), dedup_path, os.path.join(run, "cp2"))
    batch_trades = read_trades(spark, table_path(sf_small, "trades"))
    assert_same_rows(KeyedChangelog(bars_table, ["symbol", "bar_ts"]).read(spark).toPandas(),
                     trade_ops.minute_bars_from_trades(batch_trades).toPandas(), ["symbol", "bar_ts"])
    assert_same_rows(spark.read.parquet(dedup_path).toPandas(),
                     trade_ops.trades_dedup(batch_trades).toPandas(), ["trade_id"])


def test_vendor_curate_stream_handles_out_of_order_files(spark, sf_small):
    bars = pq.read_table(table_path(sf_small, "vendor_bars"))
    run = _run_dir()
    # Newest fetches land first: an older row_id must never replace a newer one.
    frame_sorted = ["fetched_at"]
    landing = os.path.join(run, "landing")
    pieces = bars.to_pandas().sort_values(frame_sorted, ascending=False)
    table = pa.Table.from_pandas(pieces, schema=bars.schema, preserve_index=False)
    _land(table, ["symbol"], landing)
    curated = os.path.join(run, "curated")
    q.start_vendor_bars_curate(vendor_bar_file_stream(spark, landing, 1), curated,
                               os.path.join(run, "quarantine"), os.path.join(run, "cp"))
    expected = vendor.vendor_bars_curate(vendor.bar_records(read_vendor_bars(spark, table_path(sf_small, "vendor_bars"))))
    assert_same_rows(q.curated_bar_table(curated).read(spark).toPandas(), expected.toPandas(), ["symbol", "ts"])


def test_live_series_resumes_after_stop_without_loss_or_repeat(spark, sf_small, messages_table):
    run = _run_dir()
    landing = os.path.join(run, "topic")
    order = ["timestamp", "partition", "offset"]
    path, state, checkpoint = os.path.join(run, "series"), os.path.join(run, "state"), os.path.join(run, "cp")
    _land(messages_table, order, landing, start=0, stop=1)
    q.start_live_series(topic_file_stream(spark, landing, max_files_per_trigger=1), path, state, checkpoint)
    _land(messages_table, order, landing, start=1, stop=PARTS)
    q.start_live_series(topic_file_stream(spark, landing, max_files_per_trigger=1), path, state, checkpoint)
    actual = BatchFolderSink(path).read(spark).drop("_batch").toPandas()
    assert not actual.duplicated(["partition", "offset"]).any()
    expected = series.live_series_multi(
        tick_ops.parse_ticks(read_messages(spark, table_path(sf_small, "messages")))).toPandas()
    assert_same_rows(actual, expected, ["partition", "offset"])


def test_single_series_stream_equals_batch(spark, sf_small, messages_table):
    run = _run_dir()
    landing = _land(messages_table, ["timestamp", "partition", "offset"], os.path.join(run, "topic"))
    path = os.path.join(run, "series")
    q.start_live_series(topic_file_stream(spark, landing, max_files_per_trigger=1), path,
                        os.path.join(run, "state"), os.path.join(run, "cp"), by_symbol=False)
    actual = BatchFolderSink(path).read(spark).drop("_batch").toPandas()
    expected = series.live_series_single(
        tick_ops.parse_ticks(read_messages(spark, table_path(sf_small, "messages")))).toPandas()
    cols = ["partition", "offset", "arrived_at", "ts", "close", "position", "time_label",
            "price_change", "color", "change_label"]
    assert_same_rows(actual, expected, ["partition", "offset"], columns=cols)


def test_single_series_is_labelled_with_the_first_symbol(spark, sf_small):
    actual = streaming_jobs.live_series_single_job(spark, sf_small)
    expected = jobs.live_series_single_job(spark, sf_small)
    assert actual.columns == expected.columns
    assert_same_rows(actual.toPandas(), expected.toPandas(), ["partition", "offset"])


def test_board_and_alert_streams_equal_batch_across_a_restart(spark, sf_small, messages_table):
    run = _run_dir()
    landing, order = os.path.join(run, "topic"), ["timestamp", "partition", "offset"]
    for start, stop in ((0, 2), (2, PARTS)):
        _land(messages_table, order, landing, start=start, stop=stop)
        q.start_symbol_board(topic_file_stream(spark, landing, max_files_per_trigger=1), os.path.join(run, "board_cp"))
        q.start_price_move_alerts(topic_file_stream(spark, landing, max_files_per_trigger=1), os.path.join(run, "alerts"),
                                  os.path.join(run, "state"), os.path.join(run, "alerts_cp"))
    assert_same_rows(q.read_symbol_board(spark, os.path.join(run, "board_cp")).toPandas(),
                     jobs.live_board_multi_job(spark, sf_small).toPandas(), ["symbol"])
    assert_same_rows(BatchFolderSink(os.path.join(run, "alerts")).read(spark).drop("_batch").toPandas(),
                     jobs.price_move_alerts_job(spark, sf_small).toPandas(), ["partition", "offset"])


def test_watermarked_average_forgets_old_message_ids(spark, messages_table):
    run = _run_dir()
    landing = _land(messages_table, ["timestamp", "partition", "offset"], os.path.join(run, "topic"))
    query = q.start_window_avg(topic_file_stream(spark, landing, max_files_per_trigger=1), os.path.join(run, "table"),
                               os.path.join(run, "cp"), watermark="10 minutes")
    kept = [sum(op["numRowsTotal"] for op in progress["stateOperators"]) for progress in query.recentProgress]
    assert kept[-1] < max(kept)


def test_rows_older_than_the_watermark_are_counted(spark, tmp_path):
    # Spark drops late rows by the watermark that the micro-batch before began with.
    batches = [[("AAPL", "12:00:00"), ("TSLA", "12:00:00")], [("AAPL", "12:00:00")],
               [("AAPL", "10:00:00"), ("AAPL", "10:01:00"), ("TSLA", "11:49:59"), ("TSLA", "11:55:00"), ("AAPL", "12:01:00")]]
    for number, ticks in enumerate(batches):
        rows = [(0, 10 * number + k, symbol, clock, 1.0) for k, (symbol, clock) in enumerate(ticks)]
        path = tmp_path / "topic" / f"{number}.parquet"
        path.parent.mkdir(exist_ok=True)
        fixtures.tick_messages(spark, rows).toPandas().to_parquet(path, coerce_timestamps="us")
        os.utime(path, (1_700_000_000 + number * 10,) * 2)
    listener = DroppedRows()
    spark.streams.addListener(listener)
    try:
        query = q.start_window_avg(topic_file_stream(spark, str(tmp_path / "topic"), max_files_per_trigger=1),
                                   str(tmp_path / "table"), str(tmp_path / "cp"), watermark="10 minutes")
        wait_until = time.time() + 20
        while not listener.by_query[str(query.id)] and time.time() < wait_until:
            time.sleep(0.1)
    finally:
        spark.streams.removeListener(listener)
    assert listener.by_query[str(query.id)] == 3


def test_a_file_topic_can_begin_at_its_latest_message(spark, tmp_path):
    topic, first = str(tmp_path / "topic"), str(tmp_path / "first")

    def add(*offsets):
        fixtures.tick_messages(spark, [(0, n, "AAPL", "09:30:00", 1.0) for n in offsets]).write.mode("append").parquet(topic)

    def run():
        stream = topic_file_stream(spark, topic, latest_from=first)
        stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "cp")).trigger(
            availableNow=True).start(str(tmp_path / "out")).awaitTermination()
        return sorted(r.offset for r in spark.read.schema(stream.schema).parquet(str(tmp_path / "out")).collect())

    add(0, 1, 2)
    assert run() == []
    add(3, 4)           # while the query is stopped
    assert run() == [3, 4]
    add(5)
    assert run() == [3, 4, 5]
