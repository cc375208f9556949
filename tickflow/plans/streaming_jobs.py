"""Streaming jobs over a data folder: each runs its query until the landed input is consumed.

The input tables are read as landed files, or the price topic from the Kafka
brokers named by ``servers`` (``availableNow``: process what is there, then
stop).  Tables and stream progress go to ``out_dir``: a job that runs again with the same
one goes on where it stopped, and on Kafka starts with messages that arrive after its first
run.  By default they go to a fresh folder below the session's checkpoint
root.  The job returns a batch read of the final sink table.
For a continuous deployment call the ``start_*`` functions of
:mod:`tickflow.streaming.queries` with a processing-time trigger.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickflow import DEFAULT_TOPIC
from tickflow.plans import inputs
from tickflow.session import scratch_path
from tickflow.sources.publish import KafkaTopic
from tickflow.sources.tables import table_path
from tickflow.streaming import queries as q
from tickflow.streaming.sinks import BatchFolderSink, KeyedChangelog
from tickflow.streaming.sources import topic_file_stream, topic_kafka_stream, trade_file_stream, vendor_bar_file_stream


def _folders(spark: SparkSession, name: str, out_dir: str | None = None) -> tuple[str, str]:
    root = out_dir or scratch_path(spark, name)
    return os.path.join(root, "table"), os.path.join(root, "checkpoint")


def _messages(spark: SparkSession, data_dir: str, topic: str, servers: str | None) -> DataFrame:
    if servers:
        return topic_kafka_stream(spark, servers, topic)
    return topic_file_stream(spark, table_path(data_dir, "messages"))


def stream_window_avg_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                          servers: str | None = None, out_dir: str | None = None) -> DataFrame:
    table, checkpoint = _folders(spark, "stream_window_avg", out_dir)
    q.start_window_avg(_messages(spark, data_dir, topic, servers), table, checkpoint, topic)
    return KeyedChangelog(table, ["symbol", "window_start"]).read(
        spark, "symbol string, window_start timestamp_ntz, window_end timestamp_ntz, moving_avg_close double")


def stream_window_avg_watermark_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                                    watermark: str = "10 minutes", servers: str | None = None, out_dir: str | None = None) -> DataFrame:
    table, checkpoint = _folders(spark, "stream_window_avg_watermark", out_dir)
    q.start_window_avg(_messages(spark, data_dir, topic, servers), table, checkpoint, topic, watermark=watermark)
    return KeyedChangelog(table, ["symbol", "window_start"]).read(
        spark, "symbol string, window_start timestamp_ntz, window_end timestamp_ntz, moving_avg_close double")


def stream_sliding_window_avg_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                                  servers: str | None = None, out_dir: str | None = None) -> DataFrame:
    table, checkpoint = _folders(spark, "stream_sliding_window_avg", out_dir)
    q.start_sliding_window_avg(_messages(spark, data_dir, topic, servers), table, checkpoint, topic)
    return KeyedChangelog(table, ["symbol", "window_start"]).read(
        spark, "symbol string, window_start timestamp_ntz, window_end timestamp_ntz, avg_close double")


def stream_feed_latency_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                            servers: str | None = None, out_dir: str | None = None) -> DataFrame:
    table, checkpoint = _folders(spark, "stream_feed_latency", out_dir)
    q.start_feed_latency(_messages(spark, data_dir, topic, servers), table, checkpoint, topic)
    return KeyedChangelog(table, ["symbol", "day"]).read(
        spark, "symbol string, day date, ticks bigint, avg_latency_s double, max_latency_s double, late_ticks bigint")


def stream_approx_active_symbols_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                                     servers: str | None = None, out_dir: str | None = None) -> DataFrame:
    table, checkpoint = _folders(spark, "stream_approx_active_symbols", out_dir)
    q.start_approx_active_symbols(_messages(spark, data_dir, topic, servers), table, checkpoint, topic)
    return KeyedChangelog(table, ["window_start"]).read(spark, "window_start timestamp_ntz, approx_symbols bigint")


def stream_vwap_window_job(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    table, checkpoint = _folders(spark, "stream_vwap_window", out_dir)
    q.start_vwap_window(trade_file_stream(spark, table_path(data_dir, "trades")), table, checkpoint)
    return KeyedChangelog(table, ["symbol", "window_start"]).read(spark)


def stream_minute_bars_job(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    table, checkpoint = _folders(spark, "stream_minute_bars", out_dir)
    q.start_minute_bars(trade_file_stream(spark, table_path(data_dir, "trades")), table, checkpoint)
    return KeyedChangelog(table, ["symbol", "bar_ts"]).read(spark)


def stream_trades_dedup_job(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    path, checkpoint = _folders(spark, "stream_trades_dedup", out_dir)
    q.start_trades_dedup(trade_file_stream(spark, table_path(data_dir, "trades")), path, checkpoint)
    return spark.read.parquet(path)


def stream_message_quarantine_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                                  servers: str | None = None, out_dir: str | None = None) -> DataFrame:
    root = out_dir or scratch_path(spark, "stream_message_quarantine")
    ticks, bad = os.path.join(root, "ticks"), os.path.join(root, "quarantine")
    q.start_message_quarantine(_messages(spark, data_dir, topic, servers), ticks, bad, os.path.join(root, "checkpoint"), topic)
    return BatchFolderSink(bad).read(
        spark, "partition int, offset bigint, arrived_at timestamp, reason string, raw string").drop("_batch")


def stream_topic_clean_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                           clean_topic: str = f"{DEFAULT_TOPIC}_clean",
                           servers: str | None = None, out_dir: str | None = None) -> DataFrame:
    """The topic's usable bars as uniform messages keyed by symbol, sent to ``clean_topic`` if there are ``servers``."""
    root = out_dir or scratch_path(spark, "stream_topic_clean")
    clean = os.path.join(root, "clean")
    q.start_topic_clean(_messages(spark, data_dir, topic, servers), clean, os.path.join(root, "quarantine"),
                        os.path.join(root, "checkpoint"), topic, KafkaTopic(servers, clean_topic) if servers else None)
    return BatchFolderSink(clean).read(
        spark, "partition int, offset bigint, symbol string, ts timestamp_ntz, open double, high double, low double, "
               "close double, volume bigint, key binary, value binary").drop("_batch")


def stream_bars_upsert_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                           servers: str | None = None, out_dir: str | None = None) -> DataFrame:
    table, checkpoint = _folders(spark, "stream_bars_upsert", out_dir)
    q.start_bars_upsert(_messages(spark, data_dir, topic, servers), table, checkpoint, topic)
    return q.topic_bar_table(table).read(
        spark, "symbol string, ts timestamp_ntz, open double, high double, low double, close double, volume bigint, "
               "partition int, offset bigint, arrived_at timestamp").drop("arrived_at")


def stream_vendor_bars_curate_job(spark: SparkSession, data_dir: str,
                                  out_dir: str | None = None) -> DataFrame:
    root = out_dir or scratch_path(spark, "stream_vendor_bars_curate")
    table = os.path.join(root, "curated")
    q.start_vendor_bars_curate(vendor_bar_file_stream(spark, table_path(data_dir, "vendor_bars")), table,
                               os.path.join(root, "quarantine"), os.path.join(root, "checkpoint"))
    return q.curated_bar_table(table).read(spark)


def live_series_multi_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                          servers: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Each symbol's live series, appended to as messages land."""
    table, checkpoint = _folders(spark, "live_series_multi", out_dir)
    q.start_live_series(_messages(spark, data_dir, topic, servers), table, f"{table}_state", checkpoint, topic)
    return q.read_live_series(spark, table)


def live_series_single_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                           servers: str | None = None, out_dir: str | None = None) -> DataFrame:
    """One live series over the whole topic, labelled with the first symbol received."""
    table, checkpoint = _folders(spark, "live_series_single", out_dir)
    q.start_live_series(_messages(spark, data_dir, topic, servers), table, f"{table}_state", checkpoint, topic, by_symbol=False)
    return q.read_live_series(spark, table, by_symbol=False)


def live_board_multi_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                         servers: str | None = None, out_dir: str | None = None) -> DataFrame:
    """The board of symbols, brought up to date by every micro-batch."""
    _, checkpoint = _folders(spark, "live_board_multi", out_dir)
    q.start_symbol_board(_messages(spark, data_dir, topic, servers), checkpoint, topic)
    return q.read_symbol_board(spark, checkpoint)


def price_move_alerts_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC, threshold: float = 0.02,
                          servers: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Alerts on ticks that moved ``threshold`` or more, appended as ticks arrive."""
    table, checkpoint = _folders(spark, "price_move_alerts", out_dir)
    q.start_price_move_alerts(_messages(spark, data_dir, topic, servers), table, f"{table}_state", checkpoint, topic, threshold)
    return BatchFolderSink(table).read(
        spark, "partition int, offset bigint, symbol string, ts timestamp_ntz, close double, move double, "
               "direction string").drop("_batch")


def stream_late_ticks_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                          servers: str | None = None, out_dir: str | None = None) -> DataFrame:
    root = out_dir or scratch_path(spark, "stream_late_ticks")
    path = os.path.join(root, "late")
    q.start_late_ticks(_messages(spark, data_dir, topic, servers), path, os.path.join(root, "state"),
                       os.path.join(root, "checkpoint"), topic)
    return BatchFolderSink(path).read(
        spark, "partition int, offset bigint, symbol string, ts timestamp_ntz, max_prior_ts timestamp_ntz, "
               "lateness_seconds bigint").drop("_batch")


def stream_latest_bar_feed_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                               servers: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Publish each watched symbol's newest bar as files land, to ``topic`` too if there are ``servers``.

    Each cycle's outcome per watched symbol is added to the table beside the messages, ``table_outcomes``.
    """
    path, checkpoint = _folders(spark, "stream_latest_bar_feed", out_dir)
    q.start_latest_bar_feed(vendor_bar_file_stream(spark, table_path(data_dir, "vendor_bars")),
                            inputs.watchlist(spark, data_dir), path, checkpoint,
                            trigger={"availableNow": True}, kafka=KafkaTopic(servers, topic) if servers else None,
                            outcomes=f"{path}_outcomes")
    return q.read_last_published(spark, path)
