"""Batch jobs over a data folder, one per report or table the package produces."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow import DEFAULT_TOPIC
from tickflow.operators import analytics, averages, feed, history, indicators, models, reconcile, series, sketches, studies
from tickflow.operators import ticks as tick_ops, trades as trade_ops, vendor as vendor_ops
from tickflow.plans import inputs
from tickflow.session import scratch_path
from tickflow.sources.publish import FileTopic, KafkaTopic, publish
from tickflow.sources.tables import read_messages, read_watchlist
from tickflow.sources.topics import replay_topic
from tickflow.streaming.sinks import WRITTEN_AT, BatchFolderSink, KeyedChangelog


# --- price topic ---------------------------------------------------------

def topic_replay_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                     servers: str | None = None) -> DataFrame:
    """Every retained message of the topic once, from the earliest offset to the end seen at start."""
    return replay_topic(inputs.messages(spark, data_dir, topic, servers), topic)


def parse_ticks_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """One tick per message: symbol, bar time and close, NULL where unreadable."""
    return inputs.ticks(spark, data_dir, topic)


def parse_bars_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """One open/high/low/close/volume bar per message."""
    return inputs.bars(spark, data_dir, topic)


def message_quarantine_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                           out_dir: str | None = None) -> DataFrame:
    """Split the topic into a tick table of usable messages and a quarantine table of the rest.

    Both tables are written in one pass over the messages, as ``usable=true``
    and ``usable=false`` below ``out_dir`` (default: a new folder below the checkpoint
    root); returns the quarantine table.
    """
    root = out_dir or scratch_path(spark, "message_quarantine")
    classified = tick_ops.classify_messages_with_ticks(inputs.messages(spark, data_dir), topic)
    (classified.withColumn("usable", F.col("reason").isNull())
     .write.mode("errorifexists").partitionBy("usable").parquet(root))
    return (spark.read.schema(classified.schema.add("usable", "boolean")).parquet(root).where("NOT usable")
            .select("partition", "offset", "arrived_at", "reason", "raw"))


def payload_fields_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Which fields the topic's messages carry, with which JSON types and since when."""
    return tick_ops.payload_fields(inputs.messages(spark, data_dir), topic)


def message_quality_daily_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Daily message counts by parse outcome."""
    return tick_ops.message_quality_daily(inputs.messages(spark, data_dir), topic)


def window_avg_close_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                         duration: str = "5 minutes") -> DataFrame:
    """Mean close per symbol per tumbling window over all ticks of the topic."""
    return averages.window_avg_close(inputs.ticks(spark, data_dir, topic), duration)


def sliding_window_avg_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                           length: str = "5 minutes", slide: str = "1 minute") -> DataFrame:
    """Mean close per symbol over sliding windows."""
    return averages.sliding_window_avg(inputs.ticks(spark, data_dir, topic), length, slide)


def rolling_avg_last_n_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                           n: int = 5) -> DataFrame:
    """Per tick, the mean close of the symbol's last n ticks in arrival order."""
    return averages.rolling_avg_last_n(inputs.ticks(spark, data_dir, topic), n)


def live_series_multi_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Per-symbol live series with change, colour and label."""
    return series.live_series_multi(inputs.ticks(spark, data_dir, topic))


def live_series_single_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The single series over the whole topic."""
    return series.live_series_single(inputs.ticks(spark, data_dir, topic))


def live_board_multi_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The board of symbols: rank by first arrival, current price and title."""
    return series.live_board_multi(inputs.ticks(spark, data_dir, topic))


def symbol_series_arrays_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                             since=None) -> DataFrame:
    """Per symbol, aligned arrays of time labels and prices."""
    return series.symbol_series_arrays(live_series_multi_job(spark, data_dir, topic), since)


def new_symbols_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                    c1=None, c2=None) -> DataFrame:
    """Symbols of the arrivals in [c1, c2) never seen before c1.

    Without explicit instants, c1 is the middle of the topic's arrival span
    and c2 lies after its end, so the batch is the second half of the topic.
    """
    ticks = inputs.ticks(spark, data_dir, topic)
    if c1 is None or c2 is None:
        span = ticks.select(F.min("arrived_at").alias("lo"), F.max("arrived_at").alias("hi"))
        mid = span.select(F.timestamp_seconds(
            (F.unix_micros("lo") + (F.unix_micros("hi") - F.unix_micros("lo")) / 2) / 1e6))
        end = span.select(F.col("hi") + F.expr("INTERVAL 1 SECOND"))
        c1 = mid.scalar() if c1 is None else F.lit(c1)
        c2 = end.scalar() if c2 is None else F.lit(c2)
    return series.new_symbols(ticks, c1, c2)


def late_ticks_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Ticks that arrive after a later bar of the same symbol."""
    return series.late_ticks(inputs.ticks(spark, data_dir, topic))


def price_move_alerts_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                          threshold: float = 0.02) -> DataFrame:
    """Ticks that moved the threshold or more from the symbol's previous tick."""
    return series.price_move_alerts(live_series_multi_job(spark, data_dir, topic), threshold)


# --- trade tape -----------------------------------------------------------

def trades_dedup_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the trade tape with each trade_id once as a table; returns that table."""
    path = os.path.join(out_dir or scratch_path(spark, "trades_dedup"), "trades")
    trade_ops.trades_dedup(inputs.trades(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def minute_bars_from_trades_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trade_ops.minute_bars_from_trades(inputs.trades(spark, data_dir))


def resample_bars_job(spark: SparkSession, data_dir: str, interval_minutes: int = 15) -> DataFrame:
    return trade_ops.resample_bars(inputs.minute_bars(spark, data_dir), interval_minutes)


def daily_ohlcv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trade_ops.daily_ohlcv(inputs.trades(spark, data_dir))


def vwap_window_job(spark: SparkSession, data_dir: str, duration: str = "5 minutes") -> DataFrame:
    return trade_ops.vwap_window(inputs.trades(spark, data_dir), duration)


def venue_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trade_ops.venue_share(inputs.trades(spark, data_dir))


def volume_profile_job(spark: SparkSession, data_dir: str, width_cents: int = 10) -> DataFrame:
    return trade_ops.volume_profile(inputs.trades(spark, data_dir), width_cents)


def session_open_close_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trade_ops.session_open_close(inputs.trades(spark, data_dir))


def session_vwap_running_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trade_ops.session_vwap_running(inputs.trades(spark, data_dir))


# --- vendor bars and the feed ---------------------------------------------

def bar_records_job(spark: SparkSession, data_dir: str, symbols: list[str] | None = None,
                    start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    return vendor_ops.bar_records(inputs.vendor_bars(spark, data_dir), symbols, start, end)


def latest_session_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor_ops.latest_session_bars(inputs.records(spark, data_dir))


def watchlist_missing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor_ops.watchlist_missing(inputs.watchlist(spark, data_dir), inputs.vendor_bars(spark, data_dir))


def vendor_bar_quarantine_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write landed bars that fail validation to their own table; returns that table."""
    path = os.path.join(out_dir or scratch_path(spark, "vendor_quarantine"), "quarantine")
    vendor_ops.vendor_bar_quarantine(inputs.records(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def vendor_bars_curate_job(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Upsert the landed vendor bars into the curated table at ``table`` and return its content.

    Per (symbol, ts) the valid row with the greatest row_id wins, so running
    again over the same or overlapping files leaves the content unchanged;
    invalid rows are upserted into ``<table>_quarantine`` by row_id.
    """
    from tickflow.streaming.queries import curated_bar_table, rejected_bar_table

    target = table or os.path.join(scratch_path(spark, "curated"), "bars")
    records = inputs.records(spark, data_dir)
    rejected_bar_table(f"{target}_quarantine").append(vendor_ops.vendor_bar_quarantine(records))
    curated = curated_bar_table(target)
    curated.append(vendor_ops.vendor_bars_curate(records))
    return curated.read(spark)


def feed_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor_ops.feed_status(inputs.watchlist(spark, data_dir), inputs.vendor_bars(spark, data_dir))


def _staged(messages: DataFrame, name: str) -> DataFrame:
    """``messages`` written once to a new scratch folder: what is published is what the job returns."""
    path = scratch_path(messages.sparkSession, name)
    messages.write.parquet(path)
    return messages.sparkSession.read.parquet(path)


def _target(topic: str, root: str, servers: str | None) -> KafkaTopic | FileTopic:
    """Where to publish: the topic on the brokers at ``servers``, or else files below ``root``."""
    return KafkaTopic(servers, topic) if servers else FileTopic(os.path.join(root, "topic"), topic)


def feed_publish_cycle_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                           watchlist_path: str | None = None, topic_path: str | None = None,
                           servers: str | None = None) -> DataFrame:
    """One feed cycle: publish each watched symbol's newest readable bar and record every outcome.

    The messages go to ``topic`` on the brokers at ``servers``, or else to the
    file-backed topic at ``topic_path`` (default: a new folder below the checkpoint
    root); the per-symbol outcomes of this cycle are appended to ``status`` at that path.
    The job can run again and again on one topic.  Returns the published messages.
    """
    watchlist = (read_watchlist(spark, watchlist_path) if watchlist_path
                 else inputs.watchlist(spark, data_dir))
    bars = inputs.vendor_bars(spark, data_dir)
    root = topic_path or scratch_path(spark, "feed_cycle")
    messages = _staged(vendor_ops.feed_cycle_messages(watchlist, bars), "feed_messages")
    publish(messages, _target(topic, root, servers))
    BatchFolderSink(os.path.join(root, "status")).append(vendor_ops.feed_status(watchlist, bars))
    return messages


def feed_publish_single_job(spark: SparkSession, data_dir: str, symbol: str | None = None,
                            topic: str = DEFAULT_TOPIC, topic_path: str | None = None,
                            servers: str | None = None) -> DataFrame:
    """The single-symbol feed: default symbol is the watchlist entry at position 1."""
    watchlist = inputs.watchlist(spark, data_dir)
    chosen = (watchlist.where(F.col("position") == 1).select("symbol") if symbol is None
              else spark.createDataFrame([(symbol,)], "symbol string"))
    messages = _staged(vendor_ops.feed_cycle_messages(chosen, inputs.vendor_bars(spark, data_dir)), "feed_messages")
    publish(messages, _target(topic, topic_path or scratch_path(spark, "feed_single"), servers))
    return messages


def daily_bars_from_vendor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor_ops.daily_bars_from_vendor(inputs.curated(spark, data_dir))


def missing_minutes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor_ops.missing_minutes(inputs.curated(spark, data_dir))


def gap_fill_minute_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor_ops.gap_fill_minute_bars(inputs.curated(spark, data_dir))


# --- topic bars, reconciliation and feed health ------------------------------

def bars_from_messages_upsert_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                                  table: str | None = None) -> DataFrame:
    """Upsert the bars carried by the topic into the bar table at ``table``; returns its content.

    Per (symbol, minute) the last-arriving usable message wins, so upserting
    the same messages again leaves the table unchanged.
    """
    from tickflow.streaming.queries import topic_bar_table

    target = topic_bar_table(table or os.path.join(scratch_path(spark, "topic_bars"), "bars"))
    newest = reconcile.merge_topic_bars(
        spark.createDataFrame([], "symbol string, ts timestamp_ntz, open double, high double, low double, "
                                  "close double, volume bigint, partition int, offset bigint, arrived_at timestamp"),
        inputs.bars(spark, data_dir, topic))
    target.append(newest)
    return target.read(spark).drop("arrived_at")


def repeated_polls_report_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    return reconcile.repeated_polls_report(inputs.bars(spark, data_dir, topic))


def feed_vs_vendor_reconcile_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    feed_bars = reconcile.bars_from_messages_upsert(inputs.bars(spark, data_dir, topic))
    return reconcile.feed_vs_vendor_reconcile(feed_bars, inputs.curated(spark, data_dir))


def bar_trade_reconcile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.bar_trade_reconcile(inputs.curated(spark, data_dir), inputs.minute_bars(spark, data_dir))


def trades_asof_vendor_bar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.trades_asof_vendor_bar(trade_ops.trades_dedup(inputs.trades(spark, data_dir)),
                                            inputs.curated(spark, data_dir))


def feed_latency_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    return feed.feed_latency(inputs.ticks(spark, data_dir, topic))


def daily_feed_digest_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Per symbol and day: ticks, first and last arrival, last close and its change from the day before."""
    return feed.daily_feed_digest(inputs.ticks(spark, data_dir, topic))


def watchlist_coverage_daily_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Per watched symbol and day: session minutes covered by the topic, the vendor bars and the trades."""
    watchlist = inputs.watchlist(spark, data_dir)
    # Bars are curated symbol by symbol, so those of other symbols need not be typed and compared.
    watched = vendor_ops.watchlist_bars(inputs.vendor_bars(spark, data_dir), watchlist)
    return feed.watchlist_coverage_daily(watchlist, inputs.ticks(spark, data_dir, topic),
                                         vendor_ops.vendor_bars_curate(vendor_ops.bar_records(watched)),
                                         inputs.trades(spark, data_dir))


def feed_gap_alerts_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Alert rows for runs of more than five traded session minutes that the topic missed."""
    return feed.feed_gap_alerts(inputs.watchlist(spark, data_dir), inputs.ticks(spark, data_dir, topic),
                                inputs.trades(spark, data_dir))


def stale_symbols_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    return feed.stale_symbols(inputs.ticks(spark, data_dir, topic))


def publish_minute_bars_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                            topic_path: str | None = None, servers: str | None = None) -> DataFrame:
    """Minute bars from trades published as keyed JSON messages; returns the messages.

    The bars are written once to the checkpoint folder, so publishing and
    the returned result read the same rows without rebuilding them.
    """
    root = topic_path or scratch_path(spark, "minute_bar_messages")
    written = _staged(feed.publish_minute_bars(inputs.minute_bars(spark, data_dir)), "staged_minute_bars")
    publish(written.select("key", "value"), _target(topic, root, servers))
    return written


def feed_backfill_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                      target_topic: str = f"{DEFAULT_TOPIC}_backfill", topic_path: str | None = None,
                      servers: str | None = None) -> DataFrame:
    """Publish the curated bars of watched symbols that neither topic carries yet; returns those messages.

    The target is a topic of its own, since charts take a topic's last arrival as the
    current price.  With ``servers`` both topics are Kafka topics, which must exist; without, the
    source is the topic dump and the target a file-backed topic at ``topic_path``.
    A second run finds its own messages on the target and publishes none again.
    """
    carried = inputs.bars(spark, data_dir, topic, servers).unionByName(
        inputs.bars(spark, data_dir, target_topic, servers))
    target = _target(target_topic, topic_path or scratch_path(spark, "feed_backfill"), servers)
    if isinstance(target, FileTopic) and target.exists(spark):
        carried = carried.unionByName(tick_ops.parse_bars(read_messages(spark, target.path), target_topic))
    wanted = vendor_ops.watchlist_bars(inputs.vendor_bars(spark, data_dir), inputs.watchlist(spark, data_dir))
    curated = vendor_ops.vendor_bars_curate(vendor_ops.bar_records(wanted))
    messages = _staged(feed.feed_backfill(curated, carried), "backfill_messages")
    publish(messages, target)
    return messages


# --- bar history ---------------------------------------------------------------

def consolidated_minute_bars_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                                 table: str | None = None) -> DataFrame:
    """Upsert the best bar of every symbol and minute into the history at ``table``; returns its content.

    A bar of a preferred source replaces one of another source, never the reverse.
    """
    bars = history.consolidated_minute_bars(
        inputs.curated(spark, data_dir), reconcile.bars_from_messages_upsert(inputs.bars(spark, data_dir, topic)),
        inputs.minute_bars(spark, data_dir))
    target = KeyedChangelog(table or os.path.join(scratch_path(spark, "consolidated"), "bars"), ["symbol", "ts"],
                            winner=lambda: F.struct(-history.source_rank(F.col("source")), WRITTEN_AT))
    target.append(bars)
    return target.read(spark)


def vendor_bar_versions_job(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Upsert all versions of the landed vendor bars into the table at ``table``; returns its content.

    Valid rows are kept in ``<table>_rows``, so that files may land in any order and
    more than once.  Only the bars that this run's files touch are numbered again; more
    rows never give a bar fewer versions, so every old number is replaced.
    """
    path = table or os.path.join(scratch_path(spark, "bar_versions"), "versions")
    landed = KeyedChangelog(f"{path}_rows", ["row_id"])
    run = landed.append(vendor_ops.valid_bars(inputs.records(spark, data_dir)))
    touched = BatchFolderSink(landed.path).read(spark).where(F.col("_batch") == run).select("symbol", "ts")
    versions = KeyedChangelog(path, ["symbol", "ts", "version"])
    versions.append(history.vendor_bar_versions(landed.read(spark).join(touched, ["symbol", "ts"], "left_semi")))
    return versions.read(spark)


# --- sketches and samples ------------------------------------------------------

def approx_distinct_symbols_daily_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    return sketches.approx_distinct_symbols_daily(inputs.ticks(spark, data_dir, topic))


def approx_close_quantiles_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    return sketches.approx_close_quantiles(inputs.ticks(spark, data_dir, topic))


def approx_heavy_symbols_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    return sketches.heavy_symbols(inputs.ticks(spark, data_dir, topic))


def approx_trade_size_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_trade_size_quantiles(inputs.trades(spark, data_dir))


def sampled_ticks_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                      fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return sketches.sampled_ticks(inputs.ticks(spark, data_dir, topic), fraction, seed)


# --- indicators -------------------------------------------------------------------

def minute_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.minute_returns(inputs.minute_bars(spark, data_dir))


def realized_volatility_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.realized_volatility_daily(minute_returns_job(spark, data_dir))


def top_movers_daily_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return indicators.top_movers_daily(daily_ohlcv_job(spark, data_dir), k)


def bollinger_bands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.bollinger_bands(inputs.minute_bars(spark, data_dir))


def rsi_14_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.rsi(inputs.minute_bars(spark, data_dir), 14)


def macd_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.macd(inputs.minute_bars(spark, data_dir))


def return_zscore_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.return_zscore_anomalies(minute_returns_job(spark, data_dir))


def ewma_close_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC, alpha: float = 0.2) -> DataFrame:
    return indicators.ewma_close(inputs.ticks(spark, data_dir, topic), alpha)


# --- cross-symbol analytics and models ----------------------------------------------

def symbol_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.symbol_correlation(minute_returns_job(spark, data_dir), inputs.watchlist(spark, data_dir))


def correlated_symbol_groups_job(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    return analytics.correlated_symbol_groups(minute_returns_job(spark, data_dir),
                                              inputs.watchlist(spark, data_dir), threshold)


def ma_crossover_backtest_job(spark: SparkSession, data_dir: str, fast: int = 5, slow: int = 20) -> DataFrame:
    """Growth from trading moving-average crossovers against simply holding, per symbol."""
    return studies.ma_crossover_backtest(inputs.minute_bars(spark, data_dir), fast, slow)


def watchlist_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The watchlist as one equal-weight index, minute by minute."""
    watched = vendor_ops.watchlist_bars(inputs.trades(spark, data_dir), inputs.watchlist(spark, data_dir))
    return studies.watchlist_index(trade_ops.minute_bars_from_trades(watched))


def volume_trend_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.volume_trend_fit(daily_ohlcv_job(spark, data_dir))


def kmeans_symbol_clusters_job(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    profiles = models.symbol_profiles(daily_ohlcv_job(spark, data_dir), realized_volatility_daily_job(spark, data_dir))
    return models.kmeans_symbol_clusters(profiles, k)


def next_minute_direction_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = inputs.minute_bars(spark, data_dir)
    features = models.direction_features(bars, indicators.minute_returns(bars))
    return models.next_minute_direction_model(features)
