"""The streaming queries.

Each ``start_*`` function takes a streaming DataFrame of the raw source,
output locations and a checkpoint folder, starts the query and returns it
(or waits for it under the default ``availableNow`` trigger).  The matching
``read_*`` helpers give the current content of the sink tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow import DEFAULT_TOPIC
from tickflow.functions.labels import change_color, change_label
from tickflow.functions.payload import encode_bar_json, encode_key
from tickflow.operators import reconcile, vendor
from tickflow.operators import ticks as tick_ops
from tickflow.operators import trades as trade_ops
from tickflow.operators.averages import sliding_window_avg, window_avg_close
from tickflow.operators.feed import latency_seconds
from tickflow.operators.keys import time_id_key
from tickflow.operators.sketches import HLL_LG_K
from tickflow.streaming.sinks import BatchFolderSink, CarriedState, KeyedChangelog, path_exists, run_query


def _once(parsed: DataFrame, messages: DataFrame) -> DataFrame:
    """Each (partition, offset) of ``parsed``, which comes from the stream ``messages``, once.

    Dumped topics may repeat a message, so every message id stays in the state store.  A Kafka source,
    which alone has a ``timestampType``, never repeats an offset and needs no such state.
    """
    return parsed if "timestampType" in messages.columns else parsed.dropDuplicates(["partition", "offset"])


def stream_ticks(messages: DataFrame, topic: str = DEFAULT_TOPIC, dedup: bool = True) -> DataFrame:
    """Parsed ticks of a message stream; with ``dedup`` each (partition, offset) passes once."""
    ticks = tick_ops.decode_messages(messages, topic).select(*tick_ops.TICK_COLUMNS)
    return _once(ticks, messages) if dedup else ticks


def stream_bars(messages: DataFrame, topic: str = DEFAULT_TOPIC, dedup: bool = True) -> DataFrame:
    bars = tick_ops.decode_messages(messages, topic).select(*tick_ops.BAR_COLUMNS)
    return _once(bars, messages) if dedup else bars


# --- windowed aggregates in update mode ---------------------------------------

def _update_to_changelog(agg: DataFrame, sink: KeyedChangelog, checkpoint: str, trigger=None, timeout_s=None):
    writer = agg.writeStream.outputMode("update").foreachBatch(sink.write)
    return run_query(writer, checkpoint, trigger, timeout_s)


def start_window_avg(messages: DataFrame, table: str, checkpoint: str, topic: str = DEFAULT_TOPIC,
                     duration: str = "5 minutes", watermark: str | None = None, trigger=None, timeout_s=None):
    """Mean close per symbol per tumbling window, changed windows written each micro-batch.

    Without ``watermark`` a tick however late revises its window and no
    window state is evicted.  With one, ticks whose bar time is older than
    the watermark are dropped, and finished windows and the message ids of
    old ticks leave the state.
    """
    if watermark:
        agg = (stream_ticks(messages, topic, dedup=False)
               .where(F.col("ts").isNotNull())
               .withColumn("_event_time", F.col("ts").cast("timestamp"))
               .withWatermark("_event_time", watermark)
               .dropDuplicatesWithinWatermark(["partition", "offset"])
               .groupBy("symbol", F.window("_event_time", duration).alias("w"))
               .agg(F.avg("close").alias("moving_avg_close"))
               .select("symbol", F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                       F.col("w.end").cast("timestamp_ntz").alias("window_end"), "moving_avg_close"))
    else:
        agg = window_avg_close(stream_ticks(messages, topic), duration)
    sink = KeyedChangelog(table, ["symbol", "window_start"])
    return _update_to_changelog(agg, sink, checkpoint, trigger, timeout_s)


def start_console_window_avg(messages: DataFrame, checkpoint: str, topic: str = DEFAULT_TOPIC,
                             num_rows: int = 20):
    """The windowed average printed to the console each micro-batch, cells untruncated."""
    agg = window_avg_close(stream_ticks(messages, topic))
    return (agg.writeStream.outputMode("update").format("console")
            .option("truncate", "false").option("numRows", str(num_rows))
            .option("checkpointLocation", checkpoint).start())


def start_sliding_window_avg(messages: DataFrame, table: str, checkpoint: str, topic: str = DEFAULT_TOPIC,
                             length: str = "5 minutes", slide: str = "1 minute", trigger=None, timeout_s=None):
    agg = sliding_window_avg(stream_ticks(messages, topic), length, slide)
    return _update_to_changelog(agg, KeyedChangelog(table, ["symbol", "window_start"]), checkpoint, trigger, timeout_s)


def start_feed_latency(messages: DataFrame, table: str, checkpoint: str, topic: str = DEFAULT_TOPIC,
                       trigger=None, timeout_s=None):
    ticks = stream_ticks(messages, topic).where(F.col("symbol").isNotNull() & F.col("ts").isNotNull())
    lat = latency_seconds(F.col("arrived_at"), F.col("ts"))
    agg = (ticks.withColumn("_lat", lat)
           .groupBy("symbol", F.to_date("ts").alias("day"))
           .agg(F.count(F.lit(1)).alias("ticks"), F.avg("_lat").alias("avg_latency_s"),
                F.max("_lat").alias("max_latency_s"),
                F.count(F.when(F.col("_lat") > 600, True)).alias("late_ticks")))
    return _update_to_changelog(agg, KeyedChangelog(table, ["symbol", "day"]), checkpoint, trigger, timeout_s)


def start_approx_active_symbols(messages: DataFrame, table: str, checkpoint: str, topic: str = DEFAULT_TOPIC,
                                trigger=None, timeout_s=None):
    """Distinct symbols per hour of bar time from an HLL sketch kept in state; late ticks still count."""
    ticks = stream_ticks(messages, topic).where(F.col("symbol").isNotNull() & F.col("ts").isNotNull())
    agg = (ticks.groupBy(F.window("ts", "1 hour").start.alias("window_start"))
           .agg(F.hll_sketch_estimate(F.hll_sketch_agg("symbol", HLL_LG_K)).alias("approx_symbols")))
    return _update_to_changelog(agg, KeyedChangelog(table, ["window_start"]), checkpoint, trigger, timeout_s)


def start_vwap_window(trades: DataFrame, table: str, checkpoint: str, duration: str = "5 minutes",
                      trigger=None, timeout_s=None):
    """5-minute VWAP per symbol over a trade stream; each trade_id counts once."""
    agg = trade_ops.vwap_window(trades, duration)
    return _update_to_changelog(agg, KeyedChangelog(table, ["symbol", "window_start"]), checkpoint, trigger, timeout_s)


def start_minute_bars(trades: DataFrame, table: str, checkpoint: str, trigger=None, timeout_s=None):
    """1-minute bars over a trade stream; a late trade revises its bar, a repeated trade counts once."""
    agg = trade_ops.minute_bars_from_trades(trades)
    return _update_to_changelog(agg, KeyedChangelog(table, ["symbol", "bar_ts"]), checkpoint, trigger, timeout_s)


# --- append-only outputs ----------------------------------------------------------

def start_trades_dedup(trades: DataFrame, path: str, checkpoint: str, trigger=None, timeout_s=None):
    """Append each new trade_id once; copies in later batches or after a restart are dropped."""
    writer = trade_ops.trades_dedup(trades).writeStream.outputMode("append").format("parquet").option("path", path)
    return run_query(writer, checkpoint, trigger, timeout_s)


def start_message_quarantine(messages: DataFrame, ticks_table: str, quarantine_table: str, checkpoint: str,
                             topic: str = DEFAULT_TOPIC, trigger=None, timeout_s=None):
    """Split the topic into usable ticks and quarantined messages, each message once."""
    decoded = tick_ops.decode_messages(messages, topic).withColumn("reason", tick_ops.quarantine_reason())
    classified = _once(decoded.select(
        "partition", "offset", "arrived_at", "symbol", "ts", "close", "reason",
        F.when(F.col("reason").isNotNull(), F.col("raw")).alias("raw")), messages)
    good, bad = BatchFolderSink(ticks_table), BatchFolderSink(quarantine_table)

    def split(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        good.write(batch.where(F.col("reason").isNull()).select(*tick_ops.TICK_COLUMNS), batch_id)
        bad.write(batch.where(F.col("reason").isNotNull())
                  .select("partition", "offset", "arrived_at", "reason", "raw"), batch_id)
        batch.unpersist()

    writer = classified.writeStream.outputMode("append").foreachBatch(split)
    return run_query(writer, checkpoint, trigger, timeout_s)


# --- keyed upserts ------------------------------------------------------------------

def topic_bar_table(path: str) -> KeyedChangelog:
    """The bar table fed by the topic: per (symbol, ts) the last arrival wins."""
    return KeyedChangelog(path, ["symbol", "ts"], winner=lambda: F.struct("arrived_at", "partition", "offset"))


def start_bars_upsert(messages: DataFrame, table: str, checkpoint: str, topic: str = DEFAULT_TOPIC,
                      trigger=None, timeout_s=None):
    """Merge bars carried by the topic into a bar table keyed by (symbol, ts)."""
    bars = stream_bars(messages, topic, dedup=False)
    sink = topic_bar_table(table)

    def merge(batch: DataFrame, batch_id: int) -> None:
        newest = reconcile.merge_topic_bars(
            batch.limit(0).select(*reconcile.UPSERT_COLUMNS, "arrived_at"), batch)
        sink.write(newest, batch_id)

    writer = bars.writeStream.outputMode("append").foreachBatch(merge)
    return run_query(writer, checkpoint, trigger, timeout_s)


def curated_bar_table(path: str) -> KeyedChangelog:
    """The curated vendor bar table: per (symbol, ts) the greatest source_row_id wins."""
    return KeyedChangelog(path, ["symbol", "ts"], winner=lambda: F.coalesce("source_row_id", F.lit(-2**63)))


def rejected_bar_table(path: str) -> KeyedChangelog:
    """The quarantine of vendor bars: one row per row_id, however often its file is landed or read."""
    return KeyedChangelog(path, ["row_id"])


def start_vendor_bars_curate(vendor_bars: DataFrame, table: str, quarantine_table: str, checkpoint: str,
                             trigger=None, timeout_s=None):
    """Merge landed vendor bar files into the curated table; invalid rows go to quarantine."""
    sink, rejected = curated_bar_table(table), rejected_bar_table(quarantine_table)

    def merge(batch: DataFrame, batch_id: int) -> None:
        typed = vendor.type_bars(batch.distinct()).persist()
        rejected.write(vendor.vendor_bar_quarantine(typed), batch_id)
        sink.write(vendor.vendor_bars_curate(typed), batch_id)
        typed.unpersist()

    writer = vendor_bars.writeStream.outputMode("append").foreachBatch(merge)
    return run_query(writer, checkpoint, trigger, timeout_s)


# --- scans that continue across micro-batches ---------------------------------------------
#
# Each micro-batch is scanned with the chunked batch operators, so a hot
# symbol inside one large batch is still spread over many tasks.  What must
# carry into the next batch (a symbol's last close and tick count, or its
# greatest bar time) is one row per symbol.

_SERIES_STATE_SCHEMA = "symbol string, last_close double, ticks bigint"


def _series_batch(batch: DataFrame, state: DataFrame, by_symbol: bool) -> tuple[DataFrame, DataFrame]:
    """Series rows of one micro-batch, and the state of all symbols after it."""
    from tickflow.operators.order import with_position_and_previous

    keys = ["symbol"] if by_symbol else []
    ticks = batch.where(F.col("symbol").isNotNull()) if by_symbol else batch
    keyed = ticks.withColumn("_k", F.struct("arrived_at", "partition", "offset"))
    scanned = with_position_and_previous(keyed, keys, "_k", ["close"])
    key_col = "symbol" if by_symbol else "_all"
    scanned = scanned.withColumn("_all", F.lit("")) if not by_symbol else scanned
    prior = state.select(F.col("symbol").alias(key_col), "last_close", "ticks")
    joined = scanned.join(F.broadcast(prior) if not by_symbol else prior, key_col, "left")
    series = (joined
              .withColumn("prev_close", F.when(F.col("position") == 0, F.col("last_close"))
                          .otherwise(F.col("prev_close")))
              .withColumn("position", F.col("position") + F.coalesce(F.col("ticks"), F.lit(0))))
    last = (keyed.withColumn("_all", F.lit("")).groupBy(key_col)
            .agg(F.max(F.struct("_k", "close")).alias("_last"), F.count(F.lit(1)).alias("_n")))
    new_state = last.join(prior, key_col, "full").select(
        F.col(key_col).alias("symbol"),
        F.when(F.col("_n").isNull(), F.col("last_close")).otherwise(F.col("_last.close")).alias("last_close"),
        (F.coalesce("ticks", F.lit(0)) + F.coalesce("_n", F.lit(0))).alias("ticks"))
    return series, new_state


def _labelled(series: DataFrame) -> DataFrame:
    change = F.col("close") - F.col("prev_close")
    return (series.withColumn("time_label", F.date_format("ts", "HH:mm:ss"))
            .withColumn("price_change", change)
            .withColumn("color", change_color(F.col("price_change")))
            .withColumn("change_label", change_label(F.col("price_change"))))


def _series_writer(state_path: str, by_symbol: bool, emit):
    carried = CarriedState(state_path, _SERIES_STATE_SCHEMA)

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        series, new_state = _series_batch(batch, carried.before(batch.sparkSession, batch_id), by_symbol)
        emit(_labelled(series), batch_id)
        carried.write(new_state, batch_id)
        batch.unpersist()

    return step


def start_live_series(messages: DataFrame, path: str, state_path: str, checkpoint: str,
                      topic: str = DEFAULT_TOPIC, by_symbol: bool = True, trigger=None, timeout_s=None):
    """Append each micro-batch's series rows to the series table.

    A batch's first tick of a symbol is compared with the symbol's last tick
    of earlier batches, read from the state that the batch before left; positions
    continue from the symbol's tick count.  With ``by_symbol=False`` one series runs
    over all ticks (the single chart).
    """
    cols = ["partition", "offset", "arrived_at", "symbol", "ts", "close", "position", "time_label",
            "price_change", "color", "change_label"]
    out = BatchFolderSink(path)

    def emit(df: DataFrame, batch_id: int) -> None:
        out.write(df.select(*cols), batch_id)

    writer = stream_ticks(messages, topic).writeStream.foreachBatch(
        _series_writer(state_path, by_symbol, emit))
    return run_query(writer, checkpoint, trigger, timeout_s)


def read_live_series(spark: SparkSession, path: str, by_symbol: bool = True) -> DataFrame:
    """The series rows written so far; a single series carries the first symbol received as its label."""
    from tickflow.operators.series import SERIES_COLUMNS, first_symbol

    rows = BatchFolderSink(path).read(
        spark, "partition int, offset bigint, arrived_at timestamp, symbol string, ts timestamp_ntz, close double, "
               "position bigint, time_label string, price_change double, color string, change_label string"
    ).select(*SERIES_COLUMNS)
    return rows if by_symbol else rows.withColumn("series_label", first_symbol(rows)).drop("symbol")


def start_price_move_alerts(messages: DataFrame, path: str, state_path: str, checkpoint: str,
                            topic: str = DEFAULT_TOPIC, threshold: float = 0.02, trigger=None, timeout_s=None):
    """Append an alert for each tick that moved ``threshold`` or more from the symbol's previous tick."""
    from tickflow.operators.series import price_move_alerts

    out = BatchFolderSink(path)

    def emit(df: DataFrame, batch_id: int) -> None:
        out.write(price_move_alerts(df, threshold), batch_id)

    writer = stream_ticks(messages, topic).writeStream.foreachBatch(
        _series_writer(state_path, True, emit))
    return run_query(writer, checkpoint, trigger, timeout_s)


_LATE_STATE_SCHEMA = "symbol string, max_ts timestamp_ntz"


def start_late_ticks(messages: DataFrame, path: str, state_path: str, checkpoint: str,
                     topic: str = DEFAULT_TOPIC, trigger=None, timeout_s=None):
    """Append ticks whose bar time is earlier than one the symbol already sent.

    The greatest bar time per symbol carries across micro-batches and
    restarts; inside a batch the chunked running maximum of the batch operator
    applies.
    """
    from tickflow.operators.order import with_running_max_before

    out = BatchFolderSink(path)
    carried = CarriedState(state_path, _LATE_STATE_SCHEMA)

    def step(batch: DataFrame, batch_id: int) -> None:
        ticks = (batch.where(F.col("symbol").isNotNull() & F.col("ts").isNotNull())
                 .withColumn("_k", F.struct("arrived_at", "partition", "offset")).persist())
        state = carried.before(batch.sparkSession, batch_id)
        scanned = (with_running_max_before(ticks, ["symbol"], "_k", "ts")
                   .join(state, "symbol", "left")
                   .withColumn("max_prior_ts", F.greatest("max_prior_ts", "max_ts")))
        out.write(scanned.where(F.col("ts") < F.col("max_prior_ts")).select(
            "partition", "offset", "symbol", "ts", "max_prior_ts",
            F.timestamp_diff("SECOND", F.col("ts"), F.col("max_prior_ts")).cast("bigint").alias("lateness_seconds")),
            batch_id)
        newest = (ticks.groupBy("symbol").agg(F.max("ts").alias("_m")).join(state, "symbol", "full")
                  .select("symbol", F.greatest("_m", "max_ts").alias("max_ts")))
        carried.write(newest, batch_id)
        ticks.unpersist()

    writer = stream_ticks(messages, topic).writeStream.foreachBatch(step)
    return run_query(writer, checkpoint, trigger, timeout_s)


def start_symbol_board(messages: DataFrame, checkpoint: str, topic: str = DEFAULT_TOPIC,
                       trigger=None, timeout_s=None):
    """Keep each symbol's first and last tick in arrival order.

    The board is the query's own state: one row per symbol in Spark's state store, below ``checkpoint``.
    """
    ticks = stream_ticks(messages, topic).where(F.col("symbol").isNotNull())
    arrival = ["arrived_at", "partition", "offset"]
    board = ticks.groupBy("symbol").agg(F.min(F.struct(*arrival)).alias("first"), F.max(F.struct(*arrival, "close")).alias("last"))
    return run_query(board.writeStream.outputMode("update").format("noop"), checkpoint, trigger, timeout_s)


def read_symbol_board(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The board after the newest micro-batch: rank by first arrival, current price and title.

    ``checkpoint`` is that of a ``start_symbol_board`` query; before its first micro-batch the board is empty.
    """
    from tickflow.functions.labels import price_title
    from pyspark.sql import Window

    # The aggregation is the query's last stateful operator, and thus its first in the store; its
    # values are the aggregates in the order they were named.
    if path_exists(spark, f"{checkpoint}/state/0"):
        state = spark.read.format("statestore").option("operatorId", 0).load(checkpoint).select("key.symbol", "value.*")
    else:
        tick = "arrived_at timestamp, partition int, offset bigint"
        state = spark.createDataFrame([], f"symbol string, min struct<{tick}>, max struct<{tick}, close double>")
    board = state.toDF("symbol", "first", "last")
    return board.select(
        "symbol", F.col("first.arrived_at").alias("first_arrived_at"),
        F.row_number().over(Window.orderBy("first")).cast("bigint").alias("symbol_rank"),
        F.col("last.close").alias("current_price"),
        price_title(F.col("symbol"), F.col("last.close")).alias("title"))


# --- the feed ----------------------------------------------------------------------------


def read_last_published(spark: SparkSession, topic_path: str) -> DataFrame:
    """The messages appended by the most recent publishing trigger."""
    return BatchFolderSink(topic_path).read_last(spark)
