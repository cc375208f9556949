"""Operators over the trade tape: deduplication, bars, VWAP and volume reports.

Every operator starts from :func:`trades_dedup`: a trade delivered twice is
one trade.  Deduplication shuffles on ``trade_id``, which spreads evenly
whatever the symbol skew; the aggregations after it run a partial
aggregate before their own shuffle, so a hot symbol costs one partial row
per task rather than all of its trades in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.parsing import in_regular_session, ntz_floor, ntz_micros
from tickflow.operators.keys import time_id_key
from tickflow.operators.order import with_running_sums, with_volume_chunks

TRADE_COLUMNS = ["trade_id", "symbol", "ts", "price", "size", "venue"]


def trades_dedup(trades: DataFrame) -> DataFrame:
    """One row per trade_id with the trade's columns unchanged (NULLs kept).

    Rows repeating a trade_id are whole copies, so dropping repeated rows
    keeps exactly one per trade_id.  Grouping on every column keeps this a
    hash aggregate; ``dropDuplicates(['trade_id'])`` would carry the string
    columns in ``first()`` buffers and fall back to sorting all trades.  A
    stream remembers only the trade_id of each trade it has seen.
    """
    if trades.isStreaming:
        return trades.select(*TRADE_COLUMNS).dropDuplicates(["trade_id"])
    return trades.select(*TRADE_COLUMNS).distinct()


def _ohlcv_aggs() -> list:
    order = time_id_key(F.col("ts"), F.col("trade_id"))
    return [
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("size").alias("volume"),
        F.count(F.lit(1)).alias("trades"),
    ]


def minute_bars_from_trades(trades: DataFrame, seconds: int = 60) -> DataFrame:
    """Open/high/low/close/volume bars per symbol and minute of trade time.

    open and close are the first and last trade by (ts, trade_id), so a trade
    reported late takes its place by execution time.  Trades without a price
    are ignored; volume is NULL when no trade of the bar has a size.
    """
    return (
        trades_dedup(trades)
        .where(F.col("price").isNotNull())
        .groupBy("symbol", ntz_floor(F.col("ts"), seconds).alias("bar_ts"))
        .agg(*_ohlcv_aggs())
    )


def daily_ohlcv(trades: DataFrame) -> DataFrame:
    """Daily open/high/low/close/volume and trade count per symbol, all hours counting."""
    return (
        trades_dedup(trades)
        .where(F.col("price").isNotNull())
        .groupBy("symbol", F.to_date("ts").alias("day"))
        .agg(*_ohlcv_aggs())
    )


def vwap_window(trades: DataFrame, duration: str = "5 minutes") -> DataFrame:
    """Volume-weighted average price per symbol per tumbling window of trade time."""
    priced = trades_dedup(trades).where(F.col("price").isNotNull() & F.col("size").isNotNull())
    return (
        priced.groupBy("symbol", F.window("ts", duration).alias("w"))
        .agg(F.sum(F.col("price") * F.col("size")).alias("_pv"),
             F.sum("size").alias("volume"),
             F.count(F.lit(1)).alias("trades"))
        .select("symbol", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                F.when(F.col("volume") != 0, F.col("_pv") / F.col("volume")).alias("vwap"),
                "volume", "trades")
    )


def venue_share(trades: DataFrame) -> DataFrame:
    """Each venue's share of a symbol's daily traded volume (NULL venue is its own group)."""
    sized = trades_dedup(trades).where(F.col("size").isNotNull())
    per_venue = sized.groupBy("symbol", F.to_date("ts").alias("day"), "venue").agg(
        F.sum("size").alias("volume"))
    # The per-venue table has a handful of rows per symbol and day, so the
    # window over it is small whatever the trade volume.
    total = F.sum("volume").over(Window.partitionBy("symbol", "day"))
    return per_venue.select(
        "symbol", "day", "venue", "volume",
        F.when(total != 0, F.col("volume") / total).alias("share"),
    )


def volume_profile(trades: DataFrame, width_cents: int = 10) -> DataFrame:
    """Traded volume and trade count per price band of ``width_cents`` per symbol and day."""
    priced = trades_dedup(trades).where(F.col("price").isNotNull() & F.col("size").isNotNull())
    ten_thousandths = F.round(F.col("price") * F.lit(10000)).cast("bigint")
    band = F.floor(ten_thousandths / F.lit(width_cents * 100))
    return (
        priced.groupBy("symbol", F.to_date("ts").alias("day"),
                       (band * F.lit(width_cents) / F.lit(100.0)).alias("band_low"))
        .agg(F.sum("size").alias("volume"), F.count(F.lit(1)).alias("trades"))
    )


def session_open_close(trades: DataFrame) -> DataFrame:
    """First and last regular-session trade (09:30 to before 16:00) per symbol and day."""
    order = time_id_key(F.col("ts"), F.col("trade_id"))
    return (
        trades_dedup(trades)
        .where(F.col("price").isNotNull() & in_regular_session(F.col("ts")))
        .groupBy("symbol", F.to_date("ts").alias("day"))
        .agg(F.min("ts").alias("open_ts"), F.min_by("price", order).alias("open_price"),
             F.max("ts").alias("close_ts"), F.max_by("price", order).alias("close_price"))
    )


def session_vwap_running(trades: DataFrame) -> DataFrame:
    """Running regular-session VWAP per symbol and day, trade by trade in (ts, trade_id) order.

    The running sums are taken in chunks of bounded size, so a busy symbol's
    session is never sorted in a single task.
    """
    priced = (
        trades_dedup(trades)
        .where(F.col("price").isNotNull() & F.col("size").isNotNull() & in_regular_session(F.col("ts")))
        .select("trade_id", "symbol", "ts",
                F.to_date("ts").alias("day"),
                time_id_key(F.col("ts"), F.col("trade_id")).alias("_order"),
                F.col("size"),
                (F.col("price") * F.col("size")).alias("pv"))
    )
    chunked = with_volume_chunks(priced, ["symbol", "day"], F.floor(ntz_micros(F.col("ts")) / F.lit(1_000_000)))
    running = with_running_sums(chunked, ["symbol", "day"], "_order", ["size", "pv"])
    return running.select(
        "trade_id", "symbol", "ts",
        F.col("cum_size").cast("bigint").alias("cum_volume"),
        F.when(F.col("cum_size") != 0, F.col("cum_pv") / F.col("cum_size")).alias("running_vwap"),
    )


def resample_bars(bars: DataFrame, interval_minutes: int = 15) -> DataFrame:
    """Roll minute bars up into ``interval_minutes`` bars per symbol.

    Intervals start at multiples of the interval from midnight (the interval
    divides a day, so epoch-aligned windows start there too).  open and close
    come from the earliest and latest minute bar; volume is NULL only when no
    minute bar has one.
    """
    if (24 * 60) % interval_minutes:
        raise ValueError("interval_minutes must divide a day")
    return (
        bars.groupBy("symbol", F.window("bar_ts", f"{interval_minutes} minutes").start.alias("bar_ts"))
        .agg(F.min_by("open", "bar_ts").alias("open"), F.max("high").alias("high"),
             F.min("low").alias("low"), F.max_by("close", "bar_ts").alias("close"),
             F.sum("volume").alias("volume"), F.sum("trades").alias("trades"))
    )
