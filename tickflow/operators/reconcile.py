"""Bars carried by the topic, their upsert, and minute-by-minute reconciliations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.operators.order import arrival_key

UPSERT_COLUMNS = ["symbol", "ts", "open", "high", "low", "close", "volume", "partition", "offset"]


def _last_arrival_per_minute(bars: DataFrame) -> DataFrame:
    # Each (symbol, minute) holds a handful of polls, so this window is small;
    # Spark also applies the rank-1 limit before the shuffle.
    latest_first = Window.partitionBy("symbol", "ts").orderBy(F.col("_k").desc())
    return (bars.withColumn("_rn", F.row_number().over(latest_first))
            .where(F.col("_rn") == 1).drop("_rn"))


def usable_topic_bars(bars: DataFrame) -> DataFrame:
    """Parsed bars with a symbol, a bar time and a close, keyed by arrival order."""
    return (bars.where(F.col("symbol").isNotNull() & F.col("ts").isNotNull() & F.col("close").isNotNull())
            .withColumn("_k", arrival_key()))


def bars_from_messages_upsert(bars: DataFrame) -> DataFrame:
    """One bar per (symbol, minute): the fields of its last-arriving usable message."""
    return _last_arrival_per_minute(usable_topic_bars(bars)).select(*UPSERT_COLUMNS)


def merge_topic_bars(current: DataFrame, incoming_bars: DataFrame) -> DataFrame:
    """Upsert newly parsed bars into a bar table that keeps ``arrived_at``.

    Per (symbol, ts) the last arrival wins, so merging the same messages
    again leaves the table unchanged.
    """
    cols = [*UPSERT_COLUMNS, "arrived_at"]
    both = current.select(*cols).unionByName(usable_topic_bars(incoming_bars).select(*cols))
    return _last_arrival_per_minute(both.withColumn("_k", arrival_key())).select(*cols)


def feed_vs_vendor_reconcile(feed_bars: DataFrame, curated: DataFrame) -> DataFrame:
    """Topic bars against curated vendor bars per (symbol, minute)."""
    a = feed_bars.select("symbol", "ts", F.col("close").alias("feed_close"), F.lit(True).alias("_a"))
    b = curated.select("symbol", "ts", F.col("close").alias("vendor_close"), F.lit(True).alias("_b"))
    joined = a.join(b, ["symbol", "ts"], "full_outer")
    return joined.select(
        "symbol", "ts",
        F.when(F.col("_a") & F.col("_b"), F.lit("both"))
        .when(F.col("_a"), F.lit("feed_only")).otherwise(F.lit("vendor_only")).alias("status"),
        "feed_close", "vendor_close",
        (F.col("feed_close") - F.col("vendor_close")).alias("close_diff"),
    )


def bar_trade_reconcile(curated: DataFrame, trade_bars: DataFrame) -> DataFrame:
    """Curated vendor bars against bars built from trades per (symbol, minute)."""
    v = curated.select("symbol", "ts", F.col("close").alias("vendor_close"),
                       F.col("volume").alias("vendor_volume"), F.lit(True).alias("_v"))
    t = trade_bars.select("symbol", F.col("bar_ts").alias("ts"), F.col("close").alias("trades_close"),
                          F.col("volume").alias("trades_volume"), F.lit(True).alias("_t"))
    joined = v.join(t, ["symbol", "ts"], "full_outer")
    return joined.select(
        "symbol", "ts",
        F.when(F.col("_v") & F.col("_t"), F.lit("both"))
        .when(F.col("_v"), F.lit("vendor_only")).otherwise(F.lit("trades_only")).alias("status"),
        "vendor_close", "trades_close",
        (F.col("vendor_close") - F.col("trades_close")).alias("close_diff"),
        "vendor_volume", "trades_volume",
        (F.col("vendor_volume") - F.col("trades_volume")).alias("volume_diff"),
    )


def repeated_polls_report(bars: DataFrame) -> DataFrame:
    """(symbol, minute) pairs sent in two or more messages, with how many distinct versions."""
    version = F.struct("open", "high", "low", "close", "volume")
    return (
        bars.where(F.col("symbol").isNotNull() & F.col("ts").isNotNull())
        .groupBy("symbol", "ts")
        .agg(F.count(F.lit(1)).alias("messages"),
             F.count_distinct(version).alias("versions"),
             F.min("arrived_at").alias("first_arrived_at"),
             F.max("arrived_at").alias("last_arrived_at"))
        .where(F.col("messages") >= 2)
    )


def trades_asof_vendor_bar(trades: DataFrame, curated: DataFrame) -> DataFrame:
    """Attach to each trade the latest curated bar of its symbol starting at or before it.

    Trades and bars are merged into one time-ordered event list per symbol,
    cut into chunks of bounded size.  Inside a chunk the last bar seen is a running
    ``last``; across chunks the latest bar of all earlier chunks comes from a
    small per-chunk table.  No symbol's history is ever sorted in one task and
    there is no limit on how far back the bar may lie.
    """
    from tickflow.functions.parsing import ntz_micros
    from tickflow.operators.order import CHUNK, prefix_over_chunks, with_volume_chunks

    bars = curated.select(
        "symbol", F.col("ts").alias("_t"), F.lit(0).alias("_kind"),
        F.lit(None).cast("bigint").alias("trade_id"), F.lit(None).cast("timestamp_ntz").alias("ts"),
        F.lit(None).cast("double").alias("price"),
        F.struct(F.col("ts").alias("bar_ts"), F.col("close").alias("bar_close")).alias("_bar"))
    trade_rows = trades.select(
        "symbol", F.col("ts").alias("_t"), F.lit(1).alias("_kind"), "trade_id", "ts", "price",
        F.lit(None).cast("struct<bar_ts:timestamp_ntz,bar_close:double>").alias("_bar"))
    events = with_volume_chunks(bars.unionByName(trade_rows), ["symbol"],
                                F.floor(ntz_micros(F.col("_t")) / F.lit(1_000_000)))
    # Bars sort before trades at the same time: a bar starting at the trade's time counts.
    order = Window.partitionBy("symbol", CHUNK).orderBy("_t", "_kind", "trade_id")
    local = events.withColumn(
        "_local_bar", F.last("_bar", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    # One row per (symbol, chunk): the chunk's last bar, if any.
    # Separate max/max_by on plain columns keep this a hash aggregate.
    bar_time = F.when(F.col("_kind") == 0, F.col("_t"))
    per_chunk = (
        events.groupBy("symbol", CHUNK)
        .agg(F.max(bar_time).alias("_bt"), F.max_by(F.col("_bar.bar_close"), bar_time).alias("_bc"))
        .select("symbol", CHUNK,
                F.when(F.col("_bt").isNotNull(),
                       F.struct(F.col("_bt").alias("bar_ts"), F.col("_bc").alias("bar_close"))).alias("_chunk_bar"))
    )
    before = prefix_over_chunks(per_chunk, ["symbol"], {"_chunk_bar": "last"})
    matched = (
        local.where(F.col("_kind") == 1)
        .join(before, ["symbol", CHUNK], "left")
        .withColumn("_bar", F.coalesce("_local_bar", "_chunk_bar_before"))
    )
    return matched.select(
        "trade_id", "symbol", "ts", "price",
        F.col("_bar.bar_ts").alias("bar_ts"), F.col("_bar.bar_close").alias("bar_close"),
        (F.col("price") - F.col("_bar.bar_close")).alias("price_vs_bar"),
    )
