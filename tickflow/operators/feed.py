"""Feed health and publishing: latency, silent stretches, minute-bar messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.parsing import in_regular_session, ntz_micros
from tickflow.functions.payload import encode_bar_json, encode_key
from tickflow.operators.reconcile import usable_topic_bars

EXCHANGE_ZONE = "America/New_York"


def latency_seconds(arrived_at: F.Column, ts: F.Column, bar_seconds: int = 60,
                    zone: str = EXCHANGE_ZONE) -> F.Column:
    """Seconds from the end of a wall-clock bar (in ``zone``) to the message's arrival instant."""
    bar_end = ts + F.expr(f"INTERVAL {bar_seconds} SECONDS")
    bar_end_utc = F.convert_timezone(F.lit(zone), F.lit("UTC"), bar_end)
    return (F.unix_micros(arrived_at) - ntz_micros(bar_end_utc)) / F.lit(1_000_000.0)


def feed_latency(ticks: DataFrame, late_after_seconds: int = 600) -> DataFrame:
    """Per symbol and bar date: ticks, mean and maximum latency, and latencies over the limit."""
    timed = (ticks.where(F.col("symbol").isNotNull() & F.col("ts").isNotNull())
             .withColumn("_lat", latency_seconds(F.col("arrived_at"), F.col("ts"))))
    return timed.groupBy("symbol", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.avg("_lat").alias("avg_latency_s"),
        F.max("_lat").alias("max_latency_s"),
        F.count(F.when(F.col("_lat") > late_after_seconds, True)).alias("late_ticks"),
    )


def stale_symbols(ticks: DataFrame, max_gap_minutes: int = 15) -> DataFrame:
    """Regular-session stretches longer than ``max_gap_minutes`` between a symbol's ticks of a day.

    Distinct times per (symbol, day) are at most the seconds of one session,
    so the window over them is bounded.
    """
    times = (ticks.where(F.col("symbol").isNotNull() & F.col("ts").isNotNull()
                         & in_regular_session(F.col("ts")))
             .select("symbol", F.to_date("ts").alias("day"), "ts").distinct())
    nxt = F.lead("ts").over(Window.partitionBy("symbol", "day").orderBy("ts"))
    gaps = times.withColumn("gap_end", nxt).where(F.col("gap_end").isNotNull())
    minutes = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("gap_end")) / F.lit(60_000_000.0)
    return (gaps.withColumn("gap_minutes", minutes)
            .where(F.col("gap_minutes") > max_gap_minutes)
            .select("symbol", F.col("ts").alias("gap_start"), "gap_end", "gap_minutes"))


def publish_minute_bars(minute_bars: DataFrame) -> DataFrame:
    """Minute bars as topic messages: key = symbol, value = the JSON bar."""
    return minute_bars.select(
        "symbol", "bar_ts",
        encode_key(F.col("symbol")).alias("key"),
        encode_bar_json(F.col("symbol"), F.col("bar_ts"), F.col("open"), F.col("high"), F.col("low"),
                        F.col("close"), F.col("volume")).alias("value"),
    )


def feed_backfill(watched_bars: DataFrame, carried: DataFrame) -> DataFrame:
    """Messages for the bars of watched symbols that no usable message in ``carried`` brings yet.

    ``carried`` are the parsed bars of every topic that may bring them.
    """
    brought = usable_topic_bars(carried).select("symbol", "ts")
    return (watched_bars.join(brought, ["symbol", "ts"], "left_anti")
            .select("symbol", "ts", "open", "high", "low", "close", "volume",
                    encode_key(F.col("symbol")).alias("key"),
                    encode_bar_json(*map(F.col, ["symbol", "ts", "open", "high", "low", "close", "volume"])).alias("value")))


def daily_feed_digest(ticks: DataFrame) -> DataFrame:
    """Per symbol and bar date: ticks, first and last arrival, last close, and its day-over-day change.

    The last close is that of the day's last-arriving usable tick; the change
    compares it with the symbol's previous day with ticks.  The day-over-day
    step runs over the per-day table (one row per symbol and day).
    """
    usable = ticks.where(F.col("symbol").isNotNull() & F.col("ts").isNotNull() & F.col("close").isNotNull())
    per_day = usable.groupBy("symbol", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
        F.max(F.struct("arrived_at", "partition", "offset", "close"))["close"].alias("last_close"),
    )
    previous = F.lag("last_close").over(Window.partitionBy("symbol").orderBy("day"))
    return per_day.withColumn("change", F.col("last_close") - previous)


def watchlist_coverage_daily(watchlist: DataFrame, ticks: DataFrame, curated: DataFrame,
                             trades: DataFrame) -> DataFrame:
    """Per watched symbol and day: regular-session minutes covered by the topic, vendor bars and trades.

    Each source is reduced to distinct (symbol, minute) pairs of the regular
    session before the three daily counts are joined, so the join works on
    one row per symbol and day.  A day appears when any source has a minute
    for the symbol; a source without minutes that day counts 0.  A trade
    minute is one with a priced trade (the minutes of the trade bars); it is
    taken from the tape directly, as repeated trade rows cannot change it.
    """
    from tickflow.functions.parsing import ntz_floor
    from tickflow.operators.joins import bounded_broadcast, distinct_watchlist

    watched = bounded_broadcast(distinct_watchlist(watchlist))

    def minutes(df: DataFrame, ts_col: str, name: str) -> DataFrame:
        return (df.where(F.col("symbol").isNotNull() & F.col(ts_col).isNotNull()
                         & in_regular_session(F.col(ts_col)))
                .join(watched, "symbol", "left_semi")
                .select("symbol", ntz_floor(F.col(ts_col), 60).alias("_m"))
                .distinct()
                .groupBy("symbol", F.to_date("_m").alias("day"))
                .agg(F.count(F.lit(1)).alias(name)))

    usable_ticks = ticks.where(F.col("close").isNotNull())
    counts = (minutes(usable_ticks, "ts", "topic_minutes")
              .join(minutes(curated, "ts", "vendor_minutes"), ["symbol", "day"], "full_outer")
              .join(minutes(trades.where(F.col("price").isNotNull()), "ts", "trade_minutes"),
                    ["symbol", "day"], "full_outer"))
    return counts.select("symbol", "day", *[F.coalesce(F.col(c), F.lit(0)).alias(c)
                                            for c in ["topic_minutes", "vendor_minutes", "trade_minutes"]])


def feed_gap_alerts(watchlist: DataFrame, ticks: DataFrame, trades: DataFrame,
                    min_missed_minutes: int = 5) -> DataFrame:
    """Runs of regular-session minutes in which a watched symbol traded but the topic sent no bar.

    A minute is covered by the trades when the symbol has a priced trade in
    it, and by the topic when a usable tick (symbol, bar time and close
    present) has a bar time in it.  Taking the trade-covered minutes of a
    symbol and day in time order, a run is a maximal stretch of them that the
    topic misses (minutes without trades neither count nor break a run); runs
    of more than ``min_missed_minutes`` minutes become alert rows (gap_start
    is the first missed minute, gap_end the end of the last one).

    Each source is first reduced to distinct (symbol, minute) pairs with
    partial aggregation; the run window then works per (symbol, day), which
    holds at most one session's 390 minutes however skewed the symbols are.
    """
    from tickflow.functions.parsing import ntz_floor
    from tickflow.operators.joins import bounded_broadcast, distinct_watchlist

    watched = bounded_broadcast(distinct_watchlist(watchlist))

    def minutes(df: DataFrame, ts_col: str, traded: int) -> DataFrame:
        return (df.where(F.col("symbol").isNotNull() & F.col(ts_col).isNotNull()
                         & in_regular_session(F.col(ts_col)))
                .join(watched, "symbol", "left_semi")
                .select("symbol", ntz_floor(F.col(ts_col), 60).alias("minute_ts"),
                        F.lit(traded).alias("_traded"), F.lit(1 - traded).alias("_sent")))

    covered = (minutes(trades.where(F.col("price").isNotNull()), "ts", 1)
               .unionByName(minutes(ticks.where(F.col("close").isNotNull()), "ts", 0))
               .groupBy("symbol", "minute_ts")
               .agg(F.max("_traded").alias("_traded"), F.max("_sent").alias("_sent"))
               .where(F.col("_traded") == 1)
               .withColumn("day", F.to_date("minute_ts")))
    sent_so_far = F.sum("_sent").over(
        Window.partitionBy("symbol", "day").orderBy("minute_ts")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    runs = (covered.withColumn("_run", sent_so_far)
            .where(F.col("_sent") == 0)
            .groupBy("symbol", "day", "_run")
            .agg(F.min("minute_ts").alias("gap_start"),
                 F.max("minute_ts").alias("_last"),
                 F.count(F.lit(1)).alias("missed_minutes")))
    return (runs.where(F.col("missed_minutes") > min_missed_minutes)
            .select("symbol", "gap_start",
                    (F.col("_last") + F.expr("INTERVAL 60 SECONDS")).alias("gap_end"),
                    "day", "missed_minutes"))
