"""Windowed and rolling averages of close over ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.operators.order import arrival_key


def window_avg_close(ticks: DataFrame, duration: str = "5 minutes") -> DataFrame:
    """Mean close per symbol per epoch-aligned tumbling ``[start, end)`` window of bar time.

    Ticks without a time are dropped; NULL closes do not count; a NULL symbol
    is a group of its own; repeated polls each count.  Spark plans this as a
    partial mean before the shuffle and a final mean after it.
    """
    return (
        ticks.where(F.col("ts").isNotNull())
        .groupBy("symbol", F.window("ts", duration).alias("w"))
        .agg(F.avg("close").alias("moving_avg_close"))
        .select("symbol", F.col("w.start").alias("window_start"),
                F.col("w.end").alias("window_end"), "moving_avg_close")
    )


def sliding_window_avg(ticks: DataFrame, length: str = "5 minutes",
                       slide: str = "1 minute") -> DataFrame:
    """Mean close per symbol over windows of ``length`` starting every ``slide``.

    A tick counts in every window containing its bar time.  Ticks are first brought together by symbol
    and hour, with a copy for each hour in which a window containing them starts.  The windows of neighbouring
    ticks then meet in one task, which keeps one entry a window instead of one for each tick and window.
    """
    windows = ticks.where(F.col("ts").isNotNull())
    own_window = F.window("ts", length, slide).alias("w")
    if ticks.isStreaming:
        windows = windows.select("symbol", "close", own_window)
    else:
        hour = F.window("ts", f"1 hour {length}", "1 hour").start.alias("_hour")
        windows = (windows.select("symbol", "ts", "close", hour).repartition("symbol", "_hour")
                   .select("symbol", "close", "_hour", own_window)
                   .where((F.col("w.start") >= F.col("_hour")) & (F.col("w.start") < F.col("_hour") + F.expr("INTERVAL 1 HOUR"))))
    return (
        windows.groupBy("symbol", "w")
        .agg(F.avg("close").alias("avg_close"))
        .select("symbol", F.col("w.start").alias("window_start"),
                F.col("w.end").alias("window_end"), "avg_close")
    )


def rolling_avg_last_n(ticks: DataFrame, n: int = 5) -> DataFrame:
    """Per tick, the mean non-NULL close of the symbol's last ``n`` ticks in arrival order.

    The frame is bounded (``n`` rows), but a window partitioned by symbol
    still sorts one symbol's ticks in one task.  To keep a hot symbol from
    landing in one task the ticks are cut into chunks in order of arrival;
    each chunk also sees the last ``n - 1`` ticks of its symbol's earlier
    chunks, which are copied in before the window runs.
    """
    from tickflow.operators.order import with_tail_of_previous_chunks

    keyed = ticks.where(F.col("symbol").isNotNull()).withColumn("_k", arrival_key())
    staged = with_tail_of_previous_chunks(keyed, ["symbol"], "_k", n - 1)
    w = Window.partitionBy("symbol", "_chunk").orderBy("_k").rowsBetween(-(n - 1), 0)
    return (
        staged.withColumn("rolling_avg_close", F.avg("close").over(w))
        .where(~F.col("_carried"))
        .select("partition", "offset", "symbol", "rolling_avg_close")
    )
