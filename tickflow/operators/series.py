"""Live chart tables: per-symbol and single series, the symbol board, arrays and alerts.

Arrival order is (arrived_at, partition, offset): the order in which a
consumer of the topic sees the messages.  Positions, previous closes and
"greatest time so far" are computed with the chunked scans of
:mod:`tickflow.operators.order`, so no symbol's whole history is sorted in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.labels import change_color, change_label, price_title, time_label
from tickflow.operators.order import (
    arrival_key,
    with_position_and_previous,
    with_running_max_before,
)

SERIES_COLUMNS = ["partition", "offset", "arrived_at", "symbol", "ts", "close",
                  "position", "time_label", "price_change", "color", "change_label"]


def _with_change(df: DataFrame) -> DataFrame:
    change = F.col("close") - F.col("prev_close")
    return (df.withColumn("time_label", time_label(F.col("ts")))
            .withColumn("price_change", change)
            .withColumn("color", change_color(F.col("price_change")))
            .withColumn("change_label", change_label(F.col("price_change"))))


def live_series_multi(ticks: DataFrame) -> DataFrame:
    """Each symbol's series: position, time label, tick-to-tick change, colour and label.

    Ticks without a symbol are left out.  Equal payloads in different
    messages are separate ticks.
    """
    keyed = ticks.where(F.col("symbol").isNotNull()).withColumn("_k", arrival_key())
    scanned = with_position_and_previous(keyed, ["symbol"], "_k", ["close"])
    return _with_change(scanned).select(*SERIES_COLUMNS)


def first_symbol(ticks: DataFrame) -> Column:
    """Scalar: the symbol of the first tick in arrival order that has one."""
    first = ticks.where(F.col("symbol").isNotNull()).select(
        F.min(F.struct("arrived_at", "partition", "offset", "symbol"))["symbol"].alias("s"))
    return first.scalar()


def live_series_single(ticks: DataFrame) -> DataFrame:
    """One series over the whole topic ignoring symbol, labelled with the first symbol received.

    The global order is scanned in chunks; only the table of row counts
    (one row per second of arrivals) is ordered in a single task.
    """
    keyed = ticks.withColumn("_k", arrival_key())
    scanned = with_position_and_previous(keyed, [], "_k", ["close"])
    return _with_change(scanned).select(
        "partition", "offset", "arrived_at", "ts", "close", "position", "time_label",
        "price_change", "color", "change_label", first_symbol(ticks).alias("series_label"))


def live_board_multi(ticks: DataFrame) -> DataFrame:
    """One row per symbol: first arrival, rank by first arrival, current price and title.

    The current price is the close of the symbol's last-arriving tick (NULL
    if that close is NULL), not the tick with the latest bar time.
    """
    per_symbol = (
        ticks.where(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(F.min(F.struct("arrived_at", "partition", "offset")).alias("_first"),
             F.max(F.struct("arrived_at", "partition", "offset", "close")).alias("_last"))
    )
    # One row per symbol: the ranking window is as small as the symbol list.
    rank = F.row_number().over(Window.orderBy("_first"))
    return per_symbol.select(
        "symbol",
        F.col("_first.arrived_at").alias("first_arrived_at"),
        rank.cast("bigint").alias("symbol_rank"),
        F.col("_last.close").alias("current_price"),
        price_title(F.col("symbol"), F.col("_last.close")).alias("title"),
    )


def symbol_series_arrays(series: DataFrame, since=None) -> DataFrame:
    """Per symbol, aligned lists of time labels and closes in arrival order.

    This is the chart-ready view and holds a whole series in one row; use
    ``since`` (an instant) to bound it.  The long ``live_series_multi`` table
    is the scalable form.
    """
    if since is not None:
        series = series.where(F.col("arrived_at") >= F.lit(since).cast("timestamp"))
    points = F.array_sort(F.collect_list(F.struct(
        F.col("arrived_at"), F.col("partition"), F.col("offset"),
        F.col("time_label"), F.col("close"))))
    return (series.groupBy("symbol").agg(points.alias("_p"))
            .select("symbol",
                    F.transform("_p", lambda p: p["time_label"]).alias("time_labels"),
                    F.transform("_p", lambda p: p["close"]).alias("prices")))


def new_symbols(ticks: DataFrame, c1, c2) -> DataFrame:
    """Symbols of the batch (c1 <= arrived_at < c2) that no earlier tick (arrived_at < c1) has."""
    named = ticks.where(F.col("symbol").isNotNull())
    c1, c2 = F.lit(c1).cast("timestamp"), F.lit(c2).cast("timestamp")
    batch = named.where((F.col("arrived_at") >= c1) & (F.col("arrived_at") < c2)).select("symbol").distinct()
    history = named.where(F.col("arrived_at") < c1).select("symbol").distinct()
    return batch.join(history, "symbol", "left_anti")


def late_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks whose bar time is earlier than a bar time the symbol already sent, and by how much."""
    keyed = (ticks.where(F.col("symbol").isNotNull() & F.col("ts").isNotNull())
             .withColumn("_k", arrival_key()))
    scanned = with_running_max_before(keyed, ["symbol"], "_k", "ts")
    return (
        scanned.where(F.col("ts") < F.col("max_prior_ts"))
        .select("partition", "offset", "symbol", "ts", "max_prior_ts",
                F.timestamp_diff("SECOND", F.col("ts"), F.col("max_prior_ts")).cast("bigint")
                .alias("lateness_seconds"))
    )


def price_move_alerts(series: DataFrame, threshold: float = 0.02) -> DataFrame:
    """Ticks whose close moved ``threshold`` or more (relative) from the symbol's previous tick."""
    prev = F.col("close") - F.col("price_change")
    move = F.col("price_change") / prev
    return (
        series.where(F.col("price_change").isNotNull() & (prev > 0))
        .withColumn("move", move)
        .where(F.abs(F.col("move")) >= F.lit(threshold))
        .select("partition", "offset", "symbol", "ts", "close", "move",
                F.when(F.col("move") > 0, F.lit("up")).otherwise(F.lit("down")).alias("direction"))
    )



def filter_symbol(ticks: DataFrame, symbol: str) -> DataFrame:
    """One symbol's ticks, matched exactly (case, spaces and Unicode matter)."""
    return ticks.where(F.col("symbol") == F.lit(symbol))


def current_price(ticks: DataFrame) -> DataFrame:
    """Per symbol, the close of its last-arriving tick (NULL when that close is NULL)."""
    return (ticks.where(F.col("symbol").isNotNull()).groupBy("symbol")
            .agg(F.max(F.struct("arrived_at", "partition", "offset", "close"))["close"].alias("current_price")))


def distinct_symbols(ticks: DataFrame) -> DataFrame:
    """Symbols seen, with the arrival of their first tick, in order of first appearance."""
    return (ticks.where(F.col("symbol").isNotNull()).groupBy("symbol")
            .agg(F.min("arrived_at").alias("first_arrived_at"),
                 F.min(F.struct("arrived_at", "partition", "offset")).alias("_first"))
            .orderBy("_first").drop("_first"))


def symbol_count(ticks: DataFrame) -> DataFrame:
    """Number of distinct symbols seen so far (one row)."""
    return ticks.select(F.count_distinct("symbol").alias("symbol_count"))


def append_series(history: DataFrame, batch: DataFrame) -> DataFrame:
    """History followed by a new batch of ticks, duplicates kept (UNION ALL by column name)."""
    return history.unionByName(batch)
