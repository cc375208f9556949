"""Bar history: one series out of all sources, and every version of a vendor bar."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.operators.vendor import PRICE_FIELDS, valid_bars

BAR_FIELDS = [*PRICE_FIELDS, "volume"]

# Sources of minute bars, the preferred one first.
BAR_SOURCES = ["vendor", "feed", "trades"]


def source_rank(source: Column) -> Column:
    """Place of a bar's source in ``BAR_SOURCES``, from 1."""
    return F.array_position(F.array(*map(F.lit, BAR_SOURCES)), source)


def consolidated_minute_bars(curated: DataFrame, feed_bars: DataFrame, trade_bars: DataFrame) -> DataFrame:
    """One bar per (symbol, ts): the vendor's, or else the feed's, or else the one built from trades.

    All fields of a bar come from its source, NULLs included.
    """
    frames = [curated, feed_bars, trade_bars.withColumnRenamed("bar_ts", "ts")]
    every = reduce(DataFrame.unionByName, [
        df.select("symbol", "ts", *BAR_FIELDS, F.lit(rank).alias("_rank")) for rank, df in enumerate(frames)])
    best = every.groupBy("symbol", "ts").agg(
        F.min("_rank").alias("_rank"), *[F.min_by(c, "_rank").alias(c) for c in BAR_FIELDS])
    return best.select("symbol", "ts", F.array(*map(F.lit, BAR_SOURCES))[F.col("_rank")].alias("source"), *BAR_FIELDS)


def vendor_bar_versions(records: DataFrame) -> DataFrame:
    """Every version of each (symbol, ts) with the time from which, and until which, it was the newest.

    Valid rows are taken in row_id order; one opens a version if its prices or
    volume differ from the row before it.  A minute is fetched a handful
    of times, so the windows are small however busy the symbol is.
    """
    by_row = Window.partitionBy("symbol", "ts").orderBy("row_id")
    bar = F.struct(*BAR_FIELDS)
    opened = valid_bars(records).withColumn("_opens", ~bar.eqNullSafe(F.lag(bar).over(by_row))).where("_opens")
    return opened.select(
        "symbol", "ts", F.row_number().over(by_row).cast("bigint").alias("version"),
        F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(by_row).alias("valid_to"),
        *BAR_FIELDS, F.col("row_id").alias("source_row_id"))
