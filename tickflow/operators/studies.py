"""Studies on minute bars: a moving-average backtest and an index of the watchlist."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.operators.order import CARRIED, CHUNK, with_tail_of_previous_chunks


def ma_crossover_backtest(bars: DataFrame, fast: int = 5, slow: int = 20) -> DataFrame:
    """Per symbol, the growth from holding it only after bars whose fast mean close exceeds the slow one.

    ``worst_ratio`` is the deepest fall of the strategy below its highest value so
    far.  A symbol's bars are scanned day by day; what a day inherits, the
    equity and its peak, comes from one row per symbol and day.  Equity is
    summed as logarithms.
    """
    priced = bars.where(F.col("close") > 0).select("symbol", "bar_ts", "close")
    staged = with_tail_of_previous_chunks(priced, ["symbol"], "bar_ts", slow, F.unix_date(F.to_date("bar_ts")))
    in_day = Window.partitionBy("symbol", CHUNK).orderBy("bar_ts")
    so_far = in_day.rowsBetween(Window.unboundedPreceding, 0)

    # Whole ten-thousandths make the comparison of the two means exact.
    units = F.round(F.col("close") * F.lit(10_000)).cast("bigint")
    last_fast, last_slow = in_day.rowsBetween(1 - fast, 0), in_day.rowsBetween(1 - slow, 0)
    is_long = ((F.count(F.lit(1)).over(last_slow) == slow)
               & (F.sum(units).over(last_fast) * slow > F.sum(units).over(last_slow) * fast))
    held = F.coalesce(F.lag("_long").over(in_day), F.lit(False))
    steps = (staged.withColumn("_long", is_long)
             .withColumn("_held", held)
             .withColumn("_step", F.when(F.col("_held"), F.log(F.col("close") / F.lag("close").over(in_day)))
                         .otherwise(F.lit(0.0)))
             .where(~F.col(CARRIED)))
    scanned = (steps.withColumn("_equity", F.sum("_step").over(so_far))
               .withColumn("_fall", F.col("_equity") - F.max("_equity").over(so_far)))
    days = scanned.groupBy("symbol", CHUNK).agg(
        F.count(F.lit(1)).alias("bars"),
        F.count(F.when(F.col("_long") & ~F.col("_held"), True)).alias("entries"),
        F.min_by("close", "bar_ts").alias("_first"), F.max_by("close", "bar_ts").alias("_last"),
        F.sum("_step").alias("_growth"), F.max("_equity").alias("_high"),
        F.min("_equity").alias("_low"), F.min("_fall").alias("_fall"))

    earlier = Window.partitionBy("symbol").orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    inherited = (days.withColumn("_start", F.coalesce(F.sum("_growth").over(earlier), F.lit(0.0)))
                 .withColumn("_peak", F.max(F.col("_start") + F.col("_high")).over(earlier)))
    return inherited.groupBy("symbol").agg(
        F.sum("bars").alias("bars"), F.sum("entries").alias("entries"),
        F.exp(F.sum("_growth")).alias("strategy_growth"),
        (F.max_by("_last", CHUNK) / F.min_by("_first", CHUNK)).alias("hold_growth"),
        F.exp(F.min(F.least("_fall", F.col("_start") + F.col("_low") - F.col("_peak")))).alias("worst_ratio"))


def watchlist_index(watched_bars: DataFrame) -> DataFrame:
    """Equal-weight index of the given symbols for every minute from 09:30 to 15:59 of a day.

    A day's members are the symbols that trade on it and traded before; each
    counts with its last price relative to its last close of an earlier day.
    """
    priced = watched_bars.where(F.col("close") > 0).select("symbol", F.to_date("bar_ts").alias("_day"), "bar_ts", "close")
    by_day = Window.partitionBy("symbol").orderBy("_day")
    members = (priced.groupBy("symbol", "_day").agg(F.max_by("close", "bar_ts").alias("_close"))
               .withColumn("_base", F.lag("_close").over(by_day))
               .where(F.col("_base").isNotNull()))
    opening = F.col("_day").cast("timestamp_ntz") + F.expr("INTERVAL '09:30' HOUR TO MINUTE")
    minutes = members.select("symbol", "_day", "_base", F.explode(F.sequence(
        opening, opening + F.expr("INTERVAL '06:29' HOUR TO MINUTE"), F.expr("INTERVAL 1 MINUTE"))).alias("minute_ts"))
    # What traded before the opening counts as the price of the first minute.
    prices = (priced.groupBy("symbol", F.greatest("bar_ts", opening).alias("minute_ts"))
              .agg(F.max_by("close", "bar_ts").alias("_price")))
    up_to_now = Window.partitionBy("symbol", "_day").orderBy("minute_ts").rowsBetween(Window.unboundedPreceding, 0)
    last = F.coalesce(F.last("_price", ignorenulls=True).over(up_to_now), F.col("_base"))
    return (minutes.join(prices, ["symbol", "minute_ts"], "left").withColumn("_last", last)
            .groupBy("minute_ts")
            .agg(F.count(F.lit(1)).alias("members"), F.avg(F.col("_last") / F.col("_base")).alias("index_growth"),
                 F.count(F.when(F.col("_last") > F.col("_base"), True)).alias("rising"),
                 F.count(F.when(F.col("_last") < F.col("_base"), True)).alias("falling")))
