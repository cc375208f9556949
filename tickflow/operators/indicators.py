"""Technical indicators on minute bars and on ticks.

Sequences are ordered per symbol across days.  Bounded look-backs (the last
20 bars, the previous 60 returns) run as windows over daily chunks with the
needed tail of earlier days copied in; recursive averages (EWMA, MACD, RSI)
use :func:`tickflow.operators.recurrence.ewm_scan`.  Neither sorts a
symbol's whole history in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.operators.order import (
    CARRIED,
    CHUNK,
    with_position_and_previous,
    with_tail_of_previous_chunks,
    with_volume_chunks,
)
from tickflow.operators.recurrence import ewm_scan, ewm_scans
from tickflow.session import checkpoint_root


def _day_chunk(ts_col: str) -> F.Column:
    return F.unix_date(F.to_date(F.col(ts_col)))


def minute_returns(bars: DataFrame) -> DataFrame:
    """Log return of each minute bar against the symbol's previous bar of the same day.

    A (symbol, day) holds at most 1,440 minute bars, so a window per
    (symbol, day) is bounded.
    """
    w = Window.partitionBy("symbol", F.to_date("bar_ts")).orderBy("bar_ts")
    prev_ts = F.lag("bar_ts").over(w)
    prev_close = F.lag("close").over(w)
    ratio_ok = (F.col("close") > 0) & (prev_close > 0)
    return bars.select(
        "symbol", "bar_ts", prev_ts.alias("prev_bar_ts"),
        F.when(ratio_ok, F.log(F.col("close") / prev_close)).alias("log_return"),
    )


def realized_volatility_daily(returns: DataFrame) -> DataFrame:
    """Per symbol and day: number of returns and the square root of their sum of squares."""
    r = F.col("log_return")
    return (returns.groupBy("symbol", F.to_date("bar_ts").alias("day"))
            .agg(F.count(r).alias("returns"), F.sum(r * r).alias("_ss"))
            .select("symbol", "day", "returns",
                    F.when(F.col("returns") > 0, F.sqrt("_ss")).alias("realized_vol")))


def top_movers_daily(daily: DataFrame, k: int = 10) -> DataFrame:
    """Each day's ``k`` symbols with the largest absolute open-to-close percentage move."""
    moves = daily.where(F.col("open") > 0).select(
        "day", "symbol", (F.lit(100.0) * (F.col("close") / F.col("open") - 1)).alias("pct_change"))
    # One row per symbol and day: the ranking window holds one day's symbols.
    w = Window.partitionBy("day").orderBy(F.abs("pct_change").desc(), F.col("symbol").asc())
    return (moves.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("day", F.col("rank").cast("int").alias("rank"), "symbol", "pct_change"))


def _bounded_lookback(df: DataFrame, ts_col: str, rows_back: int) -> tuple[DataFrame, Window]:
    staged = with_tail_of_previous_chunks(df, ["symbol"], ts_col, rows_back, _day_chunk(ts_col))
    return staged, Window.partitionBy("symbol", CHUNK).orderBy(ts_col)


def bollinger_bands(bars: DataFrame, n: int = 20, k: float = 2.0) -> DataFrame:
    """Mean of the last ``n`` closes with bands ``k`` population standard deviations away."""
    staged, w = _bounded_lookback(bars.select("symbol", "bar_ts", "close"), "bar_ts", n - 1)
    frame = w.rowsBetween(-(n - 1), 0)
    full = F.count(F.lit(1)).over(frame) >= n
    mid = F.when(full, F.avg("close").over(frame))
    sd = F.when(full, F.stddev_pop("close").over(frame))
    return (staged.withColumn("mid", mid).withColumn("_sd", sd)
            .where(~F.col(CARRIED))
            .select("symbol", "bar_ts", "mid",
                    (F.col("mid") + F.lit(k) * F.col("_sd")).alias("upper"),
                    (F.col("mid") - F.lit(k) * F.col("_sd")).alias("lower")))


def return_zscore_anomalies(returns: DataFrame, lookback: int = 60, min_count: int = 30,
                            threshold: float = 4.0) -> DataFrame:
    """Returns more than ``threshold`` sample deviations from the symbol's previous ``lookback`` returns."""
    usable = returns.where(F.col("log_return").isNotNull()).select("symbol", "bar_ts", "log_return")
    staged, w = _bounded_lookback(usable, "bar_ts", lookback)
    frame = w.rowsBetween(-lookback, -1)
    scored = (staged
              .withColumn("_n", F.count("log_return").over(frame))
              .withColumn("_mean", F.avg("log_return").over(frame))
              .withColumn("_sd", F.stddev_samp("log_return").over(frame))
              .where(~F.col(CARRIED) & (F.col("_n") >= min_count) & (F.col("_sd") > 0))
              .withColumn("z", (F.col("log_return") - F.col("_mean")) / F.col("_sd")))
    return scored.where(F.abs("z") > threshold).select("symbol", "bar_ts", "log_return", "z")


def ewma_close(ticks: DataFrame, alpha: float = 0.2) -> DataFrame:
    """Per tick, the exponentially weighted average of the symbol's closes in arrival order."""
    usable = ticks.where(F.col("symbol").isNotNull() & F.col("close").isNotNull()).select(
        "partition", "offset", "arrived_at", "symbol", "close")
    chunked = with_volume_chunks(usable, ["symbol"], F.unix_seconds("arrived_at"))
    scanned = ewm_scan(chunked, ["symbol"], ["arrived_at", "partition", "offset"], "close", alpha,
                       "ewma", F.col(CHUNK))
    return scanned.select("partition", "offset", "symbol", "ewma")


def macd(bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    """EMA(fast) - EMA(slow) of close, its EMA(signal), and their difference.

    Both EMAs of close come from one scan; the signal line needs the MACD
    line first, so it is a second scan.
    """
    base = bars.where(F.col("close").isNotNull()).select("symbol", "bar_ts", "close")
    lines = ewm_scans(base, ["symbol"], ["bar_ts"], _day_chunk("bar_ts"),
                      [("close", 2.0 / (fast + 1), "_fast"), ("close", 2.0 / (slow + 1), "_slow")])
    lines = lines.withColumn("macd", F.col("_fast") - F.col("_slow"))
    with_signal = ewm_scan(lines, ["symbol"], ["bar_ts"], "macd", 2.0 / (signal + 1), "signal",
                           _day_chunk("bar_ts"))
    return with_signal.select("symbol", "bar_ts", "macd", "signal",
                              (F.col("macd") - F.col("signal")).alias("histogram"))


def rsi(bars: DataFrame, n: int = 14) -> DataFrame:
    """Wilder's relative strength index over ``n`` changes of close; NULL for the first ``n`` bars."""
    base = bars.select("symbol", "bar_ts", "close")
    # Seeds, the smoothed tail and the output rows all read the positioned
    # bars; checkpoint them once instead of repeating the ordered scan.
    checkpoint_root(bars.sparkSession)
    seq = with_position_and_previous(base, ["symbol"], "bar_ts", ["close"],
                                     _day_chunk("bar_ts")).drop(CHUNK).checkpoint()
    change = F.col("close") - F.col("prev_close")
    seq = (seq.withColumn("_gain", F.greatest(change, F.lit(0.0)))
           .withColumn("_loss", F.greatest(-change, F.lit(0.0))))
    # Plain means of the first n changes (positions 1..n), one row per symbol.
    seeds = (seq.where((F.col("position") >= 1) & (F.col("position") <= n))
             .groupBy("symbol")
             .agg(F.avg("_gain").alias("_g0"), F.avg("_loss").alias("_l0"), F.count(F.lit(1)).alias("_c")))
    tail = (seq.where(F.col("position") >= n)
            .join(seeds.where(F.col("_c") == n), "symbol", "inner"))
    alpha = 1.0 / n
    scanned = ewm_scans(tail, ["symbol"], ["bar_ts"], _day_chunk("bar_ts"),
                        [("_gain", alpha, "_avg_gain"), ("_loss", alpha, "_avg_loss")],
                        {"_avg_gain": F.col("_g0"), "_avg_loss": F.col("_l0")})
    g, l = F.col("_avg_gain"), F.col("_avg_loss")
    value = (F.when((l == 0) & (g == 0), F.lit(50.0))
             .when(l == 0, F.lit(100.0))
             .otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + g / l)))
    scored = scanned.select("symbol", "bar_ts", value.alias("rsi"))
    return seq.select("symbol", "bar_ts").join(scored, ["symbol", "bar_ts"], "left")

