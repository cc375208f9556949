"""Approximate and sampled summaries: distinct counts, quantiles, heavy symbols, samples.

Sketches are mergeable aggregation buffers, so they aggregate partially on
each task before the shuffle and combine across days or micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.parsing import utc_date
from tickflow.operators.trades import trades_dedup

# Rank accuracy of the quantile summaries: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# HLL sketch size (log2 of buckets): about 0.6 percent standard error, exact
# for small counts, where the sketch still lists the hashed items themselves.
HLL_LG_K = 15


def approx_distinct_symbols_daily(ticks: DataFrame) -> DataFrame:
    """Estimated distinct symbols per UTC day of arrival, from an HLL sketch per day."""
    named = ticks.where(F.col("symbol").isNotNull())
    return (named.groupBy(utc_date(F.col("arrived_at")).alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("symbol", HLL_LG_K)).alias("approx_symbols")))


def approx_close_quantiles(ticks: DataFrame) -> DataFrame:
    """Per symbol and bar date: exact tick count and approximate median and 95th percentile close."""
    usable = ticks.where(F.col("symbol").isNotNull() & F.col("ts").isNotNull() & F.col("close").isNotNull())
    q = F.percentile_approx("close", [0.5, 0.95], QUANTILE_ACCURACY)
    return (usable.groupBy("symbol", F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("symbol", "day", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


def approx_trade_size_quantiles(trades: DataFrame) -> DataFrame:
    """Per symbol and day: trade count and approximate median and 99th percentile size."""
    sized = trades_dedup(trades).where(F.col("size").isNotNull())
    q = F.percentile_approx("size", [0.5, 0.99], QUANTILE_ACCURACY)
    return (sized.groupBy("symbol", F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("symbol", "day", "n", F.col("_q")[0].cast("bigint").alias("p50_size"),
                    F.col("_q")[1].cast("bigint").alias("p99_size")))


def heavy_symbols(ticks: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Symbols carrying at least ``min_share`` of all ticks, with their tick counts.

    Counting per symbol is a hash aggregate whose state is one counter per
    symbol, combined partially on every task; the counts are exact, which
    satisfies any approximation bound.  The total is a scalar subquery over
    the same per-symbol table.
    """
    named = ticks.where(F.col("symbol").isNotNull())
    counts = named.groupBy("symbol").agg(F.count(F.lit(1)).alias("approx_ticks"))
    total = counts.select(F.sum("approx_ticks")).scalar()
    return counts.where(F.col("approx_ticks") >= F.lit(min_share) * total)


def sampled_ticks(ticks: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each tick independently with probability ``fraction``, reproducibly.

    The draw is a hash of the message identity and the seed, so the same seed
    and input keep the same ticks however the data is partitioned.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("partition"), F.col("offset")), F.lit(1 << 40))
    threshold = int(fraction * (1 << 40))
    return ticks.where(draw < F.lit(threshold))
