"""Cross-symbol analytics: return correlation, correlated groups, clusters, trends, a direction model."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.operators.joins import BROADCAST_ROW_LIMIT, bounded_broadcast, distinct_watchlist


# Symbols whose returns are correlated at once: bounds the columns of a pivot and a task's matrices.
SYMBOL_BLOCK = 250


def watched_symbols(watchlist: DataFrame) -> list[str]:
    """The distinct watched symbols in byte order; the watchlist is configuration and does not grow with the data."""
    rows = distinct_watchlist(watchlist).collect()
    return sorted((r["symbol"] for r in rows), key=lambda s: s.encode("utf-8"))


def _pair_moments(k: int, split: int):
    """Per task, the moment matrices of pairwise-complete returns over its minutes.

    Pairs are those of a column before ``split`` and one from it on, or all pairs if ``split`` is ``k``.
    """

    def moments(batches):
        count = np.zeros((k, k))
        sum_x = np.zeros((k, k))
        sum_xx = np.zeros((k, k))
        sum_xy = np.zeros((k, k))
        cols = [f"c{i}" for i in range(k)]
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype="float64")
            present = (~np.isnan(x)).astype("float64")
            x0 = np.nan_to_num(x)
            count += present.T @ present          # n_ab: minutes where both have a return
            sum_x += x0.T @ present               # sum of x_a over those minutes
            sum_xx += (x0 * x0).T @ present       # sum of x_a^2 over those minutes
            sum_xy += x0.T @ x0                   # sum of x_a * x_b
        a, b = np.triu_indices(k, 1)
        if split < k:
            a, b = np.repeat(np.arange(split), k - split), np.tile(np.arange(split, k), split)
        yield pd.DataFrame({
            "a": a.astype("int32"), "b": b.astype("int32"), "n": count[a, b],
            "sx": sum_x[a, b], "sy": sum_x[b, a], "sxx": sum_xx[a, b], "syy": sum_xx[b, a],
            "sxy": sum_xy[a, b]})

    return moments


def symbol_correlation(returns: DataFrame, watchlist: DataFrame, min_common: int = 30) -> DataFrame:
    """Pearson correlation of minute log returns for each pair of watched symbols.

    Returns are pivoted to one row per minute with one column per watched
    symbol (a shuffle by minute).  Each task then accumulates, with numpy,
    the pairwise-complete moment matrices of its minutes, and a small
    aggregate sums the per-task matrices.  No pair rows are materialised;
    the per-task output is a fixed k x k summary however many minutes there
    are.  A long watchlist is cut into blocks of ``SYMBOL_BLOCK`` symbols and
    every two blocks are correlated in turn.
    """
    from tickflow.session import ship_package_code

    ship_package_code()
    symbols = watched_symbols(watchlist)
    if len(symbols) < 2:
        return returns.sparkSession.createDataFrame([], "symbol_a string, symbol_b string, n bigint, corr double")
    blocks = [symbols[at:at + SYMBOL_BLOCK] for at in range(0, len(symbols), SYMBOL_BLOCK)]
    parts = [_block_correlation(returns, block, other, min_common)
             for i, block in enumerate(blocks) for other in [[], *blocks[i + 1:]]]
    return reduce(DataFrame.unionAll, parts)


def _block_correlation(returns: DataFrame, block: list[str], other: list[str], min_common: int) -> DataFrame:
    """Correlation of the pairs within ``block``, or between it and ``other`` if that has symbols."""
    spark = returns.sparkSession
    symbols = block + other
    k = len(symbols)
    # Pivot on each symbol's index in the list: column names are matched
    # without regard to case, so 'QZV' and 'qzv' cannot both be column names.
    index = spark.createDataFrame(list(enumerate(symbols)), "idx int, symbol string")
    usable = returns.where(F.col("log_return").isNotNull()).join(F.broadcast(index), "symbol")
    wide = (usable.groupBy("bar_ts").pivot("idx", list(range(k))).agg(F.first("log_return"))
            .select(*[F.col(str(i)).cast("double").alias(f"c{i}") for i in range(k)]))
    schema = "a int, b int, n double, sx double, sy double, sxx double, syy double, sxy double"
    sums = (wide.mapInPandas(_pair_moments(k, len(block)), schema)
            .groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in ["n", "sx", "sy", "sxx", "syy", "sxy"]]))
    n = F.col("n")
    var_a = n * F.col("sxx") - F.col("sx") * F.col("sx")
    var_b = n * F.col("syy") - F.col("sy") * F.col("sy")
    cov = n * F.col("sxy") - F.col("sx") * F.col("sy")
    # A variance that is zero up to rounding (a constant series) has no correlation.
    flat_a = var_a <= F.lit(1e-12) * n * F.col("sxx")
    flat_b = var_b <= F.lit(1e-12) * n * F.col("syy")
    names = spark.createDataFrame(list(enumerate(symbols)), "i int, s string")
    out = (sums.where(n >= min_common)
           .join(F.broadcast(names.withColumnRenamed("i", "a").withColumnRenamed("s", "symbol_a")), "a")
           .join(F.broadcast(names.withColumnRenamed("i", "b").withColumnRenamed("s", "symbol_b")), "b")
           .select("symbol_a", "symbol_b", n.cast("bigint").alias("n"),
                   F.when(~flat_a & ~flat_b, cov / F.sqrt(var_a * var_b)).alias("corr")))
    return out


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Label every vertex with the smallest vertex id of its connected component.

    Label propagation: each round a vertex takes the smallest label among
    itself and its neighbours, until no label changes.  Each round is a join
    of the edge list with the current labels; the labels are checkpointed
    every few rounds so the plan does not grow without end.
    """
    spark: SparkSession = vertices.sparkSession
    from tickflow.session import checkpoint_root

    checkpoint_root(spark)
    both_ways = (edges.select(F.col("src"), F.col("dst"))
                 .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
                 .distinct())
    labels = vertices.select(F.col("id"), F.col("id").alias("label"))
    rounds = 0
    while True:
        offered = (both_ways.join(labels.withColumnRenamed("id", "src"), "src")
                   .groupBy("dst").agg(F.min("label").alias("offer"))
                   .withColumnRenamed("dst", "id"))
        updated = (labels.join(offered, "id", "left")
                   .select("id", F.least("label", F.coalesce("offer", "label")).alias("label")))
        rounds += 1
        if rounds % 4 == 0:
            updated = updated.checkpoint()
        changed = updated.join(labels.withColumnRenamed("label", "old"), "id").where(
            F.col("label") != F.col("old")).limit(1).count()
        labels = updated
        if changed == 0 or (max_rounds is not None and rounds >= max_rounds):
            return labels


def correlated_symbol_groups(returns: DataFrame, watchlist: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Watched symbols grouped into connected components of strong return correlation."""
    watched = bounded_broadcast(distinct_watchlist(watchlist), BROADCAST_ROW_LIMIT)
    nodes = returns.select("symbol").join(watched, "symbol", "left_semi").distinct()
    links = (symbol_correlation(returns, watchlist)
             .where(F.col("corr") >= threshold)
             .select(F.col("symbol_a").alias("src"), F.col("symbol_b").alias("dst"))
             .join(nodes.withColumnRenamed("symbol", "src"), "src", "left_semi")
             .join(nodes.withColumnRenamed("symbol", "dst"), "dst", "left_semi"))
    # The edge list is tiny (pairs of watched symbols); checkpoint it once so
    # the label-propagation rounds do not recompute the correlations.
    from tickflow.session import checkpoint_root

    checkpoint_root(returns.sparkSession)
    components = connected_components(nodes.withColumnRenamed("symbol", "id").checkpoint(), links.checkpoint())
    return components.select(F.col("id").alias("symbol"), F.col("label").alias("group_id"))


def volume_trend_fit(daily: DataFrame) -> DataFrame:
    """Least-squares line of daily volume against the day's index among all days present.

    The day index comes from the distinct days of the whole table, a table
    with one row per calendar day.
    """
    points = daily.where(F.col("volume").isNotNull())
    days = daily.select("day").distinct()
    index = days.select("day", (F.dense_rank().over(Window.orderBy("day")) - 1).alias("x"))
    xy = points.join(index, "day").select("symbol", F.col("x").cast("double").alias("x"),
                                           F.col("volume").cast("double").alias("y"))
    fit = xy.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_distinct("x").alias("_xs"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("_r2"),
        F.var_pop("y").alias("_vy"),
    )
    return (fit.where(F.col("_xs") >= 2)
            .select("symbol", "days", "slope", "intercept",
                    F.when(F.col("_vy") > 0, F.col("_r2")).alias("r2")))
