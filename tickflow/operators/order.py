"""Ordered scans over very long per-key sequences without one task per key.

Many operators need "the previous tick of the same symbol", "the position of
a tick in its symbol's series" or "the greatest time seen so far".  Written as
a window partitioned by symbol, Spark sorts each symbol's whole history in a
single task, and one hot symbol can hold a third of all rows.  The helpers
here cut each key's sequence into *chunks* of about ``CHUNK_ROWS`` rows,
however crowded a stretch of time is, run the window inside each (key, chunk)
and carry what crosses a chunk boundary through a small per-chunk table:

* prefix aggregates (counts, sums, maxima) of earlier chunks come from a
  window over the per-chunk table, which has one row per key and chunk;
* bounded frames (the last ``n`` rows) get the last ``n`` rows of earlier
  chunks copied in ("halo" rows) and drop them again after the window.

The per-chunk table has one row per key and ``CHUNK_ROWS`` rows, and is joined
back on (key, chunk), the partitioning the chunk window already produced.
Sequences that are short by nature, such as minute bars, may pass a chunk
column of their own (the day).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"
CARRIED = "_carried"

# Rows of one key that a single task puts in order; a second's rows are never split.
CHUNK_ROWS = 1_000_000
_SECOND = "_second"


def arrival_key() -> Column:
    """Arrival order of price-topic messages: (arrived_at, partition, offset)."""
    return F.struct("arrived_at", "partition", "offset")


def _window(keys: list[str], *extra: str) -> Window:
    cols = [*keys, *extra]
    return Window.partitionBy(*cols) if cols else Window.partitionBy()


def with_volume_chunks(df: DataFrame, keys: list[str], second: Column) -> DataFrame:
    """Add the chunk column: each key's rows in order of ``second``, cut every ``CHUNK_ROWS`` rows.

    Rows are counted per key and second, and the running count gives the
    chunk.  Only seconds after a key's first chunk are joined back, so
    the join is empty (and dropped at run time) while all keys are short.
    """
    timed = df.withColumn(_SECOND, second)
    up_to = _window(keys).orderBy(_SECOND).rowsBetween(Window.unboundedPreceding, 0)
    later = (timed.groupBy(*keys, _SECOND).agg(F.count(F.lit(1)).alias("_rows"))
             .withColumn(CHUNK, F.floor((F.sum("_rows").over(up_to) - F.col("_rows")) / F.lit(CHUNK_ROWS)))
             .where(F.col(CHUNK) > 0).drop("_rows"))
    return (timed.join(later, [*keys, _SECOND], "left")
            .withColumn(CHUNK, F.coalesce(F.col(CHUNK), F.lit(0))).drop(_SECOND))


def with_chunk(df: DataFrame, keys: list[str], chunk: Column | None = None) -> DataFrame:
    """Add the chunk column if ``df`` has none: ``chunk``, or else by volume in order of ``arrived_at``."""
    if CHUNK in df.columns:
        return df
    if chunk is not None:
        return df.withColumn(CHUNK, chunk)
    return with_volume_chunks(df, keys, F.unix_seconds("arrived_at"))


def prefix_over_chunks(per_chunk: DataFrame, keys: list[str],
                       combine: dict[str, str]) -> DataFrame:
    """Combine each chunk's values over all *earlier* chunks of the same key.

    ``per_chunk`` has one row per (keys, chunk); ``combine`` maps a column to
    'sum', 'max', 'min' or 'last' (the latest non-NULL value).  Returns keys, chunk and ``<column>_before`` (NULL
    for a key's first chunk).  The table has one row per key and chunk, so
    this window is small next to the data.
    """
    earlier = _window(keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    combiners = {"sum": F.sum, "max": F.max, "min": F.min,
                 "last": lambda c: F.last(c, ignorenulls=True)}
    return per_chunk.select(
        *keys, CHUNK,
        *[combiners[how](F.col(name)).over(earlier).alias(f"{name}_before")
          for name, how in combine.items()],
    )


def with_tail_of_previous_chunks(df: DataFrame, keys: list[str], order: str, tail: int,
                                 chunk: Column | None = None) -> DataFrame:
    """Copy into every chunk the last ``tail`` rows of the same key's earlier chunks.

    Original rows get ``_carried = false``; copies get ``_carried = true`` and
    the chunk they were copied into.  A window over (keys, chunk) ordered by
    ``order`` whose frame reaches at most ``tail`` rows back then sees exactly
    what it would see over the whole sequence.  Each copy is made at most
    ``tail`` times, so the extra volume is bounded by tail^2 per chunk.
    """
    df = with_chunk(df, keys, chunk).withColumn(CARRIED, F.lit(False))
    if tail <= 0:
        return df
    last_first = _window(keys, CHUNK).orderBy(F.col(order).desc())
    tails = df.withColumn("_rd", F.row_number().over(last_first)).where(F.col("_rd") <= tail).drop("_rd")
    # A tail row is needed by every chunk that holds one of the next ``tail``
    # tail rows of its key: those are exactly the chunks after its own up to
    # the one where ``tail`` newer rows have accumulated.
    ahead = _window(keys).orderBy(order).rowsBetween(1, tail)
    copies = (
        tails.withColumn("_targets", F.collect_set(F.col(CHUNK)).over(ahead))
        .withColumn("_target", F.explode("_targets"))
        .where(F.col("_target") != F.col(CHUNK))
        .drop("_targets", CHUNK)
        .withColumnRenamed("_target", CHUNK)
        .withColumn(CARRIED, F.lit(True))
    )
    return df.unionByName(copies.select(*df.columns))


def with_position_and_previous(df: DataFrame, keys: list[str], order: str,
                               values: list[str], chunk: Column | None = None) -> DataFrame:
    """Add ``position`` (0-based index in the key's sequence) and ``prev_<value>`` columns.

    ``prev_<value>`` is ``value`` of the immediately preceding row of the same
    key: NULL for the key's first row, or when that row's value is NULL.  The
    result keeps the chunk column for callers that scan further.
    """
    staged = with_chunk(df, keys, chunk)
    w = _window(keys, CHUNK).orderBy(order)
    local = staged.select("*", (F.row_number().over(w) - 1).alias("_local"),
                          *[F.lag(value).over(w).alias(f"prev_{value}") for value in values])
    per_chunk = staged.groupBy(*keys, CHUNK).agg(
        F.count(F.lit(1)).alias("_count"), F.max(F.struct(order, *values)).alias("_last"))
    before = prefix_over_chunks(per_chunk, keys, {"_count": "sum", "_last": "last"})
    first = F.col("_local") == 0
    return (
        local.join(before, [*keys, CHUNK], "left")
        .withColumns({f"prev_{value}": F.when(first, F.col(f"_last_before.{value}")).otherwise(F.col(f"prev_{value}"))
                      for value in values})
        .withColumn("position", F.coalesce(F.col("_count_before"), F.lit(0)) + F.col("_local"))
        .drop("_local", "_count_before", "_last_before")
    )


def with_running_max_before(df: DataFrame, keys: list[str], order: str, value: str,
                            chunk: Column | None = None) -> DataFrame:
    """Add ``max_prior_<value>``: the greatest ``value`` among the key's earlier rows."""
    staged = with_chunk(df, keys, chunk)
    w = _window(keys, CHUNK).orderBy(order)
    local = (
        staged.withColumn("_local_max", F.max(value).over(w.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("_chunk_max", F.max(value).over(_window(keys, CHUNK)))
        .withColumn("_first", F.row_number().over(w) == 1)
    )
    per_chunk = local.where(F.col("_first")).select(*keys, CHUNK, "_chunk_max")
    before = prefix_over_chunks(per_chunk, keys, {"_chunk_max": "max"})
    return (
        local.join(before, [*keys, CHUNK], "left")
        .withColumn(f"max_prior_{value}", F.greatest(F.col("_local_max"), F.col("_chunk_max_before")))
        .drop("_local_max", "_chunk_max", "_first", "_chunk_max_before")
    )


def with_running_sums(df: DataFrame, keys: list[str], order: str, values: list[str],
                      chunk: Column | None = None) -> DataFrame:
    """Add ``cum_<value>``: the sum of ``value`` over the key's rows up to and including each row."""
    staged = with_chunk(df, keys, chunk)
    w = _window(keys, CHUNK).orderBy(order)
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    local = staged
    for value in values:
        local = (local.withColumn(f"_cum_{value}", F.sum(value).over(running))
                 .withColumn(f"_tot_{value}", F.sum(value).over(_window(keys, CHUNK))))
    local = local.withColumn("_first", F.row_number().over(w) == 1)
    per_chunk = local.where(F.col("_first")).select(*keys, CHUNK, *[f"_tot_{v}" for v in values])
    before = prefix_over_chunks(per_chunk, keys, {f"_tot_{v}": "sum" for v in values})
    out = local.join(before, [*keys, CHUNK], "left")
    for value in values:
        out = out.withColumn(
            f"cum_{value}",
            F.coalesce(F.col(f"_tot_{value}_before"), F.lit(0)) + F.coalesce(F.col(f"_cum_{value}"), F.lit(0)))
    return out.drop("_first", *[c for v in values for c in (f"_cum_{v}", f"_tot_{v}", f"_tot_{v}_before")])
