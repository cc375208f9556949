"""Landed vendor bars: typing, validation, curation and the feed's choice of bar.

Vendor rows carry prices and volume as text.  Typing turns unreadable text
into NULL; validation sets aside rows a curated table must not hold; curation
keeps one row per (symbol, minute), the newest valid fetch winning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.parsing import computed_once, decimal_text_to_double, decimal_text_to_long, in_regular_session
from tickflow.functions.payload import encode_bar_json, encode_key
from tickflow.operators.joins import bounded_broadcast, distinct_watchlist
from tickflow.operators.keys import time_id_key

BAR_RECORD_COLUMNS = ["row_id", "fetched_at", "symbol", "ts", "open", "high", "low", "close", "volume"]
CURATED_COLUMNS = ["symbol", "ts", "open", "high", "low", "close", "volume", "source_row_id"]
PRICE_FIELDS = ["open", "high", "low", "close"]
VENDOR_COLUMNS = ["row_id", "fetched_at", "symbol", "ts", "open", "high", "low", "close", "volume"]


BAR_DATE = "bar_date"


def write_bar_history(vendor_bars: DataFrame, path: str) -> None:
    """Land vendor rows partitioned by the date of their bar time (folder ``bar_date=...``).

    Reading that layout with :func:`select_bar_files` prunes whole date
    folders before any file is opened.
    """
    (vendor_bars.withColumn(BAR_DATE, F.to_date("ts"))
     .repartition(BAR_DATE).write.mode("append").partitionBy(BAR_DATE).parquet(path))


def select_bar_files(vendor_bars: DataFrame, symbols: list[str] | None = None,
                     start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Restrict raw vendor rows to chosen symbols and an inclusive date range of bar time.

    The conditions compare the stored columns with literals, so they reach
    the file scan as pushed filters; on a layout partitioned by ``bar_date``
    the date range also prunes partitions.
    """
    partitioned = BAR_DATE in vendor_bars.columns
    if symbols is not None:
        vendor_bars = vendor_bars.where(F.col("symbol").isin(list(symbols)))
    if partitioned and start is not None:
        vendor_bars = vendor_bars.where(F.col(BAR_DATE) >= F.lit(start))
    if partitioned and end is not None:
        vendor_bars = vendor_bars.where(F.col(BAR_DATE) <= F.lit(end))
    if start is not None:
        vendor_bars = vendor_bars.where(
            F.col("ts") >= F.lit(dt.datetime.combine(start, dt.time())).cast("timestamp_ntz"))
    if end is not None:
        after = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
        vendor_bars = vendor_bars.where(F.col("ts") < F.lit(after).cast("timestamp_ntz"))
    return vendor_bars


def type_bars(vendor_bars: DataFrame) -> DataFrame:
    """Vendor rows with prices as doubles and volume as a whole number; bad text gives NULL."""
    stored = ["row_id", "fetched_at", "symbol", "ts"]
    return computed_once(vendor_bars.select(
        *stored,
        *[decimal_text_to_double(F.col(c)).alias(c) for c in PRICE_FIELDS],
        decimal_text_to_long(F.col("volume")).alias("volume"),
    ), *stored)


def bar_records(vendor_bars: DataFrame, symbols: list[str] | None = None,
                start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Landed bars for chosen symbols and dates, typed, one row per distinct row_id."""
    chosen = select_bar_files(vendor_bars, symbols, start, end).select(*VENDOR_COLUMNS)
    # Rows repeating a row_id are whole copies: a row-level distinct keeps one
    # per row_id as a hash aggregate.
    return type_bars(chosen.distinct())


def quarantine_reason() -> F.Column:
    """First failed validation of a typed bar, or NULL for a valid bar."""
    any_price_null = F.lit(False)
    for c in PRICE_FIELDS:
        any_price_null = any_price_null | F.col(c).isNull()
    return (
        F.when(any_price_null, F.lit("bad_price"))
        .when(F.col("high") < F.col("low"), F.lit("high_below_low"))
        .when((F.col("open") < F.col("low")) | (F.col("open") > F.col("high"))
              | (F.col("close") < F.col("low")) | (F.col("close") > F.col("high")), F.lit("out_of_range"))
        .when(F.col("volume").isNull() | (F.col("volume") < 0), F.lit("bad_volume"))
    )


def vendor_bar_quarantine(records: DataFrame) -> DataFrame:
    """Typed bars that fail validation, each with its first failing reason."""
    return (records.withColumn("reason", quarantine_reason())
            .where(F.col("reason").isNotNull())
            .select("row_id", "symbol", "ts", "reason"))


def valid_bars(records: DataFrame) -> DataFrame:
    """Typed bars that pass validation."""
    return records.where(quarantine_reason().isNull())


def newest_per_minute(valid: DataFrame) -> DataFrame:
    """One row per (symbol, ts): the fields of the row with the greatest row_id.

    One ``max_by`` per field, all ordered by row_id, keeps this a hash
    aggregate with a partial step before the shuffle.
    """
    source = valid.withColumnRenamed("row_id", "source_row_id") if "row_id" in valid.columns else valid
    return (
        source.groupBy("symbol", "ts")
        .agg(*[F.max_by(c, "source_row_id").alias(c) for c in ["open", "high", "low", "close", "volume"]],
             F.max("source_row_id").alias("source_row_id"))
        .select(*CURATED_COLUMNS)
    )


def vendor_bars_curate(records: DataFrame) -> DataFrame:
    """Curated bars: per (symbol, minute) the newest valid fetch.

    An invalid newer revision never replaces a valid older one, because
    invalid rows are removed before choosing.
    """
    return newest_per_minute(valid_bars(records))


def latest_session_bars(records: DataFrame) -> DataFrame:
    """Each symbol's bars of its own latest date with data.

    The per-symbol latest date is an aggregate with one row per symbol;
    joining it back lets adaptive execution broadcast it once its real size
    is known.
    """
    dated = records.withColumn("_day", F.to_date("ts"))
    latest = dated.groupBy("symbol").agg(F.max("_day").alias("_day"))
    return dated.join(latest, ["symbol", "_day"], "left_semi").select(*BAR_RECORD_COLUMNS)


def watchlist_missing(watchlist: DataFrame, vendor_bars: DataFrame) -> DataFrame:
    """Watched symbols with no vendor rows at all (exact match; unreadable rows still count)."""
    watched = distinct_watchlist(watchlist)
    present = (vendor_bars.select("symbol")
               .join(bounded_broadcast(watched), "symbol", "left_semi")
               .distinct())
    return watched.join(present, "symbol", "left_anti")


def newest_watched_bars(watchlist: DataFrame, vendor_bars: DataFrame) -> DataFrame:
    """Per watched symbol with rows: its newest raw bar (greatest ts, then greatest row_id)."""
    watched = bounded_broadcast(distinct_watchlist(watchlist))
    rows = vendor_bars.join(watched, "symbol", "left_semi")
    order = time_id_key(F.col("ts"), F.col("row_id"))
    return rows.groupBy("symbol").agg(
        F.max("ts").alias("ts"),
        F.max_by("row_id", order).alias("row_id"),
        *[F.max_by(c, order).alias(c) for c in [*PRICE_FIELDS, "volume"]],
    )


def feed_status(watchlist: DataFrame, vendor_bars: DataFrame) -> DataFrame:
    """One outcome per watched symbol for a feed cycle: 'sent', 'no_data' or 'error'.

    'error' means the newest bar's close does not read as a finite number;
    one symbol's error does not affect the others.
    """
    return cycle_outcomes(watchlist, newest_watched_bars(watchlist, vendor_bars))


def cycle_outcomes(watchlist: DataFrame, newest: DataFrame) -> DataFrame:
    """The outcome of each watched symbol, given the ``newest`` raw bar of those that have one."""
    status = (
        F.when(F.col("row_id").isNull(), F.lit("no_data"))
        .when(decimal_text_to_double(F.col("close")).isNotNull(), F.lit("sent"))
        .otherwise(F.lit("error"))
    )
    detail = (
        F.when(F.col("row_id").isNull(), F.lit("no bars for this symbol"))
        .when(decimal_text_to_double(F.col("close")).isNotNull(),
              F.concat(F.lit("published bar "), F.col("ts").cast("string")))
        .otherwise(F.concat(F.lit("unreadable close '"), F.coalesce(F.col("close"), F.lit("null")),
                            F.lit("' in bar "), F.col("ts").cast("string")))
    )
    return (distinct_watchlist(watchlist)
            .join(newest, "symbol", "left")
            .select("symbol", status.alias("status"), detail.alias("detail")))


def feed_cycle_messages(watchlist: DataFrame, vendor_bars: DataFrame) -> DataFrame:
    """The messages one feed cycle publishes: each watched symbol's newest bar with a readable close."""
    return bar_messages(newest_watched_bars(watchlist, vendor_bars))


def bar_messages(newest: DataFrame) -> DataFrame:
    """A topic message for each of the raw bars ``newest`` whose close is readable."""
    readable = type_bars(newest.withColumn("fetched_at", F.lit(None).cast("timestamp"))).where(F.col("close").isNotNull())
    return readable.select(
        "symbol", "ts", "open", "high", "low", "close", "volume",
        encode_key(F.col("symbol")).alias("key"),
        encode_bar_json(F.col("symbol"), F.col("ts"), F.col("open"), F.col("high"), F.col("low"),
                        F.col("close"), F.col("volume")).alias("value"),
    )


def daily_bars_from_vendor(curated: DataFrame) -> DataFrame:
    """Daily bars per symbol from curated minute bars, all hours counting."""
    return (
        curated.groupBy("symbol", F.to_date("ts").alias("day"))
        .agg(F.min_by("open", "ts").alias("open"), F.max("high").alias("high"),
             F.min("low").alias("low"), F.max_by("close", "ts").alias("close"),
             F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("bars"))
    )


def _session_minutes(curated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Regular-session bars and, per (symbol, day), every whole minute from first to last bar."""
    session = curated.where(in_regular_session(F.col("ts"))).withColumn("day", F.to_date("ts"))
    spans = session.groupBy("symbol", "day").agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    minutes = spans.select(
        "symbol", "day",
        F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MINUTE"))).alias("ts"))
    return session, minutes


def missing_minutes(curated: DataFrame) -> DataFrame:
    """Regular-session minutes without a curated bar inside each symbol's traded span of a day."""
    session, minutes = _session_minutes(curated)
    return (minutes.join(session.select("symbol", "ts"), ["symbol", "ts"], "left_anti")
            .select("symbol", F.col("ts").alias("minute_ts")))


def gap_fill_minute_bars(curated: DataFrame) -> DataFrame:
    """Complete regular-session minute bars, carrying the last close into missing minutes.

    The fill runs per (symbol, day), at most 390 rows per window partition.
    """
    session, minutes = _session_minutes(curated)
    joined = minutes.join(session.drop("day", "source_row_id"), ["symbol", "ts"], "left")
    carried = F.last("close", ignorenulls=True).over(
        Window.partitionBy("symbol", "day").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0))
    filled = F.col("open").isNull()
    out = joined.withColumn("_carry", carried)
    return out.select(
        "symbol", "ts",
        *[F.when(filled, F.col("_carry")).otherwise(F.col(c)).alias(c) for c in PRICE_FIELDS],
        F.when(filled, F.lit(0).cast("bigint")).otherwise(F.col("volume")).alias("volume"),
        filled.alias("filled"),
    )


def watchlist_bars(bars: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Bars of watched symbols only (exact match); the checked-small watchlist is broadcast."""
    return bars.join(bounded_broadcast(distinct_watchlist(watchlist)), "symbol", "left_semi")


def latest_bar(bars: DataFrame, order_id: str = "row_id") -> DataFrame:
    """Each symbol's newest bar: greatest ts, ties broken by the greatest ``order_id``.

    Written as a rank-1 filter, which Spark limits per symbol before the
    shuffle, so only a few rows per task and symbol are exchanged.
    """
    newest_first = Window.partitionBy("symbol").orderBy(F.col("ts").desc(), F.col(order_id).desc())
    return (bars.withColumn("_rn", F.row_number().over(newest_first))
            .where(F.col("_rn") == 1).drop("_rn"))
