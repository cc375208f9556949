"""Declared schemas and batch readers for the input tables.

Files are always read with a declared schema: no inference pass over the
data, and a file whose columns drift fails loudly instead of silently
changing types.  Filters and projections applied to the returned DataFrames
reach the Parquet scan (``PushedFilters`` / ``ReadSchema``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.functions.parsing import exchange_time

# The price topic: Spark's Kafka source columns that the jobs use.
MESSAGES_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

TRADES_SCHEMA = T.StructType([
    T.StructField("trade_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("size", T.LongType()),
    T.StructField("venue", T.StringType()),
])

# Landed vendor bars keep prices and volume as the vendor's text.
VENDOR_BARS_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("open", T.StringType()),
    T.StructField("high", T.StringType()),
    T.StructField("low", T.StringType()),
    T.StructField("close", T.StringType()),
    T.StructField("volume", T.StringType()),
])

WATCHLIST_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("position", T.IntegerType()),
])


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return os.path.join(data_dir, f"{name}.parquet")


def _read(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    return spark.read.schema(schema).format(fmt).load(path)


def read_messages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A dump of the price topic (one row per delivered message)."""
    return _read(spark, path, MESSAGES_SCHEMA, fmt)


def read_trades(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The trade tape."""
    return _read(spark, path, TRADES_SCHEMA, fmt)


def read_vendor_bars(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed vendor bar files, prices as text."""
    return _read(spark, path, VENDOR_BARS_SCHEMA, fmt)


BROKEN_LINE = "broken_line"


def read_vendor_bar_lines(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Vendor bars from CSV files with a header, or from files of one JSON object a line (``fmt="json"``).

    The columns are those of the landed table and ``broken_line``, which is NULL for a good row.  A line
    that does not parse has its text there, and one without a readable row_id, symbol or ts its fields as JSON, so
    that neither stops a load nor gets lost.  Bar times with an offset become exchange time.  A CSV
    header with other columns is an error.
    """
    names = VENDOR_BARS_SCHEMA.fieldNames()
    schema = T.StructType([T.StructField(f.name, T.StringType()) if f.name == "ts" else f for f in VENDOR_BARS_SCHEMA])
    options = {"columnNameOfCorruptRecord": BROKEN_LINE, "header": True, "enforceSchema": False}
    lines = spark.read.schema(schema.add(BROKEN_LINE, T.StringType())).options(**options).format(fmt).load(path)
    ts = exchange_time(F.col("ts"))
    unusable = F.col("row_id").isNull() | F.col("symbol").isNull() | ts.isNull()
    broken = F.coalesce(F.col(BROKEN_LINE), F.when(unusable, F.to_json(F.struct(*names))))
    return lines.select(*(ts.alias(name) if name == "ts" else name for name in names), broken.alias(BROKEN_LINE))


def split_broken_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The good rows of ``lines`` as vendor bars, and the text of the broken ones."""
    broken = F.col(BROKEN_LINE).isNotNull()
    return lines.where(~broken).drop(BROKEN_LINE), lines.where(broken).select(BROKEN_LINE)


def read_watchlist(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The symbols the feed polls."""
    return _read(spark, path, WATCHLIST_SCHEMA, fmt)


# Scans of at most this many splits may be spread: a split holds at most 128 MB by default.
FEW_SPLITS = 4


def spread_over_cores(df: DataFrame) -> DataFrame:
    """Give a CPU-heavy scan of a small table at least one task per core.

    A Parquet file is split by row groups, so a small table kept in one file
    may scan as a single task.  Such a scan of a few splits is spread round-robin
    before the expensive work.  Anything larger is returned unchanged, however many
    cores there are, so this never shuffles more than some hundred megabytes.
    """
    splits = df.rdd.getNumPartitions()
    if splits <= FEW_SPLITS and splits < df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return df
