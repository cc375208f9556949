"""Shared inputs of the jobs, read from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow import DEFAULT_TOPIC
from tickflow.operators import ticks as tick_ops
from tickflow.operators import trades as trade_ops
from tickflow.operators import vendor as vendor_ops
from tickflow.sources.tables import (
    read_messages,
    read_trades,
    read_vendor_bars,
    read_watchlist,
    spread_over_cores,
    table_path,
)
from tickflow.sources.topics import topic_kafka_batch


def messages(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC, servers: str | None = None) -> DataFrame:
    """The price topic dump, or ``topic`` itself from the brokers at ``servers``.

    The JSON parse is the heaviest per-row work, so a small dump is spread over the cores.
    """
    if servers:
        return topic_kafka_batch(spark, servers, topic)
    return spread_over_cores(read_messages(spark, table_path(data_dir, "messages")))


def trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trades(spark, table_path(data_dir, "trades"))


def vendor_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_vendor_bars(spark, table_path(data_dir, "vendor_bars"))


def watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_watchlist(spark, table_path(data_dir, "watchlist"))


def ticks(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    return tick_ops.parse_ticks(messages(spark, data_dir), topic)


def bars(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC, servers: str | None = None) -> DataFrame:
    return tick_ops.parse_bars(messages(spark, data_dir, topic, servers), topic)


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor_ops.bar_records(vendor_bars(spark, data_dir))


def curated(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor_ops.vendor_bars_curate(records(spark, data_dir))


def minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return trade_ops.minute_bars_from_trades(trades(spark, data_dir))
