"""Readers with declared schemas for the price topic, trade tape, vendor bars and watchlist."""

from tickflow.sources.tables import (
    MESSAGES_SCHEMA,
    TRADES_SCHEMA,
    VENDOR_BARS_SCHEMA,
    WATCHLIST_SCHEMA,
    read_messages,
    read_trades,
    read_vendor_bar_lines,
    read_vendor_bars,
    read_watchlist,
    split_broken_lines,
    table_path,
)
from tickflow.sources.topics import kafka_batch_reader_options, kafka_stream_reader_options, replay_topic

__all__ = [
    "MESSAGES_SCHEMA", "TRADES_SCHEMA", "VENDOR_BARS_SCHEMA", "WATCHLIST_SCHEMA",
    "read_messages", "read_trades", "read_vendor_bars", "read_vendor_bar_lines",
    "read_watchlist", "split_broken_lines", "table_path",
    "kafka_batch_reader_options", "kafka_stream_reader_options", "replay_topic",
]
