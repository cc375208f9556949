"""Small hand-made inputs with known answers.

All rows here are made up for the tests: invented prices on 2024-01-02 for
tickers AAPL, TSLA, GOOGL and AMZN, with dirty payloads written on purpose.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from tickflow.sources.tables import MESSAGES_SCHEMA, VENDOR_BARS_SCHEMA, WATCHLIST_SCHEMA

BASE_ARRIVAL = dt.datetime(2024, 1, 2, 14, 0, 0, tzinfo=dt.timezone.utc)

# (micro-batch, seq, symbol, bar time, close): seq is the arrival order.
TICKS_SMALL = [
    (0, 0, "TSLA", "09:30:00", 250.0),
    (0, 1, "AAPL", "09:30:00", 100.0),
    (0, 2, "AAPL", "09:31:00", 101.5),
    (1, 3, "AAPL", "09:31:00", 101.5),
    (1, 4, "AAPL", "09:34:59", 99.0),
    (1, 5, "AAPL", "09:35:00", 102.0),
    (1, 6, "TSLA", "09:35:00", 247.75),
    (2, 7, "GOOGL", "15:58:00", 140.0),
    (3, 8, "GOOGL", "15:59:00", 141.0),
    (4, 9, "AAPL", "09:32:00", 98.0),
]


def tick_payload(symbol: str, clock: str, close: float) -> bytes:
    return json.dumps({"symbol": symbol, "timestamp": f"2024-01-02 {clock}", "close": close}).encode()


def tick_messages(spark: SparkSession, rows=TICKS_SMALL) -> DataFrame:
    data = [("stock_prices", 0, seq, BASE_ARRIVAL + dt.timedelta(seconds=seq), None, tick_payload(s, c, p))
            for _, seq, s, c, p in rows]
    return spark.createDataFrame(data, MESSAGES_SCHEMA)


T = '"timestamp":"2024-01-02 09:30:00"'

# (offset, value text or None): dirty payloads, one failure each.
DIRTY_VALUES = [
    (0, '{"symbol":"AAPL",' + T + ',"close":100.0}'),
    (1, '{"symbol":"AAPL",' + T + ',"close":"102.0","x":1}'),
    (2, '{"symbol":"AAPL",' + T + '}'),
    (3, '{"symbol":"AAPL",' + T + ',"close":"abc"}'),
    (4, '{"symbol":"AAPL",' + T + ',"close":NaN}'),
    (5, '{' + T + ',"close":5.0}'),
    (6, '{"symbol":"AAPL","timestamp":"junk","close":7.0}'),
    (7, '{"symbol":"AAPL","close":'),
    (8, None),
    (9, '{"symbol":"TSLA",' + T + ',"close":null}'),
    (10, '{"symbol":"AMZN",' + T + ',"close":"NaN"}'),
]


def dirty_messages(spark: SparkSession) -> DataFrame:
    data = [("stock_prices", 0, off, BASE_ARRIVAL + dt.timedelta(seconds=off), None,
             None if v is None else v.encode()) for off, v in DIRTY_VALUES]
    # The same message delivered twice counts once.
    data.append(data[0])
    return spark.createDataFrame(data, MESSAGES_SCHEMA)


WATCHLIST = [("AAPL", 1), ("TSLA", 2), ("GOOGL", 3), ("AMZN", 4)]

# (row_id, symbol, bar time, open, high, low, close, volume) as landed text.
BARS_SMALL = [
    (1, "AAPL", "2023-12-29 15:59:00", "98.0", "99.5", "97.5", "99.0", "500"),
    (2, "AAPL", "2024-01-02 09:31:00", "100.0", "102.0", "99.75", "101.5", "800"),
    (3, "AAPL", "2024-01-02 09:30:00", "99.5", "100.5", "99.0", "100.0", "1200"),
    (4, "TSLA", "2023-12-29 15:59:00", "249.0", "251.0", "248.5", "250.0", "0"),
    (5, "GOOGL", "2024-01-02 09:30:00", "139.0", "140.5", "138.5", "abc", "300"),
    (6, "MSFT", "2024-01-02 09:30:00", "370.0", "371.0", "369.0", "370.5", "900.0"),
]


def vendor_bars(spark: SparkSession) -> DataFrame:
    fetched = dt.datetime(2024, 1, 2, 15, 0, tzinfo=dt.timezone.utc)
    data = [(rid, fetched, s, dt.datetime.fromisoformat(t), o, h, lo, c, v) for rid, s, t, o, h, lo, c, v in BARS_SMALL]
    return spark.createDataFrame(data, VENDOR_BARS_SCHEMA)


def watchlist(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(WATCHLIST, WATCHLIST_SCHEMA)
