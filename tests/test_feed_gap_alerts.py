"""Feed gap alerts on small hand-built rows with the odd cases spelled out."""

from __future__ import annotations

import datetime as dt

from tickflow.operators.feed import feed_gap_alerts


def _t(day: int, hh: int, mm: int, ss: int = 0) -> dt.datetime:
    return dt.datetime(2025, 3, day, hh, mm, ss)


def test_gap_alerts_on_built_rows(spark):
    # Duplicate entry, a lower-case copy and a symbol without data, as real watchlists have.
    watchlist = spark.createDataFrame([("AAA", 1), ("AAA", 2), ("aaa", 3), ("CCC", 4), ("ZZZ", 5), ("EEE", 6)],
                                      "symbol string, position int")
    trades = (
        [("AAA", _t(3, 10, m, 15), 10.0) for m in range(10)]            # 10:00-10:09 traded
        + [("AAA", _t(3, 10, 4, 30), 10.0)] * 2                          # repeated trade rows
        + [("AAA", _t(3, 10, 20), None)]                                 # no price: not a trade minute
        + [("AAA", _t(3, 8, m), 10.0) for m in range(10)]                # pre-market, ignored
        + [("AAA", _t(4, 15, m), 10.0) for m in range(55, 60)]           # five minutes to the close...
        + [("AAA", _t(4, 16, m), 10.0) for m in range(6)]                # ...then after hours, ignored
        + [("CCC", _t(3, 11, m), 5.0) for m in range(6)]                 # six missed minutes
        + [("CCC", _t(4, 12, m), 5.0) for m in range(6)]                 # split by a covered minute
        + [("EEE", _t(3, 13, m), 7.0) for m in (0, 1, 2, 30, 31, 32)]    # quiet minutes do not split a run
        + [("DDD", _t(3, 10, m), 1.0) for m in range(30)]                # not watched
        + [(None, _t(3, 10, m), 1.0) for m in range(30)]                 # no symbol
    )
    trades_df = spark.createDataFrame(trades, "symbol string, ts timestamp_ntz, price double")
    ticks = spark.createDataFrame([
        ("AAA", _t(3, 10, 0), 10.0), ("AAA", _t(3, 10, 1, 59), 10.0),
        ("AAA", _t(3, 10, 5), None),                                     # unusable close
        ("AAA", _t(3, 10, 9), 10.0), ("AAA", _t(3, 10, 9), 10.0),        # repeated tick
        ("CCC", _t(4, 12, 3, 30), 5.0), ("AAA", None, 10.0),
    ], "symbol string, ts timestamp_ntz, close double")

    rows = sorted(tuple(r) for r in feed_gap_alerts(watchlist, ticks, trades_df).collect())
    assert rows == [
        ("AAA", _t(3, 10, 2), _t(3, 10, 9), dt.date(2025, 3, 3), 7),
        ("CCC", _t(3, 11, 0), _t(3, 11, 6), dt.date(2025, 3, 3), 6),
        ("EEE", _t(3, 13, 0), _t(3, 13, 33), dt.date(2025, 3, 3), 6),
    ]


def test_gap_alert_threshold_is_exclusive(spark):
    watchlist = spark.createDataFrame([("AAA", 1)], "symbol string, position int")
    trades = spark.createDataFrame([("AAA", _t(5, 13, m), 2.0) for m in range(5)],
                                   "symbol string, ts timestamp_ntz, price double")
    ticks = spark.createDataFrame([], "symbol string, ts timestamp_ntz, close double")
    assert feed_gap_alerts(watchlist, ticks, trades).count() == 0
    assert feed_gap_alerts(watchlist, ticks, trades, min_missed_minutes=4).count() == 1
