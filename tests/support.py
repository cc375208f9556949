"""Comparison helpers: a Spark result against DuckDB reference SQL or a pandas frame."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["messages", "trades", "vendor_bars", "watchlist"]


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for col in out.columns:
        s = out[col]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[col] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(out[col]):
            out[col] = out[col].astype("datetime64[us]")
        elif s.dtype == object:
            out[col] = s.map(lambda v: bytes(v) if isinstance(v, (bytearray, memoryview)) else v)
    return out


def _equal(a, b, rel: float, abs_: float) -> bool:
    if hasattr(a, "__len__") and hasattr(b, "__len__") and not isinstance(a, (str, bytes)) \
            and not isinstance(b, (str, bytes)):
        a, b = list(a), list(b)
        return len(a) == len(b) and all(
            _equal(None if _missing(x) else x, None if _missing(y) else y, rel, abs_) for x, y in zip(a, b))
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)) or (isinstance(b, float) and math.isnan(b)):
        na = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT
        nb = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT
        return na and nb
    if a is pd.NaT or b is pd.NaT:
        return a is b
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (datetime.date, pd.Timestamp)) and isinstance(b, (datetime.date, pd.Timestamp)):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def _missing(v) -> bool:
    return v is None or v is pd.NaT or v is np.ma.masked or (isinstance(v, float) and math.isnan(v))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str],
                     rel: float = 1e-9, abs_: float = 1e-9, columns: list[str] | None = None) -> None:
    columns = columns or list(expected.columns)
    actual = _normalise(actual[columns]).astype(object).where(lambda d: d.notna(), None)
    expected = _normalise(expected[columns]).astype(object).where(lambda d: d.notna(), None)
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    sort = lambda d: d.sort_values(keys, key=lambda s: s.map(lambda v: (v is None, str(v) if not isinstance(v, (int, float)) else v))).reset_index(drop=True)
    actual, expected = sort(actual), sort(expected)
    mismatches = []
    for i in range(len(expected)):
        for col in columns:
            a, b = actual.at[i, col], expected.at[i, col]
            if not _equal(a, b, rel, abs_):
                mismatches.append((i, col, a, b, {k: expected.at[i, k] for k in keys}))
                break
        if len(mismatches) >= 5:
            break
    assert not mismatches, f"mismatching rows: {mismatches}"


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()
