"""Bar history tables fed more than once and in any order, and odd payload fields."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tickflow.operators.history import vendor_bar_versions
from tickflow.operators.ticks import payload_fields
from tickflow.plans import jobs
from tickflow.operators.vendor import bar_records, write_bar_history
from tickflow.sources.tables import read_vendor_bar_lines, read_vendor_bars, split_broken_lines, table_path
from tests.support import assert_same_rows

T0 = dt.datetime(2025, 3, 3, 15, 0)


def test_a_return_to_earlier_values_is_a_new_version(spark):
    rows = [(n, T0 + dt.timedelta(minutes=n), "AAA", T0, 1.0, 9.0, 1.0, close, 5)
            for n, close in enumerate([2.0, 2.0, 3.0, None, 3.0, 2.0])]
    records = spark.createDataFrame(rows, "row_id bigint, fetched_at timestamp, symbol string, ts timestamp_ntz, "
                                          "open double, high double, low double, close double, volume bigint")
    found = sorted((r.version, r.close, r.source_row_id, r.valid_to) for r in vendor_bar_versions(records).collect())
    minute = lambda n: T0 + dt.timedelta(minutes=n)
    assert found == [(1, 2.0, 0, minute(2)), (2, 3.0, 2, minute(5)), (3, 2.0, 5, None)]


def test_versions_do_not_depend_on_the_order_of_files(spark, sf_tiny, tmp_path):
    whole = jobs.vendor_bar_versions_job(spark, sf_tiny).toPandas()
    bars = read_vendor_bars(spark, table_path(sf_tiny, "vendor_bars"))
    table = str(tmp_path / "versions")
    for name, part in [("newer", "row_id % 3 > 0"), ("older", "row_id % 3 < 2"), ("again", "row_id % 3 > 0")]:
        bars.where(part).write.parquet(str(tmp_path / name / "vendor_bars.parquet"))
        result = jobs.vendor_bar_versions_job(spark, str(tmp_path / name), table)
    assert_same_rows(result.toPandas(), whole, ["symbol", "ts", "version"])


def test_consolidating_again_changes_nothing(spark, sf_tiny, tmp_path):
    table = str(tmp_path / "bars")
    once = jobs.consolidated_minute_bars_job(spark, sf_tiny, table=table).toPandas()
    again = jobs.consolidated_minute_bars_job(spark, sf_tiny, table=table).toPandas()
    assert set(once["source"]) == {"vendor", "feed", "trades"}
    assert_same_rows(again, once, ["symbol", "ts"])


def test_payload_fields_of_odd_objects(spark):
    values = ['{"a":1,"a":"x","a":2,"b":{"k":1,"k":2}}', ' {"\\u0061":null,"A ":[],"c":"{}"}\n', '{"a":1}{}', "{}", None]
    rows = [("stock_prices", 0, n, T0, None, v and v.encode()) for n, v in enumerate(values)]
    rows.append(rows[0])
    messages = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, "
                                           "key binary, value binary")
    found = {(r.field, r.json_type): r.messages for r in payload_fields(messages).collect()}
    assert found == {("a", "number"): 1, ("a", "string"): 1, ("b", "object"): 1, ("a", "null"): 1,
                     ("A ", "array"): 1, ("c", "string"): 1}


# Made-up vendor rows: (row_id, ts, exchange time).  New York moved its clocks on 9 March and 2 November 2025.
TIMES = [(1, "2025-03-07 14:30:00Z", (3, 7, 9, 30)), (2, "2025-03-10T13:30:00+00:00", (3, 10, 9, 30)),
         (3, "2025-03-10 09:30:00-04:00", (3, 10, 9, 30)), (4, "2025-11-02 05:30:00Z", (11, 2, 1, 30)),
         (5, "2025-11-02 06:30:00Z", (11, 2, 1, 30)), (6, "2025-11-03 20:00:00 +0530", (11, 3, 9, 30)),
         (7, "2025-03-10 09:31:00", (3, 10, 9, 31))]


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_broken_lines_are_set_aside_and_the_others_load(spark, tmp_path, fmt):
    fields = ["row_id", "fetched_at", "symbol", "ts", "open", "high", "low", "close", "volume"]
    rows = [[n, "2025-03-10T14:00:00Z", "AAA", ts, "1.5", "2", "1", "n/a", "100"] for n, ts, _ in TIMES]
    late = [8, "2025-03-10T14:00:00Z", "AAA", "yesterday", "1.5", "2", "1", "2", "100"]
    if fmt == "csv":
        broken = ["x9,not a row", "10,2025-03-10T14:00:00Z,AAA,2025-03-10 09:30:00,1,2,1,2,100,one too many"]
        lines = [",".join(fields), *(",".join(map(str, row)) for row in [*rows, late]), *broken]
    else:
        broken = ['{"row_id": 9, "symbol": ', "[1, 2"]
        lines = [*(json.dumps(dict(zip(fields, row))) for row in [*rows, late]), *broken]
    (tmp_path / "bars").write_text("\n".join(lines) + "\n")
    bars, aside = split_broken_lines(read_vendor_bar_lines(spark, str(tmp_path / "bars"), fmt))
    assert bars.schema == read_vendor_bars(spark, str(tmp_path / "bars")).schema
    texts = {r.broken_line for r in aside.collect()}
    assert aside.count() == 3 and set(broken) < texts and "yesterday" in (texts - set(broken)).pop()
    write_bar_history(bars, str(tmp_path / "history"))
    found = {r.row_id: (r.ts, r.open, r.close) for r in bar_records(spark.read.parquet(str(tmp_path / "history"))).collect()}
    assert found == {n: (dt.datetime(2025, *at), 1.5, None) for n, _, at in TIMES}
