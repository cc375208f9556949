"""The JSON bar message: strict parsing of the payload and encoding of bars.

A payload is one flat JSON object with the keys symbol, timestamp, open, high,
low, close and volume.  Parsing reads every field as text first, so a quoted
number ("101.5") and a bare one (101.5) read alike, and then converts with the
tolerant parsers of :mod:`tickflow.functions.parsing`.  The parse is strict
about JSON itself: truncated text, a bare ``NaN`` anywhere, single quotes, or
anything but one object mark the whole message invalid and all of its fields
NULL.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.functions.parsing import (
    decimal_text_to_double,
    decimal_text_to_long,
    wall_time_text_to_ntz,
)

PAYLOAD_FIELDS = ["symbol", "timestamp", "open", "high", "low", "close", "volume"]

_CORRUPT = "_corrupt_record"

PAYLOAD_TEXT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in PAYLOAD_FIELDS]
    + [T.StructField(_CORRUPT, T.StringType())]
)

# Strict JSON: no bare NaN/Infinity, no single quotes; malformed text is kept
# in the corrupt-record field instead of failing the job.
STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
}


def parse_payload(raw: Column) -> Column:
    """Parse payload text into a struct of the seven fields as text plus a corrupt marker."""
    return F.from_json(raw, PAYLOAD_TEXT_SCHEMA, STRICT_JSON_OPTIONS)


def payload_is_object(raw: Column, parsed: Column) -> Column:
    """True when the text is exactly one valid JSON object, with white space around it at most.

    The parser stops after the first object.  Where the first closing brace ends the text, nothing can
    follow the object.  Any other text is set between other elements of
    an array: it must add one element and no more; text that closes
    the array itself cannot give three elements both times.
    """
    text = F.btrim(raw, F.lit(" \t\r\n"))

    def length(before: str, after: str) -> Column:
        return F.json_array_length(F.concat(F.lit(before), raw, F.lit(after)))

    return F.coalesce(
        parsed[_CORRUPT].isNull()
        & text.startswith("{")
        & ((F.instr(text, "}") == F.length(text))
           | ((length("[0,", ",0]") == 3) & (length("[0,0,", "]") == 3))),
        F.lit(False))


def payload_columns(raw: Column, parsed: Column) -> dict[str, Column]:
    """Typed fields of a parsed payload; every field is NULL for an invalid message."""
    ok = payload_is_object(raw, parsed)

    def field(expr: Column) -> Column:
        return F.when(ok, expr)

    return {
        "valid_json": F.coalesce(ok, F.lit(False)),
        "symbol": field(parsed["symbol"]),
        "ts": field(wall_time_text_to_ntz(parsed["timestamp"])),
        "open": field(decimal_text_to_double(parsed["open"])),
        "high": field(decimal_text_to_double(parsed["high"])),
        "low": field(decimal_text_to_double(parsed["low"])),
        "close": field(decimal_text_to_double(parsed["close"])),
        "volume": field(decimal_text_to_long(parsed["volume"])),
    }


class _JsonObject(list):
    """A parsed object as its (name, value) pairs, so that repeated names stay."""


def _json_type(value) -> str:
    if isinstance(value, bool):
        return "boolean"
    if value is None:
        return "null"
    if isinstance(value, str):
        return "string"
    if isinstance(value, _JsonObject):
        return "object"
    return "array" if isinstance(value, list) else "number"


@F.pandas_udf(T.ArrayType(T.StructType().add("field", "string").add("json_type", "string")))
def payload_field_types(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Distinct (name, JSON type) pairs of the top-level fields of valid JSON objects; NULL gives NULL.

    Spark's own JSON functions either read "1" and 1 alike or refuse objects with repeated names.
    """
    decoder = json.JSONDecoder(object_pairs_hook=_JsonObject, parse_int=float)

    def fields(text):
        if text is None:
            return None
        pairs = {(name.encode("utf-8", "replace").decode(), _json_type(value))
                 for name, value in decoder.decode(text.strip())}
        return [{"field": name, "json_type": kind} for name, kind in sorted(pairs)]

    for texts in batches:
        yield texts.map(fields)


def encode_bar_json(symbol: Column, ts: Column, open_: Column, high: Column, low: Column,
                    close: Column, volume: Column) -> Column:
    """Encode one bar as the UTF-8 JSON message value; NULL fields are written as null."""
    body = F.struct(
        symbol.alias("symbol"),
        F.date_format(ts, "yyyy-MM-dd HH:mm:ss").alias("timestamp"),
        open_.alias("open"),
        high.alias("high"),
        low.alias("low"),
        close.alias("close"),
        volume.alias("volume"),
    )
    return F.encode(F.to_json(body, {"ignoreNullFields": "false"}), "UTF-8")


def encode_key(symbol: Column) -> Column:
    """Message key: the symbol as UTF-8 bytes."""
    return F.encode(symbol, "UTF-8")
