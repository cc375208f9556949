"""Column expressions shared by the operators (all built-in Spark functions)."""

from tickflow.functions.parsing import (
    decimal_text_to_double,
    decimal_text_to_long,
    ntz_micros,
    ntz_floor,
    utc_date,
    wall_time_text_to_ntz,
    exchange_time,
    minute_of_day,
    in_regular_session,
)
from tickflow.functions.labels import change_color, change_label, price_title, time_label
from tickflow.functions.payload import (
    PAYLOAD_FIELDS,
    encode_bar_json,
    encode_key,
    parse_payload,
    payload_columns,
)

__all__ = [
    "decimal_text_to_double", "decimal_text_to_long", "ntz_micros", "ntz_floor", "utc_date",
    "wall_time_text_to_ntz", "exchange_time", "minute_of_day", "in_regular_session",
    "change_color", "change_label", "price_title", "time_label",
    "parse_payload", "payload_columns", "encode_bar_json", "encode_key", "PAYLOAD_FIELDS",
]
