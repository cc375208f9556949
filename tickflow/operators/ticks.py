"""From price-topic messages to ticks and bars.

A message is identified by (topic, partition, offset).  The dumps and
replays these operators read may hold the same message more than once, so
each operator keeps one copy.  Parsing happens *before* that deduplication:
only the small parsed columns cross the shuffle, never the JSON text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow import DEFAULT_TOPIC
from tickflow.functions.parsing import computed_once, utc_date
from tickflow.functions.payload import parse_payload, payload_columns, payload_field_types
from tickflow.session import ship_package_code

TICK_COLUMNS = ["partition", "offset", "arrived_at", "symbol", "ts", "close"]
BAR_COLUMNS = ["partition", "offset", "arrived_at", "symbol", "ts",
               "open", "high", "low", "close", "volume"]

# Quarantine reasons, in the order they are tested.
QUARANTINE_REASONS = ["no_value", "bad_json", "no_symbol", "bad_timestamp", "bad_close"]


def decode_messages(messages: DataFrame, topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    """Messages of ``topic`` with the payload decoded and parsed, one row per delivery.

    Adds ``arrived_at`` (the broker time), ``raw`` (the value as UTF-8 text),
    ``valid_json`` and the typed payload fields symbol, ts, open, high, low,
    close and volume.  Deliveries are not deduplicated here.
    """
    if topic is not None:
        messages = messages.where(F.col("topic") == F.lit(topic))
    # The payload is parsed inside a generator (``inline`` of a one-element
    # array).  Filters on parsed fields, such as the non-NULL time a window
    # requires, then stay above the parse: pushed below a plain projection
    # they would inline and repeat the JSON parse once per referenced field.
    staged = messages.select(
        "topic", "partition", "offset",
        F.col("timestamp").alias("arrived_at"),
        F.col("value").cast("string").alias("raw"),
    ).select("*", F.inline(F.array(F.struct(parse_payload(F.col("raw")).alias("_payload")))))
    fields = payload_columns(F.col("raw"), F.col("_payload"))
    return staged.select(
        "topic", "partition", "offset", "arrived_at", "raw",
        *[expr.alias(name) for name, expr in fields.items()],
    )


def _one_per_message(df: DataFrame, topic: str | None) -> DataFrame:
    """One row per message id.

    Rows repeating (topic, partition, offset) are whole copies and parsing is
    deterministic, so their parsed rows are equal too; a row-level distinct
    keeps one per message as a hash aggregate (a keyed ``dropDuplicates``
    would sort the whole topic to carry its string columns).
    """
    return computed_once(df).distinct()


def parse_ticks(messages: DataFrame, topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    """One tick (symbol, bar time, close) per message of the topic, bad or not.

    Invalid JSON gives a tick whose symbol, ts and close are all NULL; a bad
    field gives NULL for that field only.  Symbols are kept exactly as sent.
    """
    decoded = decode_messages(messages, topic)
    cols = TICK_COLUMNS if topic is not None else ["topic", *TICK_COLUMNS]
    return _one_per_message(decoded.select(*cols), topic)


def parse_bars(messages: DataFrame, topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    """One full open/high/low/close/volume bar per message of the topic, bad or not."""
    decoded = decode_messages(messages, topic)
    cols = BAR_COLUMNS if topic is not None else ["topic", *BAR_COLUMNS]
    return _one_per_message(decoded.select(*cols), topic)


def quarantine_reason() -> F.Column:
    """The first failed check of a decoded message, or NULL for a usable tick."""
    return (
        F.when(F.col("raw").isNull(), F.lit("no_value"))
        .when(~F.col("valid_json"), F.lit("bad_json"))
        .when(F.col("symbol").isNull(), F.lit("no_symbol"))
        .when(F.col("ts").isNull(), F.lit("bad_timestamp"))
        .when(F.col("close").isNull(), F.lit("bad_close"))
    )


def classify_messages(messages: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Each message once with its parse outcome: a quarantine reason or NULL when usable.

    The raw text is carried only for quarantined messages.
    """
    decoded = decode_messages(messages, topic).withColumn("reason", quarantine_reason())
    return _one_per_message(
        decoded.select(
            "partition", "offset", "arrived_at", "reason",
            F.when(F.col("reason").isNotNull(), F.col("raw")).alias("raw"),
        ),
        topic,
    )


def classify_messages_with_ticks(messages: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Each message once as a tick plus its quarantine reason (NULL when usable) and raw text of bad ones."""
    decoded = decode_messages(messages, topic).withColumn("reason", quarantine_reason())
    return _one_per_message(
        decoded.select(*TICK_COLUMNS, "reason", F.when(F.col("reason").isNotNull(), F.col("raw")).alias("raw")),
        topic,
    )


def message_quarantine(messages: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Messages that cannot give a usable tick, each with its first failing reason."""
    return (
        classify_messages(messages, topic)
        .where(F.col("reason").isNotNull())
        .select("partition", "offset", "arrived_at", "reason", "raw")
    )


def payload_fields(messages: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Top-level fields of the topic's valid messages by JSON type: in how many messages, and from when to when."""
    ship_package_code()
    valid = F.when(F.col("valid_json"), F.col("raw"))     # a filter could run after the Python function
    found = decode_messages(messages, topic).select(
        "partition", "offset", "arrived_at", payload_field_types(valid).alias("_fields"))
    return (_one_per_message(found, topic)
            .select("arrived_at", F.inline("_fields"))
            .groupBy("field", "json_type")
            .agg(F.count(F.lit(1)).alias("messages"), F.min("arrived_at").alias("first_arrived_at"),
                 F.max("arrived_at").alias("last_arrived_at")))


def message_quality_daily(messages: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Messages per UTC day of arrival and parse outcome ('ok' or a quarantine reason)."""
    return (
        classify_messages(messages, topic)
        .select(utc_date(F.col("arrived_at")).alias("day"),
                F.coalesce(F.col("reason"), F.lit("ok")).alias("outcome"))
        .groupBy("day", "outcome")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
