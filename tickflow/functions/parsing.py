"""Tolerant parsing of numbers and times carried as text.

Every function returns NULL for text it cannot read instead of raising, so a
bad message or landed row never fails a job, whether or not ANSI mode is on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A plain decimal number, optionally signed and with an exponent, such as
# "101.5", "-3", ".5" or "1.2E7".  Words such as "NaN" or "Infinity" and
# suffixed forms such as "1.5d" are not numbers here.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Wall-clock bar time on the wire: 'yyyy-MM-dd HH:mm:ss', or with a 'T'.
WIRE_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Bar time followed by its offset from UTC: 'Z', '-04:00' or '-0400'.
ZONED_TIME_TEXT = r"^([0-9-]{10}[ T][0-9:]{8}) ?(?:Z|([+-])([0-9]{2}):?([0-9]{2}))$"
EXCHANGE_ZONE = "America/New_York"

_MICROS_PER_DAY = 86_400_000_000
_FINITE_LIMIT = 1.7976931348623157e308
_LONG_LIMIT = 9.2e18


def decimal_text_to_double(text: Column) -> Column:
    """Text holding a finite decimal number as a double, else NULL."""
    trimmed = F.trim(text)
    value = F.when(trimmed.rlike(DECIMAL_TEXT), trimmed.try_cast("double"))
    return F.when(F.abs(value) <= F.lit(_FINITE_LIMIT), value)


def decimal_text_to_long(text: Column) -> Column:
    """Whole part, toward zero, of a decimal number held as text ('1200.0' -> 1200)."""
    value = decimal_text_to_double(text)
    return F.when(F.abs(value) < F.lit(_LONG_LIMIT), value.cast("bigint"))


def wall_time_text_to_ntz(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' (or with 'T') as TIMESTAMP_NTZ; other text gives NULL."""
    return F.when(
        text.rlike(WIRE_TIME_TEXT),
        F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz"),
    )


def exchange_time(text: Column, zone: str = EXCHANGE_ZONE) -> Column:
    """Bar time on the exchange's wall clock, as TIMESTAMP_NTZ; NULL for text that is no time.

    Text with an offset from UTC is converted, text without one is exchange time already.  The session
    time zone plays no part.
    """
    part = lambda group: F.regexp_extract(text, ZONED_TIME_TEXT, group)
    away = F.make_dt_interval(hours=F.coalesce(part(3).try_cast("int"), F.lit(0)),
                              mins=F.coalesce(part(4).try_cast("int"), F.lit(0)))
    local = wall_time_text_to_ntz(part(1))
    utc = F.when(part(2) == "-", local + away).otherwise(local - away)
    return F.when(text.rlike(ZONED_TIME_TEXT), F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)).otherwise(
        wall_time_text_to_ntz(text))


def ntz_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock TIMESTAMP_NTZ.

    Computed from the calendar fields, so it does not depend on the session
    time zone and stays monotone across daylight-saving changes.
    """
    day_micros = F.unix_date(F.to_date(ts)).cast("bigint") * F.lit(_MICROS_PER_DAY)
    clock_micros = (
        F.hour(ts).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(ts).cast("bigint") * F.lit(60_000_000)
        + (F.extract(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("bigint")
    )
    return day_micros + clock_micros


def ntz_floor(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts`` (TIMESTAMP_NTZ kept)."""
    return F.window(ts, f"{seconds} seconds").start


def utc_date(instant: Column) -> Column:
    """UTC calendar date of a TIMESTAMP instant, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(instant) / F.lit(_MICROS_PER_DAY)).cast("int"))


def minute_of_day(ts: Column) -> Column:
    """Minutes after midnight of a wall-clock time (09:30 -> 570)."""
    return F.hour(ts) * 60 + F.minute(ts)


def in_regular_session(ts: Column) -> Column:
    """True for wall-clock times from 09:30:00 to before 16:00:00."""
    m = minute_of_day(ts)
    return (m >= 570) & (m < 960)


def computed_once(df: DataFrame, *kept: str) -> DataFrame:
    """``df`` with its columns computed once a row, however many later filters use them.

    Filters move down to where a column is computed and repeat its expression for every use; for
    parsed fields that is several more passes over the text.  They do not pass a generator.  Stored columns
    named in ``kept``, the first ones, go past it, so that filters on them still reach the files.
    """
    return df.select(*kept, F.inline(F.array(F.struct(*[c for c in df.columns if c not in kept]))))
