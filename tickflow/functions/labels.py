"""Chart labels: time of day, change colour and signed change text, panel title.

Amounts are shown with two decimals rounded the way Python's ``format``
rounds them: from the exact binary value of the double, ties to even.  Java's
formatter (behind ``format_string``) rounds the shortest decimal form half
up instead, so 150.565, stored as 150.56499999999999773, would show as
150.57 rather than 150.56.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = 134217729.0  # 2^27 + 1: Veltkamp split of a double into two 26-bit halves


def _exact_cents(magnitude: Column) -> Column:
    """round-half-even(|x| * 100) computed from the exact product, as BIGINT."""
    product = magnitude * F.lit(100.0)
    scaled = magnitude * F.lit(_SPLITTER)
    high = scaled - (scaled - magnitude)
    low = magnitude - high
    # Dekker's exact product: |x| * 100 == product + error exactly (100 needs no split).
    error = (high * F.lit(100.0) - product) + low * F.lit(100.0)
    whole = F.floor(product).cast("double")
    fraction = product - whole
    round_up = (
        (fraction > 0.5)
        | ((fraction == 0.5) & ((error > 0) | ((error == 0) & (F.pmod(whole, F.lit(2.0)) == 1.0))))
    )
    return whole.cast("bigint") + round_up.cast("bigint")


def fixed2(x: Column, signed: bool = False) -> Column:
    """``x`` as text with two decimals ('%.2f', or '%+.2f' when ``signed``)."""
    cents = _exact_cents(F.abs(x))
    negative = x < 0
    sign = F.when(negative, F.lit("-")).otherwise(F.lit("+" if signed else ""))
    body = F.concat(
        (cents / 100).cast("bigint").cast("string"), F.lit("."),
        F.lpad(F.pmod(cents, F.lit(100)).cast("string"), 2, "0"))
    return F.when(x.isNotNull(), F.concat(sign, body))


def time_label(ts: Column) -> Column:
    """Time of day 'HH:mm:ss'.  It repeats across days, so never order by it."""
    return F.date_format(ts, "HH:mm:ss")


def change_color(change: Column) -> Column:
    """'green' above zero, 'red' at zero or below, NULL for NULL."""
    return F.when(change > 0, F.lit("green")).when(change <= 0, F.lit("red"))


def change_label(change: Column) -> Column:
    """'$' then the sign then two decimals, such as '$+1.50' or '$-2.25'."""
    return F.when(change.isNotNull(), F.concat(F.lit("$"), fixed2(change, signed=True)))


def price_title(symbol: Column, price: Column) -> Column:
    """'Real-Time Prices: QZV ($98.00)'; NULL when the price is NULL."""
    return F.when(price.isNotNull(),
                  F.concat(F.lit("Real-Time Prices: "), symbol, F.lit(" ($"), fixed2(price), F.lit(")")))
