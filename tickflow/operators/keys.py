"""Single-column ordering keys, so first/last-by aggregates stay hash aggregates.

``min_by``/``max_by`` over a struct key make Spark fall back to a sort-based
aggregate.  Packing (time, id) into one DECIMAL(38,0) keeps the order and
lets Spark use its hash aggregate with partial aggregation before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickflow.functions.parsing import ntz_micros

_ID_SHIFT = "9223372036854775808"      # 2^63: makes any BIGINT id non-negative
_ID_SPAN = "100000000000000000000"     # 10^20 > 2^64: room for the shifted id


def time_id_key(ts: Column, ident: Column) -> Column:
    """Order of (wall-clock ts, id) as one DECIMAL(38,0); NULL when either is NULL."""
    micros = ntz_micros(ts).cast("decimal(18,0)")
    shifted = ident.cast("decimal(20,0)") + F.expr(f"CAST({_ID_SHIFT} AS DECIMAL(20,0))")
    return (micros * F.expr(f"CAST({_ID_SPAN} AS DECIMAL(21,0))") + shifted).cast("decimal(38,0)")
