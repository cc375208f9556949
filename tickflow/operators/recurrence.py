"""Exponentially weighted scans (e_t = a * x_t + (1 - a) * e_(t-1)) over long sequences.

A recursive average cannot be written with Spark's window aggregates, and a
per-key loop would put a hot key's whole history in one task.  The scan runs
in two levels:

1. Rows are hash-partitioned by (key, chunk) and sorted inside each
   partition.  ``mapInPandas`` scans every (key, chunk) segment from a zero
   state with a vectorised parallel-prefix scan over whole Arrow batches, so
   there is no per-group Python call.
2. The true state entering each chunk follows from the chunk summaries
   (length and local end value): E_out = local_end + (1 - a)^len * E_in.
   That recurrence runs over the small per-chunk table, one key per group.

A row's value is then local + (1 - a)^(i + 1) * E_in, with i its index in its
chunk.  This is exact algebra, not an approximation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.operators.order import CHUNK
from tickflow.session import checkpoint_root, ship_package_code


def segmented_linear_scan(mult: np.ndarray, add: np.ndarray) -> np.ndarray:
    """Solve y_i = mult_i * y_(i-1) + add_i (y_(-1) = 0) for all i at once.

    A Hillis-Steele prefix scan over the affine maps (mult, add): log2(n)
    vectorised steps.  A zero multiplier starts a new segment.
    """
    a = mult.astype("float64").copy()
    b = add.astype("float64").copy()
    n = len(b)
    step = 1
    while step < n:
        b_next = b.copy()
        a_next = a.copy()
        b_next[step:] = b[step:] + a[step:] * b[:-step]
        a_next[step:] = a[step:] * a[:-step]
        a, b = a_next, b_next
        step *= 2
    return b


def _local_scan(keys: list[str], specs: list[tuple[str, float, str]]):
    """Scan every (key, chunk) segment of sorted batches from a zero state, for each spec."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        prev_group = None
        prev_y = [0.0] * len(specs)
        prev_i = -1
        group_cols = [*keys, CHUNK]
        for pdf in batches:
            if pdf.empty:
                continue
            starts = np.zeros(len(pdf), dtype=bool)
            starts[0] = True
            for col in group_cols:
                v = pdf[col].to_numpy()
                starts[1:] |= v[1:] != v[:-1]
            continues = prev_group is not None and tuple(pdf[group_cols].iloc[0]) == prev_group
            positions = np.arange(len(pdf))
            seg_start = np.maximum.accumulate(np.where(starts, positions, 0))
            idx = positions - seg_start
            if continues:
                idx = np.where(seg_start == 0, idx + prev_i + 1, idx)
            out = pdf.copy()
            out["_i"] = idx.astype("int64")
            for n, (value, alpha, _) in enumerate(specs):
                decay = 1.0 - alpha
                x = pdf[value].to_numpy(dtype="float64")
                mult = np.where(starts, 0.0, decay)
                add = alpha * x
                if continues:
                    add[0] += decay * prev_y[n]
                y = segmented_linear_scan(mult, add)
                out[f"_local{n}"] = y
                prev_y[n] = float(y[-1])
            prev_group = tuple(pdf[group_cols].iloc[-1])
            prev_i = int(idx[-1])
            yield out

    return scan


def _carry_scan(specs: list[tuple[str, float, str]]):
    """Per key, the true state entering each chunk, for each spec."""

    def carry(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(CHUNK, kind="mergesort").reset_index(drop=True)
        lengths = pdf["_len"].to_numpy(dtype="float64")
        for n, (_, alpha, _) in enumerate(specs):
            decay = 1.0 - alpha
            ends = pdf[f"_end{n}"].to_numpy(dtype="float64")
            # Entering the first chunk, pick the state that makes the first value
            # equal the requested initial value: init = a * x0 + decay * E_in.
            x0, init = float(pdf[f"_x{n}"].iat[0]), float(pdf[f"_init{n}"].iat[0])
            entry = (init - alpha * x0) / decay if decay > 0 else 0.0
            # E_in(k+1) = end_k + decay^len_k * E_in(k): one more linear scan.
            mult = np.concatenate([[0.0], np.power(decay, lengths[:-1])])
            add = np.concatenate([[entry], ends[:-1]])
            pdf[f"_carry{n}"] = segmented_linear_scan(mult, add)
        return pdf[[c for c in pdf.columns if c.startswith("_carry") or c == CHUNK or not c.startswith("_")]]

    return carry


def ewm_scans(df: DataFrame, keys: list[str], order_cols: list[str], chunk: F.Column,
              specs: list[tuple[str, float, str]], inits: dict[str, F.Column] | None = None) -> DataFrame:
    """Add one exponentially weighted scan per spec ``(value, alpha, out)``, all in one pass.

    Per key in ``order_cols`` order, ``out`` starts at ``inits[out]`` (default:
    the first value) and then follows e_t = alpha * x_t + (1 - alpha) * e_(t-1).
    Values must not be NULL.  ``chunk`` is a column monotone in the order
    (such as the day, or a chunk by volume) that bounds how many rows one
    task scans.  The locally scanned rows are checkpointed (an eager write to
    ``spark.checkpoint.dir``).
    """
    ship_package_code()
    inits = inits or {}
    staged = df.withColumn(CHUNK, chunk.cast("long"))
    for n, (value, _, out) in enumerate(specs):
        staged = staged.withColumn(f"_init_row{n}", (inits[out] if out in inits else F.col(value)).cast("double"))
    local_schema = T.StructType(
        staged.schema.fields + [T.StructField("_i", T.LongType())]
        + [T.StructField(f"_local{n}", T.DoubleType()) for n in range(len(specs))])
    sorted_parts = staged.repartition(*keys, CHUNK).sortWithinPartitions(*keys, CHUNK, *order_cols)
    # The local scans feed both the per-chunk summaries and the final rows;
    # checkpointing them to the shared folder runs the Python scan once and
    # survives the loss of an executor.
    checkpoint_root(df.sparkSession)
    local = sorted_parts.mapInPandas(_local_scan(keys, specs), local_schema).checkpoint()

    summary_aggs = [F.count(F.lit(1)).alias("_len")]
    for n, (value, _, _) in enumerate(specs):
        summary_aggs += [F.max_by(f"_local{n}", "_i").alias(f"_end{n}"),
                         F.min_by(value, "_i").alias(f"_x{n}"),
                         F.min_by(f"_init_row{n}", "_i").alias(f"_init{n}")]
    summaries = local.groupBy(*keys, CHUNK).agg(*summary_aggs)
    carry_schema = T.StructType(
        [f for f in summaries.schema.fields if f.name in (*keys, CHUNK)]
        + [T.StructField(f"_carry{n}", T.DoubleType()) for n in range(len(specs))])
    grouped = summaries.groupBy(*keys) if keys else summaries.groupBy(F.lit(0).alias("_all"))
    carries = grouped.applyInPandas(_carry_scan(specs), carry_schema)

    result = local.join(carries, [*keys, CHUNK], "left")
    for n, (_, alpha, out) in enumerate(specs):
        result = result.withColumn(
            out, F.col(f"_local{n}") + F.pow(F.lit(1.0 - alpha), F.col("_i") + 1) * F.col(f"_carry{n}"))
    drop = ["_i", CHUNK] + [c for n in range(len(specs)) for c in (f"_local{n}", f"_carry{n}", f"_init_row{n}")]
    return result.drop(*drop)


def ewm_scan(df: DataFrame, keys: list[str], order_cols: list[str], value: str, alpha: float,
             out: str, chunk: F.Column, init: F.Column | None = None) -> DataFrame:
    """One exponentially weighted scan of ``value`` into ``out`` (see :func:`ewm_scans`)."""
    return ewm_scans(df, keys, order_cols, chunk, [(value, alpha, out)],
                     {out: init} if init is not None else None)
