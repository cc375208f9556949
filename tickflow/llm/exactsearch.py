"""Exact top-k inner-product search by distributed histogram selection.

Queries and candidates meet in cells of bounded size.  Every cell scores all
its pairs and reports a histogram per query; the summed histograms show in
which bin a query's k-th best score lies, and the next pass divides that bin
further until its value is exact.  Only scores from that value up are then
passed on and ranked.  A cell never reports more than its own k best places,
which cannot change a global k-th value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.tables import settled
from tickflow.session import ship_package_code

CELL_QUERIES, CELL_VECTORS = 4096, 1024
BIN_BITS = 10
SCORES_AT_ONCE = 1 << 21


def _scores(left: pa.Table, right: pa.Table, exact_doubles: bool) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """(query rows, scores, whether each pair counts) for a few queries of the cell at a time."""
    kind = np.float64 if exact_doubles else np.int64
    queries, vectors = (t["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(
        len(t), -1).astype(kind) for t in (left, right))
    ids, own = right["vec_id"].to_numpy(), left["query_id"].to_numpy()
    step = max(1, SCORES_AT_ONCE // max(1, len(ids)))
    for at in range(0, len(own), step):
        rows = slice(at, at + step)
        yield rows, (queries[rows] @ vectors.T).astype(np.int64), own[rows, None] != ids


def _histogram_cells(k: int, bits: int, exact_doubles: bool):
    """Counts per query and bin of 2**bits scores above the query's ``low``, down to the cell's own k-th."""
    def count(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        low, need = left["low"].to_numpy(), left["need"].to_numpy()
        for rows, scores, counts in _scores(left, right, exact_doubles) if len(left) and len(right) else ():
            bins = (scores - low[rows, None]) >> bits
            counts = counts & (bins >= 0) & (bins < 1 << BIN_BITS)
            flat = (bins + (np.arange(len(bins)) << BIN_BITS)[:, None])[counts]
            table = np.bincount(flat, minlength=len(bins) << BIN_BITS).reshape(len(bins), -1)
            above = table[:, ::-1].cumsum(axis=1)[:, ::-1] - table
            row, place = np.nonzero((table > 0) & (above < need[rows, None]))
            found.append((left["query_id"].to_numpy()[rows][row], place, table[row, place]))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 3
        return pa.table([c.astype(np.int64) for c in columns], ["query_id", "bin", "n"])

    return count


def _best_cells(k: int, exact_doubles: bool):
    """Pairs that score at least the query's k-th value, of ties only the k smallest ids."""
    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        right = right.sort_by("vec_id")
        for rows, scores, counts in _scores(left, right, exact_doubles) if len(left) and len(right) else ():
            low = left["low"].to_numpy()[rows, None]
            ties = counts & (scores == low)
            row, place = np.nonzero(counts & (scores > low) | ties & (ties.cumsum(axis=1) <= k))
            found.append((left["query_id"].to_numpy()[rows][row], right["vec_id"].to_numpy()[place], scores[row, place]))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 3
        return pa.table(columns, ["query_id", "vec_id", "score"])

    return best


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256,
                id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` best other vectors of every row that ``is_query`` selects: query_id, rank, vec_id, score.

    Components become the whole numbers ``floor(scale * x)`` and the score is their exact inner
    product; ties go to the smaller id.  A query with fewer than ``k`` others gets them all.
    Vectors that are null or empty, or hold null, infinite or NaN components, take no part, nor do
    rows without an id or vectors so long that a score would leave 64 bits.  Vectors of unequal
    length are not compared.  Ids are distinct; repeated rows compete as separate rows.
    """
    whole = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = vectors.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & F.forall(
        vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = usable.select(F.col(id_col).cast("long").alias("vec_id"), is_query.alias("asks"), whole.alias("vector"))
    rows = rows.withColumn("norm", F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)).where(F.col("norm") < 2.0**62)
    rows = settled(rows.withColumn("size", F.size("vector")))
    n, asking, most = rows.agg(F.count("*"), F.count_if("asks"), F.max("norm")).first()
    cells, groups = max(1, -(-n // CELL_VECTORS)), max(1, -(-asking // CELL_QUERIES))
    bound, exact_doubles = int(most or 0) + 1, (most or 0) < 2.0**52
    ship_package_code()

    share = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    right = rows.select("vec_id", "vector", "size", share(cells).alias("cell"),
                        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group")).groupBy("size", "cell", "group")
    queries = rows.where("asks").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("vector"),
                                        F.col("size").alias("size"), share(groups).alias("group"))

    def in_cells(state: DataFrame, function, schema: str) -> DataFrame:
        left = queries.join(state, "query_id").withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(cells - 1))))
        return left.groupBy("size", "cell", "group").cogroup(right).applyInArrow(function, schema)

    # Scores lie in [-bound, bound]; each pass narrows a query's range by BIN_BITS bits.
    state = queries.select("query_id", F.lit(-bound).cast("long").alias("low"), F.lit(k).cast("long").alias("need")).distinct()
    bits = -(-(2 * bound + 1).bit_length() // BIN_BITS) * BIN_BITS
    while bits:
        bits -= BIN_BITS
        bins = in_cells(state, _histogram_cells(k, bits, exact_doubles), "query_id long, bin long, n long")
        upward = Window.partitionBy("query_id").orderBy(F.desc("bin"))
        counted = bins.groupBy("query_id", "bin").agg(F.sum("n").alias("n")).withColumn("upto", F.sum("n").over(upward))
        reached = counted.join(state, "query_id").where(F.col("upto") >= F.col("need")).groupBy("query_id").agg(
            F.max("bin").alias("bin"), F.min(F.col("upto") - F.col("n")).alias("above"))
        state = settled(state.join(reached, "query_id", "left").select(
            "query_id", (F.col("low") + F.coalesce("bin", F.lit(0)) * (1 << bits)).alias("low"),
            (F.col("need") - F.coalesce("above", F.lit(0))).alias("need")))

    best = in_cells(state, _best_cells(k, exact_doubles), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
