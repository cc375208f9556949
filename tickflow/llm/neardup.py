"""Near-duplicate documents: tensored MinHash banding, exact confirmation, connected classes.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least 0.75; a document's class is named by the smallest id
that links reach.

* Sketch: each text gives the digest of its shingle set and two families of
  ``TABLES`` short band keys, each made of ``BAND`` minhashes.  A bucket is a
  *pair* of bands, one of each family, so ``TABLES`` squared hash tables of
  ``2 * BAND`` minhashes cost only ``2 * TABLES * BAND`` minhashes.  Two
  documents at the threshold share a bucket with probability
  ``(1 - (1 - 0.75**3)**14)**2``, over 0.998, and more similar ones nearly always.
* Equal sets collapse to one representative first, so a text copied millions
  of times is one row afterwards.
* Candidates are confirmed on full sets in three passes over the buckets: each
  document against the bucket head it meets most often, against all heads of
  its buckets, and finally, where a bucket still holds several classes, against all
  it meets there, in blocks.  A large group of near copies never turns into rows for
  all its pairs, and no link between classes is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.tables import map_batches, settled, small_side
from tickflow.llm.words import mixed, shingles, text_slices, word_hashes
from tickflow.session import ship_package_code

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
BAND = 3
TABLES = 14
# Documents on each side of a comparison in blocks, and shingles held in one matrix of it.
BLOCK = 1024
MATRIX_COLUMNS = 4096

_rng = np.random.default_rng(5)
_FLIP = _rng.integers(0, 2**63, (2 * TABLES * BAND, 1), dtype=np.uint64)
_FACTOR = _rng.integers(0, 2**63, (2 * TABLES * BAND, 1), dtype=np.uint64) | np.uint64(1)


def _shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    for _, data, bounds in text_slices(texts):
        runs, at = shingles(*word_hashes(data, bounds), SHINGLE_WORDS)
        for row in range(len(at) - 1):
            yield np.unique(runs[at[row]:at[row + 1]])


def _band_keys(shingle_set: np.ndarray) -> np.ndarray:
    least = np.full(len(_FLIP), np.uint64(2**64 - 1))
    for at in range(0, len(shingle_set), 4096):
        np.minimum(least, ((shingle_set[at:at + 4096] ^ _FLIP) * _FACTOR).min(axis=1), out=least)
    bands = least.reshape(2 * TABLES, BAND)
    keys = np.arange(2 * TABLES, dtype=np.uint64)
    for k in range(BAND):
        keys = mixed(keys ^ bands[:, k])
    return keys.view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, bands = [], [], []
        for own in _shingle_sets(batch.column(1)):
            sizes.append(len(own))
            digests.append(hashlib.md5(own.tobytes()).digest() if len(own) else None)
            bands.append(_band_keys(own) if len(own) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(bands, pa.list_(pa.int64()))], ["doc", "n_shingles", "set_id", "bands"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = pa.array([own.view(np.int64) for own in _shingle_sets(batch.column(1))], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column(0), sets], ["doc", "shingles"])


def _buckets(sketches: DataFrame) -> DataFrame:
    """(doc, bucket) of the documents that share a band of each family with another one."""
    bands = sketches.select("doc", F.posexplode("bands").alias("place", "band"))
    shared = bands.groupBy("band").count().where("count > 1").select("band")
    met = bands.join(shared, "band").groupBy("doc").agg(
        F.collect_list(F.when(F.col("place") < TABLES, F.col("band"))).alias("first"),
        F.collect_list(F.when(F.col("place") >= TABLES, F.col("band"))).alias("second"))
    return met.select("doc", "second", F.explode("first").alias("one")).select(
        "doc", F.explode(F.transform("second", lambda two: F.xxhash64("one", two))).alias("bucket"))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    pairs = settled(pairs)
    ends = small_side(settled(pairs.select("b").distinct()))
    with_a = sets.select(F.col("doc").alias("a"), F.col("shingles").alias("set_a")).join(small_side(pairs), "a")
    with_b = sets.select(F.col("doc").alias("b"), F.col("shingles").alias("set_b")).join(ends, "b")
    both = with_a.join(with_b, "b").select(
        "a", "b", (F.size("set_a") + F.size("set_b")).alias("total"),
        F.when(100 * F.least(F.size("set_a"), F.size("set_b")) >= SIMILAR_PERCENT * F.greatest(
            F.size("set_a"), F.size("set_b")), F.size(F.array_intersect("set_a", "set_b"))).alias("common"))
    return both.where(100 * F.col("common") >= SIMILAR_PERCENT * (F.col("total") - F.col("common"))).select("a", "b")


def connected_classes(links: DataFrame, max_steps: int | None = None) -> DataFrame:
    """(doc, root) for the ends of ``links`` (a, b): root is the smallest id reachable.

    Each step takes the smallest root among a document's neighbours and then
    that root's own root, so long chains halve at every step.  With
    ``max_steps`` it stops early: equal roots are then still in one class, but
    a class may have several roots.
    """
    both = settled(links.select("a", "b").union(links.select("b", "a")).distinct())
    roots = settled(both.groupBy(F.col("a").alias("doc")).agg(F.min("b").alias("b")).select(
        "doc", F.least("doc", "b").alias("root")))
    step = 0
    while max_steps is None or step < max_steps:
        near = both.join(roots.select(F.col("doc").alias("b"), "root"), "b").groupBy(F.col("a").alias("doc")).agg(
            F.min("root").alias("near"))
        lower = roots.join(near, "doc").select("doc", F.col("root").alias("before"), F.least("root", "near").alias("root"))
        own = lower.select(F.col("doc").alias("root"), F.col("root").alias("next"))
        after = settled(lower.join(own, "root").select("doc", "before", F.col("next").alias("root")))
        roots, step = after.select("doc", "root"), step + 1
        if after.where("root < before").isEmpty():
            break
    return roots


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id and kept.

    ``component_id`` is the smallest id of the near-duplicate class and
    ``kept`` marks the document that has it.  A null, empty or blank text has
    no shingles and is a class of its own; a text of fewer than five words is
    one shingle.  Repeated rows share one class.  A row without an id is kept and
    has no class.  Other columns are ignored, an empty table gives an empty one.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    sketches = settled(map_batches(texts, _sketches, "doc long, n_shingles long, set_id binary, bands array<long>"))
    heads = settled(sketches.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc").alias("doc")))
    buckets = settled(_buckets(sketches.join(heads.select("doc"), "doc", "left_semi")
                               .dropDuplicates(["doc"])))
    met = small_side(settled(buckets.select("doc").distinct()))
    sets = settled(map_batches(texts.join(met, "doc", "left_semi"), _full_sets, "doc long, shingles array<long>")
                   .groupBy("doc").agg(F.first("shingles").alias("shingles")))

    first = buckets.groupBy("bucket").agg(F.min("doc").alias("a"), F.count("*").alias("n")).where("n > 1").drop("n")
    to_heads = settled(buckets.join(first, "bucket").where("a < doc").groupBy("a", F.col("doc").alias("b")).count())
    links = settled(_confirmed(to_heads.groupBy("b").agg(F.max_by("a", "count").alias("a")), sets))

    roots = connected_classes(links, max_steps=1)
    links = settled(links.union(_confirmed(_apart(to_heads.select("a", "b"), roots), sets)))

    roots = connected_classes(links, max_steps=2)
    links = settled(links.union(_links_between_classes(buckets, roots, sets)))

    classes = heads.join(connected_classes(links), "doc", "left").select(
        "set_id", F.coalesce("root", "doc").alias("component_id"))
    return sketches.drop("bands").join(classes, "set_id", "left").select(
        F.col("doc").alias("doc_id"), "n_shingles", F.coalesce("component_id", "doc").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "doc") == F.col("doc"), F.lit(True)).alias("kept"))


def _links_between_classes(buckets: DataFrame, roots: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) between documents that share a bucket and have different roots; one for each two roots suffices.

    Documents that share a bucket share its smallest id, the head.  Heads that meet in turn join under the
    smallest one they meet, so a document is in few groups.  Groups are compared in blocks of ``BLOCK``
    documents each way: no group is ever in one task, and its pairs never become rows.
    """
    classed = buckets.join(roots, "doc", "left").select("bucket", "doc", F.coalesce("root", "doc").alias("root"))
    several = classed.groupBy("bucket").agg(F.min("doc").alias("head"), F.min("root").alias("low"),
                                            F.max("root").alias("high")).where("low < high").select("bucket", "head")
    under = settled(classed.join(several, "bucket").select("head", "doc", "root").distinct())
    leaders = under.groupBy(F.col("doc").alias("head")).agg(F.min("head").alias("leader"))
    members = settled(under.join(leaders, "head").select("leader", "doc", "root").distinct())
    sizes = members.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")
    cells = members.join(sizes, "leader").withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "leader", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "doc", "root")
    ship_package_code()
    return cells.join(sets, "doc").groupBy("leader", "one", "two").applyInArrow(_compare_cell, "a long, b long")


def _compare_cell(cell: pa.Table) -> pa.Table:
    """Similar pairs of different roots among the documents of ``cell``, at most one for each two roots."""
    docs, roots = cell["doc"].to_numpy(), cell["root"].to_numpy()
    shingle_lists = cell["shingles"].combine_chunks()
    sizes = np.diff(shingle_lists.offsets.to_numpy())
    _, column, holders = np.unique(shingle_lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    shared = holders[column] > 1
    row, column = np.repeat(np.arange(len(docs)), sizes)[shared], (np.cumsum(holders > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(docs), len(docs)), np.float32)
    width = int(column.max(initial=-1)) + 1
    for first in range(0, width, MATRIX_COLUMNS):
        own = slice(*np.searchsorted(column, (first, first + MATRIX_COLUMNS)))
        holds = np.zeros((len(docs), min(MATRIX_COLUMNS, width - first)), np.float32)
        holds[row[own], column[own] - first] = 1
        common += holds @ holds.T
    alike = 100 * common >= SIMILAR_PERCENT * (sizes[:, None] + sizes - common)
    a, b = np.nonzero(alike & (roots[:, None] < roots))
    _, first = np.unique(np.stack((roots[a], roots[b])), axis=1, return_index=True)
    return pa.table([docs[a[first]], docs[b[first]]], ["a", "b"])


def _apart(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """The pairs that ``roots`` does not show to be in one class."""
    a = roots.select(F.col("doc").alias("a"), F.col("root").alias("root_a"))
    b = roots.select(F.col("doc").alias("b"), F.col("root").alias("root_b"))
    return pairs.join(a, "a", "left").join(b, "b", "left").where(
        "root_a IS NULL OR root_b IS NULL OR root_a != root_b").select("a", "b")
