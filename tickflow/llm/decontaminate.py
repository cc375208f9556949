"""Benchmark decontamination: documents that hold a benchmark item, word for word or nearly.

An edit changes at most two of an item's pairs of neighbouring words.  So of any
2k + 3 pairs, at least three are still there after k edits, and edits shift them
against each other by at most k words.  The search looks up every pair of a text
among the 2k + 3 rarest pairs of each item, k being the most edits allowed, and
compares item and text by exact edit distance wherever three pairs lie so close.
This misses no item, however its edits are spread.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.tables import map_batches
from tickflow.llm.words import shingles, text_slices, word_hashes

MAX_EDITS = 0.25
# Pairs that must be left of an item.  With a quarter of its words edited, an item of SHORTEST words keeps just as many.
PAIRS_LEFT = 3
# Items of fewer words are looked for word for word; longer ones than LONGEST in parts.
SHORTEST, LONGEST = 8, 128
# Items searched for in one pass over the documents: what a task holds in memory.
ITEMS_AT_ONCE = 20_000
# Words of text compared with items of one size in one step.
CELLS_AT_ONCE = 1 << 18


@dataclass
class ItemIndex:
    """All items' words, with start, size, id, most edits and pairs needed of each; their rarest word pairs, sorted, with item and place."""

    words: np.ndarray
    starts: np.ndarray
    ids: np.ndarray
    sizes: np.ndarray
    allowed: np.ndarray
    needed: np.ndarray
    pairs: np.ndarray
    item: np.ndarray
    place: np.ndarray


def build_index(items: list[tuple[int, str]]) -> ItemIndex:
    """Index benchmark items (id, text) for the search."""
    words, ids = [], []
    for _, data, bounds in text_slices(pa.array([text for _, text in items], pa.string())):
        hashes, at = word_hashes(data, bounds, letters_only=True)
        words += [hashes[at[k]:at[k + 1]] for k in range(len(at) - 1)]
    parts = []
    for (item, _), own in zip(items, words):
        if len(own) > 1:
            count = -(-len(own) // LONGEST)
            parts += [(item, part) for part in np.array_split(own, count)]
    words, ids = [part for _, part in parts], np.array([item for item, _ in parts], np.int64)
    sizes = np.array([len(own) for own in words], np.int64)
    allowed = np.where(sizes < SHORTEST, 0, MAX_EDITS * sizes).astype(np.int64)
    pairs = [shingles(own, np.array([0, len(own)]), 2)[0] for own in words]
    _, back, seen = np.unique(np.concatenate([*pairs, np.zeros(0, np.uint64)]), return_inverse=True, return_counts=True)
    often = np.split(seen[back], np.cumsum(sizes - 1)[:-1])
    places = [np.argsort(own, kind="stable")[:2 * most + PAIRS_LEFT] for own, most in zip(often, allowed)]
    item = np.repeat(np.arange(len(words)), [len(own) for own in places[:len(words)]])
    place = np.concatenate([*places, np.zeros(0, np.int64)])
    pair = np.concatenate([*(own[at] for own, at in zip(pairs, places)), np.zeros(0, np.uint64)])
    order = np.argsort(pair, kind="stable")
    return ItemIndex(np.concatenate([*words, np.zeros(0, np.uint64)]), np.cumsum(sizes) - sizes, ids, sizes, allowed,
                     np.minimum(PAIRS_LEFT, sizes - 1), pair[order], item[order], place[order])


def edit_distances(items: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """For each row, the least number of word edits between the item and any run of words in the text."""
    places = np.arange(texts.shape[1] + 1, dtype=np.int32)
    best = np.zeros((len(texts), len(places)), np.int32)
    for k in range(items.shape[1]):
        row = best + 1
        np.minimum(row[:, 1:], best[:, :-1] + (texts != items[:, k:k + 1]), out=row[:, 1:])
        row[:, 0] = k + 1
        best = np.minimum.accumulate(row - places, axis=1) + places
    return best.min(axis=1)


def _edits(index: ItemIndex, item: np.ndarray, words: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Edits of each ``item`` against ``words[start:end]``; items of one size are compared together."""
    edits = np.zeros(len(item), np.int64)
    order = np.lexsort((end - start, index.sizes[item]))
    at = 0
    while at < len(order):
        size = index.sizes[item[order[at]]]
        same = order[at:at + np.searchsorted(index.sizes[item[order[at:]]], size, "right")]
        # Windows are in order of length, so the last one of a group is the widest.
        widths = (end - start)[same]
        count = max(1, int((widths * np.arange(1, len(same) + 1) <= CELLS_AT_ONCE).sum()))
        own, width = same[:count], int(widths[count - 1])
        place = start[own, None] + np.arange(width)
        # Zero stands for no word.
        windows = np.where(place < end[own, None], words[np.minimum(place, len(words) - 1)], np.uint64(0))
        edits[own] = edit_distances(index.words[index.starts[item[own], None] + np.arange(size)], windows)
        at += count
    return edits


def find_items(index: ItemIndex, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """(text number, item id, words of the item, edits) for the items that texts hold."""
    if not len(index.pairs) or not len(words):
        return
    pairs, pair_bounds = shingles(words, bounds, 2)
    low = np.searchsorted(index.pairs, pairs, "left")
    hit = np.flatnonzero(index.pairs[np.minimum(low, len(index.pairs) - 1)] == pairs)
    counts = np.searchsorted(index.pairs, pairs[hit], "right") - low[hit]
    place = np.repeat(hit, counts)
    entry = np.arange(len(place)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low[hit], counts)
    text, item = np.searchsorted(pair_bounds, place, "right") - 1, index.item[entry]
    start = place - pair_bounds[text] + bounds[text] - index.place[entry]
    order = np.lexsort((start, item, text))
    text, item, start = text[order], item[order], start[order]
    near = lambda a, b: (text[a] == text[b]) & (item[a] == item[b]) & (start[b] - start[a] <= index.allowed[item[a]])
    first, enough = np.arange(len(start)), np.arange(len(start)) + index.needed[item] - 1
    first, enough = first[enough < len(start)], enough[enough < len(start)]
    first = first[near(first, enough)]
    # Places that lie close together are compared at once.
    if not len(first):
        return
    apart = np.flatnonzero(~near(first[:-1], first[1:])) + 1
    one, last = first[np.concatenate(([0], apart))], first[np.concatenate((apart - 1, [-1]))]
    row, item, allowed = text[one], item[one], index.allowed[item[one]]
    edits = _edits(index, item, words, np.maximum(bounds[row], start[one] - allowed),
                   np.minimum(bounds[row + 1], start[last] + index.sizes[item] + allowed))
    found: dict[tuple[int, int], tuple[int, int]] = {}
    held = np.flatnonzero(edits <= allowed)
    for own_row, own_item, size, own_edits in zip(row[held].tolist(), index.ids[item[held]].tolist(),
                                                  index.sizes[item[held]].tolist(), edits[held].tolist()):
        key = own_row, own_item
        if own_edits < found.get(key, (0, own_edits + 1))[1]:
            found[key] = size, own_edits
    for (own_row, item_id), (size, own_edits) in found.items():
        yield own_row, item_id, size, own_edits


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """A row per document and benchmark item in it: doc_id, item_id, item_words and edits.

    Words are compared without case and ASCII punctuation; up to a quarter of
    an item's words may be edited, none if it has fewer than eight.  Items with null text
    or id, or a single word, are not looked for; of an item over 128 words, one part suffices.  Null and
    empty texts hold nothing.  Repeated documents or items do not repeat rows.  The
    benchmark is searched for in blocks of bounded size, each a pass over the documents.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).where(
        "text IS NOT NULL")
    items = benchmark.select(F.col(item_id_col).cast("long").alias("item_id"),
                             F.col(item_text_col).cast("string").alias("text")).dropna().distinct()
    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    found = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text")
        index = build_index([tuple(row) for row in own.collect()])
        leaks = map_batches(texts, _search(index), "doc_id long, item_id long, item_words long, edits long")
        found = leaks if found is None else found.union(leaks)
    return found.groupBy("doc_id", "item_id").agg(F.max("item_words").alias("item_words"), F.min("edits").alias("edits"))


def _search(index: ItemIndex):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for first, data, bounds in text_slices(batch.column(1)):
                for row, *leak in find_items(index, *word_hashes(data, bounds, letters_only=True)):
                    rows.append((batch.column(0)[first + row].as_py(), *leak))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 4)],
                ["doc_id", "item_id", "item_words", "edits"])

    return search
