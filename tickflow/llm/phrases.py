"""Collocations: phrases whose words stand together far more often than apart.

Hardly any phrase is frequent, and a frequent one consists of frequent shorter ones.  So
the corpus is read three times, for phrases of up to four words:

* The first passes only find out which short phrases may be frequent.  Tasks count
  hashes of 32 bits below a hash prefix and give them away as sorted runs, which
  are merged per prefix.  What is frequent goes into a Bloom filter of fixed size,
  which lets some rare phrases pass but never holds a frequent one back.
* The last pass counts the phrases that the filter lets pass, of all lengths at once, in
  HAT-tries: hash tables of phrases that burst by the next word once they grow.  A task whose
  tries are full gives the largest subtrees away as sorted runs; Spark merges the
  runs of all tasks in partitions by the phrases' first two words.  Every task gives away nearly
  every frequent phrase, so few tasks read much text each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tickflow.llm.tables import map_batches, settled, small_side
from tickflow.llm.words import mixed, word_hashes
from tickflow.llm.wordwise import Numbers

MIN_COUNT, MAX_WORDS, TOP = 30, 4, 2000
# A candidate is part of a longer one that keeps at least this percentage of its occurrences.
ABSORBED_PERCENT = 80
UNKNOWN = "und"

# Entries of one hash table before it bursts, and of all tables of a task before subtrees are given away.
BURST, MAX_ENTRIES = 4096, 1_000_000
# Text for which one more task counts phrases, once every core has one.
TASK_BYTES = 128 << 20
# Word numbers take so many bits of a phrase's key; a task with more words starts a new vocabulary.
WORD_BITS = 21
SLICE_BYTES, SLICE_WORDS = 2 << 20, 1 << 18
FILTER_BITS = 26
# Hashes that a task collects before it gives them away, and text for which one more hash prefix is worth it.
RUN_HASHES, PREFIX_BYTES = 3_000_000, 4 << 20

# Lower-cases A-Z and turns everything that ends a piece into a full stop.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz" + b"." * 9)
_STEPS = np.random.default_rng(11).integers(0, 2**63, 8, dtype=np.uint64) | np.uint64(1)


class PhraseTrie:
    """Counts phrases, each given as its first word's number and a key that packs the numbers of the others.

    Below each first word lies a hash table from keys to counts.  A table that grows beyond ``BURST`` entries
    bursts into one table for each second word.
    """

    def __init__(self, length: int):
        self.next_word = WORD_BITS * (length - 2)  # where the second word lies in a key
        self.tables: dict[int, dict[int, int]] = {}
        self.nodes: dict[int, dict[int, dict[int, int]]] = {}
        self.sizes: dict[int, int] = {}
        self.entries = 0

    def add(self, first: int, keys: list[int], counts: list[int]) -> None:
        """Count different phrases that start with the word ``first``."""
        if first in self.nodes:
            node, new = self.nodes[first], 0
            for key, count in zip(keys, counts):
                table = node.setdefault(key >> self.next_word, {})
                new += key not in table
                table[key] = table.get(key, 0) + count
        else:
            table = self.tables.setdefault(first, {})
            new = -len(table)
            for key, count in zip(keys, counts):
                table[key] = table.get(key, 0) + count
            new += len(table)
            if len(table) > BURST and self.next_word > 0:
                node = self.nodes[first] = {}
                for key, count in self.tables.pop(first).items():
                    node.setdefault(key >> self.next_word, {})[key] = count
        self.sizes[first] = self.sizes.get(first, 0) + new
        self.entries += new

    def take(self, first: int) -> tuple[np.ndarray, np.ndarray]:
        """Remove the subtree below ``first``: its keys in order, and their counts."""
        self.entries -= self.sizes.pop(first)
        node = self.nodes.pop(first, None)
        tables = [self.tables.pop(first)] if node is None else [node[word] for word in sorted(node)]
        keys, counts = [], []
        for table in tables:
            own = np.fromiter(table.keys(), np.int64, len(table))
            order = np.argsort(own)
            keys.append(own[order])
            counts.append(np.fromiter(table.values(), np.int64, len(table))[order])
        return np.concatenate(keys), np.concatenate(counts)

    def largest(self, entries: int) -> list[int]:
        """First words of the largest subtrees, which hold at least ``entries`` phrases together."""
        firsts, taken = sorted(self.sizes, key=self.sizes.__getitem__, reverse=True), 0
        for k, first in enumerate(firsts):
            taken += self.sizes[first]
            if taken >= entries:
                return sorted(firsts[:k + 1])
        return sorted(firsts)


class BloomFilter:
    """A set of hashes in ``2**FILTER_BITS`` bits, two for each; may also say yes to others."""

    def __init__(self, prefix_bits: int):
        self.prefix_bits = prefix_bits
        self.bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)

    def add(self, blocks: np.ndarray, masks: np.ndarray) -> None:
        self.bits[blocks] |= masks

    @staticmethod
    def places(short: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The 64-bit block of each shortened hash and its bits there."""
        hashes, one = mixed(short), np.uint64(1)
        low, high = hashes & np.uint64(63), (hashes >> np.uint64(6)) & np.uint64(63)
        return (hashes >> np.uint64(70 - FILTER_BITS)).astype(np.int64), one << low | one << high

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        blocks, masks = self.places(hashes >> np.uint64(32 - self.prefix_bits))
        return self.bits[blocks] & masks == masks


def _runs(words: np.ndarray, breaks: np.ndarray, length: int, lang: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``length`` words from each place on, and whether they are in one piece.

    ``breaks`` counts the ends of pieces before each word.
    """
    at = max(0, len(words) - length + 1)
    total = np.full(at, xxhash.xxh3_64_intdigest(f"{length} {lang}"), np.uint64)
    for k in range(length if at else 0):
        total += words[k:k + at] * _STEPS[k]
    return mixed(total), breaks[:at] == breaks[length - 1:length - 1 + at]


def _word_runs(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word of ``text``, and the number of pieces that end before it."""
    plain = np.frombuffer(text.translate(_PLAIN), np.uint8)
    ends_piece = plain == ord(".")
    spaced = np.where(ends_piece, np.uint8(ord(" ")), plain)
    words, _ = word_hashes(spaced, np.array([0, len(spaced)]))
    space = (spaced == ord(" ")) | (spaced == ord("\t"))
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    return words, np.cumsum(ends_piece)[starts]


class _Vocabulary:
    """One language's words in a task: their numbers, from 1 on, and hashes; 0 ends a piece."""

    def __init__(self):
        self.numbers = Numbers({b".": 0})
        self.hashes = np.zeros(1, np.uint64)

    def read(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the words of ``text``, and the number of pieces that end before each."""
        words = _words(text)
        ids = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        if len(self.numbers) > len(self.hashes):
            new = b" ".join(list(self.numbers)[len(self.hashes):])
            self.hashes = np.concatenate((self.hashes, _word_runs(new)[0]))
        real = ids > 0
        return ids[real], np.cumsum(~real)[real]


def _words(text: bytes) -> list[bytes]:
    """The words of ``text``, and a full stop wherever a piece ends."""
    return text.translate(_PLAIN).replace(b".", b" . ").split()


class _LanguageCounts:
    """The phrases of one language that a task has counted, in a trie for each length."""

    def __init__(self, lang: str, max_words: int, known: BloomFilter):
        self.lang, self.max_words, self.known = lang, max_words, known
        self._restart()

    def _restart(self) -> None:
        self.vocabulary, self.tries = _Vocabulary(), [PhraseTrie(length) for length in range(1, self.max_words + 1)]

    @property
    def entries(self) -> int:
        return sum(trie.entries for trie in self.tries)

    def read(self, text: bytes, starts: int | None) -> Iterator[pa.RecordBatch]:
        """Count the phrases among the first ``starts`` words of ``text``; yields what had to be given away."""
        if len(self.vocabulary.numbers) > 1 << WORD_BITS - 1:
            yield from self.give_all()
            self._restart()
        ids, breaks = self.vocabulary.read(text)
        words = self.vocabulary.hashes[ids]
        yield self._rows(pa.array([b""]), np.array([min(len(ids), len(ids) if starts is None else starts)]))
        shorter = np.zeros(0, bool)
        for length, trie in enumerate(self.tries, 1):
            hashes, wanted = _runs(words, breaks, length, self.lang)
            # The longest phrases are not in the filter themselves.
            wanted &= shorter[:len(wanted)] & shorter[1:len(wanted) + 1] if length == self.max_words > 1 else self.known.holds(hashes)
            shorter = wanted
            self._count(trie, ids, np.flatnonzero(wanted[:starts]), length)

    def _count(self, trie: PhraseTrie, ids: np.ndarray, at: np.ndarray, length: int) -> None:
        # Single words all lie in one table.
        first, keys = (ids[at], np.zeros(len(at), np.int64)) if length > 1 else (np.zeros(len(at), np.int64), ids[at])
        for k in range(1, length):
            keys = keys << WORD_BITS | ids[at + k]
        order = np.lexsort((keys, first))
        first, keys = first[order], keys[order]
        new = np.flatnonzero((np.diff(first, prepend=-1) != 0) | (np.diff(keys, prepend=-1) != 0))
        counts = np.diff(np.append(new, len(first))).tolist()
        first, keys = first[new], keys[new].tolist()
        roots = np.flatnonzero(np.diff(first, prepend=-1))
        for root, start, end in zip(first[roots].tolist(), roots.tolist(), [*roots[1:].tolist(), len(first)]):
            trie.add(root, keys[start:end], counts[start:end])

    def _rows(self, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([self.lang] * len(phrases), pa.string()), phrases.cast(pa.string()), pa.array(counts)],
                                          ["lang", "phrase", "n"])

    def give_largest(self) -> Iterator[pa.RecordBatch]:
        """Give away the largest subtrees of the fullest trie, half of its phrases."""
        trie = max(self.tries, key=lambda x: x.entries)
        yield from self._give(trie, trie.largest(trie.entries // 2))

    def give_all(self) -> Iterator[pa.RecordBatch]:
        for trie in self.tries:
            yield from self._give(trie, sorted(trie.sizes))

    def _give(self, trie: PhraseTrie, firsts: list[int]) -> Iterator[pa.RecordBatch]:
        """The subtrees below ``firsts`` as sorted runs of (lang, phrase, n), removed from ``trie``."""
        words, length = pa.array(list(self.vocabulary.numbers), pa.binary()), self.tries.index(trie) + 1
        waiting: list[tuple[np.ndarray, ...]] = []
        size = 0
        for k, first in enumerate(firsts):
            keys, counts = trie.take(first)
            waiting.append((np.full(len(keys), first), keys, counts))
            size += len(keys)
            if size >= 1 << 16 or k == len(firsts) - 1:
                root, keys, counts = (np.concatenate(column) for column in zip(*waiting))
                numbers = [root] if length > 1 else []
                numbers += [keys >> WORD_BITS * place & (1 << WORD_BITS) - 1 for place in range(max(0, length - 2), -1, -1)]
                yield self._rows(pc.binary_join_element_wise(*(words.take(pa.array(own)) for own in numbers), b" "), counts)
                waiting, size = [], 0


def _slices(batch: pa.RecordBatch, length: int) -> Iterator[tuple[str, bytes, int | None]]:
    """The texts of each language in runs of about ``SLICE_BYTES``, with the words at which phrases may start, if not all.

    A very long text comes in parts that share the words of phrases of ``length`` words at their borders.
    """
    waiting: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for lang, value in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary())):
        text = value.as_py()
        if len(text) > 2 * SLICE_BYTES:
            words = _words(text)
            place = [k for k, word in enumerate(words) if word != b"."]
            for at in range(0, len(place), SLICE_WORDS):
                end = at + SLICE_WORDS + length - 1
                yield lang, b" ".join(words[place[at]:place[end] if end < len(place) else None]), SLICE_WORDS
            continue
        waiting.setdefault(lang, []).append(text)
        sizes[lang] = sizes.get(lang, 0) + len(text)
        if sizes[lang] >= SLICE_BYTES:
            yield lang, b".".join(waiting.pop(lang)), None
            del sizes[lang]
    for lang, own in waiting.items():
        yield lang, b".".join(own), None


def _maybe_frequent(texts: DataFrame, lengths: list[int], min_count: int, known: BloomFilter) -> None:
    """Add the phrases of ``lengths`` words that occur ``min_count`` times to ``known``, by the shorter ones in it."""
    shared, bits = texts.sparkSession.sparkContext.broadcast(known if min(lengths) > 1 else None), known.prefix_bits
    kind = np.min_scalar_type(min_count)

    def sorted_runs(hashes: list[np.ndarray]) -> pa.RecordBatch:
        short, counts = np.unique(np.concatenate(hashes), return_counts=True)
        prefixes, first = np.unique(short >> np.uint64(32), return_index=True)
        ends = [*first[1:], len(short)]
        keys, counts = short.astype(np.uint32), np.minimum(counts, min_count).astype(kind)
        return pa.RecordBatch.from_arrays(
            [pa.array(prefixes.astype(np.int64)), pa.array([keys[a:b].tobytes() for a, b in zip(first, ends)], pa.binary()),
             pa.array([counts[a:b].tobytes() for a, b in zip(first, ends)], pa.binary())], ["prefix", "keys", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for batch in batches:
            for lang, text, starts in _slices(batch, max(lengths)):
                words, breaks = _word_runs(text)
                for length in lengths:
                    hashes, wanted = _runs(words, breaks, length, lang)
                    if shared.value is not None:
                        shorter = shared.value.holds(_runs(words, breaks, length - 1, lang)[0])
                        wanted &= shorter[:len(wanted)] & shorter[1:len(wanted) + 1]
                    waiting.append(hashes[:starts][wanted[:starts]] >> np.uint64(32 - bits))
                if sum(map(len, waiting)) > RUN_HASHES:
                    yield sorted_runs(waiting)
                    waiting = []
        if waiting:
            yield sorted_runs(waiting)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for prefix, own in groupby(rows, key=lambda row: row[0]):
            _, keys, counts = zip(*own)
            keys, place = np.unique(np.frombuffer(b"".join(keys), np.uint32), return_inverse=True)
            total = np.bincount(place, np.frombuffer(b"".join(counts), kind))
            blocks, masks = BloomFilter.places(keys[total >= min_count].astype(np.uint64) | np.uint64(prefix << 32))
            yield pa.RecordBatch.from_arrays([pa.array(blocks), pa.array(masks.view(np.int64))], ["block", "mask"])

    runs = map_batches(texts, count, "prefix long, keys binary, counts binary").repartition("prefix").sortWithinPartitions("prefix")
    places = map_batches(runs, merge, "block long, mask long").groupBy("block").agg(F.bit_or("mask").alias("mask")).toPandas()
    known.add(places["block"].to_numpy(np.int64), places["mask"].to_numpy(np.int64).view(np.uint64))


def _phrase_counts(texts: DataFrame, size: int, max_words: int, known: BloomFilter) -> DataFrame:
    """(lang, phrase, n) of all phrases that ``known`` lets pass; the empty phrase counts the words of a language.

    ``size`` is the number of bytes in ``texts``.
    """
    context = texts.sparkSession.sparkContext
    shared, tasks = context.broadcast(known), max(context.defaultParallelism, size // TASK_BYTES)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages: dict[str, _LanguageCounts] = {}
        for batch in batches:
            for lang, text, starts in _slices(batch, max_words):
                if lang not in languages:
                    languages[lang] = _LanguageCounts(lang, max_words, shared.value)
                yield from languages[lang].read(text, starts)
                if sum(own.entries for own in languages.values()) > MAX_ENTRIES:
                    yield from max(languages.values(), key=lambda own: own.entries).give_largest()
        for own in languages.values():
            yield from own.give_all()

    runs = map_batches(texts.coalesce(tasks), count, "lang string, phrase string, n long")
    prefix = F.substring_index("phrase", " ", 2)
    return runs.withColumn("prefix", prefix).repartition("lang", "prefix").groupBy("lang", "prefix", "phrase").agg(
        F.sum("n").alias("n")).drop("prefix")


def _lowest_cuts(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """``candidates`` with l, r and score of their lowest-scoring cut, by the counts of both parts."""
    words = F.split("phrase", " ")
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.size(words) - 1))).select(
        "*", F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("head"),
        F.array_join(F.slice(words, F.col("k") + 1, F.size(words) - F.col("k")), " ").alias("tail"))
    parts = small_side(counts)
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("head"), F.col("a").alias("l")), ["lang", "head"]).join(
        parts.select("lang", F.col("phrase").alias("tail"), F.col("a").alias("r")), ["lang", "tail"])
    # A product with a count may pass 64 bits.
    score = F.expr("(2000000 * CAST(a AS DECIMAL(20, 0))) div (CAST(l AS DECIMAL(20, 0)) + CAST(r AS DECIMAL(20, 0)))")
    return cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _absorbed(candidates: DataFrame) -> DataFrame:
    """(lang, phrase) of the candidates that hardly occur outside of one longer candidate."""
    words = F.split("phrase", " ")
    inner = F.expr("""flatten(transform(sequence(2, size(words) - 1), n ->
        transform(sequence(1, size(words) - n + 1), at -> array_join(slice(words, at, n), ' '))))""")
    longer = candidates.withColumn("words", words).where(F.size("words") > 2).select(
        "lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
    most = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    wide = lambda name: F.col(name).cast("decimal(20,0)")
    return candidates.join(most, ["lang", "phrase"]).where(
        100 * wide("longer") >= ABSORBED_PERCENT * wide("a")).select("lang", "phrase")


def mine_collocations(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP,
                      text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` collocations of each language: lang, rank, phrase, a, l, r, n and score.

    Texts are split into pieces at ``.,;:!?`` and line ends, and those into words at spaces and tabs; A-Z count as
    a-z.  A candidate has 2 to ``max_words`` words and occurs a >= ``min_count`` times.  Cut in two parts that
    occur l and r times, it scores two millions times a / (l + r), rounded down; its lowest-scoring cut counts.
    Candidates that mostly occur inside one longer candidate are left out.  ``n`` is the number of words in the language.

    Null texts are empty, a null language is ``und``.  Repeated rows count each.  Ties go to the more
    frequent phrase, then to the first in byte order.  A table without frequent phrases gives no rows.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    known = BloomFilter(min(32, max(6, (size // PREFIX_BYTES).bit_length())))
    for lengths in [[1, 2], *([length] for length in range(3, max_words))]:
        _maybe_frequent(texts, lengths, min_count, known)
    counts = settled(_phrase_counts(texts, size, max_words, known).where((F.col("n") >= min_count) | (F.col("phrase") == "")))
    totals = counts.where("phrase = ''").select("lang", "n")
    counts = counts.where("phrase != ''").withColumnRenamed("n", "a")
    candidates = counts.where(F.instr("phrase", " ") > 0)
    kept = candidates.join(_absorbed(candidates), ["lang", "phrase"], "left_anti")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = _lowest_cuts(kept, counts).withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
