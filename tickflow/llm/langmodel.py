"""Language identification by interpolated Kneser-Ney models of characters.

Each language has a model of ``ORDER`` characters over lower-cased letters and
word gaps.  All models share sorted arrays of packed character runs; a text's
language is the one with the lowest cross-entropy per character.  Documents
kept back from counting, alone and mixed with another language's, calibrate
which texts are like none of the languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.tables import map_batches

ORDER = 4
# Documents counted for each language, about; a fifth of them calibrates rejection instead.
SAMPLE_DOCUMENTS = 500
SLICE_CHARS = 1 << 19
START = 1
GAP = 32
UNKNOWN = "und"
# What the limit of rejection lets pass: so many times the excess that this share of held-back texts stays under,
# and this share of texts that are a quarter in another language.  A few held-back texts may be in no learned language themselves.
OWN_SHARE, MARGIN, MIXED_SHARE = 0.95, 5.0, 0.9
# Characters beyond which a longer text proves nothing more about how usual it is.
FULL_LENGTH = 400

_LETTER = np.array([chr(c).isalpha() for c in range(1 << 16)])
_LETTER[START] = True


def _codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """16-bit characters of all texts, each after three start marks, and the bounds of the texts."""
    lowered = [chr(START) * (ORDER - 1) + t.replace(chr(START), " ").lower() + " " for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "replace"), np.uint32)
    bounds = np.concatenate(([0], np.cumsum([len(t) for t in lowered])))
    if (far := codes >= 1 << 16).any():
        codes = codes.copy()
        codes[far] = [c % 40_000 + 0x4E00 if chr(c).isalpha() else GAP for c in codes[far].tolist()]
    codes = np.where(_LETTER[np.minimum(codes, 0xFFFF)], codes, GAP).astype(np.uint64)
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != GAP) | (codes[:-1] != GAP)
    return codes[keep], np.concatenate(([0], np.cumsum(keep)))[bounds]


def character_runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Packed runs of ORDER characters that end at each character of the texts, and the texts' bounds."""
    codes, bounds = _codes(texts)
    runs = np.zeros(len(codes), np.uint64)
    for back in range(ORDER):
        runs[back:] |= codes[:len(codes) - back] << np.uint64(16 * back)
    real = codes != START
    return runs[real], np.concatenate(([0], np.cumsum(real)))[bounds]


def _tail(runs: np.ndarray, length: int) -> np.ndarray:
    return runs & np.uint64(2 ** (16 * length) - 1)


@dataclass
class _Level:
    """Sorted runs of one length with their counts, and sorted contexts with totals and followers."""

    runs: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    followers: np.ndarray
    discount: float


def _level(runs: np.ndarray, counts: np.ndarray) -> _Level:
    contexts, first = np.unique(runs >> np.uint64(16), return_index=True)
    once, twice = (counts == 1).sum(), (counts == 2).sum()
    return _Level(runs, counts, contexts, np.add.reduceat(counts, first), np.diff([*first, len(runs)]),
                  float(np.clip(once / max(1, once + 2 * twice), 0.1, 0.9)))


def _find(sorted_runs: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(sorted_runs, runs), len(sorted_runs) - 1)
    return at, sorted_runs[at] == runs


class KneserNey:
    """Interpolated model of one language from its sorted runs of ORDER characters and their counts."""

    def __init__(self, runs: np.ndarray, counts: np.ndarray):
        self.levels = [_level(runs, counts)]
        for length in range(ORDER - 1, 0, -1):
            # Shorter runs count in how many different contexts they occur, not how often.
            self.levels.append(_level(*np.unique(_tail(self.levels[-1].runs, length), return_counts=True)))
        self.levels.reverse()

    def probability(self, runs: np.ndarray) -> np.ndarray:
        """Probability of each run's last character after the ones before it."""
        chance = np.full(len(runs), 1 / (len(self.levels[0].runs) + 1))
        for length, level in enumerate(self.levels, 1):
            own = _tail(runs, length)
            at, known = _find(level.runs, own)
            count = np.where(known, level.counts[at] - level.discount, 0)
            at, known = _find(level.contexts, own >> np.uint64(16))
            chance = np.where(known, (count + level.discount * level.followers[at] * chance) / level.totals[at], chance)
        return chance


class LanguageModels:
    """The languages' models, with log probabilities of every counted run in one table."""

    def __init__(self, counted: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.languages = sorted(counted)
        self.models = [KneserNey(*counted[x]) for x in self.languages]
        self.runs = np.unique(np.concatenate([runs for runs, _ in counted.values()] or [np.zeros(1, np.uint64)]))
        self.table = self._logs(self.runs)
        self.usual = {x: (0.0, np.inf) for x in self.languages}

    def _logs(self, runs: np.ndarray) -> np.ndarray:
        return np.stack([-np.log2(m.probability(runs)) for m in self.models] or [np.zeros(len(runs))], axis=1).astype(np.float32)

    def cross_entropy(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bits per character of each text in each language, characters, and whether the text has a letter."""
        runs, bounds = character_runs(texts)
        at, known = _find(self.runs, runs)
        bits = self.table[at]
        new, back = np.unique(runs[~known], return_inverse=True)
        if len(new):
            bits[~known] = self._logs(new)[back]
        counts = np.diff(bounds)
        letters = np.add.reduceat((runs & np.uint64(0xFFFF)) != GAP, bounds[:-1], dtype=np.int64)
        return np.add.reduceat(bits, bounds[:-1], axis=0, dtype=np.float64) / counts[:, None], counts, letters > 0

    def calibrate(self, texts: dict[str, list[str]]) -> None:
        """Learn each language's usual cross-entropy and the greatest excess over it, in texts that were not counted.

        Texts may mix languages, so the limit also lets pass texts that are a quarter in another language.
        """
        for column, language in enumerate(self.languages):
            if own := texts.get(language):
                bits, _, _ = self.cross_entropy(own)
                self.usual[language] = float(np.median(bits[:, column])), np.inf
        middles = np.array([self.usual[x][0] for x in self.languages])
        for column, language in enumerate(self.languages):
            if own := texts.get(language):
                bits, counts, _ = self.cross_entropy(own)
                excess = (bits[:, column] - middles[column]) * np.sqrt(np.minimum(counts, FULL_LENGTH))
                most = MARGIN * float(np.quantile(excess, OWN_SHARE))
                pairs = [(a, b, min(len(a) // 3, len(b))) for other in self.languages if other != language
                         for a, b in zip(own, texts.get(other, []))]
                if pairs:
                    bits, counts, _ = self.cross_entropy([f"{a[:3 * size]} {b[:size]}" for a, b, size in pairs])
                    best = bits.argmin(axis=1)
                    excess = (bits.min(axis=1) - middles[best]) * np.sqrt(np.minimum(counts, FULL_LENGTH))
                    most = max(most, float(np.quantile(excess, MIXED_SHARE)))
                self.usual[language] = float(middles[column]), most

    def identify(self, texts: list[str]) -> Iterator[tuple[str, float, bool]]:
        """(language, score, rejected) of each text."""
        bits, counts, letters = self.cross_entropy(texts)
        for own, count, any_letter in zip(bits, counts.tolist(), letters.tolist()):
            if not any_letter or not self.languages:
                yield UNKNOWN, 0.0, not any_letter
                continue
            best = int(own.argmin())
            weight = np.exp2((own[best] - own) * min(count, FULL_LENGTH))
            middle, most = self.usual[self.languages[best]]
            yield (self.languages[best], float(1 / weight.sum()),
                   bool((own[best] - middle) * min(count, FULL_LENGTH) ** 0.5 > most))


def train_language_models(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS, id_col: str = "doc_id",
                          text_col: str = "text", lang_col: str = "lang") -> LanguageModels:
    """Models of the languages in ``lang_col``, from whole texts of a sample of bounded size.

    About ``sample_documents`` rows of each language are taken by a hash of their id, whatever the
    table's size.  Rows with a null text or language teach nothing; an empty table gives models
    that know no language and reject only texts without a letter.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "text IS NOT NULL AND lang IS NOT NULL")
    share: Column = F.lit(0.0)
    for lang, count in rows.groupBy("lang").count().collect():
        share = F.when(F.col("lang") == lang, F.lit(sample_documents / count)).otherwise(share)
    place = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1e6
    sample = rows.where(place < share).select("lang", "text", (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(5)) > 0).alias("counts"))

    def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for lang in set(langs):
                texts = batch.column(1).filter(pa.array(langs == lang)).to_pylist()
                runs, counts = np.unique(character_runs(texts)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(runs), pa.string()), pa.array(runs.view(np.int64)),
                                                  pa.array(counts)], ["lang", "run", "n"])

    counted = map_batches(sample.where("counts").select("lang", "text"), count_runs, "lang string, run long, n long")
    table = counted.groupBy("lang", "run").agg(F.sum("n").alias("n")).toPandas()
    by_lang = {}
    for lang, own in table.groupby("lang"):
        runs, counts = own["run"].to_numpy(np.int64).view(np.uint64), own["n"].to_numpy(np.int64)
        order = np.argsort(runs)
        by_lang[lang] = runs[order], counts[order]
    models = LanguageModels(by_lang)
    kept_back: dict[str, list[str]] = {}
    for lang, text in sample.where("NOT counts").select("lang", "text").toLocalIterator():
        kept_back.setdefault(lang, []).append(text)
    models.calibrate(kept_back)
    return models


def identify_languages(docs: DataFrame, models: LanguageModels, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """doc_id, lang_pred, score (0 to 1) and rejected for every row, from its whole text.

    Null texts and texts without a letter are ``und`` with score 0.  ``rejected`` also marks texts
    unlike all learned languages.  Rows do not affect each other, so repeated rows get equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, waiting, size = [], [], 0
            for text in batch.column(1):
                waiting.append(text.as_py() or "")
                size += len(waiting[-1])
                if size > SLICE_CHARS:
                    found += shared.value.identify(waiting)
                    waiting, size = [], 0
            if waiting:
                found += shared.value.identify(waiting)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(
                    zip(*found) if found else [[]] * 3, (pa.string(), pa.float64(), pa.bool_())))],
                ["doc_id", "lang_pred", "score", "rejected"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return map_batches(rows, identify, "doc_id long, lang_pred string, score double, rejected boolean")
