"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  What speaks for either are counts of its own text
and its neighbours' (length, letters, symbols, repetition) and the label of the line
before.  Forward-backward gives each line's probability of being good, and a
document's score is their mean, weighted by length.

Only documents are labelled, so in training every line carries its document's label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.tables import map_batches
from tickflow.llm.words import mixed, text_slices, word_hashes

# Labelled documents to fit on, about; and the most lines of one, from its middle, that are used for it.
SAMPLE_DOCUMENTS = 3000
SAMPLE_LINES = 300
FIT_STEPS = 80

_KINDS = np.zeros((4, 256), bool)
_KINDS[0, [*range(65, 91), *range(97, 123), *range(0x80, 256)]] = True
_KINDS[1, range(65, 91)] = True
_KINDS[2, range(48, 58)] = True
_KINDS[3, [c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;:'\"()?-"]] = True


def line_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines, their weights, and the bounds of each text among the lines; every text has one at least."""
    breaks = np.flatnonzero(data == 10) + 1
    starts = np.sort(np.concatenate((bounds[:-1], breaks[~np.isin(breaks, bounds)])), kind="stable")
    edges = np.append(starts, len(data))
    texts = np.searchsorted(starts, bounds[:-1], "left")
    # Empty texts start where the next text does, so each takes one of the equal starts.
    texts += np.arange(len(texts)) - np.searchsorted(bounds[:-1], bounds[:-1], "left")
    texts = np.append(texts, len(starts))
    sizes = np.diff(edges)
    shares = [np.diff(np.concatenate(([0], np.cumsum(kind[data])))[edges]) / np.maximum(sizes, 1) for kind in _KINDS]
    words, at = word_hashes(data, edges)
    counts = np.diff(at)
    line = np.repeat(np.arange(len(counts)), counts)
    in_line = mixed(words + mixed(line.astype(np.uint64)))
    distinct = np.bincount(line[np.unique(in_line, return_index=True)[1]], minlength=len(counts))
    same = np.bincount(line[1:][in_line[1:] == in_line[:-1]], minlength=len(counts))
    sums = np.concatenate(([0], np.cumsum(words * (mixed(np.arange(len(words), dtype=np.uint64) - np.repeat(
        at[:-1], counts).astype(np.uint64)) | np.uint64(1)), dtype=np.uint64))).astype(np.uint64)
    text = np.repeat(np.arange(len(texts) - 1), np.diff(texts))
    whole = mixed((sums[at[1:]] - sums[at[:-1]]) ^ mixed(text.astype(np.uint64)))
    again = np.ones(len(whole))
    again[np.unique(whole, return_index=True)[1]] = 0
    again[counts == 0] = 0
    full = np.maximum(counts, 1)
    own = np.stack([*shares, np.log1p(counts) / 4, np.minimum(sizes / full, 40) / 10, distinct / full, same / full, again,
                    counts == 0], axis=1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[texts[:-1]] = after[texts[1:] - 1] = 0
    return np.concatenate((own, before, after, np.ones((len(own), 1))), axis=1), np.maximum(sizes, 1), texts


@dataclass
class LineField:
    """Weights of the features for "good" and of each pair of neighbouring labels (bad 0, good 1)."""

    weights: np.ndarray
    steps: np.ndarray

    def marginals(self, features: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each line's probability of being good, and the expected number of each pair of neighbouring labels."""
        lean = np.stack((np.zeros(len(features)), features @ self.weights), axis=1)
        lengths = np.diff(texts)
        order = np.argsort(-lengths, kind="stable")
        first, lengths = texts[:-1][order], lengths[order]
        active = [np.searchsorted(-lengths, -t, "left") for t in range(int(lengths.max(initial=0)))]
        forward, backward = lean.copy(), np.zeros_like(lean)
        for t in range(1, len(active)):
            at = first[:active[t]] + t
            from_bad, from_good = (forward[at - 1, k, None] + self.steps[k] for k in (0, 1))
            forward[at] += np.logaddexp(from_bad, from_good)
        for t in range(len(active) - 1, 0, -1):
            at = first[:active[t]] + t
            ahead = backward[at] + lean[at]
            backward[at - 1] = np.logaddexp(ahead[:, 0, None] + self.steps[:, 0], ahead[:, 1, None] + self.steps[:, 1])
        both = forward + backward
        total = np.logaddexp(both[:, 0], both[:, 1])
        inner = np.setdiff1d(np.arange(len(lean)), texts[:-1])
        pairs = np.exp(forward[inner - 1, :, None] + self.steps + (lean + backward)[inner, None, :] - total[inner, None, None])
        return np.exp(both[:, 1] - total), pairs.sum(axis=0)


def fit_line_field(features: np.ndarray, texts: np.ndarray, labels: np.ndarray, steps: int = FIT_STEPS) -> LineField:
    """Maximum likelihood with a small penalty, by adaptive gradient steps; ``labels`` are the documents'."""
    good = np.repeat(labels, np.diff(texts)).astype(float)
    inner = np.diff(texts) - 1
    seen = np.diag([inner[labels == 0].sum(), inner[labels == 1].sum()]).astype(float)
    field = LineField(np.zeros(features.shape[1]), np.zeros((2, 2)))
    mean, spread = np.zeros(features.shape[1] + 4), np.zeros(features.shape[1] + 4)
    for step in range(1, steps + 1):
        chance, pairs = field.marginals(features, texts)
        slope = np.concatenate(((good - chance) @ features, (seen - pairs).ravel())) / max(1, len(labels))
        slope -= 1e-3 * np.concatenate((field.weights, field.steps.ravel()))
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        move = 0.2 * mean / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        field = LineField(field.weights + move[:-4], field.steps + move[-4:].reshape(2, 2))
    return field


def train_line_field(docs: DataFrame, labels: DataFrame, label_col: str = "quality",
                     sample_documents: int = SAMPLE_DOCUMENTS, id_col: str = "doc_id", text_col: str = "text") -> LineField:
    """Fit on about ``sample_documents`` rows of ``labels`` (0 or 1), taken by a hash of their id.

    Of a text with more than ``SAMPLE_LINES`` lines, as many from its middle are used.  Rows with a null id, text or label teach nothing.  Without any label the field scores every text 0.5.
    """
    known = labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("int").alias("label")).where(
        "doc_id IS NOT NULL AND label IN (0, 1)").dropDuplicates(["doc_id"])
    share = sample_documents / max(1, known.count())
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).join(
        F.broadcast(sample), "doc_id").where("text IS NOT NULL").select("label", "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_slices(batch.column(1)):
                features, _, at = line_features(data, bounds)
                begin = at[:-1] + np.maximum(0, np.diff(at) - SAMPLE_LINES) // 2
                end = np.minimum(at[1:], begin + SAMPLE_LINES)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(begin)),
                     pa.array([features[a:b].astype(np.float32).tobytes() for a, b in zip(begin, end)], pa.binary())],
                    ["label", "features"])

    found = map_batches(texts, describe, "label int, features binary").toPandas()
    width = line_features(np.zeros(0, np.uint8), np.zeros(2, np.int64))[0].shape[1]
    if not len(found):
        return LineField(np.zeros(width), np.zeros((2, 2)))
    found = found.sort_values(["label", "features"])
    lines = [np.frombuffer(f, np.float32).reshape(-1, width) for f in found["features"]]
    return fit_line_field(np.concatenate(lines).astype(float), np.concatenate(([0], np.cumsum([len(x) for x in lines]))),
                          found["label"].to_numpy())


def score_quality(docs: DataFrame, field: LineField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, score (0 to 1, higher is better) and predicted (1 from 0.5 up) of every whole text.

    A null or empty text is one empty line.  Rows do not affect each other.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.zeros(0)]
            for _, data, bounds in text_slices(batch.column(1)):
                features, sizes, texts = line_features(data, bounds)
                good, _ = field.marginals(features, texts)
                scores.append(np.add.reduceat(good * sizes, texts[:-1]) / np.add.reduceat(sizes, texts[:-1]))
            found = np.clip(np.concatenate(scores), 0, 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found), pa.array((found >= 0.5).astype(np.int32))],
                                             ["doc_id", "score", "predicted"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return map_batches(rows, score, "doc_id long, score double, predicted int")
