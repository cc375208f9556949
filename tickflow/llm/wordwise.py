"""Tokenising whole texts by their distinct words.

Byte-level BPE vocabularies split a text by a pattern before they merge
bytes, and that pattern always starts a new match at a space followed by
something else than white space.  A text may therefore be cut there, and each
distinct word encoded once per task instead of once per occurrence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

SLICE_CHARS = 1 << 20
# Words remembered by a task before it starts anew: a bound on memory, without effect on results.
MAX_WORDS = 800_000


class Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def ragged(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[start:start + length]``, one after the other."""
    ends = np.cumsum(lengths)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)]


class WordwiseEncoder:
    """Encodes texts with ``encode``, which turns a list of strings into all their ids and each one's count.

    ``encode_words`` may do the same faster for strings that hold one space, at their start, and then
    something else than white space.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
                 encode_words: Callable[[list[str]], tuple[np.ndarray, np.ndarray]] | None = None):
        self.encode = encode
        self.encode_words = encode_words or encode
        self._forget()

    def _forget(self) -> None:
        self.numbers = Numbers()
        self.known = 0
        self.ids = np.zeros(0, np.int32)
        self.starts = self.lengths = np.zeros(0, np.int64)
        self.glued = np.zeros(0, bool)

    def _learn(self, words: list[str]) -> None:
        """``words`` each follow a space; one that starts with white space belongs to the word before it.

        Texts with such a word are encoded whole, so it needs no ids of its own.
        """
        glued = np.array([not w or w[0].isspace() for w in words], bool)
        lengths = np.zeros(len(words), np.int64)
        ids, lengths[~glued] = self.encode_words([" " + w for w, part in zip(words, glued) if not part])
        self.starts = np.concatenate((self.starts, len(self.ids) + np.cumsum(lengths) - lengths))
        self.lengths = np.concatenate((self.lengths, lengths))
        self.ids = np.concatenate((self.ids, ids))
        self.glued = np.concatenate((self.glued, glued))
        self.known += len(words)

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if self.known > MAX_WORDS:
            self._forget()
        heads, tails = [], []
        for text in texts:
            head, *tail = text.split(" ")
            heads.append(head)
            tails.append(np.fromiter(map(self.numbers.__getitem__, tail), np.int64, len(tail)))
        if len(self.numbers) > self.known:
            self._learn(list(self.numbers)[self.known:])
        whole = [k for k, tail in enumerate(tails) if self.glued[tail].any()]
        for k in whole:
            heads[k], tails[k] = texts[k], tails[k][:0]
        first, counts = self.encode(heads)
        ends = np.cumsum(counts)
        return [np.concatenate((first[end - count:end], ragged(self.ids, self.starts[tail], self.lengths[tail])))
                for end, count, tail in zip(ends, counts, tails)]

    def batches(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each row of a text column, nulls as empty texts."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(text.as_py() or "")
            size += len(waiting[-1])
            if size >= SLICE_CHARS:
                yield from self(waiting)
                waiting, size = [], 0
        if waiting:
            yield from self(waiting)
