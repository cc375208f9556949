"""Words and word shingles of whole Arrow text columns as 64-bit hashes, without a Python loop per word.

A word is a run of bytes other than space and 0x09-0x0D.  Its hash sums a
random number per byte times a power of the byte's place, so one running sum
over the bytes of many texts gives the hash of every word in them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_rng = np.random.default_rng(20)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_STEP = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit numbers over all their bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    """Powers 0 to n of ``base`` modulo 2**64."""
    steps = np.full(n + 1, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, UTF-8 bytes, bounds of each text in them) for runs of rows of about a megabyte; nulls are empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + SLICE_BYTES, "right")) - 1)
        yield at, data[bounds[at]:bounds[end]], bounds[at:end + 1] - bounds[at]
        at = end


def word_hashes(data: np.ndarray, bounds: np.ndarray, *, letters_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, A-Z lower-cased, and the bounds of each text among the words.

    ``letters_only`` leaves ASCII punctuation out of the words, and words made of nothing else,
    and lower-cases accented Latin-1 letters too.
    """
    space = _SPACE[data]
    if letters_only:
        # In UTF-8, capitals from U+00C0 to U+00DE are 0xC3 and 0x80 to 0x9E; 0x97 is the multiplication sign.
        capital = np.zeros(len(data), bool)
        capital[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
        data = data + capital.astype(np.uint8) * np.uint8(32)
        keep = (data >= 0x80) | space | ((data >= 48) & (data <= 57)) | (((data | 32) >= 97) & ((data | 32) <= 122))
        bounds = np.concatenate(([0], np.cumsum(keep)))[bounds]
        data, space = data[keep], space[keep]
    n = len(data)
    power, inverse = _powers(_STEP, n), _powers(pow(_STEP, -1, 2**64), n)
    edge = np.zeros(n + 1, bool)
    edge[bounds] = True
    beside = np.concatenate(([True], space, [True]))
    starts = np.flatnonzero(~space & (beside[:n] | edge[:n]))
    ends = np.flatnonzero(~space & (beside[2:] | edge[1:])) + 1
    running = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE[_LOWER[data]] * power[:n], out=running[1:])
    return mixed((running[ends] - running[starts]) * inverse[starts]), np.searchsorted(starts, bounds)


def shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words and their bounds; a shorter text is one run, an empty one none."""
    counts = np.diff(bounds)
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    runs = np.zeros(len(words), np.uint64)
    for k in range(size):
        runs += padded[k:k + len(words)] * np.uint64(pow(_STEP, k + 1, 2**64))
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        own = words[bounds[row]:bounds[row + 1]]
        runs[bounds[row]] = sum(int(w) * pow(_STEP, k + 1, 2**64) for k, w in enumerate(own)) % 2**64
    kept = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out = np.concatenate(([0], np.cumsum(kept)))
    return mixed(runs[np.arange(out[-1]) + np.repeat(bounds[:-1] - out[:-1], kept)]), out
