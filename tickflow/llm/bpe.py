"""Byte-level BPE with a rank file: encoding in numpy matrices, and decoding.

Distinct pieces of text are encoded together.  Pieces of similar length form
a padded matrix of token ids; in each round every row merges its leftmost
pair of least rank, looked up in a hash table, and rows without a pair left
leave the matrix.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.tables import map_batches
from tickflow.llm.wordwise import Numbers, WordwiseEncoder, ragged

# How the rank file's vocabulary splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.int32(2**31 - 1)
# Pieces of more bytes are merged one by one, all equal pairs of a round at once.
WIDEST = 64
MATRIX_CELLS = 1 << 20


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class PairTable:
    """Hash table from a pair of token ids to the id of their merge, with linear probing."""

    def __init__(self, pairs: dict[tuple[int, int], int]):
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.merged = np.full(1 << self.bits, NONE, np.int32)
        keys = np.array([a << 32 | b for a, b in pairs], np.int64)
        values = np.fromiter(pairs.values(), np.int32, len(pairs))
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.merged[slots[placed]] = values[placed]
            keys, values = keys[~placed], values[~placed]
            slots = (slots[~placed] + 1) & (len(self.keys) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each merge, NONE where the pair does not merge or an id is negative."""
        keys = left.astype(np.int64) << 32 | (right.astype(np.int64) & 0xFFFFFFFF)
        slots = self._slots(keys)
        out = self.merged[slots]
        found = self.keys[slots]
        out[found != keys] = NONE
        again = np.flatnonzero((found != keys) & (found != -1))
        while len(again):
            slots[again] = (slots[again] + 1) & (len(self.keys) - 1)
            found = self.keys[slots[again]]
            hit = found == keys[again]
            out[again[hit]] = self.merged[slots[again[hit]]]
            again = again[~hit & (found != -1)]
        out[(left < 0) | (right < 0)] = NONE
        return out


class BytePairCodec:
    """Encodes and decodes with a rank file of base64 tokens and their ranks."""

    def __init__(self, rank_lines: list[str], pattern: str = SPLIT_PATTERN):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, rank_lines)}
        self.split = regex.compile(pattern).findall
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.pairs = PairTable({
            (self.ranks[token[:cut]], self.ranks[token[cut:]]): rank for token, rank in self.ranks.items()
            for cut in range(1, len(token)) if token[:cut] in self.ranks and token[cut:] in self.ranks})
        by_rank = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            by_rank[rank] = token
        self.token_lengths = np.array([len(t) for t in by_rank], np.int64)
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self.token_bytes = np.frombuffer(b"".join(by_rank), np.uint8)
        self.wordwise = WordwiseEncoder(self.encode_strings)

    def encode_strings(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all strings, each split by the pattern, and how many each has."""
        numbers = Numbers()
        split = [self.split(s) for s in strings]
        used = np.fromiter((numbers[p] for own in split for p in own), np.int64)
        ids, starts, lengths = self._encode_pieces([p.encode() for p in numbers])
        totals = np.concatenate(([0], np.cumsum(lengths[used])))
        return ragged(ids, starts[used], lengths[used]), np.diff(totals[np.cumsum([0, *map(len, split)])])

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A pool of ids, and each piece's start and length in it."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        whole = np.fromiter((self.ranks.get(p, -1) for p in pieces), np.int32, len(pieces))
        pool, starts, lengths = [whole], np.arange(len(pieces)), np.ones(len(pieces), np.int64)
        end = len(pieces)
        widths = np.where(whole >= 0, 0, np.minimum(-(-sizes // 4) * 4, WIDEST + 4))
        for width in np.unique(widths[widths > 0]).tolist():
            rows = np.flatnonzero(widths == width)
            step = 1 if width > WIDEST else MATRIX_CELLS // width
            for at in range(0, len(rows), step):
                some = rows[at:at + step]
                first = self.byte_ids[np.frombuffer(b"".join([pieces[k] for k in some]), np.uint8)]
                if width > WIDEST:
                    merged = self._merge_long(first)[None, :]
                else:
                    filled = np.arange(width) < sizes[some][:, None]
                    matrix = np.full(filled.shape, -1, np.int32)
                    matrix[filled] = first
                    merged = self._merge_rows(matrix)
                lengths[some] = (merged >= 0).sum(axis=1)
                starts[some] = end + np.cumsum(lengths[some]) - lengths[some]
                pool.append(merged[merged >= 0])
                end += len(pool[-1])
        return np.concatenate(pool), starts, lengths

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Merge each row's leftmost pair of least rank until no row has one; -1 fills up the rows."""
        done = np.full_like(ids, -1)
        rows = np.arange(len(ids))
        ranks = np.full_like(ids, NONE)
        ranks[:, :-1] = self.pairs(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        while len(rows):
            at = ranks.argmin(axis=1)
            every = np.arange(len(rows))
            least = ranks[every, at]
            if (over := least == NONE).any():
                done[rows[over], :ids.shape[1]] = ids[over]
                rows, ids, ranks, at, least = rows[~over], ids[~over], ranks[~over], at[~over], least[~over]
                every = every[:len(rows)]
                if not len(rows):
                    break
            behind = np.arange(ids.shape[1] - 1) > at[:, None]
            ids[every, at] = least
            ids[:, :-1] = np.where(behind, ids[:, 1:], ids[:, :-1])
            ranks[:, :-1] = np.where(behind, ranks[:, 1:], ranks[:, :-1])
            ids, ranks = ids[:, :-1], ranks[:, :-1]
            ranks[:, -1] = NONE
            inner = at < ids.shape[1] - 1
            ranks[every[inner], at[inner]] = self.pairs(least[inner], ids[every[inner], at[inner] + 1])
            after = at > 0
            ranks[every[after], at[after] - 1] = self.pairs(ids[every[after], at[after] - 1], least[after])
        return done

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        """One long piece: merge all pairs of least rank at once, unless that would make a pair of lower rank."""
        while len(ids) > 1:
            ranks = self.pairs(ids[:-1], ids[1:])
            least = ranks.min()
            if least == NONE:
                break
            at = np.flatnonzero(ranks == least)
            run = np.cumsum(np.concatenate(([True], np.diff(at) > 1))) - 1
            first = at[np.concatenate(([True], np.diff(at) > 1))][run]
            for chosen in (at[(at - first) % 2 == 0], at[:1]):
                merged = ids.copy()
                merged[chosen] = least
                merged = np.delete(merged, chosen + 1)
                if len(chosen) == 1 or self.pairs(merged[:-1], merged[1:]).min() > least:
                    break
            ids = merged
        return ids

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        return ragged(self.token_bytes, self.token_starts[ids], self.token_lengths[ids]).tobytes()


@lru_cache(maxsize=2)
def _codec(rank_file: str) -> BytePairCodec:
    with open(rank_file, encoding="ascii") as lines:
        return BytePairCodec([line for line in lines if line.strip()])


def encode_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     rank_file: str | None = None) -> DataFrame:
    """doc_id and token_ids of every whole text; a null or empty text has no ids.

    Rows are independent of each other: repeated rows and null ids are kept as they are.
    ``rank_file`` must be readable on every executor.
    """
    rank_file = rank_file or default_rank_file()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(rank_file)
        for batch in batches:
            ids = pa.array(codec.wordwise.batches(batch.column(1)), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "token_ids"])

    return map_batches(_ids_and_texts(docs, id_col, text_col), encode, "doc_id long, token_ids array<int>")


def decode_documents(tokens: DataFrame, rank_file: str | None = None) -> DataFrame:
    """doc_id and text of (doc_id, token_ids) rows; null or no ids give an empty text."""
    rank_file = rank_file or default_rank_file()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(rank_file)
        for batch in batches:
            texts = [codec.decode(np.asarray(row.as_py() or [], np.int64)).decode("utf-8", "replace")
                     for row in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return map_batches(tokens.select("doc_id", "token_ids"), decode, "doc_id long, text string")


def token_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  rank_file: str | None = None) -> DataFrame:
    """Encode every text and decode its ids again; digests of both instead of the long lists.

    ``ids_sha256`` covers the decimal ids joined by one space, ``decoded_sha256`` the decoded bytes.
    """
    rank_file = rank_file or default_rank_file()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(rank_file)
        digits = np.array([str(k).encode() + b" " for k in range(len(codec.token_lengths))])
        digits = digits.view(np.uint8).reshape(len(digits), -1)
        for batch in batches:
            counts, of_ids, of_bytes = [], [], []
            for ids in codec.wordwise.batches(batch.column(1)):
                counts.append(len(ids))
                text = digits[ids]
                of_ids.append(hashlib.sha256(text[text != 0].tobytes()[:-1]).hexdigest())
                of_bytes.append(hashlib.sha256(codec.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()),
                 pa.array(of_bytes, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return map_batches(_ids_and_texts(docs, id_col, text_col), digest,
                       "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _ids_and_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
