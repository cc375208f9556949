"""Packing examples into training sequences under several limits at once.

A sequence has room for so many tokens, so many segments and so many tokens
that bear loss.  That makes packing a bin packing of vectors.  One sequence is
filled at a time: of the pieces that fit, it takes the one whose demand has the
largest dot product with the room that is left, each limit weighed by how
scarce it is.  Once none fits whole, the next one is cut, so no room is lost.

Each task packs its own examples from a pool of bounded size; nothing is shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.tables import map_batches
from tickflow.llm.tokenrecords import default_tokenizer_file, library_encoder

# Tokens in a task's pool from which sequences are filled, and down to which it is used before it is filled up again.
POOL_TOKENS, POOL_LEFT = 2_000_000, 500_000
SEQUENCES_A_BATCH = 1024


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024


@dataclass(slots=True)
class Piece:
    """``length`` ids of an example from ``start`` on; the example bears loss from its id number ``silent`` on."""

    doc_id: int | None
    ids: np.ndarray
    silent: int
    start: int
    length: int

    @property
    def loss_tokens(self) -> int:
        return self.start + self.length - min(max(self.silent, self.start), self.start + self.length)

    def content(self) -> np.ndarray:
        return self.ids[self.start:self.start + self.length]

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """Its first ``length`` ids and the rest."""
        return (Piece(self.doc_id, self.ids, self.silent, self.start, length),
                Piece(self.doc_id, self.ids, self.silent, self.start + length, self.length - length))


class Pool:
    """Pieces that wait for a sequence, by their demand: (tokens, segments, loss-bearing tokens)."""

    def __init__(self, limits: Limits):
        self.limits = limits
        self.tokens = self.pieces = 0
        self.kinds: dict[tuple[int, int], int] = {}
        self.waiting: list[list[Piece]] = []
        # Tokens and loss-bearing tokens of each kind of piece, and how many wait; all are one segment.
        self.size, self.loss, self.stock = np.zeros(64), np.zeros(64), np.zeros(64)

    def add(self, piece: Piece) -> None:
        """Let ``piece`` wait, in parts if it is longer than a sequence."""
        while piece.length > self.limits.tokens:
            part, piece = piece.cut(self.limits.tokens)
            self.add(part)
        demand = piece.length, piece.loss_tokens
        kind = self.kinds.get(demand)
        if kind is None:
            kind = self.kinds[demand] = len(self.waiting)
            self.waiting.append([])
            if kind == len(self.stock):
                self.size, self.loss, self.stock = (np.concatenate((x, np.zeros(kind))) for x in (self.size, self.loss, self.stock))
            self.size[kind], self.loss[kind] = demand
        self.waiting[kind].append(piece)
        self.stock[kind] += 1
        self.tokens += piece.length
        self.pieces += 1

    def _take(self, kind: int) -> Piece:
        piece = self.waiting[kind].pop()
        self.stock[kind] -= 1
        self.tokens -= piece.length
        self.pieces -= 1
        return piece

    def sequence(self) -> list[Piece]:
        """The pieces of the next sequence, which fill it or a power of two of tokens."""
        limits = self.limits
        # A limit is scarce if the waiting pieces ask for much of it.  Each piece asks for one segment, so that
        # limit, however scarce, adds the same to all products.
        size_weight = self.tokens / limits.tokens**3
        loss_weight = float(self.stock @ self.loss) / limits.loss_tokens**3
        tokens, segments, loss, pieces = limits.tokens, limits.segments, limits.loss_tokens, []
        while tokens and segments and self.pieces:
            product = self.size * (size_weight * tokens) + self.loss * (loss_weight * loss)
            waits = self.stock > 0
            fits = waits & (self.size <= tokens) & (self.loss <= loss)
            best = int((product * fits).argmax())
            if fits[best]:
                piece = self._take(best)
            else:
                piece = self._take(int(np.where(waits, product, -1).argmax()))
                length = min(piece.length, tokens, max(0, piece.silent - piece.start) + loss)
                if not length:
                    self.add(piece)
                    break
                piece, rest = piece.cut(length)
                if rest.length:
                    self.add(rest)
            pieces.append(piece)
            tokens, segments, loss = tokens - piece.length, segments - 1, loss - piece.loss_tokens
        if tokens:
            used = limits.tokens - tokens
            self._shorten(pieces, used - (1 << used.bit_length() - 1))
        return pieces

    def _shorten(self, pieces: list[Piece], surplus: int) -> None:
        """Put the last ``surplus`` tokens of ``pieces`` back."""
        while surplus:
            last = pieces.pop()
            if last.length > surplus:
                kept, last = last.cut(last.length - surplus)
                pieces.append(kept)
            surplus -= last.length
            self.add(last)


def _packed(batches: Iterator[pa.RecordBatch], limits: Limits, end_id: int,
            tokenizer_file: str) -> Iterator[list[tuple[int, int, Piece]]]:
    """Sequences of a task as lists of (sequence id, offset, piece)."""
    encoder, _ = library_encoder(tokenizer_file)
    pool, number = Pool(limits), TaskContext.get().partitionId() << 36

    def fill(down_to: int) -> Iterator[list[tuple[int, int, Piece]]]:
        nonlocal number
        while pool.tokens > down_to:
            offset, rows = 0, []
            for piece in pool.sequence():
                rows.append((number, offset, piece))
                offset += piece.length
            number += 1
            yield rows

    for batch in batches:
        prompts = encoder.batches(batch.column(2)) if batch.num_columns > 2 else repeat(np.zeros(0, np.int32))
        for doc, text, prompt in zip(batch.column(0).to_pylist(), encoder.batches(batch.column(1)), prompts):
            ids = np.concatenate((prompt, text, [end_id])).astype("<u4")
            pool.add(Piece(doc, ids, len(prompt), 0, len(ids)))
            if pool.tokens >= POOL_TOKENS:
                yield from fill(POOL_LEFT)
    yield from fill(0)


def _pack(docs: DataFrame, content: str, content_of: Callable[[Piece], object], content_type: pa.DataType,
          limits: Limits, end_id: int, id_col: str, text_col: str, prompt_col: str | None,
          tokenizer_file: str | None) -> DataFrame:
    """A row per piece, with what ``content_of`` tells about its ids in a column of the type ``content``."""
    tokenizer_file = tokenizer_file or default_tokenizer_file()
    name = content.split()[0]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = _packed(batches, limits, end_id, tokenizer_file)
        while own := [row for sequence in islice(sequences, SEQUENCES_A_BATCH) for row in sequence]:
            pieces = [piece for _, _, piece in own]
            numbers = [[p.doc_id for p in pieces], [p.start for p in pieces], [p.length for p in pieces],
                       [len(p.ids) for p in pieces], [number for number, _, _ in own], [offset for _, offset, _ in own],
                       [p.loss_tokens for p in pieces]]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(column, pa.int64()) for column in numbers), pa.array(map(content_of, pieces), content_type)],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "loss_tokens", name])

    columns = [F.col(id_col).cast("long"), F.col(text_col).cast("string")]
    if prompt_col:
        columns.append(F.col(prompt_col).cast("string"))
    return map_batches(docs.select(*columns), pack, "doc_id long, start long, length long, doc_tokens long, "
                                                    f"sequence_id long, offset long, loss_tokens long, {content}")


def pack_examples(docs: DataFrame, limits: Limits = Limits(), end_id: int = 0, id_col: str = "doc_id",
                  text_col: str = "text", prompt_col: str | None = None, tokenizer_file: str | None = None) -> DataFrame:
    """Training sequences from whole texts, a row per piece of an example, with its ``token_ids``.

    An example is the prompt's ids, if there are prompts, then the text's ids and ``end_id``; all but the prompt bear
    loss.  A row says which of its ``doc_tokens`` ids the piece holds (``start``, ``length``), how many of
    them bear loss (``loss_tokens``) and where it stands (``sequence_id``, ``offset``).  Each id is in one piece.
    Sequences keep all ``limits``; one that is not full holds a power of two of tokens, so batches of
    such lengths need no padding.

    Null and empty texts are one token.  Rows with repeated or null ids are packed each.  Other columns are ignored.
    """
    return _pack(docs, "token_ids array<int>", lambda piece: piece.content().astype(np.int32), pa.list_(pa.int32()),
                 limits, end_id, id_col, text_col, prompt_col, tokenizer_file)


def packed_piece_digests(docs: DataFrame, limits: Limits = Limits(), end_id: int = 0, id_col: str = "doc_id",
                         text_col: str = "text", prompt_col: str | None = None,
                         tokenizer_file: str | None = None) -> DataFrame:
    """The rows of ``pack_examples`` with ``ids_crc32``, the CRC-32 of the ids as 32-bit numbers, instead of the ids."""
    return _pack(docs, "ids_crc32 long", lambda piece: zlib.crc32(piece.content().tobytes()), pa.int64(),
                 limits, end_id, id_col, text_col, prompt_col, tokenizer_file)
