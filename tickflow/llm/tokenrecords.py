"""Token ids as length-delimited binary records, with an offset index for reads in any order.

A record is its payload's length (8 bytes), a masked checksum of those bytes,
the payload and a masked checksum of the payload; all numbers are
little-endian.  The payload is the document id (8 bytes) and the token ids,
two bytes each where the vocabulary has at most 65,536 ids and else four.
Checksums are CRC-32, rotated by 15 bits plus a constant, so that a checksum
of data that holds checksums stays meaningful.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tickflow.llm.tables import map_batches
from tickflow.llm.taskfiles import new_file, open_file
from tickflow.llm.wordwise import WordwiseEncoder
from tickflow.session import scratch_path

MASK = 0xA282EAD8
NO_ID = -(2**63)
# Words handed to the tokenizer as one string: most of a call's cost does not depend on its length.
WORDS_A_CALL = 64

INDEX_SCHEMA = ("doc_id long, part int, path string, offset long, bytes long, place long, tokens_before long, "
                "id_bytes int")


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_checksum(length)), payload,
                     struct.pack("<I", masked_checksum(payload))))


def unframe(record: bytes) -> bytes:
    """The payload of one framed record; damage raises ValueError."""
    length, check = struct.unpack_from("<QI", record)
    payload = record[12:12 + length]
    if (check != masked_checksum(record[:8]) or len(record) != length + 16
            or struct.unpack("<I", record[-4:])[0] != masked_checksum(payload)):
        raise ValueError("damaged token record")
    return payload


@lru_cache(maxsize=2)
def library_encoder(tokenizer_file: str) -> tuple[WordwiseEncoder, int]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True

    def encode(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in tokenizer.encode_batch_fast(strings, add_special_tokens=False)]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int32, counts.sum()), counts

    # Byte-level vocabularies write a space as this letter; only a word's first token starts with one.
    opens_word = np.zeros(tokenizer.get_vocab_size(), bool)
    opens_word[[number for token, number in tokenizer.get_vocab().items() if token.startswith("\u0120")]] = True

    def encode_words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, _ = encode(["".join(words[at:at + WORDS_A_CALL]) for at in range(0, len(words), WORDS_A_CALL)])
        return ids, np.diff(np.append(np.flatnonzero(opens_word[ids]), len(ids)))

    return WordwiseEncoder(encode, encode_words), tokenizer.get_vocab_size()


def write_token_records(docs: DataFrame, path: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text",
                        tokenizer_file: str | None = None) -> DataFrame:
    """Encode every whole text and write the records in ascending id order; returns the index, stored in ``path``.

    ``end_id`` closes every document, so a null or empty text is one token.
    Rows without an id come first; rows with the same id are all written.  ``path`` must be a new folder.
    ``tokenizer_file`` is a byte-level BPE file of the tokenizers library, readable on every executor.
    """
    tokenizer_file = tokenizer_file or default_tokenizer_file()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, vocabulary = library_encoder(tokenizer_file)
        kind = np.dtype("<u2" if max(vocabulary, end_id + 1) <= 1 << 16 else "<u4")
        name, out, offset, place, before = None, None, 0, 0, 0
        for batch in batches:
            if not name and len(batch):
                name, out = new_file(f"{path}/records", ".tokens")
            rows = []
            for doc, ids in zip(batch.column(0).to_pylist(), encoder.batches(batch.column(1))):
                record = frame(struct.pack("<q", NO_ID if doc is None else doc)
                               + np.append(ids, end_id).astype(kind).tobytes())
                out.write(record)
                rows.append((doc, TaskContext.get().partitionId(), name, offset, len(record), place, before,
                             kind.itemsize))
                offset, place, before = offset + len(record), place + 1, before + len(ids) + 1
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.string(), pa.int64(),
                                                                 pa.int64(), pa.int64(), pa.int64(), pa.int32()))],
                    ["doc_id", "part", "path", "offset", "bytes", "place", "tokens_before", "id_bytes"])
        if out:
            out.close()

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    map_batches(ordered, write, INDEX_SCHEMA).write.parquet(f"{path}/index")
    return docs.sparkSession.read.parquet(f"{path}/index")


def read_token_records(index: DataFrame) -> DataFrame:
    """(doc_id, part, place, tokens_before, token_ids) of the records that ``index`` lists, in any order."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows in _records(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array([doc for doc, _ in rows], pa.int64()), *(batch.column(c) for c in (1, 5, 6)),
                 pa.array([ids.astype(np.int32) for _, ids in rows], pa.list_(pa.int32()))],
                ["doc_id", "part", "place", "tokens_before", "token_ids"])

    return map_batches(index, read, "doc_id long, part int, place long, tokens_before long, token_ids array<int>")


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[tuple[int | None, np.ndarray]]]]:
    """Index rows in runs of a few megabytes with the ids and tokens read from the files."""
    name, source = None, None
    for whole in batches:
        ends = np.cumsum(np.asarray(whole.column(4)))
        cuts = np.unique(np.searchsorted(ends, np.arange(0, ends[-1] if len(ends) else 0, 1 << 24), "right"))
        for at, end in zip(cuts, [*cuts[1:], len(whole)]):
            batch, rows = whole.slice(at, end - at), []
            for path, offset, size, width in zip(*(batch.column(c).to_pylist() for c in (2, 3, 4, 7))):
                if path != name:
                    name, source = path, open_file(path)
                payload = unframe(source.read_at(size, offset))
                doc = struct.unpack_from("<q", payload)[0]
                rows.append((None if doc == NO_ID else doc, np.frombuffer(payload, f"<u{width}", offset=8)))
            yield batch, rows


def token_record_digests(index: DataFrame) -> DataFrame:
    """Read all records back: doc_id, start, n_tokens and ids_crc32 of each.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` covers the ids as 32-bit numbers.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows in _records(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array([doc for doc, _ in rows], pa.int64()), batch.column(1), batch.column(6),
                 pa.array([len(ids) for _, ids in rows], pa.int64()),
                 pa.array([zlib.crc32(ids.astype("<u4").tobytes()) for _, ids in rows], pa.int64())],
                ["doc_id", "part", "tokens_before", "n_tokens", "ids_crc32"])

    read = map_batches(index, digest, "doc_id long, part int, tokens_before long, n_tokens long, ids_crc32 long")
    # One row per file, so a single window task orders them all.
    parts = index.groupBy("part").agg(F.max("tokens_before").alias("last"), F.max_by("bytes", "place").alias("bytes"),
                                      F.max("id_bytes").alias("id_bytes"))
    parts = parts.select("part", (F.col("last") + (F.col("bytes") - 24) / F.col("id_bytes")).cast("long").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return read.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("base") + F.col("tokens_before")).alias("start"), "n_tokens", "ids_crc32")


def token_records_round_trip(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write ``docs`` as token records in the shared scratch folder and digest what is read back."""
    return token_record_digests(write_token_records(docs, scratch_path(spark, "token-records")))
