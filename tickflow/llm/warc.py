"""Web archives in seekable Zstandard bundles.

Each task writes one bundle: WARC records in independent frames of about
``FRAME_BYTES``, then a seek table in a skippable frame, as the seekable
Zstandard format lays it out.  The index maps a record's page id to its
frame and its offset in the unpacked frame, so one record costs one frame.

A payload that several pages share is stored once: the page with the largest
id holds the response, the others are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.tables import map_batches, settled, small_side
from tickflow.llm.taskfiles import new_file, open_file
from tickflow.session import scratch_path

FRAME_BYTES = 1 << 18
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_FIELDS = [("page_id", pa.int64()), ("path", pa.string()), ("frame", pa.int64()), ("offset", pa.int64()),
                ("bytes", pa.int64())]
INDEX_SCHEMA = "page_id long, path string, frame long, offset long, bytes long"


class SeekableWriter:
    """Groups records into independent frames and closes the file with their seek table."""

    def __init__(self, out: pa.NativeFile):
        self.out, self.waiting, self.size, self.frames = out, [], 0, []
        self.packer = zstandard.ZstdCompressor(level=3)

    def add(self, record: bytes) -> tuple[int, int]:
        """Frame number of the record and its offset in the unpacked frame."""
        if self.size and self.size + len(record) > FRAME_BYTES:
            self.end_frame()
        place = len(self.frames), self.size
        self.waiting.append(record)
        self.size += len(record)
        return place

    def end_frame(self) -> None:
        packed = self.packer.compress(b"".join(self.waiting))
        self.out.write(packed)
        self.frames.append((len(packed), self.size))
        self.waiting, self.size = [], 0

    def close(self) -> None:
        if self.waiting:
            self.end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self.out.close()


class SeekableReader:
    """Unpacks single frames by the seek table at the end of the file."""

    def __init__(self, source: pa.NativeFile):
        self.source, size = source, source.size()
        count, flags, magic = struct.unpack("<IBI", source.read_at(9, size - 9))
        if magic != SEEKABLE_MAGIC or flags:
            raise ValueError("no seek table at the end of the bundle")
        table = source.read_at(8 * count, size - 9 - 8 * count)
        self.places, at = [], 0
        for packed, _ in struct.iter_unpack("<II", table):
            self.places.append((at, packed))
            at += packed
        self.number, self.data = None, b""

    def frame(self, number: int) -> bytes:
        if number != self.number:
            at, packed = self.places[number]
            self.number, self.data = number, zstandard.ZstdDecompressor().decompress(self.source.read_at(packed, at))
        return self.data


def _record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; its HTTP head keeps the payload's length also where the payload is left out."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = head.encode() + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'' if page is None else page}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 0,
                   id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Archive every page below ``path`` (a new folder) and return the index, stored there too.

    A null html is an empty payload, and a null url leaves its field out.  Payloads
    below ``min_revisit_bytes`` are always stored.  Repeated rows are all written; a
    page without an id is always a response.  ``date`` is the capture time of all records.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumn("sha1", F.sha1(F.col("html").cast("binary")))
    shared = rows.where(F.octet_length("html") >= min_revisit_bytes).groupBy("sha1").agg(
        F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(small_side(settled(shared)), "sha1", "left").select(
        "page_id", "url", "html", "sha1", F.when(F.col("holder") != F.col("page_id"), F.col("holder")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, bundle = None, None
        for batch in batches:
            if bundle is None and len(batch):
                name, out = new_file(f"{path}/archives", ".warc.zst")
                bundle = SeekableWriter(out)
            index = []
            for page, url, html, sha1, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                record = _record(page, url, html.encode(), digest, refers_to, date)
                index.append((page, name, *bundle.add(record), len(record)))
            if index:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, (_, kind) in zip(zip(*index), INDEX_FIELDS)], [n for n, _ in INDEX_FIELDS])
        if bundle is not None:
            bundle.close()

    map_batches(rows, write, INDEX_SCHEMA).write.parquet(f"{path}/index")
    return pages.sparkSession.read.parquet(f"{path}/index")


def _page(urn: str | None) -> int | None:
    number = (urn or "")[len("<urn:page:"):-1]
    return int(number) if number else None


def read_archives(index: DataFrame) -> DataFrame:
    """The records that ``index`` lists, in any order, read by frame and offset.

    Columns: page_id, url, record_type, payload_digest, payload_bytes (of the full
    payload), refers_to and payload (null for revisits).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, bundle = None, None
        for batch in batches:
            found = []
            for path, number, offset, size in zip(*(batch.column(c).to_pylist() for c in (1, 2, 3, 4))):
                if path != name:
                    name, bundle = path, SeekableReader(open_file(path))
                head, _, rest = bundle.frame(number)[offset:offset + size].partition(b"\r\n\r\n")
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
                kind = fields["WARC-Type"]
                found.append((_page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), kind,
                              fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                              int(http.rpartition(b"Content-Length: ")[2]), _page(fields.get("WARC-Refers-To")),
                              payload if kind == "response" else None))
            if found:
                kinds = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*found), kinds)],
                    ["page_id", "url", "record_type", "payload_digest", "payload_bytes", "refers_to", "payload"])

    return map_batches(index, read, "page_id long, url string, record_type string, payload_digest string, "
                                    "payload_bytes long, refers_to long, payload binary")


def archive_round_trip(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in the shared scratch folder and list the records read back."""
    return read_archives(write_archives(pages, scratch_path(spark, "archives"))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
