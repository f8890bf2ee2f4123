"""Web archives (WARC): written from a table of pages, read one record at a time.

Every record is a gzip member of its own. The reader inflates an archive piece
by piece, cuts records by their stated length and checks payload digests, so it
holds one payload at most and goes on behind a damaged record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.sources.scratch import fresh_path, save

CHUNK = 1 << 20
ARCHIVE_BYTES = 1 << 30   # an archive is closed once it holds this many
_MAGIC = b"\x1f\x8b\x08"
_BLANK = b"\r\n\r\n"
SCHEMA = ("archive string, record_type string, record_id string, target_uri string, refers_to string, "
          "payload_bytes long, payload_digest string, intact boolean, payload binary")


def digest(sha1) -> str:
    """A SHA-1 state as archives state it: upper-case base32."""
    return base64.b32encode(sha1.digest()).decode()


def member(kind: str, record_id: str, url: str | None, date: str, payload_bytes: int, payload_digest: str,
           payload: bytes = b"", refers_to: str | None = None) -> bytes:
    """One record as a gzip member. A revisit keeps the HTTP head of its page,
    with the length of the payload that it leaves out."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}{_BLANK.decode()}".encode() + payload
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
              "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7F]", lambda m: f"%{ord(m[0]):02X}", url),
              "WARC-Payload-Digest": f"sha1:{payload_digest}", "WARC-Refers-To": refers_to and f"<{refers_to}>",
              "WARC-Profile": refers_to and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
              "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + _BLANK, 6, mtime=0)


# ------------------------------------------------------------ writing

def revisits(pages: DataFrame) -> DataFrame:
    """(page_id, first): the pages whose payload an earlier one has too, with
    the smallest page_id of that payload. Only ids and digests are shuffled."""
    known = pages.select("page_id", F.sha1(F.coalesce("html", F.lit(""))).alias("sha1")).filter("page_id IS NOT NULL")
    shared = known.groupBy("sha1").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).filter("first < last")
    return known.join(shared, "sha1").filter("page_id > first").select("page_id", "first").distinct()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes a record per row of `pages` (page_id, url, html) to archives in
    `folder`; returns (archive, records, bytes).

    Pages are compressed where they are read, and only compressed records are
    shuffled. Of pages with equal payloads, that with the smallest page_id
    holds it, and the others refer to it. Rows that repeat that page_id, and
    rows without one, hold their payload too. NULL payloads are empty; a NULL
    url leaves the record without one. Other columns are ignored."""
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page, url, html in zip(*batch.columns):
                payload = (html.as_py() or "").encode()
                sha1 = digest(hashlib.sha1(payload))
                record = member("response", f"urn:page:{page.as_py()}", url.as_py(), date, len(payload), sha1, payload)
                yield pa.record_batch([[page.as_py()], [url.as_py()], [len(payload)], [sha1], [record]], schema=compressed)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = None
        for batch in batches:
            for page, url, size, sha1, record, first in zip(*(c.to_pylist() for c in batch.columns)):
                if first is not None:
                    record = member("revisit", f"urn:page:{page}", url, date, size, sha1, refers_to=f"urn:page:{first}")
                archive = archive or _Archive(folder, 0)
                archive.add(record)
                if archive.bytes >= ARCHIVE_BYTES:
                    yield archive.close()
                    archive = _Archive(folder, archive.number + 1)
        if archive and archive.records:
            yield archive.close()

    compressed = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("size", pa.int64()), ("sha1", pa.string()),
                            ("record", pa.binary())])
    slim = pages.select(F.col("page_id").cast("long"), "url", "html")
    records = slim.mapInArrow(compress, "page_id long, url string, size long, sha1 string, record binary")
    placed = records.hint("merge").join(revisits(slim), "page_id", "left")
    return save(placed.select("page_id", "url", "size", "sha1", "record", "first")
                .mapInArrow(write, "archive string, records long, bytes long"), "archives")


class _Archive:
    """An archive being written. It gets its name when it is complete, so a
    repeated task replaces what the lost one wrote."""

    def __init__(self, folder: str, number: int):
        self.number, self.records, self.bytes = number, 0, 0
        self.files, base = fs.FileSystem.from_uri(folder)
        self.name = f"pages-{TaskContext.get().partitionId():06d}-{number:04d}.warc.gz"
        self.path = f"{base}/{self.name}"
        self.part = f"{self.path}.{uuid.uuid4().hex}.part"

    def add(self, record: bytes) -> None:
        if not self.records:
            self.files.create_dir(os.path.dirname(self.path), recursive=True)
            self.out = self.files.open_output_stream(self.part)
        self.out.write(record)
        self.records += 1
        self.bytes += len(record)

    def close(self) -> pa.RecordBatch:
        self.out.close()
        self.files.move(self.part, self.path)
        return pa.record_batch([[self.name], [self.records], [self.bytes]], ["archive", "records", "bytes"])


# ------------------------------------------------------------ reading

class _Record:
    """Takes a record's text in pieces; keeps the payload only if asked to."""

    def __init__(self, keep_payload: bool):
        self.keep, self.fields, self.head = keep_payload, None, b""
        self.left, self.body, self.size, self.sha1 = 0, b"", 0, hashlib.sha1()
        self.http, self.in_payload, self.tail = b"", False, b""

    def feed(self, piece: bytes) -> None:
        if self.fields is None:
            self.head += piece
            head, blank, piece = self.head.partition(_BLANK)
            if not blank:
                return
            self.fields = _fields(head)
            self.left = int(self.fields.get("content-length", 0))
            self.in_payload = not self.fields.get("content-type", "").startswith("application/http")
            self.parts: list[bytes] = []
        block, rest = piece[:self.left], piece[self.left:]
        self.left -= len(block)
        self.tail += rest
        if not self.in_payload:
            self.http += block
            http, blank, block = self.http.partition(_BLANK)
            if not blank:
                return
            self.http, self.in_payload = http, True
        self.sha1.update(block)
        self.size += len(block)
        if self.keep:
            self.parts.append(block)

    def row(self, archive: str, complete: bool) -> dict:
        """The record as a row. A revisit has the length and digest that it
        states for the payload it refers to."""
        fields = self.fields or {}
        stated = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
        revisit = fields.get("warc-type") == "revisit"
        whole = complete and self.fields is not None and self.left == 0 and self.tail == _BLANK
        length = _fields(self.http).get("content-length", "") if revisit else ""
        return {"archive": archive, "record_type": fields.get("warc-type"), "record_id": _uri(fields.get("warc-record-id")),
                "target_uri": fields.get("warc-target-uri"), "refers_to": _uri(fields.get("warc-refers-to")),
                "payload_bytes": int(length) if length.isdigit() else self.size,
                "payload_digest": stated if revisit else digest(self.sha1),
                "intact": whole and (revisit or stated in (None, digest(self.sha1))),
                "payload": b"".join(self.parts) if self.keep and self.fields is not None and not revisit else None}


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _uri(value: str | None) -> str | None:
    return value and value.strip("<>")


def read_records(stream: BinaryIO, archive: str = "", keep_payload: bool = True) -> Iterator[dict]:
    """The records of an archive in order, as rows of SCHEMA. One that is cut
    off, malformed or at odds with its digest has `intact` false; behind a
    member that can't be inflated, reading goes on at the next one."""
    data = stream.read(CHUNK)
    while data:
        record, inflater, complete, here = _Record(keep_payload), zlib.decompressobj(31), True, data
        try:
            while not inflater.eof:
                record.feed(inflater.decompress(data, CHUNK))
                data = inflater.unconsumed_tail
                if not data and not inflater.eof:
                    data = here = stream.read(CHUNK)
                    if not data:
                        record.feed(inflater.flush())
                        complete = inflater.eof
                        break
            data = inflater.unused_data or stream.read(CHUNK)
        except (zlib.error, ValueError):
            complete, data = False, _next_member(stream, here[1:])
        yield record.row(archive, complete)


def _next_member(stream: BinaryIO, data: bytes) -> bytes:
    """What follows from the next start of a gzip member; empty at the end."""
    while (at := data.find(_MAGIC)) < 0:
        more = stream.read(CHUNK)
        if not more:
            return b""
        data = data[-2:] + more
    return data[at:]


def read_archives(spark: SparkSession, folder: str, keep_payload: bool = True) -> DataFrame:
    """The records of all archives (*.warc.gz) in `folder`, one row each, with
    the columns of SCHEMA; `payload` is NULL for revisits and unless it is
    kept. Each archive is read by one task, from its first record to its last."""
    schema = pa.schema([("archive", pa.string()), ("record_type", pa.string()), ("record_id", pa.string()),
                        ("target_uri", pa.string()), ("refers_to", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("intact", pa.bool_()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                files, inner = fs.FileSystem.from_uri(path)
                rows, held = [], 0
                with files.open_input_stream(inner, compression=None) as stream:
                    for row in read_records(stream, path.rsplit("/", 1)[-1], keep_payload):
                        rows.append(row)
                        held += len(row["payload"] or b"")
                        if held > CHUNK or len(rows) == 10_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("path")
            .mapInArrow(read, SCHEMA))


def archived_pages(pages: DataFrame) -> DataFrame:
    """Writes `pages` to archives in a fresh shared folder and returns what
    they hold: page_id, payload_bytes, payload_digest, record_type, refers_to
    (the page_id that holds the payload of a revisit) and intact."""
    spark = pages.sparkSession
    folder = fresh_path(spark, "archives")
    if write_archives(pages, folder).isEmpty():
        return spark.createDataFrame([], "page_id long, payload_bytes long, payload_digest string, record_type string, "
                                         "refers_to long, intact boolean")

    def page(uri: str):
        return F.substring_index(uri, ":", -1).try_cast("long")

    return read_archives(spark, folder, keep_payload=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "intact")
