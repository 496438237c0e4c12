"""Conversion of legacy ARC web archives to WARC, and a reader for both.

An ARC file begins with a version block; its version decides the fields of the
header line before each record, the last of which is the record's length. The
converter parses these lines and lengths and makes the equivalent WARC records:
identifiers from the record's place in its archive, ISO timestamps, record types
and SHA-1 digests. Of captures with the same payload the earliest is stored and
the others become revisits of it.

Archives are read whole, one file at a time, and unpacked piece by piece, so
files should stay within a few hundred megabytes.
"""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.llm.scratch import written

# The fields of a header line by the version in the archive's first block.
ARC_FIELDS = {
    b"1": ["url", "ip", "date", "content_type", "length"],
    b"2": ["url", "ip", "date", "content_type", "result", "checksum", "location", "offset", "filename", "length"],
}
PIECE = 1 << 16  # bytes of a packed file that are unpacked at once
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURES = "record_id string, url string, ip string, date string, content_type string, payload_digest string, payload_bytes long, head binary, payload binary"
RECORDS = "type string, record_id string, date string, url string, payload_digest string, refers_to string, refers_to_date string, head binary, payload binary"


def _unpacked(data: bytes) -> io.BufferedReader | io.BytesIO:
    """The content of a file that may be gzipped as a whole or record by record."""
    return io.BufferedReader(_Members(data), PIECE) if data[:2] == b"\x1f\x8b" else io.BytesIO(data)


class _Members(io.RawIOBase):
    """Unpacks the members of a gzip file one after the other, a piece at a time.

    The unpacker copies whatever input it leaves unused, so it never gets more than
    a piece of the file at once.
    """

    def __init__(self, data: bytes):
        self.data, self.at = memoryview(data), 0
        self.left, self.member = b"", zlib.decompressobj(31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while self.left or self.at < len(self.data):
            if not self.left:
                self.left = self.data[self.at:self.at + PIECE]
                self.at += PIECE
            piece = self.member.decompress(self.left, len(buffer))
            if self.member.eof:
                self.left, self.member = self.member.unused_data, zlib.decompressobj(31)
            else:
                self.left = self.member.unconsumed_tail
            if piece:
                buffer[:len(piece)] = piece
                return len(piece)
        return 0


def digest(payload: bytes) -> str:
    """Base32 SHA-1, as web archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """An HTTP message's head, with the empty line that ends it, and its payload. Any other block is all payload."""
    head, end, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    return (head + end, payload) if end else (b"", block)


def arc_captures(name: str, data: bytes, with_content: bool) -> Iterator[tuple]:
    """The captures in an ARC file, in the order of ``CAPTURES``."""
    stream = _unpacked(data)
    fields, number = None, 0
    while line := stream.readline():
        if line == b"\n":
            continue
        if fields is None:  # the version block: its header has the fields of version 1
            block = stream.read(int(line.rsplit(b" ", 1)[1]))
            fields = ARC_FIELDS[block[:1]]
            continue
        header = dict(zip(fields, line.rstrip(b"\r\n").rsplit(b" ", len(fields) - 1), strict=True))
        head, payload = _split_http(stream.read(int(header["length"])))
        number += 1
        text = {k: v.decode("utf-8", "replace") for k, v in header.items()}
        yield (f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{number}')}", text["url"], text["ip"], text["date"],
               text["content_type"], digest(payload), len(payload), *((head, payload) if with_content else (None, None)))


def warc_records(name: str, data: bytes) -> Iterator[tuple]:
    """The records in a WARC file, in the order of ``RECORDS``."""
    stream = _unpacked(data)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue  # the empty lines after a record
        header = {}
        while (line := stream.readline()).strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            header[key.lower()] = value.strip()
        head, payload = _split_http(stream.read(int(header["content-length"])))
        yield (header["warc-type"], header["warc-record-id"], header["warc-date"], header.get("warc-target-uri"),
               header.get("warc-payload-digest", "").removeprefix("sha1:") or None, header.get("warc-refers-to"),
               header.get("warc-refers-to-date"), head, payload)


def _read(spark: SparkSession, folder: str, parse: Callable[[str, bytes], Iterator[tuple]], schema: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(folder).select(F.regexp_extract("path", "[^/]*$", 0).alias("name"), "content")
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    names, kinds = zip(*(field.split() for field in schema.split(", ")), strict=True)

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], types[k]) for i, k in enumerate(kinds)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            for name, content in zip(*part.columns, strict=True):
                rows, held = [], 0
                for row in parse(name.as_py(), content.as_py()):
                    rows.append(row)
                    held += len(row[-1] or b"") + 500
                    if held > 2_000_000:
                        yield batch(rows)
                        rows, held = [], 0
                yield batch(rows)

    return files.mapInArrow(run, schema)


def read_arc(spark: SparkSession, folder: str, with_content: bool = True) -> DataFrame:
    """The captures of all ARC files in a folder; without content, ``head`` and ``payload`` are NULL."""
    return _read(spark, folder, lambda name, data: arc_captures(name, data, with_content), CAPTURES)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all WARC files in a folder. A revisit has its HTTP head and an empty payload."""
    return _read(spark, folder, warc_records, RECORDS)


def _iso(date: Column | str) -> Column:
    """14 digits as an ISO 8601 timestamp."""
    return F.regexp_replace(date, r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")


def convert_archives(spark: SparkSession, arc_folder: str, warc_folder: str) -> None:
    """Write the captures of all ARC files in a folder as gzipped WARC files in a new folder.

    Captures at the same second rank by identifier. Each payload, be it empty, is
    stored once; only digests and identifiers are compared across archives.
    """
    firsts = written(
        read_arc(spark, arc_folder, with_content=False).groupBy("payload_digest")
        .agg(F.min(F.struct("date", "record_id", "url")).alias("first"), F.count("*").alias("n")).where("n > 1")
        .select(F.col("payload_digest").alias("same"), "first"), "payloads")
    captures = read_arc(spark, arc_folder).join(firsts, F.col("payload_digest") == F.col("same"), "left")
    revisit = F.coalesce(F.col("record_id") != F.col("first.record_id"), F.lit(False))
    http = F.octet_length("head") > 0
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").when(http, "response").otherwise("resource")),
        F.concat(F.lit("WARC-Record-ID: <"), "record_id", F.lit(">")),
        F.concat(F.lit("WARC-Date: "), _iso("date")),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-IP-Address: "), "ip"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest"),
        F.when(revisit, F.concat(
            F.lit(f"WARC-Profile: {REVISIT_PROFILE}\r\nWARC-Refers-To: <"), "first.record_id",
            F.lit(">\r\nWARC-Refers-To-Target-URI: "), "first.url", F.lit("\r\nWARC-Refers-To-Date: "), _iso("first.date"))),
        F.concat(F.lit("Content-Type: "), F.when(http, "application/http; msgtype=response").otherwise(F.col("content_type"))),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n")),
    ]
    record = F.concat(F.concat_ws("\r\n", *lines).cast("binary"), block).cast("string")  # the cast keeps all bytes
    # A record ends with two line breaks, which are the separator of rows here.
    (captures.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("zlib.compress.level", "BEST_SPEED").text(warc_folder))
