"""Web archives: writing pages as WARC records, and reading damaged archives.

Pages of equal payload are stored once: the page with the largest id is a
response record, the others are revisit records that refer to it and keep its
HTTP header only.

The reader checks every record: version line, header fields, length, end marks
and the payload's digest, and for compressed archives each gzip member. After a
failed check it looks for the next place where a valid record or member starts
and goes on there. The bytes between are reported as a gap with the reason.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paytrail.llm.store import prepare, stored

_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_START = re.compile(rb"WARC/\d\.\d\r?\n|\x1f\x8b\x08")


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1: five hex digits are four base32 digits."""
    h = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(h, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_pages(pages: DataFrame, path: str) -> None:
    """Writes one record per row of ``pages`` (page_id, url, html).

    A null html is an empty payload. Rows that share page_id and payload are
    all responses when no larger page_id has the payload. A null url is left
    out, and line breaks in urls are percent-encoded.
    """
    prepare(pages.sparkSession)
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", base32_sha1(F.col("html").cast("binary")))
    # Written first: then only pages that have copies matter, and the join can split a payload with very many.
    copied = stored(rows.groupBy("digest").agg(F.max("page_id").alias("last"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"), "copied")
    rows = rows.join(copied, "digest", "left")
    revisit = F.col("last").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("last"))
    http = F.concat(F.lit(_HTTP), F.octet_length("html"), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("html")))
    url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">\r\n"))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), urn(F.col("page_id")),
        F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), url), F.lit("")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\n"),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {_PROFILE}\r\nWARC-Refers-To: "), urn(F.col("last")))).otherwise(""),
        F.lit("Content-Length: "), F.octet_length(block), F.lit("\r\n\r\n"))
    # A record ends with two line breaks; the writer adds the second.
    rows.select(F.concat(header, block, F.lit("\r\n"))).write.option("lineSep", "\r\n").text(path)


#: Bytes of an archive that are decompressed at a time.
PIECE = 1 << 14


class Record(NamedTuple):
    """A record, or a gap: then ``problem`` says why and only the place is set."""

    start: int
    end: int
    problem: str | None = None
    fields: dict[str, str] | None = None
    payload: bytes = b""
    payload_bytes: int | None = None


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(b":") for line in head.splitlines())
    return {k.strip().decode("latin-1").lower(): v.strip().decode("utf-8", "replace") for k, mark, v in lines if mark}


def _plain(data: memoryview, whole: bytes, at: int) -> Record:
    """The uncompressed record at ``at``; raises ValueError if a check fails."""
    version = _START.match(whole, at)
    if not version or whole[at] != 0x57:
        raise ValueError("no version line")
    end = whole.find(b"\r\n\r\n", at)
    if end < 0:
        raise ValueError("unfinished header")
    fields = _fields(whole[version.end() : end])
    if not fields.get("content-length", "").isdigit() or "warc-type" not in fields:
        raise ValueError("incomplete header")
    start, end = end + 4, end + 4 + int(fields["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("wrong length")
    payload, size = data[start:end], end - start
    if fields.get("content-type", "").startswith("application/http"):
        body = whole.find(b"\r\n\r\n", start, end)
        if body < 0:
            raise ValueError("unfinished HTTP header")
        said = _fields(whole[start:body]).get("content-length", "")
        payload = data[body + 4 : end]
        size = int(said) if fields["warc-type"] == "revisit" and said.isdigit() else len(payload)
    digest = fields.get("warc-payload-digest", "")
    if fields["warc-type"] != "revisit" and digest.startswith("sha1:"):
        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest[5:].upper():
            raise ValueError("wrong digest")
    return Record(at, end + 4, None, fields, payload, size)


def _record(data: memoryview, whole: bytes, at: int) -> Record:
    if whole[at : at + 2] != b"\x1f\x8b":
        return _plain(data, whole, at)
    member, parts, end = zlib.decompressobj(31), [], at
    try:
        while not member.eof and end < len(data):
            # In pieces: what follows a member's end is copied, which must not be the whole rest of the file.
            parts.append(member.decompress(data[end : end + PIECE]))
            end = min(end + PIECE, len(data))
    except zlib.error as e:
        raise ValueError("damaged gzip member") from e
    if not member.eof:
        raise ValueError("unfinished gzip member")
    text = b"".join(parts)
    return _plain(memoryview(text), text, 0)._replace(start=at, end=end - len(member.unused_data))


def read_records(whole: bytes) -> Iterator[Record]:
    """All valid records of an archive, and the gaps between them, in order."""
    data, at, lost, problem = memoryview(whole), 0, None, None
    while at < len(whole):
        try:
            found = _record(data, whole, at)
        except ValueError as e:
            if lost is None:
                lost, problem = at, str(e)
            later = _START.search(whole, at + 1)
            at = later.start() if later else len(whole)
            continue
        if lost is not None:
            yield Record(lost, at, problem)
            lost = None
        yield found
        at = found.end
    if lost is not None:
        yield Record(lost, len(whole), problem)


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Records and gaps of all archives under ``path``: file, start, end,
    problem (null for records), record_type, record_id, refers_to, url,
    payload_bytes, payload_digest and, if asked for, payload.

    A revisit's payload is not stored; its length and digest are the full payload's.
    """
    prepare(spark)
    text = ["warc-type", "warc-record-id", "warc-refers-to", "warc-target-uri"]
    names = ["file", "start", "end", "problem", "record_type", "record_id", "refers_to", "url", "payload_bytes", "payload_digest"]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows, size = [], 0
                for r in read_records(content.as_py()):
                    f = r.fields or {}
                    digest = f.get("warc-payload-digest", "").removeprefix("sha1:") or None
                    rows.append((file, r.start, r.end, r.problem, *map(f.get, text), r.payload_bytes, digest, bytes(r.payload) if with_payload else None))
                    size += len(r.payload) if with_payload else 100
                    if size > 1 << 22:
                        yield table(rows)
                        rows, size = [], 0
                if rows:
                    yield table(rows)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows))
        types = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 5, pa.int64(), pa.string(), pa.binary()]
        n = len(names) + with_payload
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns[:n], types)], [*names, "payload"][:n])

    schema = ("file string, start long, end long, problem string, record_type string, record_id string, refers_to string, "
              "url string, payload_bytes long, payload_digest string") + ", payload binary" * with_payload
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*[!_]*").load(path).select("path", "content")
    return files.mapInArrow(parse, schema)
