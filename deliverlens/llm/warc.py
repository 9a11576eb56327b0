"""Write pages as WARC archives and read archives back, also damaged ones.

*Writing.*  Every page becomes a response record whose payload is its HTML.  Of pages with an equal
payload of at least ``LEAST_SHARED`` bytes only the one with the largest id is stored in full; the others
become revisit records that name it.  Spark writes the records as plain WARC files, so any store that it
can write to will do.

*Reading.*  Archives may be plain or made of gzip members.  A record must start with a version line, have
a header with its length, end in two line breaks and match its payload digest.  Where that fails, the
reader looks for the next gzip member or version line, goes on from there, and reports the bytes between
as a gap.  Of a gzip member that is damaged or cut off, all whole records up to the damage are kept.  One task holds one archive at a time; Spark reads files of up to 2 GB this way, and
``RECORDS_PER_FILE`` keeps those written here far smaller.

Defined results: null HTML is an empty payload; rows that share the largest id of their payload are all
stored in full; a row without an id gets a record without a number and can only revisit.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_SHARED = 1000
RECORDS_PER_FILE = 2000
BREAK = b"\r\n\r\n"
VERSION = re.compile(rb"^WARC/1\.[01]\r\n", re.MULTILINE)
MEMBER = b"\x1f\x8b\x08"
# Gzip data is unpacked in pieces of this many bytes.
PIECE = 1 << 14

RECORD_TYPE = ("archive string, offset long, length long, gap string, record_id string, "
               "record_type string, refers_to string, payload_bytes long, payload_digest string, "
               "payload binary")
_ARROW = pa.schema([("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()),
                    ("gap", pa.string()), ("record_id", pa.string()), ("record_type", pa.string()),
                    ("refers_to", pa.string()), ("payload_bytes", pa.int64()),
                    ("payload_digest", pa.string()), ("payload", pa.binary())])


def write_archives(pages: DataFrame, path: str, index_path: str, id_col: str = "page_id",
                   html_col: str = "html", date: str = "2024-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` to WARC files below ``path``.  ``index_path`` takes the
    small table of shared payloads."""
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), html.alias("html"),
                        F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).alias("bytes"))
    shared = rows.where(F.col("bytes") >= LEAST_SHARED).groupBy("digest") \
        .agg(F.max("id").alias("full_id"), F.count("*").alias("n")).where("n > 1 and full_id is not null")
    shared.select("digest", "full_id").write.parquet(index_path)
    stored = rows.join(pages.sparkSession.read.parquet(index_path), "digest", "left")
    revisit = F.col("full_id").isNotNull() & ~F.col("id").eqNullSafe(F.col("full_id"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes").cast("string"), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("html")))
    number = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")),
                                     F.lit(">\r\n"))
    refers = F.when(revisit, F.concat(
        F.lit("WARC-Refers-To: "), number("full_id"),
        F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"))) \
        .otherwise(F.lit(""))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit("\r\nWARC-Record-ID: "), number("id"), refers, F.lit(f"WARC-Date: {date}\r\n"),
        F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block)
    stored.select(record.alias("value")).write.option("lineSep", "\r\n\r\n") \
        .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _digest(value: str) -> str:
    """A labelled SHA-1 digest, in base 32 or hexadecimal, as lower-case hexadecimal digits."""
    value = value.partition(":")[2]
    return base64.b32decode(value.upper()).hex() if len(value) == 32 else value.lower()


def _parse(data: bytes, at: int) -> tuple[dict | str, int]:
    """The record at ``at`` and its end, or what is wrong with it."""
    if not VERSION.match(data, at):
        return "no version line", at
    head_end = data.find(BREAK, at)
    if head_end < 0:
        return "header without end", at
    lines = data[at:head_end].decode("utf-8", "replace").split("\r\n")[1:]
    head = {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}
    if not head.get("content-length", "").isdecimal():
        return "no length", at
    start = head_end + len(BREAK)
    end = start + int(head["content-length"])
    if data[end:end + len(BREAK)] != BREAK:
        return "wrong length", at
    block = data[start:end]
    http, payload = block.split(BREAK, 1) if block.startswith(b"HTTP/") and BREAK in block else (b"", block)
    kind, size = head.get("warc-type"), len(payload)
    digest = hashlib.sha1(payload).hexdigest()
    if kind == "revisit":
        told = re.search(rb"(?im)^content-length:\s*(\d+)", http)
        size = int(told[1]) if told else None
        digest = _digest(head["warc-payload-digest"]) if "warc-payload-digest" in head else None
    elif head.get("warc-payload-digest", "").startswith("sha1:") \
            and _digest(head["warc-payload-digest"]) != digest:
        return "wrong digest", at
    return {"record_id": head.get("warc-record-id"), "record_type": kind,
            "refers_to": head.get("warc-refers-to"), "payload_bytes": size, "payload_digest": digest,
            "payload": payload}, end + len(BREAK)


def _plain_records(data: bytes) -> Iterator[dict]:
    at = 0
    while at < len(data):
        found, end = _parse(data, at)
        if isinstance(found, str):
            later = VERSION.search(data, at + 1)
            end = later.start() if later else len(data)
            found = {"gap": found}
        yield {"offset": at, "length": end - at} | found
        at = end


def _unpack(data: bytes, at: int) -> tuple[bytes, list[tuple[int, int]], str | None]:
    """What the gzip member at ``at`` holds, as far as it can be unpacked; the places in ``data`` up to which a number of
    bytes came out; and what is wrong with the member.  The last place is the end of what was read."""
    member, parts, size, places, step = zlib.decompressobj(wbits=31), [], 0, [(at, 0)], PIECE
    while at < len(data) and not member.eof:
        before = member.copy()
        try:
            parts.append(member.decompress(data[at:at + step]))
        except zlib.error:
            if step == 1:
                return b"".join(parts), places, "damaged member"
            # Go on byte by byte, to get what comes before the damage.
            member, step = before, 1
            continue
        at = min(at + step, len(data)) - len(member.unused_data)
        size += len(parts[-1])
        places.append((at, size))
    return b"".join(parts), places, None if member.eof else "member without end"


def read_records(data: bytes) -> Iterator[dict]:
    """Every record and every gap of an archive, in order.  Within gzip members, ``offset`` and
    ``length`` are those of the member."""
    if MEMBER not in data[:3] and not (MEMBER in data and not VERSION.search(data)):
        yield from _plain_records(data)
        return
    at = 0
    while at < len(data):
        content, places, reason = _unpack(data, at)
        end, whole = places[-1][0], 0
        for record in _plain_records(content):
            if reason and "gap" in record:
                break
            whole = record["offset"] + record["length"]
            yield record | {"offset": at, "length": end - at}
        if reason:
            # The gap starts behind the last piece that whole records used up.
            start = max(place for place, size in places if size <= whole)
            later = data.find(MEMBER, max(start, at + 1))
            end = later if later >= 0 else len(data)
            if end > start:
                yield {"offset": start, "length": end - start, "gap": reason}
        at = end


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Records of all archives below ``path``; rows with a ``gap`` stand for bytes that hold no valid
    record, and say why."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content"), strict=True):
                rows, size = [], 0
                for record in read_records(content.as_py()):
                    size += len(record.get("payload", b"")) if with_payload else 0
                    rows.append(record | {"archive": name.as_py()} | ({} if with_payload else
                                                                      {"payload": None}))
                    if size > 1 << 24 or len(rows) == 10_000:
                        yield pa.RecordBatch.from_pylist(rows, _ARROW)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, _ARROW)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(run, RECORD_TYPE)
