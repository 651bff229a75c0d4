"""WARC archives of web pages: writing with revisit records, and a sequential reader.

Every record is a gzip member of its own.  The reader feeds a file to zlib piece by
piece, ends a record where its member ends, takes exactly ``Content-Length`` bytes
as its block and checks the payload against its digest, so it needs memory for one
record only.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.storage import open_for_read, open_for_write, shared_folder, store

REVISIT_BYTES = 1000     # shorter payloads are stored each time
READ_BYTES = 1 << 20
DATE = "1970-01-01T00:00:00Z"   # the tables hold no capture time
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Record(NamedTuple):
    """One archived page; a revisit has the full payload's length and digest but no payload."""

    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes


def page_urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, is_revisit: bool, level: int = 6) -> bytes:
    """The gzip member of one page."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if is_revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if is_revisit else 'response'}", f"WARC-Record-ID: {page_urn(page_id)}", f"WARC-Date: {DATE}",
             "Content-Type: application/http;msgtype=response", f"WARC-Payload-Digest: sha1:{digest}", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if is_revisit:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {page_urn(refers_to)}"]
    packer = zlib.compressobj(level, wbits=31)
    return b"".join([packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n"), packer.compress(block), packer.compress(b"\r\n\r\n"), packer.flush()])


def members(file: BinaryIO) -> Iterator[bytes]:
    """The unpacked gzip members of a file, one after another."""
    unpacker, parts = zlib.decompressobj(wbits=31), []
    while data := file.read(READ_BYTES):
        while data:
            parts.append(unpacker.decompress(data))
            data = b""
            if unpacker.eof:
                yield b"".join(parts)
                data, unpacker, parts = unpacker.unused_data, zlib.decompressobj(wbits=31), []
    if any(parts):
        raise ValueError("the archive ends inside a record")


def headers(head: bytes) -> dict[str, str]:
    """Named fields after the first line, by lower-case name."""
    fields = (line.split(":", 1) for line in head.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, value in fields}


def read_records(file: BinaryIO) -> Iterator[Record]:
    """The records of an archive, checked for their length and payload digest."""
    page = lambda urn: int(number) if (number := urn.removeprefix("<urn:page:").removesuffix(">")) else None
    for member in members(file):
        head, _, rest = member.partition(b"\r\n\r\n")
        fields = headers(head)
        block, tail = rest[:int(fields["content-length"])], rest[int(fields["content-length"]):]
        if tail != b"\r\n\r\n":
            raise ValueError(f"record {fields['warc-record-id']} does not end where its length says")
        http, _, payload = block.partition(b"\r\n\r\n")
        digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:"))
        is_revisit = fields["warc-type"] == "revisit"
        if not is_revisit and hashlib.sha1(payload).digest() != digest:
            raise ValueError(f"record {fields['warc-record-id']} does not match its digest")
        yield Record(page(fields["warc-record-id"]), fields.get("warc-target-uri"), fields["warc-type"],
                     page(fields["warc-refers-to"]) if is_revisit else None, int(headers(http)["content-length"]), digest.hex(), payload)


def write_archives(pages: DataFrame, revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Writes ``pages(page_id, url, html)`` to archives and returns their stored list ``(path, records)``.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one with
    the largest ``page_id`` is the response and the others revisit it; rows that share
    that id are all responses, as are payloads whose pages have no id at all.  NULL
    html is an empty payload.  Every task attempt writes a file of its own and only
    listed files count, so a repeated or lost task leaves no trace.
    """
    folder = shared_folder(pages.sparkSession, "archives")
    html = F.coalesce("html", F.lit(""))
    known = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"), (F.octet_length(html) >= revisit_bytes).alias("long"))
    originals = (known.where("long").groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
                 .where("copies > 1 and original is not null").select("digest", "original"))
    typed = known.join(originals, "digest", "left").select(
        "page_id", "url", "html", "original", F.coalesce(~F.col("original").eqNullSafe(F.col("page_id")) & F.col("original").isNotNull(), F.lit(False)).alias("is_revisit"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        path, count = f"{folder}/pages-{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz", 0
        with open_for_write(path) as out:
            for batch in batches:
                for row in zip(*batch.columns):
                    page_id, url, page, original, is_revisit = (x.as_py() for x in row)
                    out.write(record_bytes(page_id, url, page.encode("utf-8", "replace"), original, is_revisit))
                    count += 1
        yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

    return store(typed.mapInArrow(write, "path string, records long"), "archive-files")


def read_archives(files: DataFrame, columns: tuple[str, ...] = Record._fields) -> DataFrame:
    """The records of listed archives, one row each, with the named fields of :class:`Record`."""
    kinds = {"page_id": "long", "url": "string", "record_type": "string", "refers_to": "long", "payload_bytes": "long", "payload_digest": "string", "payload": "binary"}
    arrow = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(c, arrow[kinds[c]]) for c in columns])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                with open_for_read(path) as file:
                    rows = []
                    for record in read_records(file):
                        rows.append({c: getattr(record, c) for c in columns})
                        if len(rows) == 1000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return files.select("path").repartition(max(1, files.count()), "path").mapInArrow(read, ", ".join(f"{c} {kinds[c]}" for c in columns))
