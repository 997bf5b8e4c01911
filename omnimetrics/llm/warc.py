"""Writing and reading web archives (WARC 1.1), one gzip member per record.

Archives are written by Spark tasks to a folder that all executors share and read back by a
sequential reader that decompresses step by step, so no file is ever held in memory whole.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnimetrics.llm.common import new_folder, read_table, written

CHUNK = 1 << 18
READ_ROWS, READ_BYTES = 2000, 8 << 20
RECORD_ID = "urn:page:"


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None,
           date: str) -> bytes:
    """One record. A revisit holds only the HTTP header, which still tells the payload's length."""
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(payload))
    block = http + payload if refers_to is None else http
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{RECORD_ID}{page_id}>", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if url:
        head.append("WARC-Target-URI: " + "".join(
            c if c > " " else f"%{ord(c):02X}" for c in url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{RECORD_ID}{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def members(source: BinaryIO) -> Iterator[bytes]:
    """The content of each gzip member of a stream, decompressed from chunks as they are read."""
    left = source.read(CHUNK)
    while left:
        unzip, parts = zlib.decompressobj(wbits=31), []
        while not unzip.eof:
            if not left:
                raise ValueError("the archive ends within a record")
            parts.append(unzip.decompress(left))
            left = unzip.unused_data if unzip.eof else source.read(CHUNK)
        yield b"".join(parts)
        left = left or source.read(CHUNK)


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields (names in lower case) and block of a record, framed by its content length."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError(f"not a WARC record: {version[:40]!r}")
    fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    length = int(fields["content-length"])
    if rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record {fields.get('warc-record-id')} does not have {length} bytes")
    block = rest[:length]
    if "sha256:" + hashlib.sha256(block).hexdigest() != fields["warc-block-digest"]:
        raise ValueError(f"record {fields.get('warc-record-id')} does not match its digest")
    return fields, block


def _page(fields: dict[str, str], block: bytes) -> dict[str, object]:
    head, _, payload = block.partition(b"\r\n\r\n")
    digest = fields["warc-payload-digest"].removeprefix("sha256:")
    kind = fields["warc-type"]
    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {fields['warc-record-id']} does not match its digest")
    number = lambda name: int(fields[name].strip("<>").removeprefix(RECORD_ID))
    return {
        "page_id": number("warc-record-id"), "url": fields.get("warc-target-uri"),
        "payload_bytes": int(head.lower().rpartition(b"content-length:")[2].split()[0]),
        "payload_digest": digest, "record_type": kind,
        "refers_to": number("warc-refers-to") if kind == "revisit" else None,
        "payload": payload if kind == "response" else None,
    }


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 100) -> DataFrame:
    """Write each page (page_id, url, html) as a record; return the files written.

    Of pages with equal payloads of at least min_revisit_bytes, the one with the smallest id is
    written in full and the others refer to it. A null html is an empty payload, and a null or
    empty url leaves out the record's address. Pages must have an id; rows that repeat an id
    are written as separate records. Other columns are ignored.

    Each task writes files of its own under new names, and only files of tasks that ended well are
    returned, so a task that is run again leaves nothing double. Returns path, records and bytes.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.where("page_id IS NOT NULL").select(
        F.col("page_id").cast("bigint"), "url", payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"))
    first = written(
        pages.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"),
        "repeated-payloads")
    joined = pages.join(first, "digest", "left").select(
        "page_id", "url", "payload", "digest",
        F.when(F.col("page_id") != F.col("first_id"), F.col("first_id")).alias("refers_to"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, records, size, out = f"{uuid.uuid4().hex}.warc.gz", 0, 0, None
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                out = out or store.open_output_stream(f"{root}/{name}", compression=None)
                zipped = zlib.compress(record(*(x.as_py() for x in row), date), wbits=31)
                out.write(zipped)
                records, size = records + 1, size + len(zipped)
        if out:
            out.close()
            yield pa.RecordBatch.from_pylist(
                [{"path": f"{folder}/{name}", "records": records, "bytes": size}])

    return written(
        joined.mapInArrow(write, "path string, records bigint, bytes bigint"), "archive-files")


def read_archives(files: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of archives listed by path, each file read from start to end by one task.

    Every record's length and digests are verified; a damaged one fails the job. Returns page_id,
    url, payload_bytes, payload_digest, record_type, refers_to and, if asked for, payload (null
    for revisits).
    """
    schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        *([("payload", pa.binary())] if with_payload else [])])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for path in (x.as_py() for batch in batches for x in batch.column(0)):
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_stream(name, compression=None) as source:
                for fields, block in map(parse, members(source)):
                    rows.append(_page(fields, block))
                    size += len(block)
                    if len(rows) >= READ_ROWS or size >= READ_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    columns = ("page_id bigint, url string, payload_bytes bigint, payload_digest string, "
               "record_type string, refers_to bigint" + ", payload binary" * with_payload)
    return files.select("path").repartition(max(1, files.count())).mapInArrow(read, columns)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and describe each record."""
    files = write_archives(read_table(spark, folder, "pages"), new_folder(spark, "warc"))
    return read_archives(files, with_payload=False).drop("url")
