"""Writing and reading WARC archives with one gzip member per record.

The writer turns rows into response records and, where an equal payload is
already archived, into revisit records that refer to it. The reader is
splittable: a task scans its byte range for the gzip magic number, accepts a
candidate if it decodes to a WARC header, and owns every record that starts in
its range, even if it ends beyond. A payload that itself holds a complete,
uncompressed WARC member could be taken for a record where a range begins
inside it; the writer's deflated text payloads can't hold one.

Each task writes one archive under a name of its own, and the committed table
of archives says which ones count, so archives of lost attempts don't.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm.shared_files import filesystem
from chartlake.session import materialize

MAGIC = b"\x1f\x8b\x08"
CHUNK = 1 << 20
RECORD_ID = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
RECORD_SCHEMA = "record_id string, warc_type string, url string, payload_bytes long, payload_digest string, refers_to string"


def _record(fields: list[tuple[str, str]], block: bytes) -> bytes:
    head = "".join(f"{k}: {re.sub(r'[\r\n]+', ' ', v)}\r\n" for k, v in fields if v is not None)
    return f"WARC/1.0\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def mark_revisits(pages: DataFrame, payload: str | Column, page_id: str | Column, url: str | Column, least_bytes: int) -> DataFrame:
    """page_id, url, payload, digest (SHA-1, hex) and refers_to of each row. Among equal
    payloads of at least ``least_bytes``, rows refer to the largest page_id, which
    refers to none; nor do smaller payloads and rows without an id."""
    as_column = lambda c: F.col(c) if isinstance(c, str) else c
    rows = pages.select(
        as_column(page_id).cast("long").alias("page_id"), as_column(url).cast("string").alias("url"),
        F.coalesce(as_column(payload), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    copies = (
        rows.where((F.octet_length("payload") >= least_bytes) & F.col("page_id").isNotNull())
        .groupBy(F.col("digest").alias("copied")).agg(F.max("page_id").alias("newest"), F.min("page_id").alias("oldest"))
        .where("newest != oldest").drop("oldest")
    )
    return rows.join(copies, F.col("digest") == F.col("copied"), "left").select(
        "page_id", "url", "payload", "digest", F.when(F.col("page_id") < F.col("newest"), F.col("newest")).alias("refers_to")
    )


def write_archives(
    pages: DataFrame, path: str, payload: str | Column = "html", page_id: str | Column = "page_id",
    url: str | Column = "url", least_bytes: int = 1000,
) -> DataFrame:
    """Writes one record for each row and returns the table of archives (path,
    bytes, records). ``path`` is a new folder that all executors reach.

    A null payload is empty. Record ids end in the row's page_id, or in nothing
    without one. Revisit records carry no payload; the fields
    WARC-Payload-Digest and X-Payload-Length describe it."""
    rows = mark_revisits(pages, payload, page_id, url, least_bytes)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"{path}/pages-{uuid.uuid4().hex}.warc.gz"
        fs, at_path = filesystem(name)
        sink, size, n = None, 0, 0
        for row in (r for batch in batches for some in range(0, batch.num_rows, 256) for r in batch.slice(some, 256).to_pylist()):
            if sink is None:
                fs.create_dir(os.path.dirname(at_path), recursive=True)
                sink = fs.open_output_stream(at_path, compression=None)
                size += sink.write(_member(_record([("WARC-Type", "warcinfo"), ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>"), ("Content-Type", "application/warc-fields")], b"format: WARC File Format 1.0\r\n")))
            record_id = lambda x: f"<{RECORD_ID}{'' if x is None else x}>"
            head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(row['payload'])}\r\n\r\n".encode()
            fields = [
                ("WARC-Type", "response" if row["refers_to"] is None else "revisit"),
                ("WARC-Record-ID", record_id(row["page_id"])), ("WARC-Target-URI", row["url"]),
                ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(row["digest"])).decode()),
                ("Content-Type", "application/http;msgtype=response"),
            ]
            if row["refers_to"] is not None:
                fields += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", record_id(row["refers_to"])), ("X-Payload-Length", str(len(row["payload"])))]
            size += sink.write(_member(_record(fields, head + (row["payload"] if row["refers_to"] is None else b""))))
            n += 1
        if sink is not None:
            sink.close()
            yield pa.RecordBatch.from_pylist([{"path": name, "bytes": size, "records": n}])

    return materialize(rows.mapInArrow(write, "path string, bytes long, records long"), "archives")


def members(source, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """Position and content of each WARC record whose gzip member starts in [start, end)."""
    size = source.size()

    def fetch(at: int, n: int) -> bytes:
        source.seek(at)
        return source.read(min(n, max(size - at, 0)))

    def decode(at: int) -> tuple[bytes, int] | None:
        """The member at a position and where it ends; None if it isn't a whole WARC record."""
        unpacker, parts, here = zlib.decompressobj(31), [], at
        step = 1 << 14
        try:
            while not unpacker.eof:
                if not (data := fetch(here, step)):
                    return None
                parts.append(unpacker.decompress(data))
                here += len(data)
                if not b"".join(parts[:2])[:5].startswith(b"WARC/"[: sum(map(len, parts[:2]))]):
                    return None
                step = CHUNK
        except zlib.error:
            return None
        return b"".join(parts), here - len(unpacker.unused_data)

    at, window, base = start, b"", start
    while at < end:
        if not base <= at <= base + len(window) - len(MAGIC):
            window, base = fetch(at, CHUNK), at
        found = window.find(MAGIC, at - base)
        if found < 0:
            at = max(base + len(window) - len(MAGIC) + 1, at + 1)
            if base + len(window) >= size:
                return
            continue
        at = base + found
        if at >= end:
            return
        if (whole := decode(at)) is None:
            at += 1
            continue
        yield at, whole[0]
        at = whole[1]


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """The fields of a record, by lower-case name, and its block."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(":", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)
    fields = {k.strip().lower(): v.strip() for k, v in fields.items()}
    return fields, rest[: int(fields.get("content-length", len(rest)))]


def _digest(text: str) -> str | None:
    """A digest field as lower-case hexadecimal."""
    value = text.rpartition(":")[2]
    return base64.b32decode(value.upper()).hex() if re.fullmatch(r"[A-Za-z2-7]{32}", value) else value.lower() or None


def read_archives(spark: SparkSession, archives: DataFrame, split_bytes: int = 64 << 20) -> DataFrame:
    """The response and revisit records of the archives (columns path and bytes), read
    in ranges of ``split_bytes``. Length and digest of a response are taken from its
    payload, those of a revisit from its fields."""
    ranges = archives.select(
        "path", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(split_bytes).cast("long"))).alias("start")
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in RECORD_SCHEMA.split(", ")]
        schema = pa.schema([(n, pa.int64() if n == "payload_bytes" else pa.string()) for n in names])
        rows = []
        for r in (r for batch in batches for r in batch.to_pylist()):
            fs, at_path = filesystem(r["path"])
            with fs.open_input_file(at_path) as source:
                for _, data in members(source, r["start"], r["start"] + split_bytes):
                    fields, block = parse_record(data)
                    kind = fields.get("warc-type")
                    if kind not in ("response", "revisit"):
                        continue
                    bare = lambda name: fields[name].strip("<>") if name in fields else None
                    body = block.partition(b"\r\n\r\n")[2] if fields.get("content-type", "").startswith("application/http") else block
                    if kind == "response":
                        length, digest = len(body), hashlib.sha1(body).hexdigest()
                    else:
                        length, digest = int(fields.get("x-payload-length", 0)), _digest(fields.get("warc-payload-digest", ""))
                    rows.append((bare("warc-record-id"), kind, fields.get("warc-target-uri"), length, digest, bare("warc-refers-to")))
                    if len(rows) >= 4096:
                        yield pa.RecordBatch.from_pylist([dict(zip(names, x, strict=True)) for x in rows], schema)
                        rows = []
        yield pa.RecordBatch.from_pylist([dict(zip(names, x, strict=True)) for x in rows], schema)

    # With a number, small rows that stand for large ranges aren't put into one task.
    return ranges.repartitionByRange(max(ranges.count(), 1), "path", "start").mapInArrow(read, RECORD_SCHEMA)
