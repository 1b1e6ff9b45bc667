"""WARC archives: writing pages with revisit records, and a splittable reader.

Every record is a gzip member of its own, so a reader can begin anywhere.  A task
takes a byte range, looks for the gzip magic, and accepts a candidate only if it
unpacks to a WARC header; it owns the records that start inside its range and
reads the last one to its end, wherever that lies.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.runtime import open_for_reading, open_for_writing, shared_folder, task_for_each
from kestrel.sources.tables import read_table

GZIP = b"\x1f\x8b\x08"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "2000-01-01T00:00:00Z"
RECORD = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"
READ = 1 << 20


def plan_records(pages: DataFrame, min_bytes: int = 100) -> DataFrame:
    """``pages`` with payload (html as UTF-8), payload_digest, payload_bytes and refers_to.

    Of equal payloads of at least ``min_bytes`` that with the smallest page_id is the
    response and the others refer to it.  Rows that repeat the smallest page_id are
    responses too.  Rows with a null page_id refer to a response if one has an id.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload"))
    rows = rows.withColumns({"payload_digest": F.sha2("payload", 256), "payload_bytes": F.octet_length("payload").cast("long")})
    repeated = (rows.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest")
                .agg(F.min("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))
    return rows.join(repeated, "payload_digest", "left").withColumn("refers_to", refers).drop("original")


def record_bytes(page_id, url, payload: bytes, digest: str, size: int, refers_to) -> bytes:
    """One gzip member holding a response, or a revisit without the payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n").encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>",
             f"WARC-Date: {DATE}", f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if page_id is not None:
        lines.append(f"Page-ID: {page_id}")
    if revisit:
        lines += [f"WARC-Profile: {PROFILE}", f"Refers-To-Page-ID: {refers_to}"]
    head = "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode("utf-8", "replace")
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(head + block + b"\r\n\r\n") + pack.flush()


def write_archives(pages: DataFrame, folder: str, bytes_per_file: int = 256 << 20) -> DataFrame:
    """Write the planned records of ``pages``; return (path, length) of the archives.

    A repeated task writes under new names; only the files in the list, which Spark
    commits once per task, belong to the archive.
    """
    def write(batches):
        out, path = None, ""
        for frame in batches:
            for row in frame.astype(object).where(frame.notna(), None).itertuples(index=False):
                if out is None:
                    path = f"{folder}/pages-{uuid.uuid4().hex}.warc.gz"
                    out = open_for_writing(path)
                out.write(record_bytes(row.page_id, row.url, row.payload, row.payload_digest, row.payload_bytes, row.refers_to))
                if out.tell() >= bytes_per_file:
                    length = out.tell()
                    out.close()
                    out = None
                    yield pd.DataFrame({"path": [path], "length": [length]})
        if out is not None:
            length = out.tell()
            out.close()
            yield pd.DataFrame({"path": [path], "length": [length]})

    spark, schema = pages.sparkSession, "path string, length long"
    rows = pages.withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")))
    # Ids as text: a pandas column of integers with nulls would turn into floats.
    rows = rows.withColumns({c: F.col(c).cast("string") for c in ("page_id", "refers_to")})
    rows.mapInPandas(write, schema).write.parquet(f"{folder}/archives")
    return spark.read.schema(schema).parquet(f"{folder}/archives")


def members(stream, start: int, end: int) -> Iterator[bytes]:
    """Unpacked WARC records whose gzip members start in [start, end) of the stream."""
    at, buffer = start, b""
    stream.seek(start)

    def more() -> bool:
        nonlocal buffer
        data = stream.read(READ)
        buffer += data
        return bool(data)

    while at < end:
        # buffer holds the bytes from ``at`` on.
        found = buffer.find(GZIP)
        if found < 0:
            drop = max(0, len(buffer) - len(GZIP) + 1)
            at, buffer = at + drop, buffer[drop:]
            if not more():
                return
            continue
        at, buffer = at + found, buffer[found:]
        if at >= end:
            return
        unpack, parts, used, valid = zlib.decompressobj(31), [], 0, None
        while not unpack.eof:
            if used == len(buffer) and not more():
                break
            try:
                parts.append(unpack.decompress(buffer[used:]))
            except zlib.error:
                valid = False
                break
            used = len(buffer)
            if valid is None and sum(map(len, parts)) >= 5:
                valid = b"".join(parts).startswith(b"WARC/")
                if not valid:
                    break
        if valid and unpack.eof:
            yield b"".join(parts)
            used = len(buffer) - len(unpack.unused_data)
            at, buffer = at + used, unpack.unused_data
        else:
            at, buffer = at + 1, buffer[1:]


def parse_record(data: bytes) -> dict:
    """The RECORD fields of one unpacked record; digest and size are taken from a stored payload."""
    head, _, block = data.partition(b"\r\n\r\n")
    named = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    http, _, payload = block[:int(named["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(named[name]) if name in named else None
    record = {"page_id": number("Page-ID"), "url": named.get("WARC-Target-URI"), "record_type": named["WARC-Type"],
              "refers_to": number("Refers-To-Page-ID")}
    if named["WARC-Type"] == "revisit":
        size = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
        return record | {"payload_bytes": int(size[1]) if size else None, "payload": None,
                         "payload_digest": named.get("WARC-Payload-Digest", "").removeprefix("sha256:")}
    return record | {"payload_bytes": len(payload), "payload": payload, "payload_digest": hashlib.sha256(payload).hexdigest()}


def read_archives(archives: DataFrame, split_bytes: int = 8 << 20) -> DataFrame:
    """Response and revisit records (RECORD) of the archives (path, length), read in ranges.

    Other record types and bytes that are no WARC member are passed over.
    """
    starts = F.explode(F.sequence(F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(split_bytes)))
    ranges = archives.select("path", starts.alias("start"))

    def read(batches):
        import pyarrow as pa

        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            for split in batch.to_pylist():
                rows, size = [], 0
                with open_for_reading(split["path"]) as stream:
                    for data in members(stream, split["start"], split["start"] + split_bytes):
                        if re.match(rb"WARC/[\d.]+\r\n(?:[^\r\n]+\r\n)*?WARC-Type: (response|revisit)\r\n", data):
                            rows.append(parse_record(data))
                            size += len(data)
                        if size >= READ:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return task_for_each(ranges, "path", "start").mapInArrow(read, RECORD)


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page and describe the records as read back."""
    archives = write_archives(plan_records(read_table(spark, root, "pages")), shared_folder(spark, "warc"))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
