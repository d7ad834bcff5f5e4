"""Writes web pages as gzip WARC archives and reads such archives in splits.

An archive is a row of gzip members, one per record. Any byte range of it can be read alone:
the reader looks for the gzip magic, takes a candidate for a record only if its start
decodes to a WARC header, and owns the records that start inside its range.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm.files import dealt_out
from chainlens.session import cut_lineage, ensure_importable

MAGIC = b"\x1f\x8b\x08"
SPLIT_BYTES = 32 << 20
_READ = 1 << 20
_DATE = "1970-01-01T00:00:00Z"  # pages carry no date


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1 of the payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id, url: str | None, payload: bytes, refers_to) -> bytes:
    """One WARC/1.1 record as a gzip member: a response, or a revisit of ``refers_to``."""
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": _DATE,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "X-Payload-Length": str(len(payload)),
    }
    if url is not None:
        head["WARC-Target-URI"] = "".join(url.split())
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    if refers_to is None:
        body += payload
    else:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(body))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n") + packer.flush()


def _writer(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A repeated task writes a file of its own; only files that a finished task names are read.
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        name, size, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                out = out or store.open_output_stream(f"{base}/{name}", compression=None)
                size += out.write(record(page_id, url, (html or "").encode("utf-8", "surrogatepass"), refers_to)) or 0
        if out:
            size = out.tell()
            out.close()
            yield pa.record_batch({"path": [f"{folder}/{name}"], "size": [size]})

    return run


def write_archives(pages: DataFrame, folder: str, least_payload: int = 0) -> DataFrame:
    """Writes page_id, url, html as WARC archives below ``folder``, a URI; returns (path, size).

    Of pages with equal payloads of at least ``least_payload`` bytes, the one with the largest
    page_id is a response and the others revisit it. Null html is an empty payload; a null url
    is left out. Pages equal in id and payload as well all become responses. A page with a null id
    is written without a number and read back with null; it becomes a response only where all its
    copies have null ids. An empty table writes no archive; other columns are not read.
    """
    ensure_importable(pages.sparkSession)
    html = F.coalesce("html", F.lit(""))
    marked = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("_sha1"))
    copied = (
        marked.where(F.octet_length("html") >= least_payload).groupBy("_sha1")
        .agg(F.max("page_id").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    )
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("_first")), F.col("_first"))
    rows = marked.join(copied, "_sha1", "left").select("page_id", "url", "html", refers_to.alias("refers_to"))
    return cut_lineage(rows.mapInArrow(_writer(folder), "path string, size long"))


def _record_at(data, start: int) -> tuple[bytes, int] | None:
    """The record whose gzip member starts here and where it ends; None if it is no record."""
    data.seek(start)
    unpacker, parts, at = zlib.decompressobj(31), [], start
    while not unpacker.eof:
        chunk = data.read(_READ if parts else 4096)
        if not chunk:
            return None  # cut off, or no member
        try:
            parts.append(unpacker.decompress(chunk))
        except zlib.error:
            return None
        if len(parts) == 1 and not parts[0].startswith(b"WARC/1."):
            return None
        at += len(chunk)
    return b"".join(parts), at - len(unpacker.unused_data)


def records_in_range(data, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """(offset, record) for all records of the open file that start in [start, end)."""
    at = start
    while at < end:
        if found := _record_at(data, at):
            yield at, found[0]
            at = found[1]
            continue
        # Not at a record: go on to the next magic, which may lie across two reads.
        at += 1
        while at < end:
            data.seek(at)
            window = data.read(min(_READ, end - at) + len(MAGIC) - 1)
            hit = window.find(MAGIC)
            if hit >= 0:
                at += hit
                break
            at += max(1, len(window) - len(MAGIC) + 1)


def parse_record(raw: bytes) -> dict:
    """The named fields of a record and its payload, which a revisit does not hold."""
    head, _, body = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = body[: int(fields["Content-Length"])]
    return {**fields, "payload": block.partition(b"\r\n\r\n")[2] if fields["WARC-Type"] == "response" else None}


def _page(value: str | None) -> int | None:
    number = (value or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.lstrip("-").isdigit() else None


_SCHEMA = pa.schema([
    ("path", pa.string()), ("record_offset", pa.int64()), ("page_id", pa.int64()), ("url", pa.string()),
    ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("payload", pa.binary()),
])


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            store, place = fs.FileSystem.from_uri(path)
            rows, held = [], 0
            with store.open_input_file(place) as data:
                for offset, raw in records_in_range(data, start, end):
                    r = parse_record(raw)
                    payload = r["payload"]
                    size = len(payload) if payload is not None else int(r["X-Payload-Length"]) if "X-Payload-Length" in r else None
                    digest = payload_digest(payload) if payload is not None else r.get("WARC-Payload-Digest", "").removeprefix("sha1:")
                    rows.append((path, offset, _page(r["WARC-Record-ID"]), r.get("WARC-Target-URI"), r["WARC-Type"], _page(r.get("WARC-Refers-To")), size, digest, payload))
                    held += len(raw)
                    if held > 4 * _READ:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _SCHEMA, strict=True)], schema=_SCHEMA)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _SCHEMA, strict=True)], schema=_SCHEMA)


def read_archives(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """One row per record of the archives (path, size), read in ranges of ``split_bytes``.

    Returns path, record_offset, page_id, url, record_type, refers_to, payload_bytes,
    payload_digest and payload. Responses get the size and digest of the payload that was
    read; revisits, which hold none, those that were written. Bytes between records that are
    no record are passed over.
    """
    ensure_importable(files.sparkSession)
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(split_bytes).cast("long")))
    ranges = files.select("path", "size", starts.alias("start")).select(
        "path", "start", F.least(F.col("start") + split_bytes, F.col("size")).alias("end")
    )
    types = "path string, record_offset long, page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    tasks = dealt_out(ranges.withColumn("bytes", F.col("end") - F.col("start")), "bytes", split_bytes)
    return tasks.select("path", "start", "end").mapInArrow(_read_ranges, types)


def archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path, size) of all archives below a folder, listed without reading them."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.warc.gz").load(folder)
    return found.select("path", F.col("length").alias("size"))
