"""Web archives with a two-level capture index.

Pages are written as WARC records, each its own gzip member, so that one can be read
without those before it.  The index lists a capture per line, sorted by URL key with
the host reversed (org,example)/path, which keeps a site's pages together.  Its lines
are cut into compressed blocks, and a sparse directory holds each block's first key.
A lookup searches the directory by halves, reads one block, searches its lines the
same way, and reads the record's range from the archive.

Files go to the shared folder through Arrow's file systems.  Each task attempt writes
files under new names, and only those whose tasks succeed are listed in the manifest,
so a lost executor or a repeated task leaves the archive whole.
"""

from __future__ import annotations

import bisect
import hashlib
import json
import math
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_LINES = 1000
# Compressed records that one task reads back, at most on average.
TASK_BYTES = 128_000_000
# Records, and bytes of their payloads, that are handed on at once.
BATCH_ROWS, BATCH_BYTES = 10_000, 16_000_000
# Smaller payloads are stored each time: a reference would save nothing.
LEAST_SHARED_BYTES = 100
LEVEL = 3
CAPTURED = "1970-01-01T00:00:00Z"
MANIFEST = "key string, page long, file string, at long, size long"


def url_key(url: str | None) -> str:
    """The URL with its host reversed, without scheme, 'www.', port 80 or 443 and fragment."""
    try:
        parts = urlsplit(url or "")
        host, port = (parts.hostname or "").removeprefix("www."), parts.port
    except ValueError:
        return (url or "").lower()
    turned = ",".join(reversed(host.split(".")))
    query = f"?{parts.query}" if parts.query else ""
    return f"{turned}{'' if port in (None, 80, 443) else f':{port}'}){parts.path or '/'}{query}"


def _place(key: str, page: int | None) -> tuple[str, float]:
    """Where a capture stands in the index: by URL key, then page, those without an id first."""
    return key, -math.inf if page is None else page


def write_record(page: int | None, url: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response with its payload, or a revisit that names the response it repeats."""
    revisit = refers_to is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page is None else page}>",
        "WARC-Date": CAPTURED,
        # A line break would end the header.
        "WARC-Target-URI": re.sub(r"[\r\n]", "", url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        **({"WARC-Refers-To": f"<urn:page:{refers_to}>"} if revisit else {}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items()).encode("utf-8", "replace")
    packer = zlib.compressobj(LEVEL, wbits=31)
    return packer.compress(b"WARC/1.1\r\n" + head + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def read_record(stored: bytes) -> tuple[dict[str, str], int, bytes]:
    """WARC headers, the payload's length and the payload of a record; a revisit has none."""
    head, _, rest = zlib.decompress(stored, wbits=31).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    return headers, int(re.search(rb"Content-Length: (\d+)", http)[1]), payload


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


def _uri(folder: str) -> str:
    """file:/x, as Spark writes local paths, is file:///x elsewhere."""
    return re.sub(r"^file:/(?!/)", "file:///", folder)


def write_archive(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> None:
    """Write every page as a WARC record, and the index of all records, under `folder`.

    Of pages with equal payloads of at least LEAST_SHARED_BYTES, that with the least
    id is stored as a response and the others as revisits of it.  A null payload
    counts as empty, a null URL as ''.  Repeated rows and ids each get their record.
    """
    spark, folder = pages.sparkSession, _uri(folder)
    html = F.coalesce(F.col(html_column).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_column).cast("long").alias("page"), F.coalesce(url_column, F.lit("")).alias("url"), html.alias("payload"))
    digests = rows.select("page", F.sha2("payload", 256).alias("digest"), F.length("payload").alias("bytes"))
    large = digests.where(F.col("bytes") >= LEAST_SHARED_BYTES)
    shared = large.groupBy("digest").agg(F.min("page").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    revisits = large.join(shared, "digest").where("not page <=> first").select(F.col("page").alias("again"), F.col("digest").alias("same"), "first")
    # Written first, so that their true size decides how they are joined.
    revisits.distinct().write.parquet(f"{folder}/revisits")
    same = F.col("page").eqNullSafe(F.col("again")) & (F.col("digest") == F.col("same"))
    told = rows.withColumn("digest", F.sha2("payload", 256)).join(spark.read.parquet(f"{folder}/revisits"), same, "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _file_system(folder)
        store.create_dir(f"{path}/archive", recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        at = 0
        with store.open_output_stream(f"{path}/archive/{name}", compression=None) as out:
            for batch in batches:
                lines = []
                for row in batch.to_pylist():
                    record = write_record(row["page"], row["url"], row["payload"], row["digest"], row["first"])
                    out.write(record)
                    lines.append({"key": url_key(row["url"]), "page": row["page"], "file": name, "at": at, "size": len(record)})
                    at += len(record)
                yield pa.RecordBatch.from_pylist(lines, MANIFEST_FIELDS)

    told.select("page", "url", "payload", "digest", "first").mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    _write_index(spark, folder)


MANIFEST_FIELDS = pa.schema([("key", pa.string()), ("page", pa.int64()), ("file", pa.string()), ("at", pa.int64()), ("size", pa.int64())])


def _write_index(spark: SparkSession, folder: str) -> None:
    """Range-partition the captures by key; each part writes its blocks and their directory."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _file_system(folder)
        store.create_dir(f"{path}/index", recursive=True)
        name, directory, at, held = uuid.uuid4().hex, [], 0, []
        with store.open_output_stream(f"{path}/index/{name}.blocks") as out:

            def flush() -> int:
                block = zlib.compress("\n".join(json.dumps(line) for line in held).encode(), LEVEL)
                out.write(block)
                directory.append([held[0][:2], at, len(block)])
                held.clear()
                return at + len(block)

            for batch in batches:
                for row in batch.to_pylist():
                    held.append([row["key"], row["page"], row["file"], row["at"], row["size"]])
                    if len(held) == BLOCK_LINES:
                        at = flush()
            if held:
                at = flush()
        if directory:
            with store.open_output_stream(f"{path}/index/{name}.directory") as out:
                out.write(json.dumps(directory).encode())
            first = directory[0][0]
            yield pa.RecordBatch.from_arrays([pa.array([first[0]]), pa.array([first[1]]), pa.array([name])], names=["key", "page", "part"])

    captures = spark.read.parquet(f"{folder}/manifest").repartitionByRange("key", "page").sortWithinPartitions("key", "page")
    captures.mapInArrow(write, "key string, page long, part string").write.parquet(f"{folder}/parts")


class CaptureIndex:
    """Finds captures by binary search in a part's directory, then in one of its blocks."""

    def __init__(self, folder: str, parts: list[tuple[tuple[str, float], str]]):
        self.store, self.path = _file_system(folder)
        self.parts = sorted(parts)
        self.directory, self.block = lru_cache(4)(self._directory), lru_cache(4)(self._block)
        self.archive = lru_cache(16)(lambda name: self.store.open_input_file(f"{self.path}/archive/{name}"))

    def _directory(self, part: str) -> list:
        with self.store.open_input_file(f"{self.path}/index/{part}.directory") as f:
            return [(_place(key, page), at, size) for (key, page), at, size in json.loads(f.read())]

    def _block(self, part: str, at: int, size: int) -> list:
        with self.store.open_input_file(f"{self.path}/index/{part}.blocks") as f:
            f.seek(at)
            return [(_place(key, page), *where) for key, page, *where in map(json.loads, zlib.decompress(f.read(size)).split(b"\n"))]

    def find(self, key: str, page: int | None) -> Iterator[bytes]:
        """The stored records of a page: none, one, or several if it was captured repeatedly."""
        wanted, first = _place(key, page), lambda entry: entry[0]
        place = bisect.bisect_right(self.parts, wanted, key=first) - 1
        if place < 0:
            return
        part = self.parts[place][1]
        directory = self.directory(part)
        for begins, at, size in directory[max(bisect.bisect_left(directory, wanted, key=first) - 1, 0) :]:
            if begins > wanted:
                return
            lines = self.block(part, at, size)
            for found, name, begin, length in lines[bisect.bisect_left(lines, wanted, key=first) :]:
                if found != wanted:
                    return
                archive = self.archive(name)
                archive.seek(begin)
                yield archive.read(length)


def read_archive(wanted: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Look pages up by URL and id and read their records from the archive.

    Returns the id, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` and
    `payload`, which is null for a revisit.  The digest is taken anew from a payload
    that is there.  Every record of a page gives a row, however often the page is asked
    for; pages that the archive lacks give none.
    """
    spark, folder = wanted.sparkSession, _uri(folder)
    # One row for each part of the index: as many as the job that wrote it had tasks.
    parts = [(_place(r.key, r.page), r.part) for r in spark.read.parquet(f"{folder}/parts").collect()]

    def to_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pages, urls in (batch.columns for batch in batches):
            yield pa.RecordBatch.from_arrays([pa.array(map(url_key, urls.to_pylist()), pa.string()), pages], names=["key", "page"])

    def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        index, last = CaptureIndex(folder, parts), None
        for wanted in (w for batch in batches for w in zip(*(c.to_pylist() for c in batch.columns))):
            if wanted == last:
                continue
            last = wanted
            for stored in index.find(*wanted):
                headers, size, payload = read_record(stored)
                original = headers.get("WARC-Refers-To")
                digest = headers["WARC-Payload-Digest"].removeprefix("sha256:") if original else hashlib.sha256(payload).hexdigest()
                refers_to = int(original.removeprefix("<urn:page:")[:-1]) if original else None
                yield wanted[1], size, digest, headers["WARC-Type"], refers_to, None if original else payload

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        as_batch = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
        held, size = [], 0
        for capture in captures(batches):
            held.append(capture)
            size += len(capture[-1] or b"")
            if size > BATCH_BYTES or len(held) == BATCH_ROWS:
                yield as_batch(held)
                held, size = [], 0
        if held:
            yield as_batch(held)

    names = [id_column, "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    # In the order of the index, a task reads few of its blocks, and each of them once.
    keys = wanted.select(F.col(id_column).cast("long"), F.coalesce(url_column, F.lit(""))).mapInArrow(to_keys, "key string, page long")
    # The keys are small, so the work is dealt out by the bytes that they lead to.
    stored = spark.read.parquet(f"{folder}/manifest").agg(F.sum("size")).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-stored // TASK_BYTES))
    keys = keys.repartitionByRange(tasks, "key", "page").sortWithinPartitions("key", "page")
    schema = f"`{id_column}` long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    return keys.mapInArrow(read, schema)
