"""Web archives (WARC 1.1) as a Spark data source, and archives of page tables.

Each record is a gzip member of its own whose extra field ``sl`` holds the
member's length. A reader therefore inflates only the first bytes of a record,
parses its headers, applies the pushed filters and jumps over the rest unless
the payload is asked for. Archives of other tools, without that field or
without compression, are read as well. Every file is one partition.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull,
                                    StringStartsWith, WriterCommitMessage)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from statsilo.llm.common import open_store, qualified

HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI", "date": "WARC-Date",
           "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To"}
COLUMNS = ", ".join(f"{c} string" for c in HEADERS) + ", payload_bytes long"
WRITTEN = "record_id string, record_type string, target_uri string, refers_to string, payload binary"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# A file is closed once it has this many bytes, so that large tasks make several partitions for readers.
FILE_BYTES = 128_000_000
# Bytes inflated first in order to parse a record's headers.
HEAD_BYTES = 2048
BATCH_ROWS, BATCH_BYTES = 1000, 16_000_000


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode("ascii")


def clean(value: str) -> str:
    """A header value in one line."""
    return " ".join(value.splitlines())


def record_bytes(record_id: str, record_type: str, target_uri: str | None, refers_to: str | None, payload: bytes, date: str) -> bytes:
    """One record. A revisit keeps the HTTP headers, with the payload's length, but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if record_type == "revisit" else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {record_type}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}"]
    lines += [f"WARC-Target-URI: {clean(target_uri)}"] if target_uri else []
    lines += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {IDENTICAL}"] if record_type == "revisit" else []
    lines += ["Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{sha1_base32(payload)}", f"Content-Length: {len(block)}"]
    return "\r\n".join([*lines, "", ""]).encode("utf-8") + block + b"\r\n\r\n"


def gzip_member(data: bytes, level: int = 6) -> bytes:
    """``data`` as one gzip member with its lengths (compressed, plain) in the extra field ``sl``."""
    packer = zlib.compressobj(level, zlib.DEFLATED, -15)
    body = packer.compress(data) + packer.flush()
    size = 12 + 12 + len(body) + 8
    return (b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H2sHII", 12, b"sl", 8, size, len(data) & 0xFFFFFFFF) + body
            + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF))


@dataclass
class WrittenFiles(WriterCommitMessage):
    files: list[str] = field(default_factory=list)


class WarcWriter(DataSourceArrowWriter):
    """Writes into ``_parts``; files move to the archive's folder only when all tasks are done."""

    def __init__(self, path: str, date: str):
        self.path, self.date = path, date

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        store, root = open_store(self.path)
        store.create_dir(f"{root}/_parts", recursive=True)
        done, out = WrittenFiles(), None
        for batch in iterator:
            for start in range(0, batch.num_rows, 100):
                for row in batch.slice(start, 100).to_pylist():
                    if out is None:
                        done.files.append(f"part-{uuid.uuid4().hex}.warc.gz")
                        out = store.open_output_stream(f"{root}/_parts/{done.files[-1]}", compression=None)
                    out.write(gzip_member(record_bytes(row["record_id"], row["record_type"], row["target_uri"], row["refers_to"],
                                                       row["payload"] or b"", self.date)))
                    if out.tell() >= FILE_BYTES:
                        out.close()
                        out = None
        if out is not None:
            out.close()
        return done

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        store, root = open_store(self.path)
        for name in (n for m in messages if m for n in m.files):
            store.move(f"{root}/_parts/{name}", f"{root}/{name}")

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        store, root = open_store(self.path)
        for name in (n for m in messages if m for n in m.files):
            store.delete_file(f"{root}/_parts/{name}")


@dataclass
class ArchiveFile(InputPartition):
    path: str


def header_fields(lines: bytes) -> dict[str, str]:
    """Header names (in lower case) and values of a header block."""
    pairs = (x.partition(":") for x in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs if name}


class Record:
    """A record at the start of ``stream``; its content is inflated only as far as it is asked for."""

    def __init__(self, stream: io.BufferedReader):
        self.stream, self.start, self.skip = stream, stream.tell(), None
        self.data, self.inflate, self.end = b"", None, None
        head = stream.read(24)
        if head[:2] == b"\x1f\x8b":
            self.inflate = zlib.decompressobj(31)
            if len(head) == 24 and head[3] & 4 and head[12:14] == b"sl":
                self.end = self.start + struct.unpack("<I", head[16:20])[0]
        stream.seek(self.start)
        while b"\r\n\r\n" not in self.data and self._more(HEAD_BYTES):
            pass
        head, _, _ = self.data.partition(b"\r\n\r\n")
        self.headers, self.block = header_fields(head), len(head) + 4
        self.length = int(self.headers.get("content-length", 0))
        if self.inflate is None:
            self.end = self.start + self.block + self.length + 4

    def _more(self, size: int) -> bool:
        """Read or inflate about ``size`` further bytes; False at the record's end."""
        if self.inflate is None:
            got = self.stream.read(size)
        elif self.inflate.eof:
            return False
        else:
            source = self.inflate.unconsumed_tail or self.stream.read(max(size, 512))
            got = self.inflate.decompress(source, size)
            if not source:
                return False
            if self.inflate.eof and self.end is None:
                self.end = self.stream.tell() - len(self.inflate.unused_data)
            self.data += got
            return True
        self.data += got
        return bool(got)

    def content(self, size: int | None = None) -> bytes:
        """The record's block, or its first ``size`` bytes."""
        wanted = self.block + (self.length if size is None else min(size, self.length))
        parts = max(HEAD_BYTES, wanted - len(self.data))
        while len(self.data) < wanted and self._more(parts):
            pass
        return self.data[self.block : wanted]

    def http_head(self) -> bytes | None:
        """The HTTP headers at the start of the block, however long; None if no blank line ends them."""
        size = HEAD_BYTES
        while True:
            seen = self.content(size)
            head, ended, _ = seen.partition(b"\r\n\r\n")
            if ended:
                return head
            if len(seen) < size:
                return None
            size *= 4

    def leave(self) -> None:
        """Put the stream at the next record."""
        while self.end is None and self._more(1 << 20):
            self.data = b""
        self.stream.seek(self.end)


def records(stream: io.BufferedReader) -> Iterator[Record]:
    while stream.peek(1):
        record = Record(stream)
        yield record
        record.leave()


class WarcReader(DataSourceReader):
    """Reads records file by file, with filters on header columns applied before anything else is inflated."""

    def __init__(self, path: str, schema: StructType):
        self.path, self.schema, self.filters = path, schema, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In, IsNotNull, StringStartsWith)) and f.attribute[0] in HEADERS:
                self.filters.append(f)
            else:
                yield f

    def partitions(self) -> list[ArchiveFile]:
        store, root = open_store(self.path)
        found = store.get_file_info(fs.FileSelector(root, recursive=False)) if store.get_file_info(root).type == fs.FileType.Directory else [store.get_file_info(root)]
        return [ArchiveFile(f.path) for f in sorted(found, key=lambda f: f.path) if f.is_file and (".warc" in f.base_name)]

    def _passes(self, row: dict) -> bool:
        for f in self.filters:
            value = row[f.attribute[0]]
            if value is None or isinstance(f, EqualTo) and value != f.value or isinstance(f, In) and value not in f.value \
                    or isinstance(f, StringStartsWith) and not value.startswith(f.value):
                return False
        return True

    def read(self, partition: ArchiveFile | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        store, _ = open_store(self.path)
        schema = to_arrow_schema(self.schema)
        rows, size = [], 0
        with io.BufferedReader(store.open_input_file(partition.path), 1 << 20) as stream:
            for record in records(stream):
                row = {c: record.headers.get(h.lower()) for c, h in HEADERS.items()}
                row |= {c: row[c].strip("<>") for c in ("record_id", "refers_to") if row[c]}
                row["payload_digest"] = row["payload_digest"].rpartition(":")[2] if row["payload_digest"] else None
                if not self._passes(row):
                    continue
                http = record.http_head() if "http" in record.headers.get("content-type", "") else None
                start = 0 if http is None else len(http) + 4
                row["payload_bytes"] = record.length - start
                if row["record_type"] == "revisit":
                    row["payload_bytes"] = int(header_fields(http or b"").get("content-length", 0))
                if "payload" in schema.names:
                    row["payload"] = record.content()[start:]
                    size += len(row["payload"])
                rows.append(row)
                if len(rows) >= BATCH_ROWS or size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=schema)


class WarcDataSource(DataSource):
    """Format ``warc``. Options: ``path``; ``payload`` (``true`` to read payloads); ``date`` of written records."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return COLUMNS + (", payload binary" if self.options.get("payload", "false").lower() == "true" else "")

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("an archive is only ever added to; write with mode append to a new folder")
        now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        return WarcWriter(self.options["path"], self.options.get("date", now))


def read_warc(spark: SparkSession, path: str, payload: bool = False) -> DataFrame:
    """The records of one archive file or of all ``*.warc*`` files in a folder.

    Filters on the header columns reach the reader. A revisit has no payload of
    its own; ``payload_bytes`` is then the length its HTTP headers state.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(qualified(spark, path))


def write_warc(records: DataFrame, path: str) -> None:
    """Write ``record_id, record_type, target_uri, refers_to, payload`` rows as an archive folder."""
    spark = records.sparkSession
    spark.dataSource.register(WarcDataSource)
    names = [f.name for f in _parse_datatype_string(WRITTEN)]
    records.select(*names).write.format("warc").mode("append").save(qualified(spark, path))


def archive_pages(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Archive the UTF-8 ``html`` of every page; equal payloads are stored once.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with
    the largest ``page_id`` is the response and the others revisit it. A
    missing ``html`` is an empty payload. Rows that repeat that largest id are
    all responses. A page without id never is the one referred to; it is a
    response if no identified page has its payload.
    """
    slim = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    slim = slim.withColumn("digest", F.sha1("payload"))
    kept = slim.where(F.octet_length("payload") >= min_bytes).groupBy("digest").agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    kept = kept.where("n > 1 AND first IS NOT NULL").select(F.col("digest").alias("same"), "first")
    rows = slim.join(kept, F.col("digest") == F.col("same"), "left")
    again = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    write_warc(rows.select(
        F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.when(again, F.concat(F.lit("urn:page:"), F.col("first").cast("string"))).alias("refers_to"),
        "payload"), path)


def archived_pages(spark: SparkSession, path: str, payload: bool = False) -> DataFrame:
    """The pages of an archive written by ``archive_pages``, one row per record."""
    return read_warc(spark, path, payload).select(
        F.expr("try_cast(substring(record_id, 10) as long)").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.expr("try_cast(substring(refers_to, 10) as long)").alias("refers_to"), "target_uri", *(["payload"] if payload else []))
