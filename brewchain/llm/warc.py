"""A Spark data source for WARC archives, ``format("warc")``, and an archive job that stores equal payloads once.

Archives are ``.warc.gz`` files with one gzip member for each record; plain ``.warc`` files can be read too.
Members that this source writes carry their own length, so a reader parses a record's headers and jumps to
the next record without inflating the payload, unless the query wants it.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType

SCHEMA = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri", "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
COMMITTED = "_committed.json"
_LENGTHS = "<10sH2sHII"  # a gzip header with its extra field "sl": compressed and plain length
_CHUNK = 1 << 16


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC headers state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


class WarcDataSource(DataSource):
    """Reads and writes the columns of ``SCHEMA``; a read schema without ``payload`` leaves payloads undecoded."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(self.options["path"], schema.fieldNames())

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        return WarcWriter(self.options["path"])


@dataclass
class ArchiveFile(InputPartition):
    path: str


@dataclass
class WrittenArchive(WriterCommitMessage):
    name: str


class WarcWriter(DataSourceArrowWriter):
    """Each task writes one archive. Only those that the job commits are listed, so repeated tasks do no harm."""

    def __init__(self, path: str):
        self.path = path
        self.date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenArchive:
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(folder, recursive=True)
        name = f"part-{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for batch in iterator:
                for at in range(0, len(batch), 64):
                    for row in batch.slice(at, 64).to_pylist():
                        out.write(gzip_member(record(row, self.date)))
        return WrittenArchive(name)

    def commit(self, messages: list[WrittenArchive | None]) -> None:
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(folder, recursive=True)
        with store.open_output_stream(f"{folder}/{COMMITTED}") as out:
            out.write(json.dumps([m.name for m in messages if m]).encode())

    def abort(self, messages: list[WrittenArchive | None]) -> None:
        """Archives of a failed job stay unlisted."""


def record(row: dict, date: str) -> bytes:
    """One WARC record. A revisit has the HTTP header of its response but no payload."""
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if row["record_type"] == "revisit" else http + payload
    digest = row.get("payload_digest") or payload_digest(payload)
    fields = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": row["target_uri"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": row["refers_to"],
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if row["record_type"] == "revisit" else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {' '.join(str(v).split())}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def gzip_member(data: bytes) -> bytes:
    """A gzip member whose header states how long it is."""
    deflate = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = deflate.compress(data) + deflate.flush()
    size = struct.calcsize(_LENGTHS) + len(body) + 8
    head = struct.pack(_LENGTHS, b"\x1f\x8b\x08\x04\0\0\0\0\0\xff", 12, b"sl", 8, size & 0xFFFFFFFF, len(data) & 0xFFFFFFFF)
    return head + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


class WarcReader(DataSourceReader):
    """One partition for each archive; equality filters on header columns are applied to the headers."""

    def __init__(self, path: str, columns: list[str]):
        self.path, self.columns = path, columns
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 else None
            if column in HEADERS:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[column] = self.wanted.get(column, values) & values
            else:
                yield f

    def partitions(self) -> list[ArchiveFile]:
        store, folder = fs.FileSystem.from_uri(self.path)
        if store.get_file_info(f"{folder}/{COMMITTED}").type == fs.FileType.File:
            with store.open_input_stream(f"{folder}/{COMMITTED}") as listed:
                return [ArchiveFile(f"{folder}/{name}") for name in json.loads(listed.read())]
        found = store.get_file_info(fs.FileSelector(folder, recursive=True))
        return [ArchiveFile(f.path) for f in found if f.path.endswith((".warc", ".warc.gz"))]

    def read(self, partition: ArchiveFile) -> Iterator[tuple]:
        store, _ = fs.FileSystem.from_uri(self.path)
        with store.open_input_file(partition.path) as file:
            at, end = 0, file.size()
            while at < end:
                part = (GzipRecord if file.read_at(2, at) == b"\x1f\x8b" else PlainRecord)(file, at)
                values = {column: part.header.get(name) for column, name in HEADERS.items()}
                values["payload_digest"] = (values["payload_digest"] or "").rpartition(":")[2] or None
                if all(values[column] in wanted for column, wanted in self.wanted.items()):
                    values["payload_bytes"] = part.payload_bytes()
                    if "payload" in self.columns:
                        values["payload"] = part.payload()
                    yield tuple(values[c] for c in self.columns)
                at = part.end()


class PlainRecord:
    """A record of an uncompressed archive that starts at ``at``; only its headers are read at first."""

    def __init__(self, file: pa.NativeFile, at: int):
        self.file, self.at = file, at
        self.start()
        _, self.header, self.block_at = self.fields(0)
        self.size = int(self.header.get("content-length", 0))
        http = self.header.get("content-type", "").startswith("application/http") and self.size
        _, self.http, self.payload_at = self.fields(self.block_at) if http else ("", {}, self.block_at)

    def start(self) -> None:
        self.data = b""

    def more(self) -> bytes:
        return self.file.read_at(_CHUNK, self.at + len(self.data))

    def fields(self, start: int) -> tuple[str, dict[str, str], int]:
        """First line, lower-case header fields and end of the header that starts at ``start``."""
        while (end := self.data.find(b"\r\n\r\n", start)) < 0:
            if not (new := self.more()):
                raise ValueError(f"a record at byte {self.at} has no end of its header")
            self.data += new
        first, *lines = self.data[start:end].decode("utf-8", "replace").split("\r\n")
        return first, {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}, end + 4

    def payload_bytes(self) -> int:
        """The length of the full payload, which a revisit states though it has none."""
        stored = self.block_at + self.size - self.payload_at
        return int(self.http.get("content-length", stored)) if self.header.get("warc-type") == "revisit" else stored

    def payload(self) -> bytes:
        while len(self.data) < self.block_at + self.size and (new := self.more()):
            self.data += new
        return self.data[self.payload_at : self.block_at + self.size]

    def end(self) -> int:
        return self.at + self.block_at + self.size + 4


class GzipRecord(PlainRecord):
    """A record in a gzip member of its own, inflated as far as it is asked for."""

    def start(self) -> None:
        self.data, self.read, self.inflate = b"", 0, zlib.decompressobj(31)

    def more(self) -> bytes:
        while not self.inflate.eof:
            packed = self.inflate.unconsumed_tail
            if not packed:
                packed = self.file.read_at(4096 if not self.read else _CHUNK, self.at + self.read)
                self.read += len(packed)
                if not packed:
                    return b""
            if new := self.inflate.decompress(packed, 2048 if not self.data else _CHUNK):
                return new
        return b""

    def end(self) -> int:
        head = self.file.read_at(struct.calcsize(_LENGTHS), self.at)
        if head[3] == 4 and head[12:14] == b"sl" and len(head) == struct.calcsize(_LENGTHS):
            return self.at + struct.unpack(_LENGTHS, head)[4]
        while self.more():
            pass
        return self.at + self.read - len(self.inflate.unused_data)


def read_warc(spark: SparkSession, path: str, columns: str = SCHEMA) -> DataFrame:
    """The records of the archives under ``path``, with those columns of ``SCHEMA`` that ``columns`` lists."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").schema(columns).load(path)


def archive_pages(pages: DataFrame, path: str, least_bytes: int = 0, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Write a record for each page to new archives under ``path`` and return their headers as read back.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the largest id is stored as
    response and the others as revisits that refer to it. Null payloads are empty. Repeated rows make
    repeated records. The result has page ids in ``id_col`` and ``refers_to``.
    """
    spark = pages.sparkSession
    spark.dataSource.register(WarcDataSource)
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("target_uri"), payload.alias("payload")).withColumn("sha1", F.sha1("payload"))
    # only digests that occur again are joined, so payloads stay where they are unless there are very many of these
    first = rows.where(F.octet_length("payload") >= least_bytes).groupBy("sha1").agg(F.max("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("sha1", "first")
    name = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    revisit = F.col("first").isNotNull() & (F.col("first") != F.col("id"))
    records = rows.join(first, "sha1", "left").select(
        name("id").alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        F.when(revisit, name("first")).alias("refers_to"),
        F.lit(None).cast("string").alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        "payload",
    )
    records.write.format("warc").mode("append").save(path)
    page = lambda c: F.regexp_extract(c, "^<urn:page:(.*)>$", 1).cast(pages.schema[id_col].dataType)
    back = read_warc(spark, path, "record_id string, record_type string, refers_to string, payload_digest string, payload_bytes long")
    return back.select(page("record_id").alias(id_col), "payload_bytes", "payload_digest", "record_type", F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"))
