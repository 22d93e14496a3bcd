"""Read and write web archives (WARC 1.1) as a Spark data source named ``warc``."""

from __future__ import annotations

import base64
import io
import operator
import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    In,
    InputPartition,
    IsNotNull,
    LessThan,
    LessThanOrEqual,
    StringContains,
    StringEndsWith,
    StringStartsWith,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from metrolens.llm.tables import checkpointed

#: Profile of a revisit whose payload was stored before.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Columns taken from named headers, in the order of the schema.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "payload_bytes": "X-Payload-Length",
}
SCHEMA = (
    "record_id string, record_type string, date string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)
FILE_BYTES = 256 << 20
#: Gzip members carry their own length in an extra field of this name, so that readers can pass over them.
LENGTH_FIELD = b"sl"
MEMBER_HEAD = struct.Struct("<4sIBBH2sHII")
COMPARISONS: dict[type, Callable] = {
    EqualTo: operator.eq,
    GreaterThan: operator.gt,
    GreaterThanOrEqual: operator.ge,
    LessThan: operator.lt,
    LessThanOrEqual: operator.le,
    In: lambda value, among: value in among,
    StringStartsWith: str.startswith,
    StringEndsWith: str.endswith,
    StringContains: operator.contains,
}


def digest_label(sha1: bytes) -> str:
    """A SHA-1 digest as archives write it."""
    return "sha1:" + base64.b32encode(sha1).decode()


def _filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """File system and inner path of a folder; ``s3a`` and ``s3n`` are the cluster's names for ``s3``."""
    for name in ("s3a://", "s3n://"):
        path = path.replace(name, "s3://", 1) if path.startswith(name) else path
    return fs.FileSystem.from_uri(path) if ":" in path else (fs.LocalFileSystem(), path)


def pack_member(content: bytes) -> bytes:
    """One gzip member whose header tells its packed and plain length."""
    squeeze = zlib.compressobj(4, zlib.DEFLATED, -15)
    body = squeeze.compress(content) + squeeze.flush()
    length = MEMBER_HEAD.size + len(body) + 8
    head = MEMBER_HEAD.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 12, LENGTH_FIELD, 8, length, len(content))
    return head + body + struct.pack("<II", zlib.crc32(content), len(content) & 0xFFFFFFFF)


def record_bytes(row: dict) -> bytes:
    """A record: its headers, then the page with the server's header, or nothing for a revisit."""
    payload = row["payload"] or b""
    page = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % row["payload_bytes"]
    block = page + payload if row["record_type"] == "response" else page
    lines = [f"{header}: {row[name]}" for name, header in HEADERS.items() if row[name] is not None]
    if row["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {SAME_PAYLOAD}")
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return b"WARC/1.1\r\n" + "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _Members:
    """Records of one archive file, packed or plain, headers first."""

    def __init__(self, file: io.BufferedReader, packed: bool):
        self.file, self.packed = file, packed

    def __iter__(self) -> Iterator[tuple[dict[str, str], Callable[[], bytes]]]:
        """Headers of every record, with a function that reads its block.

        The block is read only if that function is called before the next
        record is asked for; otherwise it is passed over.
        """
        while self.file.peek(1)[:1]:
            start = self.file.tell()
            source: io.BufferedReader | _Unpacked = _Unpacked(self.file) if self.packed else self.file
            line = source.readline()
            while line in (b"\r\n", b"\n"):
                line = source.readline()
            if not line:
                return
            if not line.startswith(b"WARC/"):
                raise ValueError(f"no record at byte {start}")
            headers: dict[str, str] = {}
            while (line := source.readline()).strip():
                name, _, value = line.decode("utf-8", "replace").partition(":")
                headers[name.strip().lower()] = value.strip()
            length, read = int(headers.get("content-length", 0)), []

            def block() -> bytes:
                read.append(True)
                return source.read(length)

            yield headers, block
            if self.packed:
                source.finish(start)
            elif not read:
                self.file.seek(length, io.SEEK_CUR)


class _Unpacked:
    """The content of the gzip member at a file's position, unpacked only as far as it is read."""

    def __init__(self, file: io.BufferedReader):
        self.file, self.unpack, self.ready = file, zlib.decompressobj(31), b""
        head = file.peek(MEMBER_HEAD.size)[: MEMBER_HEAD.size]
        known = len(head) == MEMBER_HEAD.size and head[3] == 4 and head[12:14] == LENGTH_FIELD
        self.length = MEMBER_HEAD.unpack(head)[7] if known else None

    def _more(self, size: int) -> bool:
        data = self.unpack.unconsumed_tail or self.file.read(1 << 14)
        if self.unpack.eof or not data:
            return False
        self.ready += self.unpack.decompress(data, size)
        return True

    def readline(self) -> bytes:
        while b"\n" not in self.ready and self._more(1 << 10):
            pass
        line, mark, self.ready = self.ready.partition(b"\n")
        return line + mark

    def read(self, size: int) -> bytes:
        parts, missing = [self.ready[:size]], size - len(self.ready)
        self.ready = self.ready[size:]
        while missing > 0 and self._more(missing):
            parts.append(self.ready)
            missing, self.ready = missing - len(self.ready), b""
        return b"".join(parts)

    def finish(self, start: int) -> None:
        """Move the file to the next member."""
        if self.length:
            self.file.seek(start + self.length)
            return
        while self._more(1 << 16):
            self.ready = b""
        self.file.seek(-len(self.unpack.unused_data), io.SEEK_CUR)


@dataclass
class _File(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    """One task per file; predicates on header columns are decided before a payload is read."""

    def __init__(self, path: str, schema: StructType):
        self.path, self.names, self.tests = path, schema.fieldNames(), []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for wanted in filters:
            column = wanted.attribute[0]
            if column not in HEADERS or len(wanted.attribute) > 1:
                yield wanted
            elif isinstance(wanted, IsNotNull):
                self.tests.append((column, lambda value, _: True, None))
            elif type(wanted) in COMPARISONS:
                self.tests.append((column, COMPARISONS[type(wanted)], getattr(wanted, "value", None)))
            else:
                yield wanted

    def partitions(self) -> list[InputPartition]:
        store, root = _filesystem(self.path)
        files = [f for f in store.get_file_info(fs.FileSelector(root, recursive=True)) if f.path.endswith((".warc", ".warc.gz"))]
        return [_File(f.path) for f in sorted(files, key=lambda f: (-f.size, f.path))]

    def read(self, partition: _File | None) -> Iterator[tuple]:
        if partition is None:  # what Spark passes when a folder has no archives
            return
        store, _ = _filesystem(self.path)
        with store.open_input_file(partition.path) as raw:
            file = io.BufferedReader(raw, 1 << 20)
            for headers, block in _Members(file, partition.path.endswith(".gz")):
                row: dict = {name: headers.get(header.lower()) for name, header in HEADERS.items()}
                row["payload_bytes"] = int(row["payload_bytes"]) if row["payload_bytes"] else None
                row["record_type"] = row["record_type"] or "unknown"
                if not all(row[name] is not None and test(row[name], value) for name, test, value in self.tests):
                    continue
                if "payload" in self.names and row["record_type"] != "revisit":
                    content = block()
                    http = headers.get("content-type", "").startswith("application/http")
                    row["payload"] = content.partition(b"\r\n\r\n")[2] if http else content
                yield tuple(row.get(name) for name in self.names)


@dataclass
class _Written(WriterCommitMessage):
    files: list[tuple[str, str]]


class WarcWriter(DataSourceArrowWriter):
    """Each task writes files of its own; they get their final names when all tasks are done.

    Files of tasks that ran twice or failed keep a name that readers ignore.
    """

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        store, root = _filesystem(self.path)
        store.create_dir(root)
        files: list[tuple[str, str]] = []
        out, size = None, FILE_BYTES
        for batch in iterator:
            for row in batch.to_pylist():
                if size >= FILE_BYTES:
                    if out:
                        out.close()
                    name = f"{root}/{uuid.uuid4().hex}"
                    files.append((f"{name}.part", f"{name}.warc.gz"))
                    out, size = store.open_output_stream(files[-1][0], compression=None), 0
                size += out.write(member := pack_member(record_bytes(row))) or len(member)
        if out:
            out.close()
        return _Written(files)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        store, _ = _filesystem(self.path)
        for message in messages:
            for part, final in message.files if message else []:
                store.move(part, final)

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        store, _ = _filesystem(self.path)
        for message in messages:
            for part, _ in message.files if message else []:
                store.delete_file(part)


class WarcSource(DataSource):
    """Web archives in a folder. Reading without the ``payload`` column skips all payloads."""

    #: Start of every path without a scheme; empty for the local disk.
    default_store = ""

    def _place(self) -> str:
        path = self.options["path"]
        return self.default_store + path if path.startswith("/") else path

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self._place(), schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self._place())


def register(spark: SparkSession) -> None:
    """Make the ``warc`` format known to a session and let it take filters.

    As in Spark's own formats, a path without a scheme lies in the cluster's
    default file system.
    """
    default = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///")

    class ClusterWarcSource(WarcSource):
        default_store = "" if default.startswith("file:") else default.rstrip("/")

    spark.dataSource.register(ClusterWarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def archive_pages(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", revisit_bytes: int = 0) -> None:
    """Write a record per page to a new folder of archives, equal payloads once.

    Of pages with the same payload of at least ``revisit_bytes`` bytes the one
    with the largest id is written whole; the others become revisits of it.
    The payload is the page in UTF-8, null being empty. A record is named by
    its page's id, so rows that share an id share a name. A page without an id
    gets a random name; it becomes a revisit only of a page that has an id.
    """
    register(pages.sparkSession)
    payload = F.encode(F.coalesce(html_col, F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"), F.unhex(F.sha1(payload)).alias("sha1"))
    digests = checkpointed(rows.select("id", "sha1", F.octet_length("payload").cast("long").alias("size")))
    firsts = digests.where(F.col("size") >= revisit_bytes).groupBy("sha1").agg(F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    repeats = digests.join(checkpointed(firsts), "sha1").where("first is not null and not id <=> first")
    # Joined by id and payload: a payload alone may be that of a third of all pages.
    revisits = repeats.select(F.col("id").alias("repeat_id"), F.col("sha1").alias("repeat_sha1"), "first").distinct()
    repeated = F.col("id").eqNullSafe(F.col("repeat_id")) & (F.col("sha1") == F.col("repeat_sha1"))
    label = F.pandas_udf(lambda digests: digests.map(digest_label), "string")
    name = lambda column: F.concat(F.lit("<urn:page:"), column.cast("string"), F.lit(">"))
    records = rows.join(revisits, repeated, "left").select(
        F.coalesce(name(F.col("id")), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))).alias("record_id"),
        F.when(F.col("first").isNull(), "response").otherwise("revisit").alias("record_type"),
        F.lit(datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")).alias("date"),
        F.regexp_replace("url", r"\s", "%20").alias("target_uri"),
        name(F.col("first")).alias("refers_to"),
        label("sha1").alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(F.col("first").isNull(), F.col("payload")).alias("payload"),
    )
    records.write.format("warc").mode("append").save(path)
