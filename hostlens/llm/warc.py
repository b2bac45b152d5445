"""Web archives in WARC format as a Spark data source.

``spark.read.format("warc")`` lists the archive files under a path and plans partitions of
whole files.  Each task parses record headers first.  Conditions on the record type and on
other header columns are tested there, and the content of records that they reject is
skipped: unread in plain files, undecoded in the compressed ones that this module writes.  The payload is also
skipped if the schema asked for does not name it.

``df.write.format("warc")`` writes one file per task under a temporary name and gives the
files their final names only when all tasks have succeeded, so lost executors and repeated
tasks leave no trace.
"""

from __future__ import annotations

import gzip
import io
import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hostlens.llm.tables import maybe_in, read_table, staged
from hostlens.session import new_work_dir

SCHEMA = ("record_id string, record_type string, target_uri string, date string, refers_to string, "
          "payload_digest string, payload_length long, payload binary")
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
           "date": "warc-date", "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
"""Column by column, the header that fills it."""
SUFFIXES = (".warc", ".warc.gz")
PARTITION_BYTES = 128 << 20
BATCH_BYTES = 16 << 20
READ_BYTES = 1 << 20
PEEK_BYTES = 16 << 10
LENGTH_FIELD = b"HL\x08\x00"
"""Name and size of the gzip header field that holds a member's length."""
REVISIT_BYTES = 1000
"""Equal payloads of at least this size are stored once."""


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else \
        (fs.LocalFileSystem(), path)


def _accepts(rule: ds.Filter) -> Callable[[dict], bool] | None:
    """A test of the header columns, or None if the condition must stay with Spark."""
    name = rule.attribute[0] if getattr(rule, "attribute", None) and len(rule.attribute) == 1 else None
    if isinstance(rule, ds.Not):
        # a null is neither equal nor unequal, so only the plain case is turned round
        inner = rule.child
        if isinstance(inner, ds.IsNull) and inner.attribute[0] in HEADERS:
            return lambda row, c=inner.attribute[0]: row[c] is not None
        if isinstance(inner, ds.EqualTo) and inner.attribute[0] in HEADERS:
            return lambda row, c=inner.attribute[0], v=inner.value: row[c] is not None and row[c] != v
        return None
    if name not in HEADERS:
        return None
    tests = {ds.EqualTo: lambda x: x == rule.value, ds.In: lambda x: x in rule.value,
             ds.IsNotNull: lambda x: True, ds.StringStartsWith: lambda x: x.startswith(rule.value),
             ds.StringEndsWith: lambda x: x.endswith(rule.value), ds.StringContains: lambda x: rule.value in x}
    test = tests.get(type(rule))
    return test and (lambda row: row[name] is not None and test(row[name]))


def _skip(stream: BinaryIO, n: int) -> None:
    if stream.seekable() and not isinstance(stream, gzip.GzipFile):
        stream.seek(n, io.SEEK_CUR)
        return
    while n > 0 and (part := stream.read(min(n, 1 << 20))):
        n -= len(part)


def _headers(stream: BinaryIO) -> tuple[dict[str, str], int]:
    """Names in lower case, and the bytes read; empty at the end of the stream."""
    found, size, name = {}, 0, None
    while line := stream.readline():
        size += len(line)
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        if not text:
            if found:
                break
            continue  # blank lines end the record before
        if text[0] in " \t" and name:  # a long header goes on
            found[name] += " " + text.strip()
        elif ":" in text:
            name, value = text.split(":", 1)
            name = name.strip().lower()
            found[name] = value.strip()
        else:
            found.setdefault("", text)
    return found, size


def read_records(stream: BinaryIO, tests: list[Callable[[dict], bool]], payload: bool) -> Iterator[dict]:
    """The records of one archive that pass all tests."""
    while True:
        headers, _ = _headers(stream)
        if not headers:
            return
        if not headers.get("", "").startswith("WARC/"):
            raise ValueError(f"not a WARC record: {headers.get('', '')[:80]!r}")
        length = int(headers.get("content-length", 0))
        row = {column: headers.get(header) for column, header in HEADERS.items()}
        for column in ("record_id", "refers_to"):
            row[column] = row[column] and row[column].strip("<>")
        row["payload_length"] = row["payload"] = None
        if not all(test(row) for test in tests):
            _skip(stream, length)
            continue
        http, size = {}, 0
        if headers.get("content-type", "").startswith("application/http"):
            http, size = _headers(stream)
        row["payload_length"] = length - size
        if row["record_type"] == "revisit":  # the payload is that of the record referred to
            row["payload_length"] = int(http["content-length"]) if "content-length" in http else None
            _skip(stream, length - size)
        elif payload:
            row["payload"] = stream.read(length - size)
        else:
            _skip(stream, length - size)
        yield row


def _member(record: bytes) -> bytes:
    """``record`` as a gzip member whose header tells its own length, so readers can pass over it."""
    deflate = zlib.compressobj(wbits=-15)
    body = deflate.compress(record) + deflate.flush()
    length = 10 + 2 + 12 + len(body) + 8
    return b"".join([b"\x1f\x8b\x08\x04\0\0\0\0\0\xff", struct.pack("<H", 12), LENGTH_FIELD, struct.pack("<Q", length),
                     body, struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)])


def compressed_records(raw: BinaryIO, tests: list[Callable[[dict], bool]], payload: bool) -> Iterator[dict]:
    """The records of a ``.warc.gz`` archive that pass all tests.

    Where members tell their length, only the first bytes of a record are inflated to test its
    headers, and the file position moves past what is not wanted.  Archives of other tools
    are inflated throughout, as nothing else shows where a record ends.
    """
    at = 0
    while start := raw.read(PEEK_BYTES):
        if start[12:16] != LENGTH_FIELD or start[:4] != b"\x1f\x8b\x08\x04":
            raw.seek(at)
            yield from read_records(gzip.GzipFile(fileobj=raw), tests, payload)
            return
        length, = struct.unpack("<Q", start[16:24])
        inflate = zlib.decompressobj(31)
        head = inflate.decompress(start[:length], PEEK_BYTES)
        if inflate.eof or head.count(b"\r\n\r\n") > 1:  # both record and HTTP headers are whole
            rows = list(read_records(io.BytesIO(head), tests, payload and inflate.eof))
            done = inflate.eof or not rows or not payload
        else:
            rows, done = [], False
        if not done:
            raw.seek(at)
            rows = read_records(gzip.GzipFile(fileobj=io.BytesIO(raw.read(length))), tests, payload)
        yield from rows
        at += length
        raw.seek(at)


@dataclass
class _Files(ds.InputPartition):
    paths: list[str]


class WarcReader(ds.DataSourceReader):
    def __init__(self, options: dict[str, str], schema: StructType):
        self.path, self.schema, self.tests = options["path"], schema, []
        self.partition_bytes = int(options.get("partitionBytes", PARTITION_BYTES))

    def pushFilters(self, filters: list[ds.Filter]) -> Iterator[ds.Filter]:
        for rule in filters:
            if test := _accepts(rule):
                self.tests.append(test)
            else:
                yield rule

    def partitions(self) -> list[_Files]:
        """Whole files, packed up to ``partitionBytes``; records cannot be found from mid-file."""
        system, root = _file_system(self.path)
        infos = [system.get_file_info(root)]
        if infos[0].type == fs.FileType.NotFound:
            raise FileNotFoundError(self.path)
        if infos[0].type == fs.FileType.Directory:
            infos = system.get_file_info(fs.FileSelector(root, recursive=True))
        plans, room = [], 0
        for info in sorted(infos, key=lambda x: x.path):
            if info.type == fs.FileType.File and info.path.endswith(SUFFIXES) and \
                    not info.base_name.startswith(("_", ".")):
                if not plans or room < info.size:
                    plans.append(_Files([]))
                    room = self.partition_bytes
                plans[-1].paths.append(info.path)
                room -= info.size
        return plans or [_Files([])]

    def read(self, partition: _Files) -> Iterator[pa.RecordBatch]:
        system, _ = _file_system(self.path)
        target = to_arrow_schema(self.schema)
        rows, size = [], 0
        for path in partition.paths:
            with system.open_input_file(path) as raw:
                records = compressed_records if path.endswith(".gz") else read_records
                for row in records(io.BufferedReader(raw, READ_BYTES), self.tests, "payload" in target.names):
                    rows.append(row)
                    size += 500 + len(row["payload"] or b"")
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, target)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, target)


def _header_value(text: str) -> str:
    """Line ends and other control characters would break the header; URLs write them as %XX."""
    return re.sub(r"[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", text)


def record_bytes(row: dict, date: str) -> bytes:
    """One record; a revisit keeps the HTTP headers of its response but not the payload."""
    payload = row.get("payload") or b""
    revisit = row["record_type"] == "revisit"
    length = row.get("payload_length") if revisit else len(payload)
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n"
             .encode() + (b"" if revisit else payload))
    headers = {"WARC-Type": row["record_type"], "WARC-Record-ID": f"<{row['record_id']}>",
               "WARC-Date": row.get("date") or date, "WARC-Target-URI": row.get("target_uri"),
               "WARC-Payload-Digest": row.get("payload_digest"),
               "WARC-Refers-To": row.get("refers_to") and f"<{row['refers_to']}>",
               "WARC-Profile": revisit and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
               "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{k}: {_header_value(v)}\r\n" for k, v in headers.items() if v)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


@dataclass
class _Written(ds.WriterCommitMessage):
    path: str


class WarcWriter(ds.DataSourceArrowWriter):
    def __init__(self, options: dict[str, str]):
        self.path, self.date = options["path"], datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        system, root = _file_system(self.path)
        system.create_dir(root, recursive=True)
        name = f"{root}/_{uuid.uuid4().hex}.warc.gz"
        with system.open_output_stream(name, compression=None) as out:
            for batch in iterator:
                for i in range(batch.num_rows):  # row by row: one payload in memory at a time
                    # each record is a gzip member of its own, as archive tools expect
                    out.write(_member(record_bytes(batch.slice(i, 1).to_pylist()[0], self.date)))
        return _Written(name)

    def commit(self, messages: list[_Written | None]) -> None:
        for message in filter(None, messages):
            system, root = _file_system(self.path)
            system.move(message.path, f"{root}/{message.path.rpartition('/_')[2]}")

    def abort(self, messages: list[_Written | None]) -> None:
        for message in filter(None, messages):
            _file_system(self.path)[0].delete_file(message.path)


class WarcDataSource(ds.DataSource):
    """Options: ``path``, a file or folder in any store that Arrow can open; ``partitionBytes``.

    Load the archive anew for each query: Spark keeps the conditions that one query handed to a
    loaded DataFrame for later queries on that DataFrame.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options)


def register_warc(spark: SparkSession) -> None:
    """Make the format known to a session and let it hand conditions to Python sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def archive_records(pages: DataFrame) -> DataFrame:
    """One record per page, equal payloads of at least ``REVISIT_BYTES`` stored once.

    ``pages`` needs ``page_id`` (unique), ``url`` and ``html``.  The payload is the html in
    UTF-8, empty for a null.  Of equal payloads the page with the largest id keeps the
    content, the others become revisits of it.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select(F.col("page_id"), F.col("url").alias("target_uri"), payload.alias("payload"))
    pages = pages.withColumns({"payload_length": F.octet_length("payload").cast("long"),
                               "payload_digest": F.concat(F.lit("sha1:"), F.sha1("payload"))})
    digests = staged(pages.where(F.col("payload_length") >= REVISIT_BYTES)
                     .select("page_id", "payload_digest", "payload_length"), "warc-digests")
    same = ["payload_digest", "payload_length"]
    shared = staged(digests.groupBy(*same).agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
                    .where("n > 1").drop("n"), "warc-shared")
    revisits = staged(digests.join(shared, same).where("page_id < original").select("page_id", "original"),
                      "warc-revisits")
    # only pages that may be revisits are shuffled; all others go straight to the archive
    likely = maybe_in(pages, F.col("page_id"), revisits, F.col("page_id"), 1 << 20)
    others = maybe_in(pages, F.col("page_id"), revisits, F.col("page_id"), 1 << 20, inside=False)
    rows = others.withColumn("original", F.lit(None).cast("long")).unionByName(
        likely.join(revisits, "page_id", "left"))
    again = F.col("original").isNotNull()
    urn = lambda c: F.concat(F.lit("urn:page:"), F.col(c))
    return rows.select(urn("page_id").alias("record_id"), F.when(again, "revisit").otherwise("response")
                       .alias("record_type"), "target_uri", F.lit(None).cast("string").alias("date"),
                       urn("original").alias("refers_to"), "payload_digest", "payload_length",
                       F.when(~again, F.col("payload")).alias("payload"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC files, read them back and list what each page's record holds.

    Lengths and digests of responses are taken from the payload read back; revisits carry
    those of the response they refer to.
    """
    register_warc(spark)
    path = new_work_dir(spark, "warc")
    archive_records(read_table(spark, data_dir, "pages")).write.format("warc").mode("append").save(path)
    records = spark.read.format("warc").load(path)
    again = F.col("record_type") == "revisit"
    page = lambda c: F.substring_index(c, ":", -1).cast("long")
    return records.select(
        page("record_id").alias("page_id"),
        F.when(again, F.col("payload_length")).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
        F.when(again, F.substring_index("payload_digest", ":", -1)).otherwise(F.sha1("payload")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))
