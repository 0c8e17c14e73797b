"""WARC archives as a Spark data source, and web pages written to them.

``spark.read.format("warc")`` plans its tasks over whole archive files, small ones
together.  Filters on header columns reach the tasks: a record's headers are parsed
first, and what an unwanted record holds is stepped over.  Archives may be plain or
compressed.  Those written here compress each record by itself and state its length, as
the format's skip-lengths extension does, so that readers need not inflate what they skip.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, StringContains, StringEndsWith,
    StringStartsWith, WriterCommitMessage,
)

from changemart.llm.tasks import lean_batches, small

SCHEMA = (
    "record_id string, record_type string, target_uri string, record_date string, payload_digest string, refers_to string, "
    "payload_length bigint, payload binary"
)
#: Header of each column that filters can be decided on before the payload is read.
HEADERS = {
    "record_id": b"warc-record-id", "record_type": b"warc-type", "target_uri": b"warc-target-uri", "record_date": b"warc-date",
    "payload_digest": b"warc-payload-digest", "refers_to": b"warc-refers-to",
}
#: Files are planned together up to this size, and a written file is closed beyond it.
TASK_BYTES, FILE_BYTES = 128 << 20, 1 << 30
BATCH_BYTES = 8 << 20
CHUNK = 1 << 18
LEVEL = 4


# ------------------------------------------------------------------ reading
class Plain:
    """An uncompressed archive: records can be stepped over by seeking."""

    def __init__(self, file):
        self.file = file

    def line(self) -> bytes:
        return self.file.readline()

    def take(self, size: int) -> bytes:
        return self.file.read(size)

    def skip(self, size: int) -> None:
        self.file.seek(size, 1)


class Compressed:
    """An archive of gzip members, usually one for each record.

    If a member states its lengths, the rest of it is stepped over without inflating it.
    """

    def __init__(self, file):
        self.file, self.ready, self.at = file, b"", 0
        self._begin(0)

    def _begin(self, start: int) -> None:
        self.start, self.given, self.lengths = start, 0, None
        self.file.seek(start)
        head = self.file.read(24)
        self.inflater = zlib.decompressobj(31) if head else None
        if len(head) == 24 and head[3] & 4 and head[12:16] == b"sl\x08\x00":
            self.lengths = struct.unpack("<II", head[16:24])
        self.file.seek(start)

    def _fill(self) -> bool:
        """Inflate some more; False at the end of the archive."""
        while self.inflater:
            raw = self.file.read(CHUNK)
            more = self.inflater.decompress(raw)
            self.ready, self.at = self.ready[self.at :] + more, 0
            self.given += len(more)
            if self.inflater.eof:
                self._begin(self.file.tell() - len(self.inflater.unused_data))
            elif not raw:
                raise EOFError("the archive ends inside a record")
            if more:
                return True
        return False

    def line(self) -> bytes:
        while (end := self.ready.find(b"\n", self.at)) < 0 and self._fill():
            pass
        end = end + 1 or len(self.ready)
        found, self.at = self.ready[self.at : end], end
        return found

    def take(self, size: int) -> bytes:
        parts = []
        while size and (self.at < len(self.ready) or self._fill()):
            parts.append(self.ready[self.at : self.at + size])
            self.at += len(parts[-1])
            size -= len(parts[-1])
        return b"".join(parts)

    def skip(self, size: int) -> None:
        while size:
            held = len(self.ready) - self.at
            if size > held and self.lengths and self.given + size - held == self.lengths[1]:
                self.ready, self.at = b"", 0
                return self._begin(self.start + self.lengths[0])
            step = min(size, held)
            self.at, size = self.at + step, size - step
            if size and not self._fill():
                return None


def _fields(source: Plain | Compressed) -> dict[bytes, bytes]:
    """The header fields up to the next empty line, names in lower case."""
    fields, last = {}, b""
    while (line := source.line()).strip():
        if line[:1] in b" \t" and last:
            fields[last] += b" " + line.strip()
        elif b":" in line:
            last, value = line.split(b":", 1)
            last = last.strip().lower()
            fields[last] = value.strip()
    return fields


def _wanted(values: dict[str, str | None], filters: list[Filter]) -> bool:
    """Whether a record with these header columns passes all filters."""
    tests = {
        EqualTo: lambda value, f: value == f.value, In: lambda value, f: value in f.value, IsNotNull: lambda value, f: True,
        StringStartsWith: lambda value, f: value.startswith(f.value), StringEndsWith: lambda value, f: value.endswith(f.value),
        StringContains: lambda value, f: f.value in value,
    }
    return all((value := values[f.attribute[0]]) is not None and tests[type(f)](value, f) for f in filters)


def read_records(source: Plain | Compressed, filters: list[Filter], payloads: bool = True) -> Iterator[tuple]:
    """Rows of ``SCHEMA`` for the records that pass ``filters``.

    A record that holds an HTTP message has the message's body as payload; where only
    the message's head was archived, its length is the one that the head states.
    """
    while line := source.line():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields = _fields(source)
        left = int(fields.get(b"content-length", 0))
        values = {c: fields[name].decode("utf-8", "replace").strip("<>") if name in fields else None for c, name in HEADERS.items()}
        payload, length = None, left
        if _wanted(values, filters):
            if payloads:
                payload = source.take(left)
                left = 0
            if fields.get(b"content-type", b"").startswith(b"application/http"):
                head = payload if payloads else source.take(min(left, CHUNK))
                left -= 0 if payloads else len(head)
                head, gap, body = head.partition(b"\r\n\r\n")
                stated = [x.split(b":")[1] for x in head.lower().split(b"\r\n") if x.startswith(b"content-length:")]
                length -= len(head) + len(gap)
                if payloads:
                    payload = body
                if stated and values["record_type"] == "revisit":
                    length, payload = int(stated[0]), None
            yield (*values.values(), length, payload)
        # Two line ends close a record.
        source.skip(left + 4)


@dataclass
class Files(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path, self.payloads, self.filters = options["path"], options.get("payloads", "true").lower() == "true", []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for one in filters:
            if one.__class__ in (EqualTo, In, IsNotNull, StringStartsWith, StringEndsWith, StringContains) and one.attribute[0] in HEADERS:
                self.filters.append(one)
            else:
                yield one

    def partitions(self) -> list[Files]:
        system, path = fs.FileSystem.from_uri(self.path)
        found = system.get_file_info(path)
        if found.type == fs.FileType.NotFound:
            raise FileNotFoundError(self.path)
        files = [found] if found.is_file else system.get_file_info(fs.FileSelector(path, recursive=True))
        files = [f for f in files if f.is_file and f.base_name.endswith((".warc", ".warc.gz")) and "/_" not in f.path[len(path) :]]
        plans, size = [], TASK_BYTES
        for file in sorted(files, key=lambda f: f.path):
            if size + file.size > TASK_BYTES:
                plans.append(Files([]))
                size = 0
            plans[-1].paths.append(file.path)
            size += file.size
        return plans or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(self.path)
        kinds = pa.schema([(c.split()[0], {"bigint": pa.int64(), "binary": pa.binary()}.get(c.split()[1], pa.string())) for c in SCHEMA.split(", ")])
        rows, size = [], 0
        for path in partition.paths:
            with system.open_input_file(path) as file:
                for row in read_records((Compressed if path.endswith(".gz") else Plain)(file), self.filters, self.payloads):
                    rows.append(row)
                    size += 200 + len(row[-1] or b"")
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip(zip(*rows), kinds)], schema=kinds)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip(zip(*rows), kinds)], schema=kinds)


# ------------------------------------------------------------------ writing
def record(kind: str, record_id: str, fields: dict[str, str | None], block: bytes) -> bytes:
    """One record with the given header fields, without those that are None."""
    named = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", **fields, "Content-Length": len(block)}
    # A line end inside a value would end the header.
    lines = [f"{name}: {' '.join(str(value).split())}\r\n" for name, value in named.items() if value is not None]
    return f"WARC/1.1\r\n{''.join(lines)}\r\n".encode() + block + b"\r\n\r\n"


def member(data: bytes) -> bytes:
    """``data`` as a gzip member that states its own lengths."""
    deflater = zlib.compressobj(LEVEL, zlib.DEFLATED, -15)
    body = deflater.compress(data) + deflater.flush()
    end = struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)
    if len(body) + 32 >> 32 or len(data) >> 32:
        return b"\x1f\x8b\x08\x00\0\0\0\0\x00\xff" + body + end
    return b"\x1f\x8b\x08\x04\0\0\0\0\x00\xff\x0c\x00sl\x08\x00" + struct.pack("<II", len(body) + 32, len(data)) + body + end


@dataclass
class Written(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Tasks write to a folder of this run's own; the commit moves what finished tasks wrote."""

    def __init__(self, path: str, overwrite: bool):
        if overwrite:
            raise ValueError("archives are only added to; use mode append")
        self.path, self.run = path, f"_unfinished-{uuid.uuid4().hex}"

    def write(self, batches: Iterator[pa.RecordBatch]) -> Written:
        system, path = fs.FileSystem.from_uri(self.path)
        folder, names, file = posixpath.join(path, self.run), [], None
        system.create_dir(folder, recursive=True)
        now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        for batch in batches:
            for row in batch.to_pylist():
                if file is None or file.tell() > FILE_BYTES:
                    if file:
                        file.close()
                    names.append(f"pages-{uuid.uuid4().hex}.warc.gz")
                    file = system.open_output_stream(posixpath.join(folder, names[-1]), compression=None)
                    about = b"software: changemart\r\nformat: WARC File Format 1.1\r\n"
                    file.write(member(record("warcinfo", f"urn:uuid:{uuid.uuid4()}", {"WARC-Date": now, "Content-Type": "application/warc-fields"}, about)))
                file.write(member(self._page(row, now)))
        if file:
            file.close()
        return Written(names)

    @staticmethod
    def _page(row: dict, now: str) -> bytes:
        payload = row["payload"] or b""
        digest = row["payload_digest"] or "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        length = len(payload) if row["payload_length"] is None else row["payload_length"]
        head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
        fields = {
            "WARC-Date": row["record_date"] or now, "WARC-Target-URI": row["target_uri"], "WARC-Payload-Digest": digest,
            "WARC-Refers-To": row["refers_to"] and f"<{row['refers_to']}>", "Content-Type": "application/http; msgtype=response",
        }
        if row["record_type"] == "revisit":
            fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        return record(row["record_type"], row["record_id"], fields, head + payload)

    def commit(self, messages: list[Written | None]) -> None:
        system, path = fs.FileSystem.from_uri(self.path)
        system.create_dir(path, recursive=True)
        for name in (name for message in messages if message for name in message.names):
            system.move(posixpath.join(path, self.run, name), posixpath.join(path, name))
        self.abort([])

    def abort(self, messages: list[Written | None]) -> None:
        system, path = fs.FileSystem.from_uri(self.path)
        if system.get_file_info(posixpath.join(path, self.run)).type != fs.FileType.NotFound:
            system.delete_dir(posixpath.join(path, self.run))


class WarcSource(DataSource):
    """``format("warc")``; reading with ``payloads`` set to false leaves the payload column null."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"], overwrite)


def register(spark: SparkSession) -> None:
    """Make ``format("warc")`` known to the session and let it take filters."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of the archives at ``path``, a file or a folder."""
    register(spark)
    return spark.read.format("warc").option("payloads", str(payloads).lower()).load(path)


PAGE_ID = "urn:page:"


def archive_pages(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to archives in ``path``.

    Of pages with equal html of at least ``least_bytes`` that with the smallest id is
    archived whole; the others refer to it.  A null html is empty.  Repeated rows are
    archived like the first, and pages without an id are always archived whole.
    """
    register(pages.sparkSession)
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = lean_batches(pages).select("page_id", "url", payload.alias("payload")).withColumn("sha1", F.unhex(F.sha1("payload")))
    firsts = rows.where(F.octet_length("payload") >= least_bytes).groupBy("sha1").agg(
        F.min("page_id").alias("first_id"), F.count("page_id").alias("copies"))
    rows = rows.join(small(firsts.where("copies > 1").drop("copies"), 500_000), "sha1", "left")
    again = F.coalesce(F.col("page_id") != F.col("first_id"), F.lit(False))
    rows.select(
        F.concat(F.lit(PAGE_ID), F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
        F.when(again, "revisit").otherwise("response").alias("record_type"), F.col("url").cast("string").alias("target_uri"),
        F.lit(None).cast("string").alias("record_date"), F.arrow_udf(_digests, "string")("sha1").alias("payload_digest"),
        F.when(again, F.concat(F.lit(PAGE_ID), F.col("first_id"))).alias("refers_to"),
        F.octet_length("payload").cast("bigint").alias("payload_length"), F.when(~again, F.col("payload")).alias("payload"),
    ).write.format("warc").mode("append").save(path)


def _digests(hashes: pa.Array) -> pa.Array:
    return pa.array([f"sha1:{base64.b32encode(value).decode()}" for value in hashes.to_pylist()], pa.string())


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """What the archives at ``path`` say of each page: length and digest of its html, and whether it repeats another."""
    page = lambda column: F.expr(f"try_cast(substring({column}, {len(PAGE_ID) + 1}) AS bigint)")
    records = read_archives(spark, path, payloads=False).where(F.col("record_type").isin("response", "revisit"))
    return records.select(
        page("record_id").alias("page_id"), F.col("payload_length").alias("payload_bytes"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"),
    )
