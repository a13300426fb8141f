"""WARC archives as a Spark data source, and pages archived with repeated payloads stored once.

Written records are gzip members of their own.  Each names its length in the member's header
(the ``sl`` field), so a reader that does not want a record skips it without reading it, and
one that wants only headers stops decompressing soon after them.  Archives from elsewhere,
compressed or not, are read as a stream.
"""

from __future__ import annotations

import datetime as dt
import gzip
import io
import json
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, StringStartsWith,
    WriterCommitMessage,
)

from circulo.llm.stored import possibly_in, stored
from circulo.sources.outputs import new_output_dir

SCHEMA = "record_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary"
#: Files with this prefix count only once a list names them; an interrupted write leaves some without.
OWN = "circulo-"
FILE_BYTES = 128 << 20
BATCH_BYTES = 8 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_arrow = pa.schema([*((n, pa.string()) for n in ("record_id", "url", "record_type", "refers_to", "payload_digest")),
                    ("payload_bytes", pa.int64()), ("payload", pa.binary())])
_names = {b"warc-record-id": "record_id", b"warc-target-uri": "url", b"warc-type": "record_type",
          b"warc-refers-to": "refers_to", b"warc-payload-digest": "payload_digest"}
_gzip = struct.Struct("<4sLBBH2sHLL")


def encode(record: dict, date: str) -> bytes:
    """One record as a gzip member.  A revisit has the payload's length and digest, but not the payload."""
    payload = record["payload"] or b"" if record["record_type"] != "revisit" else b""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {record['payload_bytes']}\r\n\r\n").encode()
    url = "".join(c if c > " " else f"%{ord(c):02X}" for c in record["url"] or "")
    head = [("WARC-Type", record["record_type"]), ("WARC-Record-ID", f"<{record['record_id']}>"), ("WARC-Date", date),
            ("WARC-Target-URI", url), ("WARC-Payload-Digest", f"sha256:{record['payload_digest']}"),
            ("Content-Type", "application/http;msgtype=response"), ("Content-Length", len(http) + len(payload))]
    if record["record_type"] == "revisit":
        head += [("WARC-Refers-To", f"<{record['refers_to']}>"), ("WARC-Profile", PROFILE)]
    top = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head) + "\r\n"
    plain = b"".join([top.encode(), http, payload, b"\r\n\r\n"])
    packer = zlib.compressobj(1, wbits=-15)
    packed = packer.compress(plain) + packer.flush()
    size = _gzip.size + len(packed) + 8
    return b"".join([_gzip.pack(b"\x1f\x8b\x08\x04", 0, 4, 255, 12, b"sl", 8, size, len(plain)),
                     packed, struct.pack("<LL", zlib.crc32(plain), len(plain) & 0xFFFFFFFF)])


def _fields(stream, most: int | None = None) -> tuple[dict[bytes, bytes], int]:
    """Header fields by lower-cased name, up to a blank line or ``most`` bytes, and the bytes read."""
    fields: dict[bytes, bytes] = {}
    name, size = b"", 0
    while most is None or size < most:
        line = stream.readline(-1 if most is None else most - size)
        size += len(line)
        if not line and most is None:
            raise EOFError("an archive ends within a record")
        if not line.strip():
            break
        if line[:1] in b" \t":
            fields[name] = fields.get(name, b"") + b" " + line.strip()
        else:
            name, _, value = line.partition(b":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields, size


def next_head(stream) -> tuple[dict, int] | None:
    """The next record without its payload, and the bytes left of its block; None at the end.

    Of a record with an HTTP message the payload is the message's body as stored, of others the whole block.
    """
    while (version := stream.readline()) and not version.strip():
        pass
    if not version:
        return None
    if not version.startswith(b"WARC/"):
        raise ValueError(f"no WARC record begins with {version[:40]!r}")
    warc, _ = _fields(stream)
    record = dict.fromkeys(_arrow.names) | {_names[k]: v.decode("utf-8", "replace") for k, v in warc.items() if k in _names}
    for name in ("record_id", "refers_to"):
        record[name] = record[name] and record[name].strip("<>")
    # Version 1.0 allows angle brackets around the address.
    if record["url"] and version.strip() != b"WARC/1.1" and record["url"][0] + record["url"][-1] == "<>":
        record["url"] = record["url"][1:-1]
    record["payload_digest"] = record["payload_digest"] and record["payload_digest"].partition(":")[2]
    left = int(warc[b"content-length"])
    http = {}
    if warc.get(b"content-type", b"").lower().startswith(b"application/http"):
        http, size = _fields(stream, left)
        left -= size
    stated = http.get(b"content-length", b"")
    record["payload_bytes"] = left if record["record_type"] != "revisit" else int(stated) if stated.isdigit() else None
    return record, left


def _read(stream, size: int, keep: bool) -> bytes | None:
    """The next ``size`` bytes, or None after passing over them."""
    kept = []
    while size:
        part = stream.read(min(size, BATCH_BYTES))
        if not part:
            raise EOFError("an archive ends within a record")
        size -= len(part)
        if keep:
            kept.append(part)
    return b"".join(kept) if keep else None


def records(file, wanted, with_payload: bool) -> Iterator[dict]:
    """Records of an open archive whose headers satisfy ``wanted``; where lengths are stated, payloads of others are not decompressed."""
    at = 0
    while len(start := file.read(_gzip.size)) == _gzip.size:
        magic, _, _, _, _, field, _, size, _ = _gzip.unpack(start)
        if magic != b"\x1f\x8b\x08\x04" or field != b"sl":
            break
        member = gzip.GzipFile(fileobj=io.BytesIO(start + file.read(size - _gzip.size)))
        record, left = next_head(member)
        if wanted(record):
            if with_payload and record["record_type"] != "revisit":
                record["payload"] = _read(member, left, True)
            yield record
        at += size
        file.seek(at)
    file.seek(at)
    stream = io.BufferedReader(file, 1 << 20)
    if start[:2] == b"\x1f\x8b":
        stream = gzip.GzipFile(fileobj=stream)
    while found := next_head(stream):
        record, left = found
        keep = wanted(record)
        record["payload"] = _read(stream, left, keep and with_payload and record["record_type"] != "revisit")
        if keep:
            yield record


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


class ArchiveWriter(DataSourceArrowWriter):
    """Each task writes files of its own; a list of them, written last, makes them part of the archive."""

    def __init__(self, path: str, date: str):
        self.path, self.date = path, date

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, root = fs.FileSystem.from_uri(self.path)
        store.create_dir(root, recursive=True)
        files: list[str] = []
        out, size = None, 0
        for batch in iterator:
            for i in range(len(batch)):
                if out is None:
                    files.append(f"{OWN}{uuid.uuid4().hex}.warc.gz")
                    out, size = store.open_output_stream(f"{root}/{files[-1]}", compression=None), 0
                member = encode({n: batch.column(n)[i].as_py() for n in _arrow.names}, self.date)
                out.write(member)
                size += len(member)
                if size >= FILE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        store, root = fs.FileSystem.from_uri(self.path)
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{uuid.uuid4().hex}.files.json") as out:
            out.write(json.dumps(sorted(f for m in messages if m for f in m.files)).encode())


@dataclass
class ArchiveFile(InputPartition):
    path: str


class ArchiveReader(DataSourceReader):
    """One partition for each file; filters on header fields decide before a payload is decompressed."""

    def __init__(self, path: str, with_payload: bool):
        self.path, self.with_payload = path, with_payload
        self.filters: list[tuple[str, str, tuple]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            name = f.attribute[0] if hasattr(f, "attribute") and len(f.attribute) == 1 else None
            if name in _names.values() and isinstance(f, (EqualTo, In, StringStartsWith)):
                self.filters.append((name, type(f).__name__, tuple(f.value) if isinstance(f, In) else (f.value,)))
            else:
                yield f

    def wanted(self, record: dict) -> bool:
        return all(record[name] is not None and (record[name].startswith(values[0]) if kind == "StringStartsWith" else record[name] in values)
                   for name, kind, values in self.filters)

    def partitions(self) -> list[ArchiveFile]:
        store, root = fs.FileSystem.from_uri(self.path)
        files: list[str] = []
        for entry in store.get_file_info(fs.FileSelector(root)):
            if entry.path.endswith(".files.json"):
                with store.open_input_stream(entry.path) as f:
                    files += json.loads(f.read())
            elif entry.is_file and entry.base_name.lower().endswith((".warc", ".warc.gz")) and not entry.base_name.startswith(OWN):
                files.append(entry.base_name)
        files = list(set(files))  # a list may name files without the prefix
        return [ArchiveFile(f) for f in sorted(files)]

    def read(self, partition: ArchiveFile | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        store, root = fs.FileSystem.from_uri(self.path)
        rows, size = [], 0
        with store.open_input_file(f"{root}/{partition.path}") as file:
            for record in records(file, self.wanted, self.with_payload):
                rows.append(record)
                size += len(record["payload"] or b"") + 500
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _arrow)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _arrow)


class WarcSource(DataSource):
    """Format ``warc``.  Options: path, a folder that all tasks reach; payload=false reads headers alone.

    All .warc and .warc.gz files of the folder are read, from whatever program they are.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> ArchiveReader:
        return ArchiveReader(self.options["path"], self.options.get("payload", "true") != "false")

    def writer(self, schema, overwrite: bool) -> ArchiveWriter:
        if overwrite:
            raise ValueError("archives are only added to")
        return ArchiveWriter(self.options["path"], self.options.get("date") or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))


def as_uri(path: str) -> str:
    return path if "://" in path else path.replace("file:", "file://", 1) if path.startswith("file:") else f"file://{path}"


def write_archive(records_: DataFrame, path: str) -> None:
    records_.sparkSession.dataSource.register(WarcSource)
    records_.select(_arrow.names).write.format("warc").mode("append").option("path", as_uri(path)).save()


def read_archive(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records of an archive; filters on header columns are pushed down to its reader.

    This turns on the session's setting that lets Python data sources take filters.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("path", as_uri(path)).option("payload", str(payload).lower()).load()


def page_records(pages: DataFrame, least: int = 100) -> DataFrame:
    """A record for each page.  Of equal payloads of ``least`` bytes or more, all but that of the smallest page_id are revisits.

    A null page has an empty payload.  Rows without page_id are always responses.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"payload_digest": F.sha2("payload", 256), "payload_bytes": F.octet_length("payload").cast("long")})
    repeated = stored(pages.where(F.col("payload_bytes") >= least).groupBy("payload_digest")
                      .agg(F.min("page_id").alias("first"), F.count("*").alias("pages")).where("pages > 1")
                      .select("payload_digest", "first"), "payloads")
    marked = possibly_in(pages, "payload_digest", repeated.select("payload_digest"), "repeats")
    unique = marked.where("not repeats").withColumn("first", F.lit(None).cast("long"))
    # Only pages that repeat travel with their payloads, and of these only the first needs its own.
    copies = marked.where("repeats").join(repeated, "payload_digest", "left")
    every = unique.unionByName(copies)
    revisit = F.coalesce(F.col("page_id") > F.col("first"), F.lit(False))
    return every.select(
        F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("none"))).alias("record_id"), "url",
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.concat(F.lit("urn:page:"), F.col("first").cast("string"))).alias("refers_to"),
        "payload_digest", "payload_bytes", F.when(~revisit, F.col("payload")).alias("payload"))


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write all pages to a new archive and read them back: one row per page.

    page_id, payload_bytes and payload_digest of the full payload, record_type, refers_to (the
    response's page_id, for revisits) and url.  Length and digest of a response are those of the payload as read.
    """
    spark = pages.sparkSession
    path = new_output_dir(spark, "archive")
    write_archive(page_records(pages), path)
    page = lambda name: F.expr(f"try_cast(substring({name}, 10) AS long)")
    has = F.col("payload").isNotNull()
    return read_archive(spark, path).select(
        page("record_id").alias("page_id"), F.when(has, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(has, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"), "url")
