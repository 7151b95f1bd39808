"""Web archive files (WARC) as a Spark data source, for reading and writing.

Every record is a gzip member of its own. The writer notes the member's length
in its gzip header, so a reader can step over a record after looking at its
headers. Conditions on header columns (``record_type``, ``record_id``,
``target_uri``, ``payload_digest``, ``refers_to``) are checked on the parsed
headers, before the payload is decoded, and payloads are decoded only if the
schema asks for them. Archives of other writers, compressed or not, are read
too; where a gzip member doesn't tell its length it is decompressed to its end.

Usage::

    warc.register(spark)
    records.write.format("warc").mode("append").save(folder)
    spark.read.format("warc").load(folder).where("record_type = 'response'")

Files are opened through Arrow's file systems, so ``folder`` may be any URI
that those know and every executor reaches.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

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
    In,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from ordo.llm.common import broadcast_if_small, settled

SCHEMA = (
    "record_id string, record_type string, target_uri string, record_date string, "
    "payload_digest string, refers_to string, payload_bytes long, payload binary"
)
#: Header field of each column that conditions can be pushed to.
FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "record_date": "warc-date",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
LEAST_REVISITED = 100
FILE_BYTES = 512 << 20
BATCH_BYTES = 8 << 20
READ_BYTES = 64 << 10
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def register(spark: SparkSession) -> None:
    """Make ``format("warc")`` known to the session and let it take over conditions."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def mark_revisits(df: DataFrame, identity: str, payload: str, least: int = LEAST_REVISITED) -> DataFrame:
    """Add ``payload_digest``, ``record_type`` and ``refers_to`` for rows with a binary ``payload``.

    Of rows with equal payloads of at least ``least`` bytes, the one with the
    smallest ``identity`` is the ``response`` and the others are a ``revisit``
    of it. All other rows are responses, also rows without an identity if no
    row with the same payload has one. Rows repeated with the same identity
    share its type. A null payload counts as empty.
    """
    content = F.coalesce(F.col(payload), F.lit(b""))
    hashed = df.drop("payload_digest", "record_type", "refers_to").withColumn("payload_digest", F.sha2(content, 256))
    large = hashed.where(F.octet_length(content) >= least)
    first = large.groupBy(F.col("payload_digest").alias("_digest")).agg(F.min(identity).alias("refers_to"), F.count("*").alias("_n"))
    first = broadcast_if_small(first.where("_n > 1").drop("_n").transform(settled))
    again = F.col("refers_to").isNotNull() & ~F.col(identity).eqNullSafe(F.col("refers_to"))
    return (
        hashed.join(first, (F.col("payload_digest") == F.col("_digest")) & (F.octet_length(content) >= least), "left")
        .drop("_digest")
        .withColumn("record_type", F.when(again, "revisit").otherwise("response"))
        .withColumn("refers_to", F.when(again, F.col("refers_to")))
    )


def _clean(value: str) -> str:
    """A header value on one line: control characters are percent-encoded."""
    return re.sub(r"[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", value)


def encode_record(row: dict) -> bytes:
    """One record as a gzip member that tells its own length."""
    payload = row.get("payload") or b""
    revisit = row["record_type"] == "revisit"
    digest = row.get("payload_digest") or hashlib.sha256(payload).hexdigest()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": row.get("record_date") or "1970-01-01T00:00:00Z",
        "WARC-Target-URI": row.get("target_uri"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": IDENTICAL if revisit else None,
        "WARC-Refers-To": f"<{row['refers_to']}>" if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {_clean(v)}\r\n" for k, v in fields.items() if v is not None)
    data = b"".join((b"WARC/1.1\r\n", head.encode(), b"\r\n", block, b"\r\n\r\n"))
    deflate = zlib.compressobj(3, zlib.DEFLATED, -15)
    body = deflate.compress(data) + deflate.flush()
    length = 10 + 2 + 12 + len(body) + 8
    extra = struct.pack("<H2sHII", 12, b"sl", 8, length & 0xFFFFFFFF if length < 1 << 32 else 0, len(data) & 0xFFFFFFFF)
    return b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + extra + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


class _Record:
    """The record at ``offset`` of an open archive: reads as much of it as is asked for."""

    def __init__(self, file: pa.NativeFile, offset: int):
        self.file, self.offset, self.at = file, offset, offset
        self.data, self.total, self.inflate = b"", None, None
        raw = self._raw()
        if raw[:2] != b"\x1f\x8b":
            self.data = raw
            return
        flags, at = raw[3], 10
        if flags & 4:
            size = struct.unpack_from("<H", raw, at)[0]
            if raw[at + 2 : at + 4] == b"sl":
                self.total = struct.unpack_from("<I", raw, at + 6)[0] or None
            at += 2 + size
        for flag in (8, 16):  # a file name and a comment, each ending in a zero byte
            if flags & flag:
                at = raw.index(b"\0", at) + 1
        self.inflate = zlib.decompressobj(-15)
        self.data = self.inflate.decompress(raw[at + 2 * bool(flags & 2) :], READ_BYTES)

    def _raw(self) -> bytes:
        raw = self.file.read_at(READ_BYTES, self.at)
        self.at += len(raw)
        return raw

    def _more(self) -> bytes:
        if self.inflate is None:
            return self._raw()
        while not self.inflate.eof:
            raw = self.inflate.unconsumed_tail or self._raw()
            found = self.inflate.decompress(raw, 1 << 20)
            if found or not raw:
                return found
        return b""

    def head(self) -> dict[str, str]:
        """Header fields by lower-case name; the block's bytes stay to be taken."""
        while b"\r\n\r\n" not in self.data:
            more = self._more()
            if not more:
                raise ValueError(f"no WARC record at byte {self.offset}")
            self.data += more
        head, _, self.data = self.data.partition(b"\r\n\r\n")
        self.head_bytes = len(head) + 4
        lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")
        if not lines[0].lstrip().startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {self.offset}")
        return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}

    def block(self, length: int) -> bytes:
        parts, held = [self.data], len(self.data)
        while held < length and (more := self._more()):
            parts.append(more)
            held += len(more)
        self.data = b"".join(parts)
        if held < length:
            raise ValueError(f"the WARC record at byte {self.offset} is cut off")
        return self.data[:length]

    def end(self, length: int) -> int:
        """Where the next record starts."""
        if self.inflate is None:
            return self.offset + self.head_bytes + length + 4
        if self.total:
            return self.offset + self.total
        while not self.inflate.eof and self._more():
            pass
        return self.at - len(self.inflate.unused_data) + 8


@dataclass
class ArchiveFiles(InputPartition):
    """Archives read by one task."""

    paths: list[str]


@dataclass
class WrittenFiles(WriterCommitMessage):
    """Archives of one successful task, still under their temporary names."""

    names: list[str]


class WarcSource(DataSource):
    """See the module's description. Options: ``path``; for writing also ``fileBytes``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only added to; write with mode append")
        return WarcWriter(self.options["path"], int(self.options.get("filebytes", FILE_BYTES)))


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path, self.names = path, schema.names
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take over equality conditions on header fields; the others stay with Spark."""
        for f in filters:
            name = f.attribute[0] if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 else None
            if name not in FIELDS:
                yield f
                continue
            values = {f.value} if isinstance(f, EqualTo) else set(f.value)
            self.wanted[name] = self.wanted.get(name, values) & values

    def partitions(self) -> list[InputPartition]:
        """One task per archive; small ones share a task."""
        system, root = fs.FileSystem.from_uri(self.path)
        files = [
            f
            for f in system.get_file_info(fs.FileSelector(root))
            if f.is_file and not f.base_name.startswith(("_", ".")) and f.base_name.endswith((".warc", ".warc.gz"))
        ]
        groups: list[ArchiveFiles] = []
        held = FILE_BYTES
        for f in sorted(files, key=lambda f: f.path):
            if held + f.size > FILE_BYTES // 64:
                groups.append(ArchiveFiles([]))
                held = 0
            groups[-1].paths.append(f.path)
            held += f.size
        return groups or [ArchiveFiles([])]

    def read(self, partition: ArchiveFiles) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(self.path)
        kinds = {"payload": pa.binary(), "payload_bytes": pa.int64()}
        rows, held = [], 0

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], kinds.get(n, pa.string())) for n in self.names], names=self.names)

        for path in partition.paths:
            with system.open_input_file(path) as file:
                at, size = 0, file.size()
                while at < size:
                    record = _Record(file, at)
                    head = record.head()
                    length = int(head["content-length"])
                    row = {name: head.get(field) for name, field in FIELDS.items()}
                    for name in ("record_id", "refers_to"):
                        row[name] = row[name] and row[name].strip("<>")
                    row["payload_digest"] = row["payload_digest"] and row["payload_digest"].rpartition(":")[2]
                    if all(row[name] in values for name, values in self.wanted.items()):
                        row |= self._payload(record, head, length)
                        rows.append(row)
                        held += len(row["payload"] or b"") + 500
                        if held > BATCH_BYTES:
                            yield batch()
                            rows, held = [], 0
                    at = record.end(length)
        if rows:
            yield batch()

    def _payload(self, record: _Record, head: dict[str, str], length: int) -> dict:
        """Payload and its full length; a revisit has the length in its HTTP headers and no payload."""
        if not {"payload", "payload_bytes"} & set(self.names):
            return {"payload": None, "payload_bytes": None}
        if not head.get("content-type", "").startswith("application/http"):
            return {"payload": record.block(length) if "payload" in self.names else None, "payload_bytes": length}
        revisit = head["warc-type"] == "revisit"
        if revisit or "payload" in self.names:
            http, _, payload = record.block(length).partition(b"\r\n\r\n")
        else:
            while b"\r\n\r\n" not in record.data and (more := record._more()):
                record.data += more
            http, payload = record.data.partition(b"\r\n\r\n")[0], None
        if revisit:
            told = re.search(rb"(?im)^content-length:\s*(\d+)", http)
            return {"payload": None, "payload_bytes": int(told[1]) if told else None}
        return {"payload": payload, "payload_bytes": length - len(http) - 4}


class WarcWriter(DataSourceArrowWriter):
    """Writes under temporary names; only what successful tasks report is renamed on commit."""

    def __init__(self, path: str, file_bytes: int):
        self.path, self.file_bytes = path, file_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        system, root = fs.FileSystem.from_uri(self.path)
        system.create_dir(root, recursive=True)
        names, file, held = [], None, 0
        try:
            for batch in iterator:
                for row in batch.to_pylist():
                    if file is None or held >= self.file_bytes:
                        if file is not None:
                            file.close()
                        names.append(f"{uuid.uuid4().hex}.warc.gz")
                        file, held = system.open_output_stream(f"{root}/_{names[-1]}", compression=None), 0
                    data = encode_record(row)
                    file.write(data)
                    held += len(data)
        finally:
            if file is not None:
                file.close()
        return WrittenFiles(names)

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        system, root = fs.FileSystem.from_uri(self.path)
        for name in (n for m in messages if m for n in m.names):
            system.move(f"{root}/_{name}", f"{root}/{name}")

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        system, root = fs.FileSystem.from_uri(self.path)
        for name in (n for m in messages if m for n in m.names):
            system.delete_file(f"{root}/_{name}")
